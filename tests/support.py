"""Test helpers for building small source tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallysheet import schema
from tallysheet.definitions import with_typed_views

SCHEMAS = {
    "assignments": schema.ASSIGNMENTS,
    "time_logs": schema.TIME_LOGS,
    "sheet_rows": schema.SHEET_ROWS,
    "field_defs": schema.FIELD_DEFS,
    "task_pages": schema.TASK_PAGES,
    "assignment_edits": schema.ASSIGNMENT_EDITS,
    "task_updates": schema.TASK_UPDATES,
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a source table. Missing columns default to null, except the first, which auto-increments from 1."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [{arrow_schema.names[0]: n, **row} for n, row in enumerate(rows, start=1)],
        arrow_schema,
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def values(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, rows.select(*columns.split()).collect()), key=_sort_key)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def query_typed_views(folder: str, query: str) -> list[tuple]:
    """Run a query against the typed SQL views of the tables in `folder` and return the sorted rows."""
    return _sorted_rows(run_sql(folder, with_typed_views(query)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_values, expected_values in zip(
        actual.schema, zip(*_sorted_rows(actual)), zip(*_sorted_rows(expected))
    ):
        if field.type == pa.float64():
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], field.name
            actual_values, expected_values = np.array(
                actual_values, dtype=float
            ), np.array(expected_values, dtype=float)
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert [
                pair
                for pair in zip(actual_values, expected_values)
                if pair[0] != pair[1]
            ][:5] == [], field.name


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
