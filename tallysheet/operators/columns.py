"""Operators for cleaning, casting and filtering on columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallysheet.functions.arithmetic import finite_or_null


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimiser it is empty, so no tasks are launched."""
    return spark.createDataFrame([], schema).limit(0)


def add_missing_columns(
    rows: DataFrame, expected_columns: Iterable[str], fill_value: str
) -> DataFrame:
    """Append any expected columns that are missing, filled with a constant."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: F.lit(fill_value)
            for name in expected_columns
            if name not in existing_columns
        }
    )


def convert(
    rows: DataFrame, columns: Iterable[str], reader: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of calling ``reader`` on its name."""
    return rows.withColumns({name: reader(name) for name in columns})


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace infinities and NaN with null in every double column."""
    return convert(
        rows, [name for name, dtype in rows.dtypes if dtype == "double"], finite_or_null
    )


def filter_not_null_no_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive computed column is not null, evaluating the column only once.

    Predicate pushdown moves a plain filter below the projection and inlines the column's whole expression, so
    every value would be parsed again for each reference. Wrapping the column in a generator blocks the pushdown.
    """
    return rows.withColumn(column, F.explode(F.array(column))).filter(
        F.col(column).isNotNull()
    )


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Like :func:`filter_not_null_no_pushdown`, but for any condition on expensive computed columns."""
    return filter_not_null_no_pushdown(
        rows.withColumn("_passes", F.when(condition, True)), "_passes"
    ).drop("_passes")
