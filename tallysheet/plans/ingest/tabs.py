"""Load raw sheet tabs, each with its own header row and column order, into a single table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet import schema
from tallysheet.operators.joins import lookup
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import new_temp_path, save_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TabSchema:
    """The expected headers for a tab type and the default value for columns whose header is missing."""

    name: str
    headers: Mapping[str, str]
    absent: str


ASSIGNMENT_TABS = TabSchema(
    "assignments", schema.ASSIGNMENT_HEADERS, schema.ASSIGNMENT_CELL_DEFAULT
)
LOG_TABS = TabSchema("time_logs", schema.LOG_HEADERS, schema.LOG_CELL_DEFAULT)


def align_tabs_to_schema(sheet_rows: DataFrame, tab_schema: TabSchema) -> DataFrame:
    """Return the data rows of one tab type, mapping cells to columns using each tab's header row (line 1).

    Headers must match exactly; if a header is duplicated, the rightmost one is used. Each header row is
    resolved to column indices once, so only those indices are joined to the data rows.
    """
    expected_headers = F.array(*map(F.lit, tab_schema.headers.values()))

    def last_index_of(header: Column) -> Column:
        position_from_end = F.nullifzero(F.array_position(F.reverse("cells"), header))
        return (F.size("cells") - position_from_end).cast("int")

    def get_cell(index: int) -> Column:
        position = F.col("places")[index]
        return F.when(position.isNull(), tab_schema.absent).otherwise(
            F.coalesce(F.get("cells", position), F.lit(""))
        )

    header_positions = sheet_rows.filter(F.col("line_no") == 1).select(
        "tab_id", F.transform(expected_headers, last_index_of).alias("places")
    )
    data_rows = sheet_rows.filter(
        (F.col("tab_kind") == tab_schema.name) & (F.col("line_no") > 1)
    )
    return lookup(data_rows, header_positions, ["tab_id"]).select(
        "tab_id",
        "line_no",
        *[get_cell(index).alias(name) for index, name in enumerate(tab_schema.headers)]
    )


def load_tabs(sheet_rows: DataFrame, tab_schema: TabSchema, path: str) -> DataFrame:
    """Write the schema-aligned rows to a single table and return it."""
    saved_df, metrics = save_with_metrics(
        align_tabs_to_schema(sheet_rows, tab_schema), path
    )
    log.info(
        "loaded %d rows from %s tabs into %s", metrics["rows"], tab_schema.name, path
    )
    return saved_df


def ingest_assignment_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all assignment tabs into one table; missing columns default to blank."""
    return load_tabs(
        SourceTables(spark, sf_dir).sheet_rows,
        ASSIGNMENT_TABS,
        new_temp_path(spark, "assignment-tabs"),
    )


def ingest_log_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all time log tabs into one table; missing columns, including key columns, default to 0."""
    return load_tabs(
        SourceTables(spark, sf_dir).sheet_rows,
        LOG_TABS,
        new_temp_path(spark, "log-tabs"),
    )
