"""Clean both sheets into typed tables. No rows are dropped, and malformed cells never fail the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import minutes_to_hours
from tallysheet.operators.columns import null_non_finite
from tallysheet.operators.timesheets import parse_assignments, parse_entries
from tallysheet.operators.work_types import work_type
from tallysheet.schema import ACTIVITIES, MEASURES
from tallysheet.sources.tables import SourceTables


def tidy_assignments(assignments: DataFrame) -> DataFrame:
    """Return assignments with parsed numbers and dates, normalised labels, and accuracy as each report parses it."""
    return null_non_finite(
        parse_assignments(assignments, cells.number).select(
            "row_id",
            "batch",
            "worker_id",
            cells.label("resource_type").alias("resource_type"),
            work_type().alias("work_type"),
            "start_at",
            "end_at",
            F.col("first_day").isNotNull().alias("has_period"),
            *MEASURES,
            cells.ratio("accuracy").alias("accuracy"),
            cells.plain_ratio("accuracy").alias("project_accuracy"),
        )
    )


def clean_entries(logs: DataFrame) -> DataFrame:
    """Return time log entries with minutes converted to hours, including total, core and other hours."""
    hour_columns = minutes_to_hours(*ACTIVITIES, "logged", "core", "other")
    entries_df = parse_entries(logs, cells.number)
    return null_non_finite(
        entries_df.select("log_id", "batch", "worker_id", "work_day", *hour_columns)
    )


def clean_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the assignments sheet as a typed table."""
    return tidy_assignments(SourceTables(spark, sf_dir).assignments)


def clean_time_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time log entries as a typed table, with durations in hours."""
    return clean_entries(SourceTables(spark, sf_dir).time_logs)
