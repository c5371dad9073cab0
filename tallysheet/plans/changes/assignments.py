"""Merge late edits of the assignments sheet and propagate them to months already reported.

Each edit contains the full row after the change. The latest edit per row wins, regardless of arrival order.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import ZERO_TOLERANCE
from tallysheet.functions.calendar import month_label
from tallysheet.operators.columns import convert
from tallysheet.operators.joins import last_per_key
from tallysheet.operators.periods import explode_months, prorate_by_month, with_period
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.worker_month import build_worker_month_report
from tallysheet.schema import ASSIGNMENT_COLUMNS
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    replace_partitions,
    overwrite_partitions,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, new_temp_path

log = logging.getLogger(__name__)

EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    return last_per_key(edits, ["row_id"], EDIT_ORDER)


def edits_to_rows(edits: DataFrame) -> DataFrame:
    """Convert edits to sheet rows, dropping deletes. Expects at most one edit per row."""
    return edits.filter(~F.col("is_deleted")).select("row_id", *ASSIGNMENT_COLUMNS)


def apply_edits_to_sheet(assignments: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the unedited assignments plus the latest version of each edited row that is not deleted."""
    latest_edits_df = get_latest_edits(edits)
    return assignments.join(latest_edits_df, "row_id", "left_anti").unionByName(
        edits_to_rows(latest_edits_df)
    )


def get_assignment_table(
    spark: SparkSession, location: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    """Return the assignments table, range-partitioned by ``row_id`` so edits of recent rows rewrite few partitions."""
    return RangePartitionedTable(spark, location, "row_id", partition_rows)


def to_baseline_edits(assignments: DataFrame) -> DataFrame:
    """Convert sheet rows to baseline edits that sort before any real edit."""
    baseline_columns = {
        "edit_id": F.lit(None).cast("long"),
        "edited_at": F.lit(None).cast("timestamp_ntz"),
        "is_deleted": F.lit(False),
    }
    return assignments.withColumns(baseline_columns)


def init_assignment_table(assignments: DataFrame, table: RangePartitionedTable) -> None:
    """Create the table with an initial load of the sheet."""
    table.create(to_baseline_edits(assignments))


def merge_edits(edits: DataFrame, table: RangePartitionedTable) -> None:
    """Apply inserts, updates and deletes. Edits may be duplicated, out of order or split across runs."""
    table.upsert(edits, "row_id", EDIT_ORDER)


def read_assignments(table: RangePartitionedTable) -> DataFrame:
    """Read the stored rows that are not deleted, with ``last_edit_id`` set for edited rows."""
    active_df = convert(
        table.read().filter(~F.col("is_deleted")), ASSIGNMENT_COLUMNS, cells.text
    )
    return active_df.select(
        "row_id", *ASSIGNMENT_COLUMNS, F.col("edit_id").alias("last_edit_id")
    )


def get_affected_months(assignments: DataFrame, edits: DataFrame) -> list[str]:
    """Collect the months covered by the old or new version of an edited row. The calendar bounds the result size."""
    latest_edits_df = get_latest_edits(edits)
    versions_df = assignments.join(latest_edits_df, "row_id", "left_semi").unionByName(
        edits_to_rows(latest_edits_df)
    )
    months_df = (
        explode_months(with_period(versions_df))
        .select(month_label("month_start"))
        .distinct()
    )
    return sorted(row[0] for row in months_df.collect())


def write_report_table(inputs: ReportInputs, location: str) -> StructType:
    """Create or fully overwrite the worker-month report as a table partitioned by month; return its schema."""
    report_df = build_worker_month_report(inputs)
    overwrite_partitions(report_df, location, "report_month", keep_others=False)
    return report_df.schema


def refresh_report(inputs: ReportInputs, edits: DataFrame, location: str) -> list[str]:
    """Rebuild the affected month partitions of a stored worker-month report, and return those months.

    ``inputs`` are those that the stored report reflects, and ``edits`` the changes since. Other partitions are
    left untouched. Nothing is computed from the stored report, so rerunning after an interruption repairs it.
    """
    months = get_affected_months(inputs.assignments, edits)
    if months:
        updated_inputs = inputs.with_assignments(
            apply_edits_to_sheet(inputs.assignments, edits)
        )
        replace_partitions(
            build_worker_month_report(updated_inputs, months),
            location,
            "report_month",
            months,
        )
    log.info("refreshed %d months of %s", len(months), location)
    return months


def find_restatements(assignments: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the totals of final hours per month and batch that the edits add, remove or change."""
    latest_edits_df = get_latest_edits(edits)
    old_rows_df = assignments.join(
        latest_edits_df.select("row_id", "is_deleted"), "row_id", "left"
    ).select(
        *assignments.columns,
        F.lit(True).alias("before"),
        F.col("is_deleted").isNull().alias("after"),
    )
    new_rows_df = edits_to_rows(latest_edits_df).withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )

    def sum_final_hours(snapshot: str) -> Column:
        return F.sum(F.when(F.col(snapshot), F.col("final_hours"))).alias(
            f"hours_{snapshot}"
        )

    hours_before = F.col("hours_before")
    hours_after = F.col("hours_after")
    change_type = (
        F.when(hours_before.isNull(), "added")
        .when(hours_after.isNull(), "removed")
        .when(F.abs(hours_after - hours_before) > ZERO_TOLERANCE, "changed")
    )
    return (
        prorate_by_month(
            parse_assignments(old_rows_df.unionByName(new_rows_df)), ["final_hours"]
        )
        .groupBy("report_month", "batch")
        .agg(sum_final_hours("before"), sum_final_hours("after"))
        .select(
            "report_month",
            "batch",
            change_type.alias("change"),
            hours_before,
            hours_after,
        )
        .filter(F.col("change").isNotNull())
    )


def merge_assignment_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the assignments, merge the late edits into the stored table and return it."""
    tables = SourceTables(spark, sf_dir)
    table = get_assignment_table(spark, new_temp_path(spark, "assignments"))
    init_assignment_table(tables.assignments, table)
    merge_edits(tables.assignment_edits, table)
    return read_assignments(table)


def refresh_worker_month_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the worker-month report, refresh it after the late edits and return its totals per month."""
    tables = SourceTables(spark, sf_dir)
    location = new_temp_path(spark, "worker-month-report")
    with Scratch(spark) as scratch:
        inputs = ReportInputs.from_tables(tables).condensed(scratch.keep)
        schema = write_report_table(inputs, location)
        refreshed_months = refresh_report(inputs, tables.assignment_edits, location)
    return (
        spark.read.schema(schema)
        .parquet(location)
        .groupBy("report_month")
        .agg(
            F.col("report_month").isin(refreshed_months).alias("touched"),
            F.count("*").alias("row_count"),
            F.count_distinct("worker_id").alias("worker_count"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("final_hours", "billing_hours", "logged_hours")
            ],
        )
    )


def month_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch totals of reported months that change once the late edits are applied."""
    tables = SourceTables(spark, sf_dir)
    return find_restatements(tables.assignments, tables.assignment_edits)
