"""Aggregations used to build the two reports, also useful on their own.

As in the reports, infinite values are not ignored: any total that includes one becomes null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import hours, minutes_to_hours, sums
from tallysheet.operators import work_types
from tallysheet.operators.columns import null_non_finite
from tallysheet.operators.industries import task_counts
from tallysheet.operators.joins import lookup
from tallysheet.operators.periods import prorate_by_month
from tallysheet.operators.timesheets import parse_assignments, parse_entries
from tallysheet.schema import ACTIVITIES, NOT_SET, WORKED_HOUR_COLUMNS
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import materialize


def remote_and_inhouse_hours(prefix: str = "") -> list[Column]:
    """Return two aggregate expressions that split ``final_hours`` by ``is_remote``, each 0 if no rows match."""
    is_remote = F.col("is_remote")
    final_hours = F.col("final_hours")
    return [
        F.sum(F.when(is_remote, final_hours).otherwise(0.0)).alias(
            f"{prefix}remote_hours"
        ),
        F.sum(F.when(is_remote, 0.0).otherwise(final_hours)).alias(
            f"{prefix}inhouse_hours"
        ),
    ]


def aggregate_by_resource_type(assignments: DataFrame) -> DataFrame:
    """Sum final hours by batch and resource type, and add each batch's remote and in-house totals."""
    by_type = (
        parse_assignments(assignments, cells.number)
        .groupBy(
            "batch", cells.label("resource_type").alias("resource_type"), "is_remote"
        )
        .agg(F.count("*").alias("assignment_count"), *sums("final_hours"))
    )
    by_batch = by_type.groupBy("batch").agg(*remote_and_inhouse_hours("batch_"))
    return null_non_finite(lookup(by_type, by_batch, ["batch"]))


def pivot_work_types(assignments: DataFrame) -> DataFrame:
    """Pivot final hours to one row per batch and one column per work type found in the sheet."""
    types = work_types.collect_work_types(assignments)
    batch_totals = (
        parse_assignments(assignments, cells.number)
        .groupBy("batch", work_types.work_type().alias("work_type"))
        .agg(*sums("final_hours"))
        .groupBy("batch")
        .agg(work_types.hours_by_type().alias("type_hours"), *sums("final_hours"))
        .withColumn(
            "type_hours", work_types.to_zero_filled_array(F.col("type_hours"), types)
        )
    )
    return work_types.widened(
        null_non_finite(batch_totals), ["batch", "final_hours"], "type_hours", types
    )


def unpivot_work_types(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per batch and work type, including the type's display header."""
    type_structs = [
        F.struct(
            F.lit(name),
            F.lit(work_types.work_type_header(name)),
            F.col(column).alias("hours"),
        )
        for column, name in work_types.get_work_type_columns(wide_df).items()
    ]
    array_type = "array<struct<work_type: string, header: string, final_hours: double>>"
    return wide_df.select("batch", F.inline(F.array(*type_structs).cast(array_type)))


def aggregate_logs_by_batch(entries: DataFrame) -> DataFrame:
    """Sum the logged, core and other hours of parsed entries by batch, across all workers and dates."""
    return entries.groupBy("batch").agg(
        F.count("*").alias("entry_count"), *hours("logged", "core", "other")
    )


def aggregate_logs_by_worker(entries: DataFrame) -> DataFrame:
    """Sum the per-activity and total hours of parsed entries by batch and worker, across all dates.

    Input with an ``entry_count`` column is already aggregated at this grain and needs no shuffle.
    """
    if "entry_count" in entries.columns:
        return entries.select(
            "batch",
            "worker_id",
            "entry_count",
            *minutes_to_hours(*ACTIVITIES, "logged"),
        )
    return entries.groupBy("batch", "worker_id").agg(
        F.count("*").alias("entry_count"), *hours(*ACTIVITIES, "logged")
    )


def join_assignments_to_tasks(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per assignment and task whose name matches its batch, or one ``Not Set`` row if none matches."""
    assignment_keys = assignments.select("row_id", cells.text("batch").alias("batch"))
    industry = F.coalesce("industry", F.lit(NOT_SET))
    repeat_count = F.coalesce("task_count", F.lit(1)).cast("int")
    return lookup(assignment_keys, task_counts(tasks), ["batch"]).select(
        "row_id",
        "batch",
        F.explode(F.array_repeat(industry, repeat_count)).alias("industry"),
        F.col("task_count").isNotNull().alias("has_task"),
    )


def split_over_months(assignments: DataFrame) -> DataFrame:
    """Return one row per assignment and month of its period, with hours prorated to that month."""
    prorated_df = prorate_by_month(
        parse_assignments(assignments, cells.number), WORKED_HOUR_COLUMNS
    )
    return null_non_finite(
        prorated_df.select(
            "row_id",
            "report_month",
            "month_start",
            F.last_day("month_start").alias("month_end"),
            "overlap_days",
            "total_days",
            "month_share",
            *WORKED_HOUR_COLUMNS,
        )
    )


def hours_by_resource_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each batch's remote and in-house hours by resource type."""
    return aggregate_by_resource_type(SourceTables(spark, sf_dir).assignments)


def work_type_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize final hours per batch with one column per work type, and return the result unpivoted."""
    wide_df = pivot_work_types(SourceTables(spark, sf_dir).assignments)
    return unpivot_work_types(materialize(wide_df, "work-type-hours"))


def log_hours_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logged hours per batch, including batches that the reports drop because they have no assignments."""
    entries = parse_entries(SourceTables(spark, sf_dir).time_logs, cells.number)
    return null_non_finite(aggregate_logs_by_batch(entries))


def log_hours_by_worker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return activity hours per batch and worker, including pairs that the reports drop."""
    entries = parse_entries(SourceTables(spark, sf_dir).time_logs, cells.number)
    return null_non_finite(aggregate_logs_by_worker(entries))


def assignment_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each assignment with the tracker's industry in place of the sheet's stale value."""
    tables = SourceTables(spark, sf_dir)
    return join_assignments_to_tasks(tables.assignments, tables.industry_tasks)


def prorate_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prorate each assignment across the calendar months that its period overlaps."""
    return split_over_months(SourceTables(spark, sf_dir).assignments)
