"""Credited hours over time. Every measure is prorated by day, so hours are additive across months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import (
    snap_to_zero,
    count_distinct_non_blank,
    hours,
    safe_ratio,
    sums,
)
from tallysheet.functions.calendar import (
    inclusive_day_count,
    month_label,
    trunc_to_month,
)
from tallysheet.operators.columns import convert
from tallysheet.operators.industries import join_industry
from tallysheet.operators.periods import prorate_by_month
from tallysheet.operators.quantiles import exact_quantiles
from tallysheet.operators.timesheets import (
    parse_dated_assignments,
    parse_dated_entries,
    parse_assignments,
)
from tallysheet.schema import MEASURES, WORKED_HOUR_COLUMNS
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch


def aggregate_batch_months(assignments: DataFrame) -> DataFrame:
    """Aggregate assignments, workers and hours per batch and month, with a running total of final hours."""
    running_window = Window.partitionBy("batch").orderBy("report_month")
    return (
        prorate_by_month(parse_assignments(assignments), WORKED_HOUR_COLUMNS)
        .groupBy("batch", "report_month")
        .agg(
            F.count("*").alias("assignment_count"),
            count_distinct_non_blank("worker_id").alias("worker_count"),
            *sums(*WORKED_HOUR_COLUMNS),
        )
        .withColumn("final_hours_to_date", F.sum("final_hours").over(running_window))
    )


def build_worker_ledger(assignments: DataFrame, logs: DataFrame) -> DataFrame:
    """Return all five prorated measures and the logged hours per worker and month."""
    keys = ["worker_id", "month_start"]
    credited_df = (
        prorate_by_month(parse_assignments(assignments), MEASURES)
        .groupBy(*keys)
        .agg(F.count("*").alias("assignment_count"), *sums(*MEASURES))
    )
    logged_df = (
        parse_dated_entries(logs)
        .groupBy("worker_id", trunc_to_month("work_day").alias("month_start"))
        .agg(F.count("*").alias("entry_count"), *hours("logged", "core"))
    )
    measure_columns = [*MEASURES, "logged_hours", "core_hours"]
    report_month = month_label("month_start").alias("report_month")
    return (
        credited_df.join(logged_df, keys, "full")
        .fillna(0)
        .transform(convert, measure_columns, lambda name: snap_to_zero(F.col(name)))
        .select(
            "worker_id",
            report_month,
            "assignment_count",
            "entry_count",
            *measure_columns,
        )
    )


def build_industry_cube(assignments: DataFrame, industries: DataFrame) -> DataFrame:
    """Build a cube of hours, assignment counts and worker counts over month, industry and resource class.

    Rows are pre-aggregated per worker before the cube expands them into eight grouping sets. Totals across
    months count each assignment in its first month only, which avoids a distinct count over row ids.
    """
    dimensions = ["report_month", "industry", "resource_class"]
    per_worker_df = (
        prorate_by_month(
            join_industry(parse_dated_assignments(assignments), industries),
            WORKED_HOUR_COLUMNS,
        )
        .withColumn(
            "resource_class", F.when(F.col("is_remote"), "REMOTE").otherwise("INHOUSE")
        )
        .groupBy(*dimensions, "worker_id")
        .agg(
            *sums(*WORKED_HOUR_COLUMNS),
            F.count("*").alias("active"),
            F.count_if(F.col("first_day") >= F.col("month_start")).alias("started"),
        )
    )
    assignment_count = F.when(
        F.grouping("report_month") == 1, F.sum("started")
    ).otherwise(F.sum("active"))
    return (
        per_worker_df.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *sums(*WORKED_HOUR_COLUMNS),
            assignment_count.alias("assignment_count"),
            count_distinct_non_blank("worker_id").alias("worker_count"),
        )
        .fillna("ALL", dimensions)
        .select(
            "total_level",
            *dimensions,
            "final_hours",
            "effective_hours",
            "assignment_count",
            "worker_count",
        )
    )


def aggregate_client_billing(assignments: DataFrame) -> DataFrame:
    """Compare billed and worked hours per client source and month, with prior-month and year-to-date billing."""
    year = F.year("month_start")
    month_index = year * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("client_source").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("client_source", year).orderBy("month_start")
    return (
        prorate_by_month(
            parse_assignments(assignments), ["billing_hours", "final_hours"]
        )
        .groupBy("client_source", "month_start")
        .agg(*sums("billing_hours", "final_hours"))
        .select(
            "client_source",
            month_label("month_start").alias("report_month"),
            "billing_hours",
            "final_hours",
            safe_ratio(F.col("billing_hours"), F.col("final_hours")).alias(
                "billed_ratio"
            ),
            F.sum("billing_hours")
            .over(previous_month_window)
            .alias("previous_billing_hours"),
            F.sum("billing_hours").over(ytd_window).alias("year_billing_hours"),
        )
    )


@with_scratch
def measure_turnaround(
    assignments: DataFrame, industries: DataFrame, *, scratch: Scratch
) -> DataFrame:
    """Compute the exact median and 90th percentile of batch duration in days and of batch hours, per industry."""
    batches_df = (
        parse_dated_assignments(assignments.filter(cells.is_non_blank("batch")))
        .groupBy("batch")
        .agg(
            inclusive_day_count(F.min("first_day"), F.max("last_day")).alias("days"),
            F.sum("final_hours").alias("hours"),
        )
    )
    metrics_df = join_industry(batches_df, industries).unpivot(
        "industry", ["days", "hours"], "unit", "size"
    )
    metrics_df = scratch.keep(metrics_df)
    quantiles_df = exact_quantiles(
        metrics_df,
        ["industry", "unit"],
        F.col("size"),
        {"median": 0.5, "p90": 0.9, "max": 1},
    )

    def pivot_statistic(statistic: str, unit: str) -> Column:
        return F.max(F.when(F.col("unit") == unit, F.col(statistic))).alias(
            f"{statistic}_{unit}"
        )

    return quantiles_df.groupBy("industry").agg(
        F.max("value_count").alias("batch_count"),
        pivot_statistic("median", "days"),
        pivot_statistic("p90", "days"),
        pivot_statistic("max", "days").cast("int").alias("max_days"),
        pivot_statistic("median", "hours"),
        pivot_statistic("p90", "hours"),
    )


def batch_month_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hours per batch and calendar month, with a running total."""
    return aggregate_batch_months(SourceTables(spark, sf_dir).assignments)


def worker_month_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a monthly ledger per worker. Unlike in the worker-month report, nothing is double-counted."""
    tables = SourceTables(spark, sf_dir)
    return build_worker_ledger(tables.assignments, tables.time_logs)


def industry_month_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hours and headcount by month, industry and remote or in-house work, with all subtotals."""
    tables = SourceTables(spark, sf_dir)
    return build_industry_cube(tables.assignments, tables.industries)


def client_billing_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month-over-month billing trend for each client source."""
    return aggregate_client_billing(SourceTables(spark, sf_dir).assignments)


def batch_turnaround(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return batch turnaround statistics in days and hours for each industry."""
    tables = SourceTables(spark, sf_dir)
    return measure_turnaround(tables.assignments, tables.industries)
