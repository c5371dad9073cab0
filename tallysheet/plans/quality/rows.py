"""Row-level checks for data that distorts totals: duplicates, mismatched sums and implausible time log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import ZERO_TOLERANCE, minutes_to_hours, sums
from tallysheet.operators.columns import filter_not_null_no_pushdown
from tallysheet.operators.joins import inner_lookup
from tallysheet.operators.quantiles import exact_quantiles
from tallysheet.operators.timesheets import (
    parse_dated_entries,
    parse_assignments,
    parse_entries,
)
from tallysheet.schema import MINUTES_PER_DAY, SHEET_COLUMNS
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch


@with_scratch
def find_repeated_rows(assignments: DataFrame, *, scratch: Scratch) -> DataFrame:
    """Return assignments that duplicate an earlier row in all sheet columns, with the original row's ID."""
    hashed_rows = parse_assignments(
        assignments.withColumn("content", cells.row_hash(*SHEET_COLUMNS))
    )
    hashed_rows = scratch.keep(
        hashed_rows.select("content", "row_id", "batch", "worker_id", "final_hours")
    )
    duplicate_groups = (
        hashed_rows.groupBy("content")
        .agg(F.min("row_id").alias("original_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        inner_lookup(hashed_rows, duplicate_groups, ["content"])
        .filter(F.col("row_id") != F.col("original_row_id"))
        .select(
            "row_id", "original_row_id", "copies", "batch", "worker_id", "final_hours"
        )
    )


@with_scratch
def find_outlying_entries(
    logs: DataFrame,
    min_entries: int = 20,
    max_deviations: float = 6,
    *,
    scratch: Scratch
) -> DataFrame:
    """Return entries more than ``max_deviations`` median absolute deviations (MAD) from the worker's median total.

    Workers with fewer than ``min_entries`` entries or a MAD of zero have no reliable baseline and are skipped.
    """
    entries = scratch.keep(
        parse_entries(logs.filter(cells.is_non_blank("worker_id"))).select(
            "log_id", "worker_id", F.col("logged_min").alias("total_minutes")
        )
    )
    total = F.col("total_minutes")
    median = F.col("median_minutes")
    mad = F.col("mad_minutes")
    deviation = F.abs(total - median)

    medians = exact_quantiles(entries, ["worker_id"], total, {"median_minutes": 0.5})
    medians = scratch.keep(medians.filter(F.col("value_count") >= min_entries))
    worker_stats = exact_quantiles(
        inner_lookup(entries, medians, ["worker_id"]),
        ["worker_id", "median_minutes"],
        deviation,
        {"mad_minutes": 0.5},
    )
    return (
        inner_lookup(entries, worker_stats.filter(mad > 0), ["worker_id"])
        .filter(deviation > max_deviations * mad)
        .select(
            "log_id",
            "worker_id",
            total,
            median,
            mad,
            F.when(total > median, "high").otherwise("low").alias("direction"),
        )
    )


def find_mismatched_totals(assignments: DataFrame) -> DataFrame:
    """Return assignments whose parsed final hours differ from ``effective_hours + bonus - penalty``."""
    expected_hours = F.col("effective_hours") + F.col("bonus") - F.col("penalty")
    excess_hours = F.col("final_hours") - expected_hours
    rows = parse_assignments(assignments).select(
        "row_id",
        "batch",
        "worker_id",
        "final_hours",
        expected_hours.alias("expected_hours"),
        F.when(F.abs(excess_hours) > ZERO_TOLERANCE, excess_hours).alias(
            "excess_hours"
        ),
    )
    return filter_not_null_no_pushdown(rows, "excess_hours")


def find_days_over_limit(
    logs: DataFrame, max_minutes: float = MINUTES_PER_DAY
) -> DataFrame:
    """Return the days on which a worker logged more than ``max_minutes``.

    The largest entry is included to help distinguish a single typo from many duplicate entries.
    """
    return (
        parse_dated_entries(logs.filter(cells.is_non_blank("worker_id")))
        .groupBy("worker_id", "work_day")
        .agg(
            F.count("*").alias("entry_count"),
            *sums("logged_min"),
            F.max("logged_min").alias("largest_entry_min")
        )
        .filter(F.col("logged_min") > max_minutes)
        .select(
            "worker_id",
            "work_day",
            "entry_count",
            *minutes_to_hours("logged", "largest_entry")
        )
    )


def repeated_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate assignment rows, which both reports double-count."""
    return find_repeated_rows(SourceTables(spark, sf_dir).assignments)


def log_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag time log entries that are outliers for their worker, such as seconds entered instead of minutes."""
    return find_outlying_entries(SourceTables(spark, sf_dir).time_logs)


def final_hours_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find assignments whose final hours are inconsistent with their components, for review before payment."""
    return find_mismatched_totals(SourceTables(spark, sf_dir).assignments)


def overlong_work_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days on which a worker logged more than 24 hours."""
    return find_days_over_limit(SourceTables(spark, sf_dir).time_logs)
