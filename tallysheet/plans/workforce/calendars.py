"""Worker calendars: double bookings, daily headcount, missing time logs and gaps between assignments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import hours, sums
from tallysheet.functions.calendar import (
    inclusive_day_count,
    month_label,
    trunc_to_month,
    trunc_to_week,
)
from tallysheet.operators.industries import join_industry
from tallysheet.operators.joins import no_broadcast, join_many_to_many, stack
from tallysheet.operators.periods import (
    expand_days,
    explode_months,
    explode_weeks,
    merge_periods,
)
from tallysheet.operators.timesheets import parse_dated_assignments, parse_dated_entries
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch

REPORTING_DATE = date(2025, 12, 31)


def _get_worker_assignments(assignments: DataFrame) -> DataFrame:
    return parse_dated_assignments(assignments.filter(cells.is_non_blank("worker_id")))


def _get_worker_entries(logs: DataFrame) -> DataFrame:
    return parse_dated_entries(logs.filter(cells.is_non_blank("worker_id")))


@with_scratch
def find_double_bookings(assignments: DataFrame, *, scratch: Scratch) -> DataFrame:
    """Return every pair of a worker's assignments on different batches that overlap by at least one day.

    When two periods overlap, one starts within the other. Each assignment is therefore first joined, by worker
    and week, to the distinct (batch, start date) pairs, of which its own batch contributes at most seven a week.
    Only the starts within its period are joined back to their assignments, each of which yields one output pair.
    """
    periods = scratch.keep(
        _get_worker_assignments(assignments).select(
            "worker_id", "row_id", "batch", "first_day", "last_day"
        )
    )
    later_periods = periods.toDF(
        "worker_id", "later_row_id", "later_batch", "overlap_start", "later_last_day"
    )
    start_keys = ["worker_id", "later_batch", "overlap_start"]
    distinct_starts = (
        later_periods.select(*start_keys)
        .distinct()
        .withColumn("week_start", trunc_to_week("overlap_start"))
    )
    overlaps = join_many_to_many(
        explode_weeks(periods), distinct_starts, ["worker_id", "week_start"]
    ).filter(
        F.col("overlap_start").between(F.col("first_day"), F.col("last_day"))
        & (F.col("batch") != F.col("later_batch"))
        & (
            (F.col("first_day") < F.col("overlap_start"))
            | (F.col("batch") < F.col("later_batch"))
        )
    )
    overlap_end = F.least("last_day", "later_last_day")
    return join_many_to_many(
        scratch.keep(overlaps.select(*start_keys, "row_id", "last_day")),
        later_periods,
        start_keys,
    ).select(
        F.least("row_id", "later_row_id").alias("row_id_a"),
        F.greatest("row_id", "later_row_id").alias("row_id_b"),
        "worker_id",
        "overlap_start",
        overlap_end.alias("overlap_end"),
        inclusive_day_count("overlap_start", overlap_end).alias("overlap_days"),
    )


@with_scratch
def count_daily_staffing(
    assignments: DataFrame, industries: DataFrame, *, scratch: Scratch
) -> DataFrame:
    """Count active assignments, distinct workers and distinct batches, and sum hours, per industry and day.

    Once a worker's or batch's periods are merged they cannot overlap, so distinct counts become plain sums.
    Identical periods are then aggregated per industry, and only that small result is exploded by day.
    """
    period_keys = ["industry", "first_day", "last_day"]
    periods = scratch.keep(
        join_industry(parse_dated_assignments(assignments), industries).select(
            *period_keys, "worker_id", "batch", "final_hours"
        )
    )

    def merge_periods_by(key: str, count_col: str) -> DataFrame:
        merged = merge_periods(
            periods.filter(cells.is_non_blank(key)), ["industry", key]
        )
        return merged.select(*period_keys, F.lit(1).alias(count_col))

    aggregates = sums("assignment_count", "worker_count", "batch_count", "final_hours")
    return (
        stack(
            periods.select(
                *period_keys, F.lit(1).alias("assignment_count"), "final_hours"
            ),
            merge_periods_by("worker_id", "worker_count"),
            merge_periods_by("batch", "batch_count"),
        )
        .groupBy(*period_keys)
        .agg(*aggregates)
        .withColumn("final_hours", F.col("final_hours") / inclusive_day_count())
        .transform(expand_days)
        .groupBy("industry", F.col("day").alias("staffed_day"))
        .agg(*aggregates)
        .fillna(0)
    )


def count_missing_log_days(
    assignments: DataFrame, logs: DataFrame, as_of_date: date
) -> DataFrame:
    """Count assigned weekdays through ``as_of_date``, and those with no log entry, per worker and month.

    A month's days are encoded as a bitmask, so each side of the join shuffles one row per worker and month.
    """

    def build_day_bitmasks(df: DataFrame, day_col: str, mask_col: str) -> DataFrame:
        by_month = df.groupBy("worker_id", trunc_to_month(day_col).alias("month_start"))
        return by_month.agg(
            F.expr(f"bit_or(shiftleft(1L, day({day_col}) - 1))").alias(mask_col)
        )

    due_days = (
        merge_periods(
            _get_worker_assignments(assignments).filter(
                F.col("first_day") <= as_of_date
            ),
            ["worker_id"],
        )
        .withColumn("last_day", F.least("last_day", F.lit(as_of_date)))
        .transform(expand_days)
        .filter(F.weekday("day") < 5)
    )
    missing_mask = F.col("due").bitwiseAND(F.bitwise_not(F.zeroifnull("logged")))
    first_missing_offset = F.bit_count(missing_mask.bitwiseAND(-missing_mask) - 1)
    return (
        build_day_bitmasks(due_days, "day", "due")
        .join(
            no_broadcast(
                build_day_bitmasks(_get_worker_entries(logs), "work_day", "logged")
            ),
            ["worker_id", "month_start"],
            "left",
        )
        .select(
            "worker_id",
            month_label("month_start").alias("report_month"),
            F.bit_count("due").alias("due_days"),
            F.bit_count(missing_mask).alias("missing_days"),
            F.when(
                missing_mask != 0, F.date_add("month_start", first_missing_offset)
            ).alias("first_missing_day"),
        )
    )


def find_bench_gaps(
    assignments: DataFrame, logs: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return gaps of at least ``min_days`` days between a worker's assignments, with the time logged in each.

    The range join to daily totals is binned by month, so each day is compared only with the gaps in its month.
    """
    worker_window = Window.partitionBy("worker_id").orderBy("first_day")
    gaps = (
        merge_periods(_get_worker_assignments(assignments), ["worker_id"])
        .withColumn("resumes", F.lead("first_day").over(worker_window))
        .selectExpr("worker_id", "last_day + 1 AS first_day", "resumes - 1 AS last_day")
        .filter(inclusive_day_count() >= min_days)
    )
    daily_totals = (
        _get_worker_entries(logs)
        .groupBy(F.col("worker_id").alias("logged_by"), "work_day")
        .agg(F.count("*").alias("entry_count"), *sums("logged_min"))
    )
    in_gap = (
        (F.col("logged_by") == F.col("worker_id"))
        & (trunc_to_month("work_day") == F.col("month_start"))
        & F.col("work_day").between(F.col("first_day"), F.col("last_day"))
    )
    return (
        explode_months(gaps)
        .join(no_broadcast(daily_totals), in_gap, "left")
        .groupBy(
            "worker_id",
            F.col("first_day").alias("gap_start"),
            F.col("last_day").alias("gap_end"),
            inclusive_day_count().alias("gap_days"),
        )
        .agg(*sums("entry_count"), *hours("logged"))
        .fillna(0)
    )


def overlapping_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find workers booked on two batches on the same days."""
    return find_double_bookings(SourceTables(spark, sf_dir).assignments)


def daily_staffing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report active workers, batches and hours per industry and day."""
    tables = SourceTables(spark, sf_dir)
    return count_daily_staffing(tables.assignments, tables.industries)


def missing_log_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the weekdays up to the reporting date on which an assigned worker submitted no time log."""
    tables = SourceTables(spark, sf_dir)
    return count_missing_log_days(tables.assignments, tables.time_logs, REPORTING_DATE)


def worker_bench_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a worker had no assignment."""
    tables = SourceTables(spark, sf_dir)
    return find_bench_gaps(tables.assignments, tables.time_logs)
