"""Self-logged time: breakdown by activity, reporting lag and reconciliation with credited hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import hours, safe_ratio, sums
from tallysheet.functions.calendar import (
    month_label,
    trunc_to_month,
    month_diff,
    trunc_to_week,
)
from tallysheet.operators.columns import filter_not_null_no_pushdown
from tallysheet.operators.industries import join_industry
from tallysheet.operators.joins import no_broadcast, lookup
from tallysheet.operators.periods import explode_weeks
from tallysheet.operators.timesheets import (
    parse_dated_entries,
    parse_assignments,
    parse_entries,
)
from tallysheet.schema import ACTIVITIES, MINUTE_COLUMNS
from tallysheet.sources.tables import SourceTables

_BATCH_WORKER_KEYS = ["batch", "worker_id"]


def aggregate_by_activity(logs: DataFrame, industries: DataFrame) -> DataFrame:
    """Return hours, entry count and share of logged time for each of the twelve activities, per month and industry."""
    usage_counts = [
        F.count_if(F.col(f"{name}_min") > 0).alias(f"{name}_uses")
        for name in ACTIVITIES
    ]
    per_batch_df = (
        parse_dated_entries(logs)
        .groupBy("batch", trunc_to_month("work_day").alias("month_start"))
        .agg(*sums(*MINUTE_COLUMNS, "logged_min"), *usage_counts)
    )
    activity_structs = [
        F.expr(
            f"struct('{name}' AS activity, sum({name}_min) / 60 AS hours, sum({name}_uses) AS entries_using)"
        )
        for name in ACTIVITIES
    ]
    return (
        join_industry(per_batch_df, industries)
        .groupBy(month_label("month_start").alias("work_month"), "industry")
        .agg(F.array(*activity_structs).alias("activities"), *hours("logged"))
        .select("work_month", "industry", F.inline("activities"), "logged_hours")
        .withColumn("hours_share", safe_ratio(F.col("hours"), F.col("logged_hours")))
        .drop("logged_hours")
    )


def aggregate_late_hours(logs: DataFrame) -> DataFrame:
    """Aggregate each work month's hours by submission lag in months, with the cumulative hours and share."""
    month_window = Window.partitionBy("month_start")
    cumulative_hours = F.sum("logged_hours").over(month_window.orderBy("months_late"))
    return (
        parse_entries(logs.filter(F.col("submitted_at").isNotNull()))
        .groupBy(
            trunc_to_month("work_day").alias("month_start"),
            F.greatest(month_diff("work_day", "submitted_at"), F.lit(0)).alias(
                "months_late"
            ),
        )
        .agg(F.count("*").alias("entry_count"), *hours("logged"))
        .select(
            month_label("month_start").alias("work_month"),
            "months_late",
            "entry_count",
            "logged_hours",
            cumulative_hours.alias("known_hours"),
            safe_ratio(
                cumulative_hours, F.sum("logged_hours").over(month_window)
            ).alias("known_share"),
        )
    )


def compare_logged_to_assigned(assignments: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare credited and logged hours for each batch and worker present in either sheet."""
    credited_df = (
        parse_assignments(assignments)
        .groupBy(*_BATCH_WORKER_KEYS)
        .agg(F.count("*").alias("assignment_count"), *sums("effective_hours"))
    )
    logged_df = (
        parse_entries(logs)
        .groupBy(*_BATCH_WORKER_KEYS)
        .agg(F.count("*").alias("entry_count"), *hours("core", "logged"))
    )
    status = (
        F.when(F.col("entry_count").isNull(), "not_logged")
        .when(F.col("assignment_count").isNull(), "not_assigned")
        .otherwise("both")
    )
    effective_hours = F.col("effective_hours")
    return credited_df.join(logged_df, _BATCH_WORKER_KEYS, "full").select(
        *_BATCH_WORKER_KEYS,
        status.alias("status"),
        F.zeroifnull("assignment_count").alias("assignment_count"),
        F.zeroifnull("entry_count").alias("entry_count"),
        effective_hours,
        "core_hours",
        "logged_hours",
        F.when(effective_hours > 0, F.col("core_hours") / effective_hours).alias(
            "core_ratio"
        ),
    )


def match_entries_to_assignments(assignments: DataFrame, logs: DataFrame) -> DataFrame:
    """Match each entry to the latest-starting assignment of its batch and worker that covers its work day.

    Ties go to the lowest ``row_id``. Periods are split into weekly intervals and identical intervals are merged,
    leaving at most 28 per batch, worker and week. Each entry then joins to a single row, however many
    assignments its batch and worker have, and including the week in the join key reduces skew.
    """
    join_keys = [*_BATCH_WORKER_KEYS, "week_start"]
    candidates_df = parse_assignments(
        assignments.filter(
            cells.is_non_blank("batch") & cells.is_non_blank("worker_id")
        )
    )
    first_day = F.greatest("first_day", "week_start")
    last_day = F.least("last_day", F.date_add("week_start", 6))
    priority = F.struct(
        "start_at", F.bitwise_not("row_id").alias("lower_first"), "row_id"
    )
    weekly_intervals_df = (
        explode_weeks(candidates_df)
        .groupBy(*join_keys, first_day.alias("first_day"), last_day.alias("last_day"))
        .agg(F.count("*").alias("copies"), F.max(priority).alias("best"))
        .groupBy(*join_keys)
        .agg(
            F.collect_list(F.struct("first_day", "last_day", "copies", "best")).alias(
                "cuts"
            )
        )
    )
    candidate_counts_df = candidates_df.groupBy(*_BATCH_WORKER_KEYS).agg(
        F.count("*").alias("candidate_count")
    )
    entries_df = parse_entries(logs).withColumn("week_start", trunc_to_week("work_day"))
    week_lookup_df = (
        filter_not_null_no_pushdown(entries_df, "week_start")
        .select(*join_keys)
        .distinct()
        .join(no_broadcast(candidate_counts_df), _BATCH_WORKER_KEYS)
        .join(no_broadcast(weekly_intervals_df), join_keys, "left")
    )

    covering_intervals = F.filter(
        "cuts",
        lambda interval: F.col("work_day").between(
            interval["first_day"], interval["last_day"]
        ),
    )
    covering_count = F.aggregate(
        "covering.copies", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    status = (
        F.when(F.col("work_day").isNull(), "undated")
        .when(F.col("candidate_count").isNull(), "unassigned")
        .when(F.size("covering") > 0, "matched")
        .otherwise("outside_period")
    )
    return (
        lookup(entries_df, no_broadcast(week_lookup_df), join_keys)
        .withColumn("covering", covering_intervals)
        .select(
            "log_id",
            "work_day",
            status.alias("status"),
            F.array_max("covering.best")["row_id"].alias("row_id"),
            F.zeroifnull(covering_count).alias("covering_count"),
        )
    )


def activity_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down logged time by activity, per industry and month."""
    tables = SourceTables(spark, sf_dir)
    return aggregate_by_activity(tables.time_logs, tables.industries)


def late_logged_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each month's late-arriving logged hours, to help decide when a report is final."""
    return aggregate_late_hours(SourceTables(spark, sf_dir).time_logs)


def assigned_vs_logged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare credited and self-logged hours, including work that appears in only one sheet."""
    tables = SourceTables(spark, sf_dir)
    return compare_logged_to_assigned(tables.assignments, tables.time_logs)


def match_logs_to_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each time log entry to at most one assignment, so that logged time is not double-counted."""
    tables = SourceTables(spark, sf_dir)
    return match_entries_to_assignments(tables.assignments, tables.time_logs)
