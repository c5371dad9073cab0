"""Approximate statistics of the time logs from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.functions.calendar import month_label, trunc_to_month
from tallysheet.operators.industries import join_industry
from tallysheet.operators.timesheets import parse_dated_entries
from tallysheet.schema import ACTIVITIES
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Bounds the relative rank error of a quantile at 0.1%.
_QUANTILE_ACCURACY = 1000


def sketch_workers(logs: DataFrame, industries: DataFrame) -> DataFrame:
    """Return the entry count and a HyperLogLog sketch of worker ids per industry and month."""
    per_worker_df = (
        parse_dated_entries(logs.filter(cells.is_non_blank("worker_id")))
        .groupBy("batch", "worker_id", trunc_to_month("work_day").alias("month_start"))
        .agg(F.count("*").alias("entry_count"))
    )
    return (
        join_industry(per_worker_df, industries)
        .groupBy("industry", "month_start")
        .agg(
            *sums("entry_count"),
            F.hll_sketch_agg("worker_id", _HLL_LG_CONFIG_K).alias("workers"),
        )
    )


def roll_up_workers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct workers per industry by month, quarter and year, using only the monthly sketches."""
    year = F.left(month_label("month_start"), F.lit(4))
    period_labels = {
        "month": month_label("month_start"),
        "quarter": F.concat(year, F.lit("-Q"), F.quarter("month_start")),
        "year": year,
    }
    return (
        monthly_sketches.withColumns(period_labels)
        .unpivot(
            ["industry", "entry_count", "workers"],
            list(period_labels),
            "span_kind",
            "span_label",
        )
        .groupBy("span_kind", "span_label", "industry")
        .agg(
            *sums("entry_count"),
            F.hll_sketch_estimate(F.hll_union_agg("workers")).alias("approx_workers"),
        )
    )


def sketch_minutes(logs: DataFrame) -> DataFrame:
    """Return the count, maximum and approximate quantiles of positive minutes per month and activity.

    All twelve sketches are built in one aggregation, which avoids unpivoting each entry into twelve rows.
    """

    def summarize_activity(activity: str):
        positive_minutes = f"if({activity}_min > 0, {activity}_min, NULL)"
        return F.expr(
            f"""struct(
            '{activity}' AS activity, count({positive_minutes}) AS value_count, max({positive_minutes}) AS max_minutes,
            percentile_approx({positive_minutes}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles)"""
        )

    quantile_columns = {
        f"p{percentile}_minutes": F.get("quantiles", index)
        for index, percentile in enumerate((50, 90, 99))
    }
    return (
        parse_dated_entries(logs)
        .groupBy(trunc_to_month("work_day").alias("month_start"))
        .agg(F.array(*map(summarize_activity, ACTIVITIES)).alias("activities"))
        .select(month_label("month_start").alias("work_month"), F.inline("activities"))
        .filter(F.col("value_count") > 0)
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def sketch_heavy_hitter_batches(logs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every batch with at least ``min_share`` of a month's entries, and none with less than half of that.

    The frequent-items sketch is sized to keep its error below a quarter of ``min_share``, so a threshold of
    three quarters of ``min_share`` satisfies both guarantees.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    return (
        parse_dated_entries(logs)
        .groupBy(trunc_to_month("work_day").alias("month_start"))
        .agg(
            F.count("*").alias("month_entries"),
            F.expr(f"approx_top_k(batch, {top_k}, {max_items_tracked}) AS top"),
        )
        .select(
            "month_start",
            "month_entries",
            F.inline("top").alias("batch", "approx_entries"),
        )
        .filter(F.col("approx_entries") >= 0.75 * min_share * F.col("month_entries"))
        .select(
            month_label("month_start").alias("work_month"),
            "batch",
            "month_entries",
            "approx_entries",
        )
    )


def approx_active_workers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize monthly worker sketches per industry, and merge them to estimate headcounts for longer periods."""
    tables = SourceTables(spark, sf_dir)
    return roll_up_workers(
        materialize(
            sketch_workers(tables.time_logs, tables.industries), "worker-sketches"
        )
    )


def approx_entry_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of the minutes logged per entry."""
    return sketch_minutes(SourceTables(spark, sf_dir).time_logs)


def approx_heavy_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batches that account for a large share of each month's time log entries."""
    return sketch_heavy_hitter_batches(SourceTables(spark, sf_dir).time_logs)
