"""Streaming aggregations of form entries: totals per worker and month, per industry and day, and of downtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import minutes_to_hours, sums
from tallysheet.functions.calendar import month_label, trunc_to_month
from tallysheet.operators.industries import join_industry
from tallysheet.operators.timesheets import parse_entries
from tallysheet.schema import ACTIVITIES, MINUTE_COLUMNS
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_day,
    position_by_month,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, new_temp_path
from tallysheet.streaming.increments import (
    merge_into_totals,
    for_each_micro_batch,
    replay,
)


def _open_worker_months_table(
    spark: SparkSession, folder: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark,
        f"{folder}/worker_months",
        position_by_month("month_start", "batch", "worker_id"),
        partition_rows,
    )


def total_worker_months(
    entries: DataFrame, folder: str, partition_rows: int = PARTITION_ROWS
) -> DataStreamWriter:
    """Maintain total minutes per activity, batch, worker and work month. A late entry updates its own month."""
    parsed_entries = parse_entries(entries).select(
        "batch",
        "worker_id",
        trunc_to_month("work_day").alias("month_start"),
        F.lit(1).alias("entry_count"),
        *MINUTE_COLUMNS,
        "logged_min",
        F.col("submitted_at").alias("last_submitted_at"),
    )
    aggregations = [
        *sums("entry_count", *MINUTE_COLUMNS, "logged_min"),
        F.max("last_submitted_at").alias("last_submitted_at"),
    ]

    def upsert_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        table = _open_worker_months_table(
            micro_batch.sparkSession, folder, partition_rows
        )
        merge_into_totals(
            table,
            micro_batch,
            ["batch", "worker_id", "month_start"],
            aggregations,
            batch_id,
        )

    return for_each_micro_batch(parsed_entries, folder, upsert_micro_batch)


def read_worker_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored totals in hours. Undated entries are grouped under an empty ``work_month``."""
    work_month = F.coalesce(month_label("month_start"), F.lit("")).alias("work_month")
    totals = _open_worker_months_table(spark, folder).read()
    return totals.select(
        "batch",
        "worker_id",
        work_month,
        "entry_count",
        *minutes_to_hours(*ACTIVITIES, "logged"),
        "last_submitted_at",
    )


def _open_industry_days_table(
    spark: SparkSession, folder: str
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, f"{folder}/industry_days", position_by_day("sent_day", "industry")
    )


def aggregate_industry_days(
    entries: DataFrame, industries: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain total minutes per industry and submission day, pre-aggregating by ``batch`` before the lookup join."""
    minute_columns = ("logged_min", "core_min", "other_min")
    parsed_entries = parse_entries(
        entries.filter(F.col("submitted_at").isNotNull())
    ).select(
        "batch",
        F.col("submitted_at").cast("date").alias("sent_day"),
        F.lit(1).alias("entry_count"),
        *minute_columns,
    )
    aggregations = sums("entry_count", *minute_columns)

    def upsert_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        enriched_totals = join_industry(
            micro_batch.groupBy("batch", "sent_day").agg(*aggregations), industries
        )
        merge_into_totals(
            _open_industry_days_table(micro_batch.sparkSession, folder),
            enriched_totals,
            ["sent_day", "industry"],
            aggregations,
            batch_id,
        )

    return for_each_micro_batch(parsed_entries, folder, upsert_micro_batch)


def read_industry_days(spark: SparkSession, folder: str) -> DataFrame:
    totals = _open_industry_days_table(spark, folder).read()
    return totals.select(
        "sent_day",
        "industry",
        "entry_count",
        *minutes_to_hours("logged", "core", "other"),
    )


def monitor_downtime(
    entries: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Aggregate the reported server downtime over sliding windows.

    The state is a few rows per calendar day, so a handful of shuffle partitions is enough for any volume.
    """
    downtime = F.col("downtime_min")
    windows = (
        entries.withColumn(
            "downtime_min", F.greatest(cells.finite_number("downtime_min"), F.lit(0.0))
        )
        .groupBy(F.window("submitted_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(downtime > 0).alias("affected_count"),
            *sums("downtime_min"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "entry_count",
            "affected_count",
            *minutes_to_hours("downtime"),
            (F.col("affected_count") / F.col("entry_count")).alias("affected_share"),
        )
    )

    def overwrite_windows(all_windows: DataFrame, _: int) -> None:
        all_windows.hint("rebalance").write.mode("overwrite").parquet(
            f"{folder}/windows"
        )

    return for_each_micro_batch(windows, folder, overwrite_windows).outputMode(
        "complete"
    )


def read_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/windows")


def stream_worker_month_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the time logs into activity hours per batch, worker and month, and return that table."""
    folder = new_temp_path(spark, "worker-month-totals")
    replay(
        lambda entries: total_worker_months(entries, folder),
        SourceTables(spark, sf_dir).time_logs,
    )
    return read_worker_months(spark, folder)


def stream_daily_industry_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the time logs into daily hours per industry, and return that table."""
    tables = SourceTables(spark, sf_dir)
    folder = new_temp_path(spark, "daily-industry-hours")
    with Scratch(spark) as scratch:
        industries = scratch.keep(tables.industries)
        replay(
            lambda entries: aggregate_industry_days(entries, industries, folder),
            tables.time_logs,
        )
    return read_industry_days(spark, folder)


def stream_downtime_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the time logs into sliding 24-hour downtime windows to help identify outages."""
    folder = new_temp_path(spark, "downtime")
    replay(
        lambda entries: monitor_downtime(entries, folder),
        SourceTables(spark, sf_dir).time_logs,
    )
    return read_downtime(spark, folder)
