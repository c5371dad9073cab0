"""Sessionize each worker's form entries, allowing a gap of at most 30 minutes between consecutive entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import minutes_to_hours, sums
from tallysheet.operators.joins import stack
from tallysheet.operators.periods import with_island_start
from tallysheet.operators.timesheets import parse_entries
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_day,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import new_temp_path
from tallysheet.streaming.increments import for_each_micro_batch, replay

SESSION_GAP_MINUTES = 30


def _open_sessions_table(
    spark: SparkSession, folder: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark,
        f"{folder}/sittings",
        position_by_day("first_at", "worker_id"),
        partition_rows,
    )


def merge_sessions(
    partial_sessions: DataFrame, across_midnight: bool = True
) -> DataFrame:
    """Merge each worker's entries and sessions that overlap or are within the session gap of each other.

    Rows that start in the same gap-sized time bucket always share a session, so they are pre-aggregated. The
    per-worker window then sorts only one row per bucket, whereas ``session_window`` would sort every entry.
    """
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sums("entry_count"),
        F.min("first_work_day").alias("first_work_day"),
        F.max("last_work_day").alias("last_work_day"),
        *sums("logged_min"),
    ]
    bucket = F.floor(
        (F.hour("first_at") * 60 + F.minute("first_at")) / SESSION_GAP_MINUTES
    )
    bucketed = partial_sessions.groupBy(
        "worker_id", F.col("first_at").cast("date").alias("day"), bucket.alias("slot")
    ).agg(*aggregations)
    keys = ["worker_id"] if across_midnight else ["worker_id", "day"]
    islands = with_island_start(
        bucketed,
        keys,
        "first_at",
        "last_at",
        F.expr(f"interval {SESSION_GAP_MINUTES} minutes"),
    )
    return (
        islands.groupBy(*keys, "run_start").agg(*aggregations).drop("day", "run_start")
    )


def track_sittings(
    entries: DataFrame, folder: str, partition_rows: int = PARTITION_ROWS
) -> DataStreamWriter:
    """Maintain every worker's sessions, including open ones. A late entry can extend a session or merge two.

    Stored sessions are split at midnight, so an entry affects only its own worker and day. They are merged on read.
    """
    partial_sessions = parse_entries(
        entries.filter(
            F.col("submitted_at").isNotNull() & cells.is_non_blank("worker_id")
        )
    )
    partial_sessions = partial_sessions.selectExpr(
        "worker_id",
        "submitted_at AS first_at",
        "submitted_at AS last_at",
        "1L AS entry_count",
        "work_day AS first_work_day",
        "work_day AS last_work_day",
        "logged_min",
    )

    def merge_within_day(*dfs: DataFrame) -> DataFrame:
        return merge_sessions(stack(*dfs), across_midnight=False)

    def upsert_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        _open_sessions_table(micro_batch.sparkSession, folder, partition_rows).merge(
            merge_within_day(micro_batch), merge_within_day, batch_id
        )

    return for_each_micro_batch(partial_sessions, folder, upsert_micro_batch)


def read_sittings(spark: SparkSession, folder: str) -> DataFrame:
    return (
        merge_sessions(_open_sessions_table(spark, folder).read())
        .select("*", *minutes_to_hours("logged"))
        .drop("logged_min")
    )


def stream_submission_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the time logs into submission sessions, which show who backfills many days at once from memory."""
    folder = new_temp_path(spark, "sittings")
    replay(
        lambda entries: track_sittings(entries, folder),
        SourceTables(spark, sf_dir).time_logs,
    )
    return read_sittings(spark, folder)
