"""Streaming ingestion and deduplication of form entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallysheet import schema
from tallysheet.functions import cells
from tallysheet.functions.arithmetic import hours, minutes_to_hours
from tallysheet.functions.calendar import month_label
from tallysheet.operators.joins import deduplicate_new_rows
from tallysheet.operators.timesheets import parse_entries
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_day,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import cached, new_temp_path
from tallysheet.streaming.increments import (
    append_micro_batch,
    for_each_micro_batch,
    read_appended,
    replay,
)

_ENTRIES_SCHEMA = (
    "log_id bigint, submitted_at timestamp_ntz, batch string, worker_id string, work_day date, "
    + "".join(f"{name} double, " for name in schema.MINUTE_COLUMNS)
    + "logged_min double, work_month string"
)
_QUARANTINE_SCHEMA = f"{schema.TIME_LOGS}, outcome string"
_SUBMISSIONS_SCHEMA = "sent_day date, worker_id string, batch string, work_date string, logged_hours double, sent_month string"


def ingest_entries(entries: DataFrame, folder: str) -> DataStreamWriter:
    """Append parsed entries partitioned by work month, and quarantine raw entries missing a date, batch or worker."""

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        reject_reason = (
            F.when(
                F.col("submitted_at").isNull()
                & cells.try_timestamp("work_date").isNull(),
                "undated",
            )
            .when(~cells.is_non_blank("batch"), "blank_batch")
            .when(~cells.is_non_blank("worker_id"), "blank_worker")
        )
        accepted_df = parse_entries(df.filter(reject_reason.isNull())).select(
            "log_id",
            "submitted_at",
            "batch",
            "worker_id",
            "work_day",
            *schema.MINUTE_COLUMNS,
            "logged_min",
        )
        accepted_df = accepted_df.withColumn("work_month", month_label("work_day"))
        rejected_df = df.filter(reject_reason.isNotNull()).withColumn(
            "outcome", reject_reason
        )
        append_micro_batch(
            accepted_df, f"{folder}/entries", micro_batch_id, "work_month"
        )
        append_micro_batch(
            rejected_df, f"{folder}/quarantine", micro_batch_id, "outcome"
        )

    return for_each_micro_batch(entries, folder, process_micro_batch)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, f"{folder}/entries", _ENTRIES_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)


def intake_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per outcome and work month across the entries and quarantine tables."""
    accepted_df = read_entries(spark, folder).withColumn("outcome", F.lit("accepted"))
    rejected_df = parse_entries(read_quarantine(spark, folder))
    columns = ["outcome", "work_day", "log_id", "logged_min"]
    return (
        accepted_df.select(columns)
        .union(rejected_df.select(columns))
        .groupBy(
            "outcome",
            F.coalesce(month_label("work_day"), F.lit("")).alias("work_month"),
        )
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("log_id").alias("distinct_ids"),
            *hours("logged"),
        )
    )


def deduplicate_entries(
    entries: DataFrame, folder: str, partition_rows: int = PARTITION_ROWS
) -> DataStreamWriter:
    """Append submissions, deduplicated by submission day and content hash.

    Duplicates from earlier micro-batches are looked up in a digest table clustered by day, so the output table
    is never read. A single shuffle drops duplicates and partitions the new rows for both tables. Digests are written
    after their submissions, so a retry that finds the digest write already started only adds the missing digests.
    """
    dedup_keys = ["sent_day", "content"]
    content_hash = cells.row_hash("work_date", *schema.LOG_HEADERS)
    submissions = parse_entries(
        entries.filter(F.col("submitted_at").isNotNull()).withColumn(
            "content", content_hash
        )
    ).select(
        F.col("submitted_at").cast("date").alias("sent_day"),
        "worker_id",
        "batch",
        cells.text("work_date").alias("work_date"),
        *minutes_to_hours("logged"),
        "content",
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        digest_table = RangePartitionedTable(
            df.sparkSession,
            f"{folder}/digests",
            position_by_day(*dedup_keys),
            partition_rows,
        )
        table_exists = digest_table.resume()
        if digest_table.has_applied(micro_batch_id):
            return
        submissions_written = digest_table.has_begun(micro_batch_id)
        with cached(df):
            existing_keys = (
                digest_table.read_around(df)
                if table_exists
                else df.select(dedup_keys).limit(0)
            )
            with cached(
                deduplicate_new_rows(df, existing_keys, F.expr(digest_table.position))
            ) as new_df:
                if not submissions_written:
                    output_df = new_df.drop("content").withColumn(
                        "sent_month", month_label("sent_day")
                    )
                    append_micro_batch(
                        output_df,
                        f"{folder}/submissions",
                        micro_batch_id,
                        "sent_month",
                        rebalance=False,
                    )
                digest_table.append(new_df.select(dedup_keys), micro_batch_id)

    return for_each_micro_batch(submissions, folder, process_micro_batch)


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, f"{folder}/submissions", _SUBMISSIONS_SCHEMA).drop(
        "sent_month", "increment"
    )


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the time logs through the ingestion job, restarting halfway, and return the control totals."""
    logs = SourceTables(spark, sf_dir).time_logs
    folder = new_temp_path(spark, "log-intake")
    is_early = (
        F.col("log_id")
        <= logs.agg(F.zeroifnull(F.avg("log_id")).cast("long")).first()[0]
    )
    replay(
        lambda entries: ingest_entries(entries, folder),
        logs.filter(is_early),
        logs.filter(~is_early),
        increments=2,
    )
    return intake_totals(spark, folder)


def stream_log_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the time logs through the deduplication job and return the unique submissions."""
    folder = new_temp_path(spark, "submissions")
    replay(
        lambda entries: deduplicate_entries(entries, folder),
        SourceTables(spark, sf_dir).time_logs,
    )
    return read_submissions(spark, folder)
