"""Helpers for reading file streams, writing micro-batches and replaying tables through streaming jobs."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallysheet.operators.columns import empty_dataframe
from tallysheet.sources import files
from tallysheet.sources.stored import RangePartitionedTable, overwrite_partitions
from tallysheet.sources.workspace import Scratch

StreamingJob = Callable[[DataFrame], DataStreamWriter]

_MIN_ROWS_PER_FILE = 25_000


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_files: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing directory, reading at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing_dir)
    )


def for_each_micro_batch(
    stream: DataFrame, folder: str, process_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a checkpointed ``foreachBatch`` writer. The last micro-batch may be reprocessed after a restart."""
    return stream.writeStream.foreachBatch(process_fn).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def merge_into_totals(
    table: RangePartitionedTable,
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    micro_batch_id: int,
) -> None:
    """Merge a micro-batch into the stored totals exactly once.

    ``agg_exprs`` must preserve their input column names and give the same result when re-applied to
    partial aggregates, as sum, min and max do.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*agg_exprs)

    table.merge(
        aggregate(df),
        lambda existing_df, new_df: aggregate(existing_df.unionByName(new_df)),
        micro_batch_id,
    )


def append_micro_batch(
    df: DataFrame,
    location: str,
    micro_batch_id: int,
    *partition_columns: str,
    rebalance: bool = True,
) -> None:
    """Append a micro-batch idempotently. It is written to its own partitions, which a retry overwrites."""
    output_df = df.withColumn("increment", F.lit(micro_batch_id))
    overwrite_partitions(
        output_df,
        location,
        *partition_columns,
        "increment",
        keep_others=True,
        rebalance=rebalance,
    )


def read_appended(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read all appended rows, with their micro-batch ID in the ``increment`` column."""
    schema = f"{schema}, increment bigint"
    return (
        spark.read.schema(schema).parquet(location)
        if files.exists(spark, location)
        else empty_dataframe(spark, schema)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(job: StreamingJob, *input_dfs: DataFrame, increments: int = 3) -> None:
    """Backfill a streaming job by writing each input to files and streaming them over several micro-batches.

    The job stops after each input and resumes from its checkpoint, as it would on a schedule. A table that
    already consists of many files does not need to be copied: pass its directory to :func:`read_file_stream`.
    """
    spark = input_dfs[0].sparkSession
    with Scratch(spark) as scratch:
        landing_dir = scratch.new_location()
        for index, df in enumerate(input_dfs):
            folder = f"{landing_dir}/{index}"
            df.write.option(
                "maxRecordsPerFile", _get_rows_per_file(df, increments)
            ).parquet(folder)
            file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
            run_available_now(
                job(
                    read_file_stream(
                        spark,
                        f"{landing_dir}/*",
                        df.schema,
                        ceil(file_count / increments),
                    )
                )
            )


def _get_rows_per_file(df: DataFrame, increments: int) -> int:
    """Return the rows per file that give each micro-batch up to one file per core, while avoiding small files."""
    rows_per_micro_batch = df.count() / increments
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return ceil(
        rows_per_micro_batch
        / min(num_cores, 1 + rows_per_micro_batch // _MIN_ROWS_PER_FILE)
    )
