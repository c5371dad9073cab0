"""Helpers for reading corpus tables, assigning rows to folds and building join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Return a compact, non-null ``key`` for joining results back to rows, even if ids are null or duplicated."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    ).alias("key")
