"""Skew-tolerant joins and deduplication by key."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.operators.columns import filter_not_null_no_pushdown

# A key with more rows than this is a hot key, too large for a single task.
_HOT_ROWS = 100_000
_NUM_HASH_BUCKETS = 256
# Narrow rows per task: the minimum that justifies the task overhead, and the maximum to sort in memory.
_FEW_ROWS, _MANY_ROWS = 25_000, 1_000_000


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    No broadcast hint is used. Spark broadcasts the table if it is under the size threshold; otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only split a join that has its own shuffle
    on both sides, which is not the case when an adjacent aggregation shares the join's partitioning. Adding a
    hash of the keys to the join condition prevents that sharing. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def inner_lookup(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`lookup`, but drop unmatched facts. Avoids an inner join, which could broadcast the facts."""
    return filter_not_null_no_pushdown(
        lookup(facts, table.withColumn("_found", F.lit(True)), keys), "_found"
    ).drop("_found")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 200
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides. ``left`` is read more than once.

    AQE detects skew by input size, so it would leave a small input with a huge output in one task. Instead, each
    key's left rows are counted and salted into blocks of about ``block_rows``, and its right rows are replicated
    once per block. The explicit partition count stops AQE from coalescing the blocks again.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    hot_keys = block_counts.filter(F.col("_blocks") > 1)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    salted_left = lookup(left, hot_keys, keys).withColumn(
        "_block", F.pmod(F.xxhash64(*left.columns), num_blocks)
    )
    replicated_right = lookup(right, hot_keys, keys).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_left = salted_left.drop("_blocks").repartition(
        num_partitions, *keys, "_block"
    )
    return repartitioned_left.join(
        no_broadcast(replicated_right.drop("_blocks")), [*keys, "_block"]
    ).drop("_block")


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key with too many rows for one task. Such keys are few enough to collect."""
    key_counts = rows.groupBy(F.xxhash64(*keys)).count()
    return [
        key_hash
        for key_hash, _ in key_counts.filter(F.col("count") > _HOT_ROWS).collect()
    ]


def no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the fact table is never broadcast.

    Spark estimates sizes from compressed files, so it can estimate many millions of narrow rows at a few megabytes.
    """
    return rows.hint("merge")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _one_per_key(rows, keys, order, F.max_by)


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(non_key_struct, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def filter_newer_versions(
    changes: DataFrame, stored: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Keep the changes whose key is new or whose version is higher than the stored one. Null versions sort lowest."""
    stored_versions = stored.select(key, F.struct(*version_columns).alias("_held"))
    is_newer = F.col("_held").isNull() | (F.struct(*version_columns) > F.col("_held"))
    return (
        changes.join(no_broadcast(stored_versions), key, "left")
        .filter(is_newer)
        .drop("_held")
    )


def deduplicate_new_rows(
    rows: DataFrame, existing_keys: DataFrame, position: Column
) -> DataFrame:
    """Deduplicate ``rows`` on the columns of ``existing_keys`` and drop the keys already present there.

    A single shuffle removes both duplicates and existing keys. It range-partitions by ``position``, which must be
    a function of the key, so the result can be written without another shuffle. Distinct keys hash evenly, so an
    oversized hash bucket indicates a heavily duplicated row; in that case ``distinct`` runs first to collapse the
    duplicates map-side. Both inputs are read more than once.
    """
    keys = existing_keys.columns
    bucket_sizes = [
        size
        for _, size in rows.groupBy(F.pmod(F.xxhash64(*keys), _NUM_HASH_BUCKETS))
        .count()
        .collect()
    ]
    if max(bucket_sizes, default=0) > sum(bucket_sizes) / _NUM_HASH_BUCKETS + _HOT_ROWS:
        rows = rows.distinct()
    total_rows = sum(bucket_sizes) + existing_keys.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(total_rows / _MANY_ROWS), min(1 + total_rows // _FEW_ROWS, parallelism)
    )
    is_first = (
        F.row_number().over(Window.partitionBy("_position", *keys).orderBy("_is_new"))
        == 1
    )
    return (
        stack(
            rows.withColumn("_is_new", F.lit(True)),
            existing_keys.withColumn("_is_new", F.lit(False)),
        )
        .withColumn("_position", position)
        .repartitionByRange(num_partitions, "_position")
        .withColumn("_is_new", F.col("_is_new") & is_first)
        .filter("_is_new")
        .select(rows.columns)
    )


def stack(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by can replace a full outer join of aggregates and needs only one shuffle.
    """
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
