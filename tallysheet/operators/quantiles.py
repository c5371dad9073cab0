"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.operators.joins import inner_lookup

# Buckets are log-scaled, so values in one bucket differ by about one percent regardless of magnitude.
_BUCKETS_PER_DOUBLING = 64


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with ``value_count`` and each named quantile of a finite, non-null value.

    Quantile ``q`` is the value at position ``q * (n - 1)`` of the sorted values, interpolated linearly. Spark's
    ``percentile`` holds all of a group's values in one task. This makes two passes instead: the first builds a
    histogram to find the buckets that contain the target positions, and the second ranks the distinct values
    of only those buckets.
    """
    value_col = F.col("_value")
    value_count = F.col("value_count")
    bucket = (
        F.signum(value_col) * F.log2(F.abs(value_col) + 1) * _BUCKETS_PER_DOUBLING
    ).cast("int")
    bucketed_df = df.select(*keys, value.cast("double").alias("_value")).withColumn(
        "_band", bucket
    )
    positions = {name: (value_count - 1) * q for name, q in quantiles.items()}

    key_window = Window.partitionBy(*keys)
    contains_position = [
        (F.col("_before") <= F.ceil(p)) & (F.col("_through") > F.floor(p))
        for p in positions.values()
    ]
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .withColumn("value_count", F.sum("count").over(key_window))
        .withColumn("_through", F.sum("count").over(key_window.orderBy("_band")))
        .withColumn("_before", F.col("_through") - F.col("count"))
        .filter(F.array_contains(F.array(*contains_position), True))
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked_df = (
        inner_lookup(bucketed_df, target_buckets_df, [*keys, "_band"])
        .groupBy(*keys, "_band", "_before", "value_count", "_value")
        .count()
        .withColumn("_through", F.col("_before") + F.sum("count").over(bucket_window))
    )

    def interpolate_at(position: Column) -> Column:
        lower = F.min(F.when(F.col("_through") > F.floor(position), value_col))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), value_col))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantile_exprs = [
        interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    return ranked_df.groupBy(*keys, "value_count").agg(*quantile_exprs)
