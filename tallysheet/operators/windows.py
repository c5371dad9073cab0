"""Ordered windows over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.operators.joins import no_broadcast


def bucketed_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_by: Column,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Compute lag, lead and running sums per key without sorting all of a key's rows in one task.

    ``bucket_by`` splits each key's rows into buckets and must be non-decreasing in ``order_by``, such as the
    date of a timestamp. Buckets are sorted independently. Only one summary row per bucket passes through a
    window over the whole key, to propagate values across bucket boundaries.

    Adds ``previous_<c>`` and ``next_<c>`` for the non-null columns in ``previous`` and ``following``,
    and ``running_<c>`` and ``total_<c>`` for those in ``summed``. ``order_by`` must be unique within a key.
    """
    sort_key = F.struct(*order_by)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    bucket_aggs = {}
    carry_columns = {}
    output_columns = {}
    for prefix, columns, boundary_fn, offset_fn in (
        ("previous", previous, F.max_by, F.lag),
        ("next", following, F.min_by, F.lead),
    ):
        for column in columns:
            name = f"{prefix}_{column}"
            bucket_aggs[name] = boundary_fn(column, sort_key)
            carry_columns[name] = offset_fn(name).over(key_window)
            output_columns[name] = F.coalesce(
                offset_fn(column).over(bucket_window), name
            )
    for column in summed:
        name = f"running_{column}"
        bucket_aggs[name] = F.sum(column)
        carry_columns[name] = F.sum(name).over(preceding_buckets)
        carry_columns[f"total_{column}"] = F.sum(name).over(all_buckets)
        output_columns[name] = F.sum(column).over(bucket_window) + F.coalesce(
            name, F.lit(0)
        )

    bucketed_df = df.withColumn("_slice", bucket_by)
    summary_df = bucketed_df.groupBy(*keys, "_slice").agg(
        *[expr.alias(name) for name, expr in bucket_aggs.items()]
    )
    return (
        bucketed_df.join(
            no_broadcast(summary_df.withColumns(carry_columns)), [*keys, "_slice"]
        )
        .withColumns(output_columns)
        .drop("_slice")
    )
