"""Cluster workers by the distribution of their logged time across activities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import row_total
from tallysheet.operators.joins import lookup
from tallysheet.operators.timesheets import parse_entries
from tallysheet.schema import CORE_MINUTE_COLUMNS, MINUTE_COLUMNS, MINUTES_PER_DAY
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import new_temp_path, save_with_metrics


def activity_profiles(logs: DataFrame, min_entries: int = 20) -> DataFrame:
    """Return each activity's share of total minutes for workers with at least ``min_entries`` entries.

    Values outside ``[0, MINUTES_PER_DAY]`` count as 0.
    """
    valid_minute_sums = [
        F.expr(
            f"sum(if({name} >= 0 AND {name} <= {MINUTES_PER_DAY}, {name}, 0)) AS {name}"
        )
        for name in MINUTE_COLUMNS
    ]
    return (
        parse_entries(logs.filter(cells.is_non_blank("worker_id")))
        .groupBy("worker_id")
        .agg(F.count("*").alias("entry_count"), *valid_minute_sums)
        .withColumn("minutes", row_total(MINUTE_COLUMNS))
        .filter((F.col("entry_count") >= min_entries) & (F.col("minutes") > 0))
        .selectExpr(
            "worker_id",
            "entry_count",
            *[f"{name} / minutes AS {name}" for name in MINUTE_COLUMNS],
        )
    )


def segment_workers(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each worker's segment and Euclidean distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model from several seeded runs is used.
    """
    profiles, metrics = save_with_metrics(
        profiles, new_temp_path(profiles.sparkSession, "activity-profiles")
    )
    points = VectorAssembler(
        inputCols=list(MINUTE_COLUMNS), outputCol="features"
    ).transform(profiles)
    if metrics["rows"]:
        models = [
            KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(points)
            for seed in range(num_runs)
        ]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    else:
        clustered_df = points.withColumn("segment", F.lit(0))

    centroids = clustered_df.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in MINUTE_COLUMNS]
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in MINUTE_COLUMNS
    )
    return lookup(clustered_df, centroids, ["segment"]).select(
        "worker_id",
        "entry_count",
        row_total(CORE_MINUTE_COLUMNS).alias("core_share"),
        "segment",
        F.sqrt(F.expr(squared_distance_sql)).alias("distance"),
    )


def worker_activity_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster workers into four segments to infer their roles from logged activity."""
    return segment_workers(activity_profiles(SourceTables(spark, sf_dir).time_logs))
