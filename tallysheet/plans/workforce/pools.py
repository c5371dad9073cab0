"""Staffing pools: connected components of workers who share batches and so must be planned together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.calendar import month_label
from tallysheet.operators.graphs import connected_components
from tallysheet.operators.joins import lookup
from tallysheet.operators.periods import explode_months, with_period
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, materialize


def find_worker_pools(assignments: DataFrame) -> DataFrame:
    """Assign each month's workers to a pool, identified by its smallest worker id.

    Each worker is linked to the smallest worker id in the batch rather than to every other worker. This star
    graph has the same connected components with one edge per worker, however large the batch.
    """
    valid_assignments = assignments.filter(
        cells.is_non_blank("worker_id") & cells.is_non_blank("batch")
    )
    with Scratch(assignments.sparkSession) as scratch:
        batch_workers = scratch.keep(
            explode_months(with_period(valid_assignments))
            .select("month_start", "batch", "worker_id")
            .distinct()
        )
        anchors = batch_workers.groupBy("month_start", "batch").agg(
            F.min("worker_id").alias("other")
        )
        edges = lookup(batch_workers, anchors, ["month_start", "batch"])
        edges = scratch.keep(
            edges.select("month_start", F.col("worker_id").alias("node"), "other")
        )
        workers = scratch.keep(
            edges.groupBy("month_start", "node")
            .agg(F.count_if(F.col("node") == F.col("other")).alias("anchored_batches"))
            .join(
                connected_components(edges, ["month_start"], scratch),
                ["month_start", "node"],
                "left",
            )
            .withColumn("component", F.coalesce("component", "node"))
        )
        pools = workers.groupBy("month_start", "component").agg(
            F.min("node").alias("pool_id"),
            F.count("*").alias("pool_workers"),
            F.sum("anchored_batches").alias("pool_batches"),
        )
        members = lookup(workers, pools, ["month_start", "component"]).select(
            month_label("month_start").alias("report_month"),
            F.col("node").alias("worker_id"),
            "pool_id",
            "pool_workers",
            "pool_batches",
        )
        return materialize(members, "staffing-pools")


def staffing_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each month's pools of workers connected directly or transitively by shared batches."""
    return find_worker_pools(SourceTables(spark, sf_dir).assignments)
