"""Graph operators whose iteration count is logarithmic in the graph's size or depth."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.operators.joins import lookup
from tallysheet.sources.workspace import Scratch

_EDGE_COLUMNS = ("node", "other")


def connected_components(
    edges: DataFrame, partition_keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find the connected components of undirected ``(node, other)`` edges, separately per ``partition_keys`` value.

    Returns ``(*partition_keys, node, component)``, where ``component`` is a representative node. Nodes with only
    self-loops are excluded. Each iteration maps every node to the lowest-hash node among itself and its neighbours,
    then contracts each resulting group into one node. The graph shrinks by a constant factor per iteration,
    regardless of its topology (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """

    def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        labels = labels.select(
            *partition_keys,
            F.col("node").alias(column),
            F.col("component").alias("_label")
        )
        joined = lookup(rows, labels, [*partition_keys, column])
        return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")

    contractions = []
    for iteration in count():
        canonical_edges = edges.filter(F.col("node") != F.col("other")).select(
            *partition_keys,
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other")
        )
        edges, metrics = scratch.keep_measured(canonical_edges.distinct())
        if not metrics["rows"]:
            break
        min_hash_endpoint = F.least(
            *[
                F.struct(
                    F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("id")
                )
                for endpoint in _EDGE_COLUMNS
            ]
        )
        representatives = (
            edges.select(
                *partition_keys,
                min_hash_endpoint.alias("choice"),
                F.explode(F.array(*_EDGE_COLUMNS)).alias("end")
            )
            .groupBy(*partition_keys, F.col("end").alias("node"))
            .agg(F.min("choice")["id"].alias("component"))
        )
        contractions.append(representatives)
        edges = relabel(
            relabel(edges, "node", representatives), "other", representatives
        )

    labels = (
        contractions.pop()
        if contractions
        else edges.withColumnRenamed("other", "component")
    )
    for representatives in reversed(contractions):
        labels = relabel(representatives, "component", labels)
    return labels.select(*partition_keys, "node", "component")


def roll_up_forest(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute ``(node, root, depth, subtree_size, subtree_value)`` from ``(node, parent, value)`` rows.

    A node whose parent is null or unknown is a root. Nodes in or below a cycle have no root and are excluded.

    Uses pointer jumping. Before iteration k, each active (``climbing``) node points to its ancestor ``2^k`` levels
    up, and every node has aggregated the top ``2^k`` levels of its subtree. Adding those totals to the ancestor's
    and taking over its pointer doubles both distances. The state therefore always has one row per node, rather
    than one per node-ancestor pair.
    """
    known_parents = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("climbing")
    )
    state = lookup(nodes, known_parents, ["parent"]).fillna({"climbing": False})
    state = state.select(
        "node",
        F.when(F.col("climbing"), F.col("parent"))
        .otherwise(F.col("node"))
        .alias("top"),
        F.col("climbing").cast("long").alias("depth"),
        "climbing",
        F.lit(1).cast("long").alias("subtree_size"),
        F.col("value").alias("subtree_value"),
    )
    previous_active_count = None
    while True:
        state, metrics = scratch.keep_measured(state, climbers=F.count_if("climbing"))
        # Depths are contiguous, so if no node reaches its root in an iteration, the rest are in or below cycles.
        if metrics["climbers"] in (0, previous_active_count):
            return (
                state.filter(~F.col("climbing"))
                .withColumnRenamed("top", "root")
                .drop("climbing")
            )
        previous_active_count = metrics["climbers"]
        state = _pointer_jump(state)


def _pointer_jump(state: DataFrame) -> DataFrame:
    pointers = state.selectExpr(
        "node AS top", "top AS next_top", "depth AS rise", "climbing AS goes_on"
    )
    descendant_totals = (
        state.filter("climbing")
        .groupBy(F.col("top").alias("node"))
        .agg(
            F.sum("subtree_size").alias("more_size"),
            F.sum("subtree_value").alias("more_value"),
        )
    )
    return lookup(
        state.join(descendant_totals, "node", "left"), pointers, ["top"]
    ).select(
        "node",
        F.col("next_top").alias("top"),
        (F.col("depth") + F.col("rise")).alias("depth"),
        F.col("goes_on").alias("climbing"),
        (F.col("subtree_size") + F.zeroifnull("more_size")).alias("subtree_size"),
        (F.col("subtree_value") + F.zeroifnull("more_value")).alias("subtree_value"),
    )
