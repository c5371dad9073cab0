"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that share an LSH bucket are then
clustered without enumerating all pairs. Each iteration picks a few pivots per bucket, compares them with the
bucket's members in other components, and removes them from the bucket. A bucket is resolved once all its members
are in one component, since further edges there cannot change the result.

1. The first pivot is the member with the most shared buckets, so a single star connects a cluster of duplicates.
2. Unresolved buckets, such as those caused by a widely quoted passage, are split by prefix filtering: two nodes
   become candidates at their rarest shared shingle, and only if both have enough higher-frequency shingles after it.
3. The first pivot in each new bucket is the member with the most such shingles. Later pivots are chosen from
   outside the bucket's leader component.

Each step is exact, so no match between two nodes that share a band is lost.
"""

from itertools import count
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.corpus import row_key
from tallysheet.llm.minhash import CirculantMinHash
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.tasks import map_batches
from tallysheet.operators.graphs import connected_components
from tallysheet.operators.joins import first_per_key, no_broadcast, lookup
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path

LINKS_PER_TASK = 500_000

# Up to this limit, Spark selects each bucket's top pivots within each task before the shuffle.
_MAX_PIVOTS = 1000
_PIVOT_GROWTH_FACTOR = 200
# The first row in this sort order is the canonical row of its group.
_CANONICAL_ORDER = ("lacks_id", "doc_id", "key", "node")


def group_near_duplicates(
    docs: DataFrame,
    *,
    min_percent: int = 75,
    hasher: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id. Null
    texts and texts with no words match nothing. Rows with a null id match normally, but ``component_id`` is null
    only if the component has no other id. Rows with the same id are distinguished by text, and duplicate rows get
    the same result. Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _assign_canonical_rows(docs, min_percent, hasher, scratch).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("keeper.doc_id").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    min_percent: int = 75,
    hasher: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return one unmodified row per :func:`group_near_duplicates` group, even if the canonical row is duplicated."""
    with Scratch(docs.sparkSession) as scratch:
        duplicate_keys = (
            _assign_canonical_rows(docs, min_percent, hasher, scratch)
            .filter(F.col("node") != F.col("keeper.node"))
            .select("key", (F.col("key") == F.col("keeper.key")).alias("one_stays"))
            .distinct()
        )
        duplicate_lookup = broadcast_if_small(
            duplicate_keys, new_temp_path(docs.sparkSession, "surplus-copies")
        )
    rows = docs.select(row_key(), F.struct("*").alias("row")).join(
        duplicate_lookup, "key", "left"
    )
    deduplicated = (
        rows.filter("one_stays")
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return (
        rows.filter(F.col("one_stays").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _assign_canonical_rows(
    docs: DataFrame, min_percent: int, hasher: CirculantMinHash, scratch: Scratch
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``size``, unique ``node``, and its group's canonical row as ``keeper``."""
    sketches = docs.select(
        "doc_id", row_key(), hasher.sketch(F.col("text")).alias("sketch")
    )
    rows = scratch.keep(
        sketches.select(
            "doc_id", "key", "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )
    # Texts with no words count as duplicates only if they have the same row key.
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(
        F.col("key").cast("binary")
    )
    rows = rows.withColumns({"lacks_id": F.col("doc_id").isNull(), "digest": digest})
    nodes = scratch.keep(first_per_key(rows, ["digest"], _CANONICAL_ORDER))

    memberships = scratch.keep(_build_bucket_memberships(nodes))
    candidate_nodes = nodes.join(
        no_broadcast(memberships.select("node").distinct()), "node", "semi"
    ).select("key", "node")
    texts = docs.select(row_key(), "text").join(
        broadcast_if_small(candidate_nodes, scratch.new_location()), "key"
    )
    shingle_sets = scratch.keep(
        texts.dropDuplicates(["node"]).select(
            "node", hasher.shingles(F.col("text")).alias("shingles")
        )
    )
    labels = _cluster_nodes(memberships, shingle_sets, min_percent, scratch)

    members = nodes.join(no_broadcast(labels), "node").select(
        "digest", "component", F.struct(*_CANONICAL_ORDER).alias("row")
    )
    canonical_rows = members.groupBy("component").agg(F.min("row").alias("keeper"))
    clustered = lookup(members, canonical_rows, ["component"]).select(
        "digest", "keeper"
    )
    singletons = nodes.join(no_broadcast(labels), "node", "anti").select(
        "digest", F.struct(*_CANONICAL_ORDER).alias("keeper")
    )
    return lookup(
        rows.drop("buckets"), no_broadcast(clustered.union(singletons)), ["digest"]
    )


def _build_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, for buckets with more than one member.

    For matches found in that bucket, ``least_size`` is a lower bound on the other node's shingle count and
    ``reach`` is an upper bound on the overlap.
    """
    memberships = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket")
    )
    return lookup(memberships, shared_buckets, ["bucket"], "semi").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY node) AS rank",
        "node AS component",
        "size AS reach",
        "1L AS least_size",
    )


def _cluster_nodes(
    memberships: DataFrame, shingle_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one match."""
    labels = memberships.select("node", "component").limit(0)
    is_non_leader = F.col("component") != F.col("leader")
    pivot_window = Window.partitionBy("bucket").orderBy(
        F.col("size") / F.col("reach"), F.desc("rank"), "size", "node"
    )
    for iteration in count():
        eligible, n_pivots = (
            (memberships, 1)
            if iteration < 2
            else (
                memberships.filter(is_non_leader),
                _PIVOT_GROWTH_FACTOR ** (iteration - 1),
            )
        )
        pivots = eligible.withColumn("place", F.row_number().over(pivot_window))
        pivots = scratch.keep(
            pivots.filter(F.col("place") <= min(n_pivots, _MAX_PIVOTS))
        )
        edges = _verify_pairs(
            _generate_candidate_pairs(memberships, pivots, min_percent),
            shingle_sets,
            min_percent,
            scratch,
        )
        labels = _compute_components(edges.union(labels), scratch)

        remaining = memberships.join(
            no_broadcast(pivots), ["bucket", "node"], "anti"
        ).drop("component", "leader")
        memberships = lookup(remaining, no_broadcast(labels), ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        if not iteration:
            memberships = _rebucket_by_rare_shingles(
                _filter_unresolved_memberships(memberships, min_percent),
                shingle_sets,
                min_percent,
                scratch,
            )
        memberships, metrics = scratch.keep_measured(
            _filter_unresolved_memberships(memberships, min_percent),
            outsiders=F.count_if(is_non_leader),
        )
        if not metrics["outsiders"]:
            return labels


def _meets_jaccard_threshold(
    overlap: Column, other_size: Column, min_percent: int
) -> Column:
    return 100 * overlap >= min_percent * (
        F.col("size") + F.greatest(other_size, overlap) - overlap
    )


def _filter_unresolved_memberships(
    memberships: DataFrame, min_percent: int
) -> DataFrame:
    """Keep memberships that could still merge components. ``leader`` is the component of the bucket's top member."""
    bucket_stats = memberships.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed"),
        F.min("size").alias("smallest"),
        F.max(F.struct("rank", "component"))["component"].alias("leader"),
    )
    unresolved = lookup(
        memberships, no_broadcast(bucket_stats.filter("is_mixed")), ["bucket"], "inner"
    )
    unresolved = unresolved.withColumn(
        "least_size", F.greatest("least_size", "smallest")
    ).drop("is_mixed", "smallest")
    return unresolved.filter(
        _meets_jaccard_threshold(F.col("reach"), F.col("least_size"), min_percent)
    )


def _rebucket_by_rare_shingles(
    memberships: DataFrame, shingle_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Rebucket the nodes by prefix filtering, using shingles that occur in multiple components as bucket keys."""
    nodes = memberships.groupBy("node", "size", "rank", "component").agg(
        F.min("least_size").alias("least_size")
    )
    node_shingles = shingle_sets.join(
        broadcast_if_small(nodes, scratch.new_location()), "node"
    )
    node_shingles = node_shingles.select(
        *nodes.columns, F.explode("shingles").alias("bucket")
    )
    spans_components = F.min("component") < F.max("component")
    shingle_counts = (
        node_shingles.groupBy("bucket")
        .agg(F.when(spans_components, F.count("*")).alias("holders"))
        .dropna()
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    ranked = node_shingles.join(
        broadcast_if_small(shingle_counts, scratch.new_location()), "bucket"
    )
    ranked = ranked.withColumn(
        "reach", F.row_number().over(frequency_window).cast("long")
    ).drop("holders")
    return scratch.keep(
        ranked.filter(
            _meets_jaccard_threshold(F.col("reach"), F.col("least_size"), min_percent)
        )
    )


def _generate_candidate_pairs(
    memberships: DataFrame, pivots: DataFrame, min_percent: int
) -> DataFrame:
    """Return distinct member-pivot pairs ``(node, other)`` across components, pruned by their similarity bounds."""
    pivot = F.col("pivot")
    pivot_structs = pivots.select(
        "bucket", F.struct("node", "component", "size", "reach").alias("pivot")
    )
    could_match = _meets_jaccard_threshold(
        F.least("reach", pivot.reach), pivot["size"], min_percent
    )
    candidates = lookup(
        memberships, no_broadcast(pivot_structs), ["bucket"], "inner"
    ).filter((F.col("component") != pivot.component) & could_match)
    return candidates.select("node", pivot.node.alias("other")).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = broadcast_if_small(pairs, scratch.new_location())
    other_sets = shingle_sets.toDF("other", "other_shingles").join(
        pairs.select("other").distinct(), "other", "semi"
    )
    joined = lookup(
        shingle_sets.join(pairs, "node"), no_broadcast(other_sets), ["other"]
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("node", "other")


def _compute_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` by contracting bounded edge partitions to stars, then merging the stars."""
    edges, metrics = scratch.keep_measured(edges)
    n_partitions = max(ceil(metrics["rows"] / LINKS_PER_TASK), 1)
    stars = map_batches(
        edges.repartition(n_partitions), _contract_to_stars, "node long, other long"
    )
    return scratch.keep(
        stars.toDF("node", "component")
        if n_partitions == 1
        else connected_components(stars, [], scratch)
    )


def _contract_to_stars(batches):
    edge_batches = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edge_batches]).ravel(),
        return_inverse=True,
    )
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    yield {"node": nodes, "other": nodes[parent]}
