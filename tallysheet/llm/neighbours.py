"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index.

The inverted lists stay on the executors. They are concatenated in cell order and split into equal-sized shards, so
a skewed cell spans several shards. Each query traverses the cells by distance and is routed to the shards that hold
them, where its candidates are reranked using the original vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.multi_index import Codebooks
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.tasks import map_batches
from tallysheet.llm.words import offsets, concat_ranges
from tallysheet.sources.workspace import Scratch, materialize

_QUERIES_PER_TASK = 256
_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.98,
    trial_queries: int = 256,
    sample_values: int = 1 << 21,
    max_centroids: int = 1024,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``, breaking ties by smaller id.

    Both inputs have columns ``(vec_id, embedding)``, and a query never matches its own id. ``score`` is the exact
    cosine similarity. Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector, and shorter vectors are zero-padded. A query
    with fewer than ``k`` candidates returns them all. Extra columns are ignored, and the result is empty if either
    input is.

    Each codebook has at most ``max_centroids`` centroids and is fitted on a sample of at most ``sample_values``
    scalar values, but every row is indexed. The search depth (entries scanned per query) is tuned automatically:
    ``trial_queries`` queries are answered by brute force, and all queries use the depth that achieves the target
    ``recall`` on that ground truth.
    """
    spark = vectors.sparkSession
    with Scratch(spark) as scratch:
        max_dim = F.max(F.size("vector"))
        index_df, index_metrics = scratch.keep_measured(
            _cap_duplicate_vectors(_prepare_vectors(vectors), k), width=max_dim
        )
        query_df, query_metrics = scratch.keep_measured(
            _prepare_vectors(queries), width=max_dim
        )
        if not index_metrics["rows"] or not query_metrics["rows"]:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        dim = max(index_metrics["width"], query_metrics["width"], 2)
        padded = F.concat("vector", F.array_repeat(F.lit(0.0), dim - F.size("vector")))
        index_df, query_df = index_df.withColumn("vector", padded), query_df.withColumn(
            "vector", padded
        )

        sample = _l2_normalise(
            _to_scaled_matrix(
                _collect_sample(
                    index_df, index_metrics["rows"], ceil(sample_values / dim)
                )
            )
        )
        codebooks = Codebooks.fit(
            sample, min(ceil(sqrt(index_metrics["rows"]) / 4), max_centroids)
        )
        index_df = scratch.keep(_assign_cells(index_df, codebooks))
        cell_counts = index_df.groupBy("cell").count().toArrow()
        cell_sizes = np.bincount(
            cell_counts["cell"].to_numpy(),
            cell_counts["count"].to_numpy(),
            codebooks.size**2,
        ).astype(np.int64)
        depth = _tune_search_depth(
            recall,
            _collect_sample(query_df, query_metrics["rows"], trial_queries),
            index_df,
            codebooks,
            cell_sizes,
            k,
        )

        cell_offsets_bc = spark.sparkContext.broadcast(offsets(cell_sizes))
        # Repartition by row count: cell traversal is far more expensive than the queries' byte size suggests.
        partitioned_queries = query_df.repartition(
            ceil(query_metrics["rows"] / _QUERIES_PER_TASK)
        )
        probes = scratch.keep(
            _build_probes(
                partitioned_queries, codebooks, cell_offsets_bc, depth, block_rows
            )
        )
        candidates = _rerank(
            _assign_shards(index_df, cell_offsets_bc, block_rows),
            probes,
            k,
            block_rows,
            scratch,
        )
        return materialize(
            _top_k_per_query(candidates, k).select(
                "query_id", "rank", "vec_id", "score"
            ),
            "neighbours",
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _cap_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector.

    Identical vectors tie, so these ids suffice for any query. Each task applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= k + 1).drop("place")
    )


def _collect_sample(df: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the ``n_rows`` rows in hash order. The pre-filter reduces what each task sends."""
    uniform = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / (1 << 40)
    return (
        df.filter(uniform < (2 * limit + 50) / n_rows)
        .orderBy(uniform, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two. This preserves cosines and keeps norms finite and positive."""
    vectors = pc.list_flatten(batch["vector"]).to_numpy().reshape(len(batch), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.filter(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _top_indices(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` highest scores, breaking ties by smaller id."""
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -n)[-n] if len(scores) > n else -np.inf)
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:n]]


def _assign_cells(index_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def quantise(batches):
        for batch in batches:
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cell": codebooks.cells(_l2_normalise(_to_scaled_matrix(batch))),
            }

    return map_batches(
        index_df, quantise, "vec_id long, vector array<double>, cell long"
    )


def _tune_search_depth(
    recall: float,
    query_sample: pa.Table,
    index_df: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    k: int,
) -> int:
    """Return the number of entries each query must scan to achieve ``recall`` on the sampled queries."""
    unit_queries = dict(
        zip(
            query_sample["vec_id"].to_pylist(),
            _l2_normalise(_to_scaled_matrix(query_sample)),
        )
    )

    def search_brute_force(batches):
        for batch in batches:
            ids, unit_vectors = batch["vec_id"].to_numpy(), _l2_normalise(
                _to_scaled_matrix(batch)
            )
            scores = np.array(list(unit_queries.values())) @ unit_vectors.T
            top_indices = np.array([_top_indices(row, ids, k + 1) for row in scores])
            yield {
                "query_id": np.repeat(list(unit_queries), top_indices.shape[1]),
                "vec_id": ids[top_indices].ravel(),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                "cell": batch["cell"].take(top_indices.ravel()),
            }

    ground_truth = _top_k_per_query(
        map_batches(index_df, search_brute_force, f"{_SCORED_SCHEMA}, cell long"), k
    )
    depths = []
    for query_id, cells in (
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    ):
        distances = np.add.outer(*codebooks.distances(unit_queries[query_id])).ravel()
        depths += [
            cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            for cell in cells
        ]
    return max(int(np.quantile(depths or [0], recall, method="higher")), k + 1)


def _build_probes(
    query_df: DataFrame,
    codebooks: Codebooks,
    cell_offsets_bc: Broadcast,
    depth: int,
    block_rows: int,
) -> DataFrame:
    """Return one row per query and shard, listing the cells to scan. ``cell_offsets_bc`` holds each cell's start."""

    def select_cells(unit_query: np.ndarray, cell_sizes: list[int]) -> Iterator[int]:
        remaining = depth
        for cell in filter(cell_sizes.__getitem__, codebooks.traverse(unit_query)):
            yield cell
            if (remaining := remaining - cell_sizes[cell]) <= 0:
                return

    def route_queries(batches):
        cell_offsets = cell_offsets_bc.value
        cell_sizes = np.diff(cell_offsets).tolist()
        for batch in batches:
            for row_index, unit_query in enumerate(
                _l2_normalise(_to_scaled_matrix(batch))
            ):
                cells = np.sort(
                    np.fromiter(select_cells(unit_query, cell_sizes), np.int64)
                )
                first_shards = cell_offsets[cells] // block_rows
                shards_per_cell = (
                    (cell_offsets[cells + 1] - 1) // block_rows - first_shards + 1
                )
                shards, cells_per_shard = np.unique(
                    concat_ranges(first_shards, shards_per_cell), return_counts=True
                )
                query_rows = batch.take(np.full(len(shards), row_index))
                cell_lists = pa.ListArray.from_arrays(
                    offsets(cells_per_shard), np.repeat(cells, shards_per_cell)
                )
                yield {
                    "shard": shards,
                    "query_id": query_rows["vec_id"],
                    "vector": query_rows["vector"],
                    "cells": cell_lists,
                }

    return map_batches(
        query_df,
        route_queries,
        "shard long, query_id long, vector array<double>, cells array<long>",
    )


def _assign_shards(
    index_df: DataFrame, cell_offsets_bc: Broadcast, block_rows: int
) -> DataFrame:
    def compute_shards(batches):
        cell_offsets = cell_offsets_bc.value
        for batch in batches:
            cells = batch["cell"].to_numpy()
            positions = cell_offsets[cells] + batch["draw"].to_numpy() % (
                cell_offsets[cells + 1] - cell_offsets[cells]
            )
            yield {
                "shard": positions // block_rows,
                "cell": cells,
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
            }

    hashed_df = index_df.withColumn("draw", F.xxhash64("cell", "vec_id"))
    return map_batches(
        hashed_df,
        compute_shards,
        "shard long, cell long, vec_id long, vector array<double>",
    )


def _rerank(
    index_df: DataFrame, probes: DataFrame, k: int, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return each probe's top entries. Hot shards are replicated and probes salted to bound the load per replica."""
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("copies")
    )
    replica_counts = broadcast_if_small(replica_counts, scratch.new_location())
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    salt = F.pmod(F.xxhash64("query_id"), "copies")
    replicated_index = index_df.join(replica_counts, "shard").select(
        "shard", replica_id.alias("copy"), "cell", "vec_id", "vector"
    )
    salted_probes = probes.join(replica_counts, "shard").select(
        "shard", salt.alias("copy"), "cells", "query_id", "vector"
    )
    cogrouped = replicated_index.groupBy("shard", "copy").cogroup(
        salted_probes.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _score_block(left, right, k), _SCORED_SCHEMA
    )


def _score_block(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(probes):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        entry_cells = entries["cell"].to_numpy()
        vectors = _to_scaled_matrix(entries)
        norms = _l2_norms(vectors)
        queries = _to_scaled_matrix(probes)
        probe_rows = zip(
            probes["query_id"].to_numpy(),
            queries,
            _l2_norms(queries),
            probes["cells"].to_numpy(),
        )
        for query_id, query, query_norm, cells in probe_rows:
            starts, stops = map(
                partial(entry_cells.searchsorted, cells), ("left", "right")
            )
            rows = concat_ranges(starts, stops - starts)
            # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
            scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * query_norm)
            top_indices = _top_indices(scores, ids[rows], k + 1)
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[rows[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
