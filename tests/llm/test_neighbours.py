"""Test multi-index nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tallysheet.llm.multi_index import Codebooks
from tallysheet.llm.neighbours import find_nearest_neighbours
from tallysheet.llm.queries import embedding_neighbours
from tests.support import values


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr("*", "1 AS vector", "2 AS cell", "3 AS score")


def compute_recall(
    neighbours: list[tuple], ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        exact_top_k = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-similarities[vec_id], vec_id)
        )[:5]
        results = [row for row in neighbours if row[0] == query_id]
        assert [row[1] for row in results] == [1, 2, 3, 4, 5]
        assert [row[3] for row in results] == pytest.approx(
            sorted((similarities[row[2]] for row in results), reverse=True)
        )
        hits += sum(row[2] in exact_top_k for row in results)
    return hits / (5 * len(query_ids))


def test_cells_are_traversed_by_summed_distance():
    points = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = Codebooks.fit(points, 6)
    cells = list(codebooks.traverse(points[0]))
    assert (
        cells
        == np.argsort(np.add.outer(*codebooks.distances(points[0])).ravel()).tolist()
    )
    assert cells[0] == codebooks.cells(points[:1])[0]


def test_recall_holds_for_queries_outside_calibration_sample(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype("f4")
    vectors[:1000] = vectors[0] + 0.05 * vectors[:1000]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    queries = df.where("vec_id % 10 = 0")
    neighbours = find_nearest_neighbours(
        df, queries, trial_queries=60, sample_values=8000, block_rows=100
    )
    assert 0.9 <= compute_recall(
        values(neighbours),
        np.arange(3000),
        vectors.astype("f8"),
        np.arange(0, 3000, 10),
    )


def test_recall_on_sample_data(spark, large_folder):
    pdf = spark.read.parquet(f"{large_folder}/embeddings.parquet").toPandas()
    ids = pdf.vec_id.to_numpy()
    vectors = np.stack(pdf.embedding).astype("f8")
    assert (
        compute_recall(
            values(embedding_neighbours(spark, large_folder)),
            ids,
            vectors,
            ids[ids % 50 == 0],
        )
        >= 0.9
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (7, [4.0]),
        (8, [0.0, 2.0]),
        (8, [0.0, 2.0]),
    ]
    df = embeddings(spark, rows + [(n, [1.0, 0.0]) for n in range(10, 60)])
    neighbours = find_nearest_neighbours(
        df, df.where("vec_id IN (0, 2, 4, 8, 10, 50)"), k=2, recall=1
    )
    assert values(neighbours) == [
        (8, 1, 7, 0),
        (8, 2, 10, 0),
        (10, 1, 7, 1),
        (10, 2, 11, 1),
        (50, 1, 7, 1),
        (50, 2, 10, 1),
    ]


def test_cosine_similarity_handles_extreme_magnitudes(spark):
    rows = [
        (1, [3e200, 4e200]),
        (2, [3e-200, 4e-200]),
        (3, [1.0, 0.0]),
        (4, [0.0, 5e-324]),
        (5, [-0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    neighbours = values(
        find_nearest_neighbours(df, df.where("vec_id = 1")), "rank vec_id score"
    )
    assert neighbours == [
        (1, 2, pytest.approx(1)),
        (2, 4, pytest.approx(0.8)),
        (3, 3, pytest.approx(0.6)),
    ]


def test_fewer_candidates_than_k(spark):
    pair = embeddings(spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0])])
    assert values(find_nearest_neighbours(pair, pair)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert (
        values(
            find_nearest_neighbours(pair.where("vec_id = 1"), pair.where("vec_id = 1"))
        )
        == []
    )
    assert values(find_nearest_neighbours(embeddings(spark, []), pair)) == []
