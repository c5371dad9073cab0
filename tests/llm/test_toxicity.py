"""Tests for block-max search (against brute force) and toxicity scoring (on held-out labels). The insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallysheet.llm.block_max import BlockMaxIndex
from tallysheet.llm.queries import toxicity_scores
from tallysheet.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import values

INSULTS = ["blorg", "snarf", "grub", "zonk"]
TEXTS = [
    f"{generate_text(n, 30)} {' '.join(random.Random(n).choices(INSULTS, k=3 * (n % 4 == 0)))}"
    for n in range(240)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("extra")
    )


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(n, "blorg wibble") for n in range(1000, 1040)]
    label_rows = (
        [(n, int(n % 4 == 0)) for n in range(200)]
        + [(n, 1) for n, _ in duplicates]
        + [(None, 1), (230, None), (0, 1)]
    )
    return fit_toxicity_model(
        documents(spark, [*enumerate(TEXTS), *duplicates]),
        labels(spark, label_rows),
        neighbours=5,
    )


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_search_matches_dense_dot_products(k):
    rng = np.random.default_rng(k)
    # Small integer weights make ties common and sums exact.
    matrix, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.15) for n in (400, 40)
    )
    index = BlockMaxIndex(
        *matrix.nonzero(), matrix[matrix > 0].astype(float), block_size=8
    )
    for query in queries:
        expected = sorted(
            (-score, row) for row, score in enumerate(matrix @ query) if score
        )[:k]
        rows, scores = index.search(
            query.nonzero()[0], query[query > 0].astype(float), k
        )
        assert list(zip(-scores, rows)) == expected


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(np.arange(3200), np.zeros(3200, int), np.arange(1.0, 3201))
    score_blocks = index._score_blocks
    scored_blocks = []
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[0]) or score_blocks(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [3199, 3198]
    assert len(scored_blocks) == 4


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine(spark, model):
    assert sorted(model.terms.to_pylist()) == sorted(INSULTS)
    corpus = [*TEXTS, *["blorg wibble"] * 40]
    counts = np.array(
        [[text.split().count(word) for word in INSULTS] for text in corpus]
    )
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * (
        np.log(281 / ((counts > 0).sum(0) + 1)) + 1
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    examples = {**{n: vectors[n] for n in range(0, 200, 4)}, 1000: vectors[-1]}
    for row in (
        score_toxicity(make_numbered_documents(spark, TEXTS), model)
        .where("doc_id >= 200")
        .collect()
    ):
        cosines = {n: vector @ vectors[row.doc_id] for n, vector in examples.items()}
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[:5]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.example_id] for neighbour in row.evidence
        ] == pytest.approx(top_cosines)
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_toxic_near_duplicates_do_not_add_benign_terms_to_model(spark):
    near_duplicates = [
        (n, f"{generate_text(500, 150)} blorg variant{n}") for n in range(1000, 1100)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    model = fit_toxicity_model(
        documents(spark, [*enumerate(TEXTS), *near_duplicates]),
        labels(spark, label_rows),
    )
    assert sorted(model.terms.to_pylist()) == sorted(INSULTS)


def test_scores_edge_case_texts(spark, model):
    long_text = generate_text(7, 50_000) + " Snarf!"
    actual = values(
        score_toxicity(
            documents(
                spark,
                [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)],
            ),
            model,
        )
    )
    assert actual[0] == actual[1] and actual[0][1] > 0.9
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < row[1] < 0.1 and row[2:] == (0, []) for row in actual[2:]
    )
    assert values(score_toxicity(documents(spark, []), model)) == []


def test_score_defaults_to_one_half_without_labels(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert values(
        score_toxicity(make_numbered_documents(spark, ["blorg"]), untrained_model)
    ) == [(0, 0.5, 0, [])]


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_folder):
    labels_df = spark.read.parquet(f"{large_folder}/labels.parquet")
    scores = toxicity_scores(spark, large_folder).join(labels_df, "doc_id").toPandas()
    held_out = scores[scores.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.85
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
    assert {
        neighbour["example_id"]
        for evidence in scores.evidence
        for neighbour in evidence
    }.isdisjoint(held_out.doc_id)
