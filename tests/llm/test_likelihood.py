"""Test document likelihoods against reference token counts and a naive forward algorithm over full texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallysheet.llm.likelihood import fit_language_model, score_likelihood
from tallysheet.llm.queries import lattice_likelihood
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import values

END_TOKEN = None
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *[generate_text(n, 40) for n in range(12)],
            generate_text(99, 3_000),
        ]
    ),
    (9, generate_text(1, 40)),
    (None, "ka"),
]
TRAINING_ROWS = ROWS[::2]


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_log10_likelihood(
    text: str | None, vocabulary, log_weights: np.ndarray
) -> float:
    weights = dict(zip(vocabulary.pieces, log_weights)) | {b" ": 0.0}
    data = b" ".join("▁".encode() + word for word in reference_tokenize(text)[:-1])
    forward_scores = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 48, 0), end)
            if data[start:end] in weights
        ]
        forward_scores.append(
            np.logaddexp.reduce(
                [forward_scores[start] + weights[data[start:end]] for start in starts]
            )
        )
    return (forward_scores[-1] + log_weights[-1]) / math.log(10)


@pytest.fixture(scope="module")
def model(spark, vocabulary, tmp_path_factory):
    return fit_language_model(
        documents(spark, TRAINING_ROWS),
        vocabulary,
        str(tmp_path_factory.mktemp("words")),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 20])
def test_scores_are_independent_of_broadcast_threshold(spark, model, broadcast_bytes):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    expected = [
        (
            doc_id,
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in reference_tokenize(text)
            ),
            *[
                reference_log10_likelihood(text, model.vocabulary, weights)
                for weights in model.log_weights
            ],
        )
        for doc_id, text in sorted(
            ROWS, key=lambda row: -1 if row[0] is None else row[0]
        )
    ]
    actual = values(
        score_likelihood(documents(spark, ROWS), model, broadcast_bytes=broadcast_bytes)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_empty_training_set_falls_back_to_vocabulary_score(spark, vocabulary, tmp_path):
    model = fit_language_model(documents(spark, []), vocabulary, str(tmp_path))
    [row] = score_likelihood(documents(spark, [(1, "the cat")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == row.vocabulary_score < 0
    assert score_likelihood(documents(spark, []), model).isEmpty()


def test_adaptation_improves_held_out_likelihood(spark, sample_folder):
    texts = dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = lattice_likelihood(spark, sample_folder).filter("held_out")
    n_train_tokens = sum(
        len(reference_tokenize(text))
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
    )
    assert values(scores, "doc_id train_tokens") == [
        (doc_id, n_train_tokens) for doc_id in sorted(held_out_ids)
    ]
    adapted_score, vocabulary_score = scores.agg(
        F.sum("score"), F.sum("vocabulary_score")
    ).first()
    assert adapted_score > 0.8 * vocabulary_score
