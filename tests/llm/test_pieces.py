"""Test the lattice forward-backward algorithm against exhaustive enumeration of segmentations."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from tallysheet.llm.pieces import Lattice, iter_lattices, marginal_log_probabilities
from tests.llm.corpora import enumerate_segmentations, make_unigram_vocabulary

WORDS = ["a", "international", "été", "🦄x", "thereon,", "漢字"]


def list_word_segmentations(vocabulary, word: str) -> list[list[int]]:
    return list(
        enumerate_segmentations(
            f"▁{word}".encode(), {piece: n for n, piece in enumerate(vocabulary.pieces)}
        )
    )


def test_forward_algorithm_sums_over_all_segmentations(vocabulary):
    weights = vocabulary.log_probabilities
    expected = [
        np.logaddexp.reduce(
            [weights[path].sum() for path in list_word_segmentations(vocabulary, word)]
        )
        for word in WORDS
    ]
    assert marginal_log_probabilities(vocabulary, weights[None], pa.array(WORDS))[
        :, 0
    ] == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior(vocabulary):
    weights = vocabulary.log_probabilities
    expected = np.zeros(len(vocabulary.pieces))
    for count, word in enumerate(WORDS, start=1):
        path_probabilities = [
            (path, np.exp(weights[path].sum()))
            for path in list_word_segmentations(vocabulary, word)
        ]
        total = sum(probability for _, probability in path_probabilities)
        for path, probability in path_probabilities:
            np.add.at(expected, path, count * probability / total)
    [(_, lattice)] = iter_lattices(vocabulary, pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.expected_uses(weights, np.arange(1, len(WORDS) + 1)),
        expected,
        atol=1e-9,
    )


def test_very_long_word_does_not_underflow(vocabulary):
    [[log_probability]] = marginal_log_probabilities(
        vocabulary, vocabulary.log_probabilities[None], pa.array(["ab" * 5_000])
    )
    assert -np.inf < log_probability < -1_000


def test_splitting_long_words_into_small_lattices_preserves_results(vocabulary):
    rng = random.Random(2)
    weights = vocabulary.log_probabilities
    base64_text = base64.b64encode(rng.randbytes(60_000)).decode()
    unspaced_text = "".join(rng.choices("漢字🦄the", k=900))
    words = [base64_text, "short", unspaced_text, "x" * 700 + "international" * 50]
    counts = np.array([1, 2, 3, 4])
    full_lattice = Lattice(vocabulary, pa.array([f"▁{word}" for word in words]))
    chunks = list(iter_lattices(vocabulary, pa.array(words)))
    assert (
        len(chunks) > 1
        and max(len(list(lattice.layers())) for _, lattice in chunks) < 2_000
    )

    log_probabilities = marginal_log_probabilities(
        vocabulary, weights[None], pa.array(words)
    )[:, 0]
    np.testing.assert_allclose(
        log_probabilities, full_lattice.forward(weights)[full_lattice.ends], rtol=1e-10
    )
    piece_counts = sum(
        lattice.expected_uses(weights, counts[word_indices])
        for word_indices, lattice in chunks
    )
    np.testing.assert_allclose(
        piece_counts, full_lattice.expected_uses(weights, counts), rtol=1e-5
    )


def test_unigram_scores_are_normalized_without_rescaling():
    weights = make_unigram_vocabulary({"▁": -0.5, "a": -1.25}).log_probabilities
    assert weights[0] - weights[1] == pytest.approx(0.75)
    assert np.exp(weights).sum() == pytest.approx(1)


def test_rejects_pieces_spanning_multiple_words():
    with pytest.raises(ValueError, match="span several words"):
        make_unigram_vocabulary({"▁": -1.0, "of▁the": -2.0})
