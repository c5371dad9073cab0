"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tallysheet.llm import near_duplicates, sizing
from tallysheet.llm.minhash import CirculantMinHash
from tallysheet.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallysheet.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import assert_same_rows, values


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for n, w in words.items()
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and group_ids[a] != group_ids[b]
            and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def make_edge_case_clusters() -> list[str | None]:
    rng = random.Random(5)
    numbered_words = [f"w{n}" for n in range(200)]
    base_words = generate_text(1, 120).split()
    shared_passage = generate_text(2, 60)

    def mutate(words: list[str], rate: float) -> str:
        return " ".join(
            f"m{rng.random()}" if rng.random() < rate else word for word in words
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[" ".join(numbered_words[start : start + 60]) for start in range(0, 140, 7)],
        *[mutate(base_words, 0.025) for _ in range(80)],
        *[
            mutate(base_words[:85] + generate_text(3, 35).split(), 0.005)
            for _ in range(40)
        ],
        *[
            f"{shared_passage} {generate_text(n, rng.randint(3, 40))}"
            for n in range(100, 220)
        ],
        *[
            " ".join(f"{letter}{n}" for n in range(size + 4))
            for letter, size in zip("aabb", (75, 100, 74, 100))
        ],
        *["Short  TEXT", "short text", "short text too", "ÉTÉ", "été"],
        generate_text(4, 20_000),
        generate_text(4, 19_000),
    ]
    rng.shuffle(texts)
    return texts


def test_signature_is_minimum_under_each_circular_shift():
    hasher = CirculantMinHash(bands=8, rows=4, universe_bits=6, seed=3)
    rng = np.random.RandomState(3)
    initial_permutation = rng.permutation(64)
    circulant_permutation = rng.permutation(64)
    indices = np.array([2, 17, 40, 63], np.uint64)
    expected = [
        np.roll(circulant_permutation, -shift)[initial_permutation[indices]].min()
        for shift in range(32)
    ]
    assert hasher.signature(indices << np.uint64(58)).tolist() == expected


def test_band_collision_rate_matches_independent_permutations():
    hasher = CirculantMinHash()
    rng = np.random.default_rng(1)
    unions = rng.integers(0, 1 << 64, (500, 80), np.uint64)
    hash_collisions = np.array(
        [
            hasher.signature(union[:70]) == hasher.signature(union[10:])
            for union in unions
        ]
    )
    assert hash_collisions.mean() == pytest.approx(0.75, abs=0.01)
    band_collisions = hash_collisions.reshape(500, hasher.bands, hasher.rows).all(
        axis=2
    )
    assert (
        band_collisions.mean() == pytest.approx(0.75**4, abs=0.015)
        and band_collisions.any(axis=1).all()
    )


def test_edge_case_clusters_match_brute_force(spark):
    texts = make_edge_case_clusters()
    assert values(
        group_near_duplicates(make_numbered_documents(spark, texts))
    ) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_large_input_code_paths_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 20)
    texts = make_edge_case_clusters()[:100]
    assert values(
        group_near_duplicates(make_numbered_documents(spark, texts))
    ) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_sample_groups_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert values(near_duplicate_groups(spark, folder)) == brute_force_duplicate_groups(
        texts
    )


def test_sample_groups_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(near_duplicate_groups(spark, sample_folder).toArrow(), expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    expected_rows = [(None, c), (1, a, "de"), (1, b), (5, None), (6, "")]
    docs = documents(
        spark,
        [
            *expected_rows,
            (1, a, "en"),
            (1, a, "de"),
            (None, a),
            (2, a + " more"),
            (None, c),
            (3, b),
        ],
    )
    assert values(drop_near_duplicates(docs)) == values(documents(spark, expected_rows))


def test_empty_table_has_no_groups(spark):
    assert values(group_near_duplicates(documents(spark, []))) == []
