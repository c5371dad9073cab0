"""Test source mixing: hand-computed source targets, and the sample's size, order and inclusion probabilities."""

import random

import numpy as np
import pytest

from tallysheet.llm import sizing
from tallysheet.llm.mixing import MixConfig, allocate_mix, mix_documents, named_weights
from tallysheet.llm.queries import source_mix, default_mix_config
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import values


def make_rows_with_sizes(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [(n, "w " * size, None, source) for n, (source, size) in enumerate(pairs)]


def test_shortfall_of_capped_sources_is_redistributed(spark):
    # The weights are 3, 1, 2, 3 and 1, with a budget of 1,500 words. "B" hits its cap first, then "b"; "é" has no words.
    docs = documents(
        spark,
        make_rows_with_sizes(
            {"a": [10] * 40, "B": [10] * 5, None: [10] * 35, "b": [10] * 20, "é": [0]}
        ),
    )
    mix = (
        allocate_mix(docs, default_mix_config())
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    expected = [
        (None, 350, 500, 500),
        ("B", 50, 100, 100),
        ("a", 400, 500, 500),
        ("b", 200, 400, 400),
        ("é", 0, 0, 0),
    ]
    assert values(mix) == expected


def test_source_totals_are_within_half_a_document_of_target(spark, sample_folder):
    mix = source_mix(spark, sample_folder).toPandas()
    source_stats = mix.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_sampling_rates_match_inclusion_probabilities(spark):
    sizes = [*random.Random(1).choices([1, 4, 9], k=6000), 300]
    config = MixConfig(
        named_weights({"web": 1}), scale=0.4, importance=lambda size: size
    )
    mix = allocate_mix(
        documents(spark, make_rows_with_sizes({"web": sizes, "unwanted": [5]})), config
    ).toPandas()
    assert (mix.inclusion * mix["size"]).sum() == pytest.approx(0.4 * (sum(sizes) + 5))
    by_size = mix.groupby("size")[["inclusion", "copies"]].mean()
    assert by_size.inclusion[9] == pytest.approx(9 * by_size.inclusion[1])
    assert by_size.loc[[5, 300]].to_numpy().tolist() == [[0, 0], [1, 1]]
    np.testing.assert_allclose(by_size.copies, by_size.inclusion, atol=0.03)


def test_mix_matches_allocated_copies_regardless_of_partitioning(spark, monkeypatch):
    rows = make_rows_with_sizes({"a": list(range(1, 40)), "b": [7] * 60}) + [
        (None, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    docs = documents(spark, [*rows, rows[5], (500, "w " * 100_000, None, "b")])
    copies = values(allocate_mix(docs, default_mix_config()), "doc_id copies")
    assert len(copies) == len(rows) + 2

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    mix = mix_documents(docs.repartition(5), default_mix_config())
    assert mix.columns == docs.columns
    expected = [(doc_id, copy + 1) for doc_id, count in copies for copy in range(count)]
    assert sorted(values(mix, "doc_id copy"), key=repr) == sorted(expected, key=repr)


def test_equal_size_texts_with_null_or_duplicate_ids_meet_target(spark):
    rows = [
        (doc_id, f"text {n}", None, source)
        for doc_id, source in [(None, "a"), (1, "b")]
        for n in range(100)
    ]
    mix = allocate_mix(
        documents(spark, rows), MixConfig(named_weights({"a": 1, "b": 1}), scale=0.3)
    )
    assert values(mix.groupBy("source").sum("taken")) == [("a", 60), ("b", 60)]


def test_empty_table_and_null_text(spark):
    assert values(allocate_mix(documents(spark, []), default_mix_config())) == []
    assert values(
        allocate_mix(documents(spark, [(1, None)]), default_mix_config())
    ) == [(1, None, 0, 0, 0, 0, 0, 0)]
