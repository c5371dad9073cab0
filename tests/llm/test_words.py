"""Tests for word tokenization, text chunking, the word cache and the broadcast size check."""

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallysheet.llm import sizing
from tallysheet.llm.tasks import iter_chunks
from tallysheet.llm.words import (
    WORD_PATTERN,
    WordCache,
    Words,
    plain_words,
    spaced_words,
)


def decode_words(words: Words) -> list[list[str]]:
    return [
        words.distinct.take(words.ids[start:stop]).to_pylist()
        for start, stop in pairwise(words.bounds)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aB É\t\n\x0b\x0c\r\x1c\x85 ", max_size=12), min_size=1, max_size=6
    )
)
def test_spaced_words_match_word_pattern(texts):
    expected = [re.findall(WORD_PATTERN, text.replace("B", "b")) for text in texts]
    assert decode_words(spaced_words(pa.array(["skipped", *texts])[1:])) == expected


def test_plain_words_ignore_case_and_punctuation():
    texts = pa.array(["L'ÉTÉ—2024, «vite»!", "?!", "", "a_b"])
    assert decode_words(plain_words(texts)) == [
        ["l", "été", "2024", "vite"],
        [],
        [],
        ["a", "b"],
    ]


def test_chunks_cover_all_texts_without_splitting_any():
    assert list(iter_chunks(pa.array(["aaa", "bbb", "c" * 50, "", "d"]), 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_chunks(pa.array([], pa.string()))) == []


def test_full_cache_computes_values_for_new_words():
    cache = WordCache(lambda words: pc.utf8_length(words).to_numpy(), limit=20)
    for text in ("a bb ccc", "dddd a", "ccc eeeee dddd"):
        assert cache.values(spaced_words(pa.array([text]))).tolist() == [
            len(word) for word in text.split()
        ]


def test_broadcasts_only_below_size_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    for width, strategy in ((1, "BroadcastHashJoin"), (200, "SortMergeJoin")):
        lookup_df = sizing.broadcast_if_small(
            spark.range(10).selectExpr("id", f"repeat('x', {width}) AS name"),
            str(tmp_path),
        )
        assert (
            strategy
            in spark.range(5)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
