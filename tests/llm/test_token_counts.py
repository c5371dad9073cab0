"""Tests that token counts match SentencePiece's unigram encoder."""

import random
from itertools import product

import pytest

from tallysheet.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    make_unigram_vocabulary,
)
from tests.support import values


@pytest.mark.parametrize("byte_tokens", [False, True])
def test_counts_match_tokenizer_for_ties_and_unknown_characters(spark, byte_tokens):
    rng = random.Random(1)
    pieces = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    pieces = ["▁", "a", "b", "▁▁", "▁a", "▁▁b", *rng.sample(pieces, 12)]
    # With an equal score per character, all segmentations tie, so tie-breaking alone determines the count.
    vocabulary = make_unigram_vocabulary(
        {piece: -0.5 * len(piece) for piece in pieces}, byte_tokens
    )
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aaabbb é😀", k=rng.randint(1, 40))) for _ in range(400)
    ]
    texts += [
        "".join(rng.choices(letters, k=5_000)) for letters in ("ab", "abé😀", "é😀")
    ]
    expected = [
        (n, len(vocabulary.processor.encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert (
        values(
            count_tokens(make_numbered_documents(spark, texts), vocabulary),
            "doc_id n_tokens",
        )
        == expected
    )


def test_counts_match_unigram_tokenizer_on_public_vocabulary(
    spark, vocabulary, sample_folder
):
    models = pytest.importorskip("tokenizers.models")
    scored_pieces = zip(
        vocabulary.pieces, vocabulary.scores[~vocabulary.is_fallback].tolist()
    )
    pieces = [
        ("<unk>", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
        *[(p.decode(), s) for p, s in scored_pieces],
    ]
    tokenizer = models.Unigram(pieces, 0, True)
    sample = [
        row.text
        for row in spark.read.parquet(f"{sample_folder}/documents.parquet").take(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *sample, generate_text(1, 30_000)]
    expected = [
        len(tokenizer.tokenize("▁" + text.replace(" ", "▁"))) if text else 0
        for text in texts
    ]
    assert values(
        count_tokens(make_numbered_documents(spark, texts), vocabulary),
        "doc_id n_tokens",
    ) == list(enumerate(expected))


def test_counts_rows_with_null_or_duplicate_ids(spark, vocabulary):
    docs = documents(spark, [(None, "the"), (1, "the the"), (1, "the the"), (2, None)])
    assert values(count_tokens(docs, vocabulary)) == [
        (None, 3, 1),
        (1, 7, 2),
        (1, 7, 2),
        (2, 0, 0),
    ]
    assert values(count_tokens(documents(spark, [(1, "")]), vocabulary)) == [(1, 0, 0)]
    assert values(count_tokens(documents(spark, []), vocabulary)) == []


def test_invalid_utf8_counts_as_replacement_character(spark, vocabulary):
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(x'61ff62') AS text UNION ALL SELECT 2, 'a�b'"
    )
    [(invalid_count,), (replacement_count,)] = values(
        count_tokens(docs, vocabulary), "n_tokens"
    )
    assert invalid_count == replacement_count
