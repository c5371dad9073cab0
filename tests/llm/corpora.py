"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tallysheet.llm.pieces import Vocabulary

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = "score size key row node rank copy copies spans sketch found passed best doc group count vector".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 !?",
    "one",
    "  two\x0bspaces and more  ",
    "ÉTÉ Été été İ ß 😀🦄 \x00 ﻿ ▁ 漢字",
    "x" * 3_000,
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tu", "ren", "sa", "vo", "the"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def make_unigram_vocabulary(
    scores: dict[str, float], byte_fallback: bool = False
) -> Vocabulary:
    """Build a unigram vocabulary from the given pieces and scores."""
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    return Vocabulary(model.SerializeToString())


def enumerate_segmentations(
    data: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    """Yield every segmentation of ``data`` as a list of piece IDs."""
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in piece_ids:
            yield from (
                [piece_ids[data[:end]], *rest]
                for rest in enumerate_segmentations(data[end:], piece_ids)
            )
