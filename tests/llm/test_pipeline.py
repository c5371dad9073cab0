"""Test the pipeline end to end on a corpus with one synthetic case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import values

BENCHMARK_ITEM = generate_text(900, 30)


def write_corpus(spark, folder, rows) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 60), "aa", "web") for n in range(20)]
    dirty_texts = [
        None,
        "12",
        clean_rows[3][1].upper(),
        clean_rows[4][1] + " more",
        f"{generate_text(30, 80)} {BENCHMARK_ITEM}",
        "ka token=made-up lo",
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        *[(n, text, None, "web") for n, text in enumerate(dirty_texts, start=20)],
    ]
    mix = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))

    assert mix.columns == documents(spark, []).columns
    expected = [
        (n, text, len(text)) for n, text, *_ in [*clean_rows, (25, "ka [REDACTED] lo")]
    ]
    assert values(mix.filter("copy = 1"), "doc_id text n_chars") == expected
    assert sum(len(text.split()) for (text,) in values(mix, "text")) == pytest.approx(
        1.5 * 1203, abs=30
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("language_id", [10]),
        ("near_dedup", [9]),
        ("decontamination", [18]),
        ("secret_scan", [18]),
        ("source_mix", range(12, 25, 2)),
    ],
)
def test_each_stage_handles_edge_cases_and_duplicate_rows(
    spark, tmp_path, stage, rows_left
):
    rows = [
        (n or None, text, "aa" if n % 2 else None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    folder = write_corpus(spark, tmp_path, rows * 2)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.columns == docs.columns
    assert len(result.collect()) in rows_left
