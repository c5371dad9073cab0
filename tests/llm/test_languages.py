"""Test language identification on held-out documents and edge cases."""

import pytest
from pyspark.sql import functions as F

from tallysheet.llm.languages import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tallysheet.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import values

SYLLABLES = {
    "aa": ("sch", "ung", "ei", "ß"),
    "bb": ("ción", "que", "ña"),
    "cc": ("да", "но", "ли"),
}


@pytest.fixture(scope="module")
def identifier(spark, vocabulary):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [
        (None, generate_text(1, 9), None),
        (1, None, "silent"),
        (2, "123", "numeric"),
    ]
    return fit_language_identifier(
        documents(spark, rows), vocabulary, texts_per_language=10, steps=2
    )


def test_held_out_accuracy(spark, sample_folder):
    labeled_docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    predictions = (
        language_id(spark, sample_folder)
        .join(labeled_docs, "doc_id")
        .filter("held_out")
    )
    count, accuracy = predictions.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert count > 150 and accuracy > 0.98


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == list(SYLLABLES)
    predictions = values(
        identify_languages(make_numbered_documents(spark, EDGE_CASE_TEXTS), identifier)
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0, 0)] * 4
    assert all(
        lang in SYLLABLES and 1 / 3 <= score <= 1 and 0 < share <= 1
        for _, lang, score, share in predictions[4:]
    )


def test_prediction_uses_full_text(spark, identifier):
    text = (
        generate_text(1, 5_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 40_000, SYLLABLES["cc"]).upper()
    )
    predictions = identify_languages(
        documents(spark, [(None, text, "bb")] * 2), identifier
    )
    assert values(predictions) == [(None, "cc", 1, pytest.approx(8 / 9, abs=0.01))] * 2


def test_filter_returns_matching_rows_unchanged(spark, identifier):
    monolingual_texts = [
        generate_text(50, 20, syllables) + " 1.2.3" * 20
        for syllables in SYLLABLES.values()
    ]
    docs = make_numbered_documents(
        spark, [None, "12", *monolingual_texts, " ".join(monolingual_texts)]
    )
    assert values(filter_by_language(docs, identifier)) == values(docs)[2:5]
    assert values(filter_by_language(docs, identifier, wanted=["bb"]), "doc_id") == [
        (3,)
    ]


def test_ties_are_broken_alphabetically(spark, vocabulary):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    tied_identifier = fit_language_identifier(docs, vocabulary, steps=0)
    assert values(identify_languages(docs, tied_identifier)) == [
        (1, "yy", 0.5, 0.5),
        (2, "yy", 0.5, 0.5),
    ]
    assert filter_by_language(docs, tied_identifier).isEmpty()


def test_empty_tables(spark, vocabulary, identifier):
    assert values(identify_languages(documents(spark, []), identifier)) == []
    untrained = fit_language_identifier(documents(spark, []), vocabulary)
    assert values(
        identify_languages(make_numbered_documents(spark, ["word"]), untrained)
    ) == [(0, "und", 0, 0)]
    assert values(
        filter_by_language(
            make_numbered_documents(spark, ["word", "12", None]), untrained
        ),
        "doc_id",
    ) == [(0,)]
