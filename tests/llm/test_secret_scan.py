"""Tests that indexed secret scans match a full regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallysheet.llm import sizing
from tallysheet.llm.queries import secret_spans
from tallysheet.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tallysheet.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    regex_to_trigram_query,
    find_candidates,
    build_trigram_postings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import values

FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        "﻿",
        "İ",
    ],
    *[
        "abc",
        "0123456789ab",
        "AKIA",
        "EXAMPLE0",
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
        "://user:made-up@",
    ],
    *[
        "eyJ00000000.eyJ00000000.00000000",
        "-----BEGIN RSA PRIVATE KEY-----",
        "\nAAAA\n-----END RSA PRIVATE KEY-----",
    ],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "token=token: abcdefg",
    "password=12345 password=123456",
    "AKIA" + "A" * 15 + " AKIA" + "A" * 16,
    "f" * 23 + " " + "f" * 24,
    " sk_live_" + "0" * 20 + " AIza" + "z" * 35,
    generate_text(1, 20_000) + " secret=made-up",
    "token=abcdef; " * 700,
    *["".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(200)],
]


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "é", "[a-z]"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}", "{0}", "+?"]),
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=150)
@given(st.data())
def test_every_match_satisfies_its_trigram_query(data):
    pattern = data.draw(REGEX_STRATEGY)
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABC1éÉ")),
        regex_to_trigram_query(pattern),
    )


def test_regex_to_trigram_query_extracts_required_trigrams():
    query = regex_to_trigram_query(r"(?i)(cats?|dog)\s+bowl")
    assert query.trigrams == {"cat", "dog", "bow", "owl"}
    assert matches_query("Dog and bowl", query) and not matches_query(
        "cat dog bow", query
    )
    assert {
        regex_to_trigram_query(p)
        for p in ("[0-9a-f]{24,}", "abc|x", "(abc)?", r"abc\p{L}", "abc[a[b]]")
    } == {MATCH_ALL}
    assert [
        rule.kind for rule in RULES if regex_to_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_only_documents_matching_a_query_are_candidates(spark):
    postings = build_trigram_postings(
        make_numbered_documents(
            spark, ["TOKEN", "toke", "akia token", None, "ken oke tok"]
        )
    )
    candidates_df = find_candidates(
        postings, [regex_to_trigram_query("token"), regex_to_trigram_query("AKIA")]
    )
    assert values(candidates_df) == [(0, "10"), (2, "11"), (4, "10")]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_spans_match_full_scan(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    expected = list(enumerate(map(plain_spans, TEXTS)))
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }
    secrets_df = find_secrets(make_numbered_documents(spark, TEXTS))
    assert values(secrets_df) == expected
    assert not re.search(
        "Python|Pandas|Arrow",
        secrets_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_persisted_index_supports_new_rules(spark, tmp_path):
    docs = make_numbered_documents(spark, ["é pin 1234", "pin", "😀"])
    build_trigram_postings(docs).write.mode("overwrite").parquet(str(tmp_path))
    secrets_df = find_secrets(
        docs,
        [SecretRule("pin", r"pin \d{4}")],
        postings=spark.read.parquet(str(tmp_path)),
    )
    assert values(secrets_df) == [(0, [("pin", 2, 10)]), (1, []), (2, [])]
    assert values(find_secrets(docs, [SecretRule("digits", r"\d+")]))[0] == (
        0,
        [("digits", 6, 10)],
    )


def test_redaction_masks_only_detected_spans(spark):
    def redact(text: str | None) -> str | None:
        redacted, last_end = "", 0
        for _, start, end in plain_spans(text):
            redacted += text[last_end:start] + "[REDACTED]" if start >= last_end else ""
            last_end = max(last_end, end)
        return text and redacted + text[last_end:]

    assert values(redact_secrets(make_numbered_documents(spark, TEXTS))) == values(
        make_numbered_documents(spark, list(map(redact, TEXTS)))
    )


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    docs = documents(
        spark,
        [
            (None, "token=abcdef"),
            (None, "clean"),
            (1, "a token=abcdef"),
            (1, "a token=abcdef"),
        ],
    )
    assert values(find_secrets(docs)) == [
        (None, []),
        (None, [("assign", 0, 12)]),
        *[(1, [("assign", 2, 14)])] * 2,
    ]
    assert (
        values(find_secrets(documents(spark, [])))
        == values(redact_secrets(documents(spark, [])))
        == []
    )


def test_digest_covers_only_base_rules(spark, tmp_path):
    text = f'é token = "{"a" * 24}" xoxb-0000000000'
    make_numbered_documents(spark, [text, None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2:35,hex:11:35"
    assert values(secret_spans(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},slack:37:52",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
