"""Secret detection and redaction using a trigram index and only built-in Spark functions.

Each rule runs only on the candidate documents that match its trigram query. A rule without required trigrams runs
on all documents.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.expressions import let, prefix_scan
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.trigrams import (
    MATCH_ALL,
    regex_to_trigram_query,
    find_candidates,
    build_trigram_postings,
)
from tallysheet.sources.workspace import new_temp_path


@dataclass(frozen=True)
class SecretRule:
    """A rule for the leftmost non-overlapping matches of ``pattern`` with at least ``min_length`` characters in ``group``.

    The pattern uses Spark's regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[\w.%+-]++:[^\s/@\[\]]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row. Null and empty texts have no spans.

    A span is the ``(kind, start, end)`` of a full match, as zero-based code point offsets with an exclusive end.
    Spans are sorted by start, then by rule order, and spans from different rules may overlap. Rows with duplicate
    or null ids are each verified against their own full text. Extra columns are ignored, and empty input returns no
    rows. ``postings`` is an optional precomputed trigram index of the same documents.
    """
    return _scan(docs.select("doc_id", "text"), rules, postings).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    mask: str = "[REDACTED]",
    postings: DataFrame | None = None,
) -> DataFrame:
    """Replace each run of overlapping spans with ``mask``, keeping all rows and columns. Other texts are unchanged.

    If there is an ``n_chars`` column, it is updated to the new length of each redacted text.
    """
    row, spans = F.col("row"), F.col("spans")
    length_type = dict(docs.dtypes).get("n_chars")

    def with_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        return (
            updated_row.withField("n_chars", F.length(text).cast(length_type))
            if length_type
            else updated_row
        )

    redacted = F.when(
        F.size(spans) > 0, let(_mask_spans(row.text, spans, mask), with_text)
    ).otherwise(row)
    return _scan(docs, rules, postings).select(F.inline(F.array(redacted)))


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return ``(row, spans)`` for each document, where ``row`` is a struct of all its columns."""
    queries = {
        rule: query
        for rule in rules
        if (query := regex_to_trigram_query(rule.pattern)) != MATCH_ALL
    }
    index_hits = find_candidates(
        build_trigram_postings(docs) if postings is None else postings,
        list(queries.values()),
    )
    candidates = broadcast_if_small(
        index_hits, new_temp_path(docs.sparkSession, "secret-candidates")
    )
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(
        candidates, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left"
    )

    is_candidate = {
        rule: F.substring("passed", pos, 1) == "1"
        for pos, rule in enumerate(queries, start=1)
    }
    empty_spans = F.array().cast("array<struct<start: int, rule: int, end: int>>")
    spans_per_rule = [
        F.coalesce(
            F.when(
                is_candidate.get(rule, F.lit(True)),
                _find_rule_spans(F.col("row.text"), rule, rule_index),
            ),
            empty_spans,
        )
        for rule_index, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    spans = F.transform(
        F.sort_array(F.concat(empty_spans, *spans_per_rule)),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return rows.select("row", spans.alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans, or null. Spark returns no match offsets, so they are summed from gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, F.size(matches))
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        hits = F.arrays_zip(
            matches.alias("match"), values.alias("value"), ends.alias("end")
        )
        return F.transform(
            F.filter(hits, lambda hit: F.length(hit.value) >= rule.min_length),
            lambda hit: F.struct(
                (hit.end - F.length(hit.match)).alias("start"),
                F.lit(rule_index).alias("rule"),
                hit.end.alias("end"),
            ),
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``. Uses UTF-32 so that code points can be indexed without scanning from the start."""

    def build_masked_text(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substring(bindings.wide, start * 4 + 1, (end - start) * 4),
            )
            return F.decode(with_bom, "UTF-32")

        def emit_gap_and_mask(span: Column, index: Column) -> Column:
            covered_end = bindings.covered[index]
            return F.when(
                span.start >= covered_end,
                F.concat(slice_text(covered_end, span.start), F.lit(mask)),
            )

        tail = slice_text(F.element_at(bindings.covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, emit_gap_and_mask), ""), tail)

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        F.struct(
            utf32_text.alias("wide"),
            prefix_scan(spans.end, F.greatest).alias("covered"),
        ),
        build_masked_text,
    )
