"""A trigram index for finding the documents that a regular expression may match (based on Cox, 2012).

Each regex is converted to a Boolean trigram query that all of its matches satisfy. Trigrams are indexed in
lowercase, so the index supports patterns with and without ``(?i)``. Only built-in Spark functions are used.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subexpressions that can match more strings than this are treated as matching anything.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
# Syntax that Spark and Python interpret differently: character class set operations, \v, octal escapes and some flags.
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(
    r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z]*[uUx]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    @property
    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams)
        }

    def holds(self, trigrams: Column) -> Column:
        conditions = [
            F.array_contains(trigrams, p) if isinstance(p, str) else p.holds(trigrams)
            for p in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def regex_to_trigram_query(pattern: str) -> TrigramQuery:
    """Return the trigram query that a text must satisfy to contain a match.

    Returns ``MATCH_ALL`` if no trigram is required or the syntax is unsupported.
    """
    if _UNSUPPORTED_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Return the distinct ``(trigram, doc_id)`` pairs of all texts. Persist them to reuse across scans.

    If not persisted, only the postings that a search needs are built, as its filter is pushed below the shuffle.
    """
    data = F.col("data")
    texts = docs.select("doc_id", F.lower("text").cast("binary").alias("data"))
    positions = texts.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)))).alias(
            "at"
        ),
    )
    postings = positions.select(
        F.substring(data, F.col("at"), 3).cast("string").alias("trigram"), "doc_id"
    )
    return postings.filter(F.is_valid_utf8("trigram")).distinct()


def find_candidates(postings: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return ``(doc_id, passed)`` for documents that satisfy any query. ``passed`` is a bit string, one bit per query.

    All posting lists are intersected in a single aggregation by document, so frequent trigrams do not cause skew.
    """
    query_trigrams = sorted(
        {trigram for query in queries for trigram in query.trigrams}
    )
    doc_trigrams = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("held"))
    )
    match_flags = F.concat(
        *[query.holds(F.col("held")).cast("int").cast("string") for query in queries]
    )
    return doc_trigrams.select("doc_id", match_flags.alias("passed")).filter(
        F.col("passed").contains("1")
    )


def _analyse_sequence(nodes: Iterable) -> set[str] | TrigramQuery:
    """Return the exact set of strings that the concatenated nodes match, or a query if there are too many."""
    conjuncts, strings = [], {""}
    for result in (_analyse_node(*node) for node in nodes):
        if isinstance(result, TrigramQuery):
            conjuncts, strings = [*conjuncts, strings, result], {""}
        elif len(strings) * len(result) > _MAX_EXACT_STRINGS:
            conjuncts, strings = [*conjuncts, strings], result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in result}
    return _combine_queries(True, [*conjuncts, strings]) if conjuncts else strings


def _analyse_node(opcode, argument) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return _analyse_character_class([(opcode, argument)])
        case syntax.IN:
            return _analyse_character_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if max_repeats <= 3:
                return _analyse_alternation(
                    [
                        _analyse_sequence([*body] * repeats)
                        for repeats in range(min_repeats, max_repeats + 1)
                    ]
                )
            return _to_query(_analyse_sequence([*body] * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_character_class(members: list) -> set[str] | TrigramQuery:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        argument if opcode is syntax.RANGE else (argument, argument)
        for opcode, argument in members
    ]
    if any(last > 127 for _, last in ranges):
        return MATCH_ALL
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyse_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, branches)


def _combine_queries(
    needs_all: bool, operands: Iterable[set[str] | TrigramQuery]
) -> TrigramQuery:
    parts = set(map(_to_query, operands))
    if MATCH_ALL in parts and not needs_all:
        return MATCH_ALL
    parts.discard(MATCH_ALL)
    return parts.pop() if len(parts) == 1 else TrigramQuery(needs_all, frozenset(parts))


def _to_query(found: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(found, TrigramQuery):
        return found
    minimal_strings = [
        string
        for string in found
        if not any(other in string for other in found - {string})
    ]
    return _combine_queries(
        False,
        [
            TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal_strings
        ],
    )
