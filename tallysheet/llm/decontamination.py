"""Detect benchmark contamination in documents using approximate substring matching.

If an item is within ``k`` edits of a passage, at least one of its ``k + 1`` disjoint n-grams is unchanged. Exact
n-gram lookup therefore has no false negatives, and only the words around each hit need to be verified with Myers'
bit-parallel edit distance (1999).

An edit inserts, deletes or substitutes one word, or one character in scripts written without spaces. Case,
punctuation and whitespace are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.corpus import row_key
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.tasks import map_texts, sanitise_text
from tallysheet.llm.words import rolling_hashes, split_words_or_characters
from tallysheet.operators.columns import where_computed
from tallysheet.operators.joins import no_broadcast, lookup, stack
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path

_MATCHES_TYPE = "array<struct<item_id: long, distance: long, item_words: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "distance", "item_words")])
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    block_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``(doc_id, contaminated, matches)`` for every row, given a benchmark of ``(item_id, text)``.

    An item of ``n`` words matches if some passage is within ``n * error_percent // 100`` edits of it. ``matches``
    lists ``(item_id, distance, item_words)`` in ascending order, with the minimum distance over all passages. Items
    and documents that are null or have no words never match, and benchmark items are deduplicated. Long texts are
    searched in full, duplicate rows and null ids each produce an output row, and extra columns are ignored. An empty
    corpus returns no rows, and an empty benchmark marks every document as clean.

    Document texts are never shuffled. They are scanned once per ``block_bytes`` of benchmark data, and only one
    block is broadcast at a time.
    """
    with Scratch(docs.sparkSession) as scratch:
        match_dfs, last_matches = _search_benchmark_blocks(
            docs, benchmark, error_percent, block_bytes, scratch
        )
        result_df = docs.select("doc_id", row_key(), last_matches.alias("matches"))
        if match_dfs:
            prior_matches_df = (
                stack(*match_dfs)
                .groupBy("key")
                .agg(F.flatten(F.collect_list("matches")).alias("more"))
            )
            result_df = lookup(
                result_df,
                no_broadcast(materialize(prior_matches_df, "contaminated")),
                ["key"],
            )
            result_df = result_df.withColumn(
                "matches", F.concat("matches", F.coalesce("more", F.array()))
            )
    return result_df.selectExpr(
        "doc_id", "size(matches) > 0 AS contaminated", "sort_array(matches) AS matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    block_bytes: int = 8 << 20
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns.

    If the benchmark fits in one block, this is a single scan with no join, however many documents are contaminated.
    """
    with Scratch(docs.sparkSession) as scratch:
        match_dfs, last_matches = _search_benchmark_blocks(
            docs, benchmark, error_percent, block_bytes, scratch
        )
        clean_df = docs.filter(F.size(last_matches) == 0)
        if not match_dfs:
            return clean_df
        contaminated_df = broadcast_if_small(
            stack(*match_dfs).select("key"),
            new_temp_path(docs.sparkSession, "contaminated"),
        )
    return (
        clean_df.select(row_key(), F.struct("*").alias("row"))
        .join(contaminated_df, "key", "anti")
        .select("row.*")
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Bit ``i`` of ``vert_pos`` and ``vert_neg`` encodes the vertical delta from row ``i`` to the next in the current
    column of the dynamic programming matrix. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        equal = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = vert_neg | (mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_pos = mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = mask & horiz_pos << 1 & diag_zero
    return min_distance


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    block_bytes: int,
    scratch: Scratch,
) -> tuple[list[DataFrame], Column]:
    """Search the documents against each block of the benchmark.

    Returns a materialized ``(key, matches)`` DataFrame for every block except the last, and the last block's
    matches as a column expression over ``docs``.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    distinct_df = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    items_df, metrics = scratch.keep_measured(
        distinct_df, size=F.zeroifnull(F.sum(F.octet_length("text") + 8))
    )
    n_blocks = max(ceil(metrics["size"] / block_bytes), 1)

    def broadcast_block_index(block_id: int) -> Broadcast:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _NgramIndex(block_df.toArrow(), error_percent)
        )

    match_dfs = []
    for index in map(broadcast_block_index, range(n_blocks - 1)):
        matches_df = docs.select(row_key(), _search_index(index).alias("matches"))
        match_dfs.append(
            scratch.keep(where_computed(matches_df, F.size("matches") > 0).distinct())
        )
        index.destroy()
    return match_dfs, _search_index(broadcast_block_index(n_blocks - 1))


def _search_index(index: Broadcast) -> Column:
    def search(batches):
        for texts in batches:
            words = split_words_or_characters(texts)
            doc_matches = [[] for _ in range(len(texts))]
            token_ids = words.places_in(index.value.words.distinct)[words.ids]
            for doc_idx, match in index.value.matches(token_ids, words.bounds):
                doc_matches[doc_idx].append(match)
            yield pa.array(doc_matches, _MATCHES_ARROW_TYPE)

    return map_texts(search, _MATCHES_TYPE, F.col("text"))


class _NgramIndex:
    """Tokenized benchmark items, with the sorted hashes, item indices and offsets of their n-grams by length."""

    def __init__(self, items: pa.Table, error_percent: int):
        self.item_ids = items["item_id"].to_pylist()
        self.words = split_words_or_characters(items["text"].combine_chunks())
        self.sizes = self.words.lengths.tolist()
        self.budgets = [size * error_percent // 100 for size in self.sizes]

        ngrams_by_length = defaultdict(list)
        for item_idx, (size, max_edits) in enumerate(zip(self.sizes, self.budgets)):
            for start, stop in pairwise(
                size * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                ngrams_by_length[stop - start].append((item_idx, start))
        ngrams_by_length.pop(0, None)
        self.pieces = {}
        for length, ngrams in ngrams_by_length.items():
            postings = np.array(ngrams)
            hashes = rolling_hashes(self.words.ids, length)[
                self.words.bounds[postings[:, 0]] + postings[:, 1]
            ]
            order = np.argsort(hashes)
            self.pieces[length] = hashes[order], postings[order]

    def matches(
        self, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield ``(doc_idx, (item_id, distance, item_words))`` per match. Token id -1 means out of vocabulary."""
        for (doc_idx, item_idx), starts in self._piece_hits(
            token_ids, doc_offsets
        ).items():
            size, max_edits = self.sizes[item_idx], self.budgets[item_idx]
            pattern = self.words.ids[self.words.bounds[item_idx] :][:size].tolist()
            text = token_ids[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]]
            windows = _merge_overlapping_windows(
                (max(start - max_edits, 0), start + size + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                min_substring_edit_distance(pattern, text[start:stop].tolist())
                for start, stop in windows
            )
            if distance <= max_edits:
                yield doc_idx, (self.item_ids[item_idx], distance, size)

    def _piece_hits(
        self, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions per document and item, assuming no edits precede the matched n-gram."""
        candidates = defaultdict(set)
        for length, (hashes, postings) in self.pieces.items():
            window_hashes = rolling_hashes(token_ids, length)
            hits = np.flatnonzero(pc.is_in(window_hashes, pa.array(hashes)))
            doc_indices = np.searchsorted(doc_offsets, hits, "right") - 1
            starts, ends = (
                np.searchsorted(hashes, window_hashes[hits], side)
                for side in ("left", "right")
            )
            for doc_idx, position, start, end in np.column_stack(
                [doc_indices, hits - doc_offsets[doc_indices], starts, ends]
            ).tolist():
                for item_idx, offset in postings[start:end].tolist():
                    candidates[doc_idx, item_idx].add(position - offset)
        return candidates


def _merge_overlapping_windows(windows: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows, given in ascending order, so that no word is verified twice for the same item."""
    merged = []
    for start, stop in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged
