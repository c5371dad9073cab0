"""Tokenise batches of text into words and compute corpus word counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.tasks import iter_chunks, map_batches, sanitise_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        sums = np.zeros(len(self.lengths), values.dtype)
        is_non_empty = self.lengths > 0
        sums[is_non_empty] = np.add.reduceat(
            values[self.ids], self.bounds[:-1][is_non_empty]
        )
        return sums

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in ``vocabulary``, or -1 if it is missing."""
        return pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Return the texts with each distinct word replaced by zero or more space-separated words."""
        parts = spaced_words(replacements)
        sizes = parts.lengths[self.ids]
        return Words(
            parts.distinct,
            parts.ids[concat_ranges(parts.bounds[self.ids], sizes)],
            offsets(sizes)[self.bounds],
        )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` integers."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= _HASH_BASE
        hashes += values[offset : offset + len(hashes)]
    return hashes


def spaced_words(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, equivalent to matching ``WORD_PATTERN``, and lowercase ASCII letters."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def plain_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase runs of Unicode letters, marks and digits. Punctuation is treated as whitespace."""
    words = spaced_words(texts)
    return words.rewritten(_normalise_words(words.distinct))


def split_words_or_characters(texts: pa.Array) -> Words:
    """Like :func:`plain_words`, but split unspaced scripts into single characters with their combining marks."""
    words = spaced_words(texts)
    return words.rewritten(
        pc.replace_substring_regex(
            _normalise_words(words.distinct),
            rf"{_UNSPACED_SCRIPT_PATTERN}\pM*",
            r" \0 ",
        )
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")


class WordCache:
    """Memoises a per-word function within one task. Once it holds ``limit`` bytes, new words are no longer cached."""

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], limit: int = 32 << 20
    ):
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def values(self, words: Words) -> np.ndarray:
        """Return the function's value for each distinct word, computing it on a cache miss."""
        indices = words.places_in(self._words).copy()
        is_new = indices < 0
        new_words = words.distinct.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        values = np.concatenate([self._values, self._compute(new_words)])
        if self._words.nbytes + self._values.nbytes < self._limit:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values[indices]


def count_words(
    docs: DataFrame,
    group: Column,
    tokenise: Callable[[pa.Array], Words],
    *,
    once_per_text: bool = False,
) -> DataFrame:
    """Return ``(group, word, count)`` for an integer ``group``. Each chunk is pre-aggregated before the shuffle."""

    def count_batches(batches):
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunks(batch["text"])
        ):
            words = tokenise(chunk["text"])
            text_indices = words.owners
            word_ids = words.ids
            vocab_size = max(len(words.distinct), 1)
            if once_per_text:
                text_indices, word_ids = np.divmod(
                    pc.unique(text_indices * vocab_size + word_ids).to_numpy(),
                    vocab_size,
                )
            keys, counts = pc.value_counts(
                chunk["group"].to_numpy()[text_indices] * vocab_size + word_ids
            ).flatten()
            groups, word_ids = np.divmod(keys.to_numpy(), vocab_size)
            yield {
                "group": groups,
                "word": words.distinct.take(word_ids),
                "count": counts,
            }

    texts = docs.select(
        group.cast("long").alias("group"), sanitise_text().alias("text")
    )
    partial_counts = map_batches(
        texts, count_batches, "group long, word string, count long"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))
