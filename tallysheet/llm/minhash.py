"""Word shingles and their circulant MinHash signatures (Li and Li, 2022).

Standard MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two: the first removes
any structure in the set, and coordinate ``k`` is the minimum under the second, circularly shifted by ``k`` positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tallysheet.llm.tasks import map_texts
from tallysheet.llm.words import spaced_words, rolling_hashes

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` over shingles hashed to ``2 ** universe_bits`` positions.

    Two sets with Jaccard similarity ``s`` collide in no band with probability about ``(1 - s ** rows) ** bands``.
    With the defaults, this false negative rate is 2.5e-7 at a similarity of 0.75 and 7e-10 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 40
    rows: int = 4
    universe_bits: int = 22
    seed: int = 0

    def shingles(self, text: Column) -> Column:
        """Return a text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""

        def hash_shingles(batches):
            for texts in batches:
                yield pa.array(
                    [shingle_set.view(np.int64) for shingle_set in self._sets(texts)],
                    pa.list_(pa.int64()),
                )

        return map_texts(hash_shingles, "array<long>", text)

    def sketch(self, text: Column) -> Column:
        """Return a text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket in each band."""

        def build_sketches(batches):
            for texts in batches:
                shingle_sets = list(self._sets(texts))
                columns = {
                    "size": [len(shingle_set) for shingle_set in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set.tobytes())
                        for shingle_set in shingle_sets
                    ],
                    "buckets": pa.array(
                        [self._buckets(shingle_set) for shingle_set in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
                yield pa.record_batch(columns).to_struct_array()

        return map_texts(
            build_sketches, "size long, digest binary, buckets array<long>", text
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set. Each position's values for all shifts are contiguous in memory."""
        first_perm, shifted_perms = _build_permutations(
            self.universe_bits, self.bands * self.rows, self.seed
        )
        positions = first_perm[shingles >> np.uint64(64 - self.universe_bits)]
        batch_starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                shifted_perms[positions[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for i in batch_starts
            ],
            axis=0,
        )

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        indexed_bands = np.column_stack(
            [
                np.arange(self.bands),
                self.signature(shingles).reshape(self.bands, self.rows),
            ]
        )
        return rolling_hashes(indexed_bands.ravel(), self.rows + 1)[
            :: self.rows + 1
        ].astype(np.int64)

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = spaced_words(texts)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[words.ids]
        for start, stop in pairwise(words.bounds.tolist()):
            hashes = np.sort(
                rolling_hashes(
                    word_hashes[start:stop],
                    min(max(stop - start, 1), self.shingle_words),
                )
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@lru_cache(maxsize=1)
def _build_permutations(
    bits: int, shifts: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose ``[i, k]`` entry is the second at ``i + k``, with wraparound."""
    rng = np.random.RandomState(seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(1 << bits, dtype=np.uint32)) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.concatenate([second_perm, second_perm[: shifts - 1]]), shifts
    )
