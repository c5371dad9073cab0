"""Exact top-k dot-product search using a block-max inverted index."""

import numpy as np

from tallysheet.llm.words import concat_ranges


class BlockMaxIndex:
    """Inverted index over sparse rows with positive weights. A *run* is one term's postings within one block.

    The per-run maximum weights give an upper bound on the score of any row in a block. Blocks are scored in
    descending order of that bound, and pruned if it is below the current k-th best score (Ding and Suel, 2011).
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort((rows, terms))
        terms = terms[order]
        blocks = rows[order] // block_size
        self._block_size = block_size
        self._weights = weights[order]
        self._slots = (rows[order] % block_size).astype(np.int16)
        self._starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = terms[self._starts], blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows sharing a term with the query, and their scores. The lower row index wins ties."""
        starts, ends = (
            self._terms.searchsorted(terms, side) for side in ("left", "right")
        )
        runs = concat_ranges(starts, ends - starts)
        query_weights = np.repeat(weights, ends - starts)
        upper_bounds = np.bincount(
            self._blocks[runs], query_weights * self._maxima[runs]
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_rows, batch_scores = self._score_blocks(
                np.sort(pending_blocks[:batch_size]), runs, query_weights
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 2
        return rows, scores

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_positions = blocks.searchsorted(self._blocks[runs]) % len(blocks)
        in_batch = blocks[block_positions] == self._blocks[runs]
        run_sizes = self._sizes[runs[in_batch]]
        postings = concat_ranges(self._starts[runs[in_batch]], run_sizes)
        score_indices = (
            np.repeat(block_positions[in_batch], run_sizes) * self._block_size
            + self._slots[postings]
        )
        scores = np.bincount(
            score_indices,
            np.repeat(query_weights[in_batch], run_sizes) * self._weights[postings],
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // self._block_size] * self._block_size
            + hits % self._block_size,
            scores[hits],
        )
