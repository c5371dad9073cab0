"""Subword vocabulary, segmentation lattices and EM estimation of piece weights.

No piece crosses a word boundary, so the lattice of a text is the concatenation of its word lattices. Sums and
maxima over whole texts can therefore be computed exactly with one dynamic programming pass per distinct word. Very
long words, such as encoded data or scripts without spaces, are further split into *segments* that no piece crosses.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallysheet.llm.tasks import iter_chunks, map_batches

WORD_START = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# A unigram tokenizer scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_TOKEN_PENALTY = 10.0
# This byte never occurs in valid UTF-8, so no match can cross it.
_SEPARATOR = b"\xff"
_MAX_LATTICE_BYTES = 1 << 16
_SEGMENT_CHARS = 256


class Vocabulary:
    """The UTF-8 encoded pieces of a SentencePiece model, followed by single-byte fallback pieces.

    A unigram model's ``scores`` are log probabilities and are used unchanged. A BPE model stores ranks instead,
    which are not additive, so they are converted to log probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._model = model
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        raw_scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        if any(
            re.search(f"[^{WORD_START}]{WORD_START}", piece) for piece in raw_scores
        ):
            raise ValueError("the vocabulary has pieces that span several words")

        scores = dict(
            zip(
                map(str.encode, raw_scores),
                _to_log_probabilities(np.array(list(raw_scores.values()))),
            )
        )
        unknown_score = min(scores.values()) - _UNKNOWN_TOKEN_PENALTY
        for byte in range(_SEPARATOR[0]):
            is_continuation_byte = byte >> 6 == 0b10
            scores.setdefault(
                bytes([byte]), 0.0 if is_continuation_byte else unknown_score
            )

        self.pieces = list(scores)
        self.scores = np.array(list(scores.values()))
        self.sizes = np.array([len(piece) for piece in scores], np.int32)
        self.is_fallback = np.arange(len(scores)) >= len(raw_scores)
        self.has_byte_tokens = any(map(processor.is_byte, piece_ids))
        self._characters = {piece for piece in raw_scores if len(piece) == 1}
        self._longest = max(map(len, raw_scores))
        self.automaton = ahocorasick.Automaton()
        for piece_index, piece in enumerate(scores):
            self.automaton.add_word(piece.decode("latin-1"), piece_index)
        self.automaton.make_automaton()

    def __reduce__(self):
        """Pickle only the model bytes; each worker process builds the automaton once and caches it."""
        return _cached_vocabulary, (self._model,)

    @property
    def log_probabilities(self) -> np.ndarray:
        """Normalised log probability of each piece. Fallback bytes get the probability of the rarest regular piece."""
        scores = np.where(
            self.is_fallback, self.scores[~self.is_fallback].min(), self.scores
        )
        return scores - np.logaddexp.reduce(scores)

    def segments(self, word: str) -> list[str]:
        """Split a long word at token boundaries shared by all its segmentations. Runs without one are not split."""
        boundaries, pos = [0], _SEGMENT_CHARS
        while pos < len(word):
            before = word[max(pos - self._longest, 0) : pos]
            after = word[pos : pos + self._longest]
            if self._always_ends_token(before, after):
                boundaries.append(pos)
            pos += (pos - boundaries[-1]) // _SEGMENT_CHARS or _SEGMENT_CHARS
        return [word[start:stop] for start, stop in pairwise([*boundaries, len(word)])]

    def _always_ends_token(self, before: str, after: str) -> bool:
        """Check that no token can span both strings. Without byte tokens, adjacent unknown characters may merge."""
        if not self.has_byte_tokens and before[-1] not in self._characters:
            return False
        boundary = len(before.encode())
        matches = self.automaton.iter((before + after).encode().decode("latin-1"))
        return not any(
            boundary <= last_byte < boundary + len(self.pieces[piece]) - 1
            for last_byte, piece in matches
        )


def _to_log_probabilities(scores: np.ndarray) -> list[float]:
    """Convert scores to float32 log probabilities, as in a model file, so that float64 sums and ties are exact."""
    if np.array_equal(scores, np.round(scores)):
        scores = log_normalise(1 / (1 + np.argsort(np.argsort(-scores, kind="stable"))))
    return scores.astype(np.float32).tolist()


@lru_cache(maxsize=2)
def _cached_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model on the driver, by default from ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return _cached_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte offsets and edges are Aho-Corasick piece matches.

    Edges are grouped by depth (their end offset within the word), so dynamic programming is vectorised across words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        text = _SEPARATOR.join(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ).decode("latin-1")
        last_bytes, pieces = (
            np.fromiter(chain.from_iterable(vocabulary.automaton.iter(text)), int)
            .reshape(-1, 2)
            .T
        )
        self.nodes = len(text) + 1
        self.ends = np.cumsum(sizes + 1) - 1

        node_depths = np.arange(self.nodes) - np.repeat(self.ends - sizes, sizes + 1)
        depths = node_depths.astype(np.min_scalar_type(sizes.max()))[last_bytes + 1]
        order = np.argsort(depths, kind="stable")
        self.pieces = pieces[order]
        self.targets = last_bytes[order] + 1
        self.sources = self.targets - vocabulary.sizes[self.pieces]
        self._layer_ends = np.cumsum(np.bincount(depths)).tolist()
        self._opens_node = np.diff(self.targets, prepend=-1) != 0

    def layers(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each depth's edge slice and the offsets in it of each node's incoming edges, longest piece first."""
        for start, stop in pairwise(self._layer_ends):
            yield slice(start, stop), self._opens_node[start:stop].nonzero()[0]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm: for each node, the log of the total weight of all paths from its word's start."""
        log_alpha = np.zeros(self.nodes)
        edge_weights = log_weights[self.pieces]
        for edges, node_offsets in self.layers():
            path_scores = log_alpha[self.sources[edges]] + edge_weights[edges]
            log_alpha[self.targets[edges][node_offsets]] = np.logaddexp.reduceat(
                path_scores, node_offsets
            )
        return log_alpha

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        log_alpha = self.forward(log_weights)
        edge_counts = np.exp(
            log_alpha[self.sources] + log_weights[self.pieces] - log_alpha[self.targets]
        )
        node_counts = np.zeros(self.nodes)
        node_counts[self.ends] = word_counts
        for stop, start in pairwise(reversed(self._layer_ends)):
            edge_counts[start:stop] *= node_counts[self.targets[start:stop]]
            node_counts[self.sources[start:stop]] += edge_counts[start:stop]
        return np.bincount(self.pieces, edge_counts, len(log_weights))


def iter_lattices(
    vocabulary: Vocabulary, words: pa.Array, prefix: str = WORD_START
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Prepend ``prefix`` to each word and yield size-bounded lattices, along with the word index of each end node."""
    words = pc.binary_join_element_wise(prefix, words.cast(pa.string()), "")
    is_long = pc.binary_length(words).to_numpy() > _SEGMENT_CHARS
    split_words = pa.array(
        map(vocabulary.segments, words.filter(is_long).to_pylist()),
        pa.list_(pa.string()),
    )
    segments = pa.concat_arrays([words.filter(~is_long), split_words.flatten()])
    word_indices = np.append(
        np.flatnonzero(~is_long),
        np.flatnonzero(is_long)[split_words.value_parent_indices().to_numpy()],
    )
    for chunk in iter_chunks(segments, _MAX_LATTICE_BYTES):
        yield word_indices[chunk], Lattice(vocabulary, segments[chunk])


def marginal_log_probabilities(
    vocabulary: Vocabulary, models: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return a ``[word, model]`` array of natural log probabilities, marginalised over all segmentations."""
    log_probs = np.zeros((len(words), len(models)))
    for word_indices, lattice in iter_lattices(vocabulary, words):
        for model_index, log_weights in enumerate(models):
            np.add.at(
                log_probs[:, model_index],
                word_indices,
                lattice.forward(log_weights)[lattice.ends],
            )
    return log_probs


def fit_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, n_groups: int, n_iterations: int
) -> np.ndarray:
    """Estimate smoothed ``[group, piece]`` counts from ``(group, word, count)`` rows by expectation maximisation.

    The vocabulary's distribution is both the initial estimate and a prior with a total weight of one pseudo-count per
    piece. Each iteration is one pass over the distinct words and collects only one sum per group and piece.
    """
    prior = np.tile(
        np.exp(vocabulary.log_probabilities) * len(vocabulary.pieces), (n_groups, 1)
    )
    counts = prior
    for _ in range(n_iterations):
        counts = prior + _compute_expected_counts(
            word_counts, vocabulary, log_normalise(counts)
        )
    return counts


def log_normalise(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, models: np.ndarray
) -> np.ndarray:
    broadcast_models = word_counts.sparkSession.sparkContext.broadcast(models)

    def accumulate_counts(batches):
        counts = np.zeros_like(broadcast_models.value)
        for batch in batches:
            for group in pc.unique(batch["group"]).to_pylist():
                rows = batch.filter(pc.equal(batch["group"], group))
                for word_indices, lattice in iter_lattices(vocabulary, rows["word"]):
                    counts[group] += lattice.expected_uses(
                        broadcast_models.value[group],
                        rows["count"].to_numpy()[word_indices],
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}

    partial_counts = map_batches(
        word_counts, accumulate_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_models.destroy()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), models.size
    ).reshape(models.shape)
