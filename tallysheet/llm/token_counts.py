"""Token counting for a unigram tokenizer, using the Viterbi algorithm without materialising the tokens."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.pieces import WORD_START, Lattice, Vocabulary, iter_lattices
from tallysheet.llm.tasks import map_texts
from tallysheet.llm.words import WordCache, Words, offsets


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, without a shuffle. See :func:`token_count` for tie-breaking.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows and null ids are counted
    like any other row, extra columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    n_bytes = F.zeroifnull(F.octet_length(text)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count(text, vocabulary).alias("n_tokens"),
    )


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of pieces in the highest-scoring segmentation, excluding BOS and EOS tokens.

    Follows unigram tokenizer semantics and applies the model's text normalisation. Ties between paths to a position
    are broken by the longest final piece. An out-of-vocabulary character counts as one token per byte or, if the model
    has no byte tokens, is merged with adjacent unknown characters into one token. Scores are summed without rounding.
    For a BPE model the same algorithm runs on its pieces, which only approximates the count from applying its merges.
    """

    def count_chunk_tokens(chunks):
        cache = WordCache(partial(_count_tokens_per_word, vocabulary))
        for texts in chunks:
            words = _split_at_word_starts(
                pa.array(
                    map(vocabulary.processor.normalize, texts.to_pylist()), pa.string()
                )
            )
            yield pa.array(words.totals(cache.values(words)))

    return map_texts(count_chunk_tokens, "long", text)


def _split_at_word_starts(texts: pa.Array) -> Words:
    """Split normalised texts before each run of word-start markers, keeping every byte. Expects an unsliced array."""
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    marker = WORD_START.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-1) != len(marker)]] = (
        is_boundary[marker_offsets[:1]]
    ) = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _count_tokens_per_word(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    counts = np.zeros(len(words), np.int64)
    for word_indices, lattice in iter_lattices(vocabulary, words, prefix=""):
        np.add.at(counts, word_indices, _viterbi_path_lengths(vocabulary, lattice))
    return counts


def _viterbi_path_lengths(vocabulary: Vocabulary, lattice: Lattice) -> np.ndarray:
    """Return the token count of each word's best path. Counts are tracked per node, so no backtracking is needed."""
    best_scores = np.zeros(lattice.nodes)
    path_lengths = np.zeros(lattice.nodes, np.int64)
    ends_in_unknown = np.zeros(lattice.nodes, bool)
    is_unknown = vocabulary.is_fallback & (not vocabulary.has_byte_tokens)
    for edges, node_offsets in lattice.layers():
        sources = lattice.sources[edges]
        targets = lattice.targets[edges]
        pieces = lattice.pieces[edges]
        nodes = targets[node_offsets]
        path_scores = best_scores[sources] + vocabulary.scores[pieces]
        best_scores[nodes] = np.maximum.reduceat(path_scores, node_offsets)
        tied_edges = (path_scores == best_scores[targets]).nonzero()[0]
        best_edges = tied_edges[tied_edges.searchsorted(node_offsets)]
        ends_in_unknown[nodes] = best_is_unknown = is_unknown[pieces[best_edges]]
        path_lengths[nodes] = path_lengths[sources[best_edges]] + ~(
            best_is_unknown & ends_in_unknown[sources[best_edges]]
        )
    return path_lengths[lattice.ends]
