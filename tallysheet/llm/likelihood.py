"""Text likelihood under a unigram subword language model, marginalised over all segmentations.

A word-level model with add-one smoothing serves as the baseline. Both models split a text into words, lowercase
ASCII letters, and append one end-of-sequence (EOS) token.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.pieces import (
    Vocabulary,
    fit_piece_counts,
    log_normalise,
    marginal_log_probabilities,
)
from tallysheet.llm.sizing import BROADCAST_BYTES
from tallysheet.llm.tasks import map_batches, map_texts
from tallysheet.llm.words import count_words, offsets, spaced_words
from tallysheet.operators.joins import no_broadcast, lookup
from tallysheet.sources.workspace import Scratch, materialize, save_with_metrics

# Size of a broadcast entry excluding the word itself: an offset, a count and two log probabilities.
_ENTRY_OVERHEAD_BYTES = 28
_WORD_TOTALS_SCHEMA = "n_words long, n_known long, log_counts double, score double, vocabulary_score double, rare array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``log_weights`` has two rows, the adapted and the original weights, with EOS last in each."""

    vocabulary: Vocabulary
    log_weights: np.ndarray
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, location: str, *, steps: int = 2
) -> LanguageModel:
    """Write the corpus word counts to ``location`` and adapt the vocabulary's scores to them.

    The set of pieces is fixed, and ``steps=0`` also leaves their scores unchanged. Duplicate rows are each counted,
    and a null text contributes only an EOS token. With empty input, the model relies on the vocabulary's scores alone.
    """
    counts_df = count_words(docs, F.lit(0), spaced_words)
    word_counts, metrics = save_with_metrics(
        counts_df, location, words=F.zeroifnull(F.sum("count"))
    )
    n_texts = docs.count()
    adapted, original = (
        fit_piece_counts(word_counts, vocabulary, 1, n_steps)[0]
        for n_steps in (steps, 0)
    )
    log_weights = log_normalise(
        np.array(
            [np.append(adapted, n_texts + 1 if steps else 1), np.append(original, 1)]
        )
    )
    n_tokens = metrics["words"] + n_texts
    n_distinct = metrics["rows"] + (n_texts > 0)
    return LanguageModel(
        vocabulary, log_weights, word_counts, n_texts, n_tokens, n_distinct
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, *, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, vocabulary_score)`` for every row, scores in log10.

    ``score`` is the marginal likelihood under the adapted weights, ``vocabulary_score`` uses the original weights,
    and ``base_score`` comes from the word-level baseline. ``n_known`` counts the tokens seen in training. A null
    or empty text is scored as a single EOS token, and long texts do not underflow. Duplicate rows and null ids are
    scored normally, extra columns are ignored, and empty input returns no rows.

    The most frequent words are broadcast, up to ``broadcast_bytes``, to keep hot keys out of the shuffle. Counts
    for the remaining words are looked up with a join, so the limit does not affect the results.
    """
    with Scratch(docs.sparkSession) as scratch:
        sums_df = docs.select(
            "doc_id", _sum_word_scores(model, broadcast_bytes).alias("sums")
        )
        doc_totals = scratch.keep(
            sums_df.select(
                "doc_id", "sums.*", F.monotonically_increasing_id().alias("row")
            )
        )
        rare_totals = (
            lookup(
                doc_totals.select("row", F.explode("rare").alias("word")),
                no_broadcast(model.word_counts),
                ["word"],
            )
            .groupBy("row")
            .agg(
                F.count("count").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        n_tokens = F.col("n_words") + 1
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("rare_logs")
            + F.log10(F.lit(model.n_texts + 1))
        )
        adapted_eos, original_eos = (model.log_weights[:, -1] / np.log(10)).tolist()
        scores = doc_totals.join(no_broadcast(rare_totals), "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_known") + F.zeroifnull("rare_known") + int(model.n_texts > 0)
            ).alias("n_known"),
            (
                log_counts
                - n_tokens * F.log10(F.lit(model.n_tokens + model.n_distinct + 1))
            ).alias("base_score"),
            (F.col("score") + adapted_eos).alias("score"),
            (F.col("vocabulary_score") + original_eos).alias("vocabulary_score"),
        )
        return materialize(scores, "likelihood")


def _sum_word_scores(model: LanguageModel, broadcast_bytes: int) -> Column:
    """For each text, sum the lattice scores of all words and the log counts of frequent words, and list rare words."""
    vocabulary = model.vocabulary
    log_weights = model.log_weights
    frequent_words_bc = model.word_counts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model, broadcast_bytes)
    )

    def sum_scores(batches):
        frequent_words, *columns = (
            column.combine_chunks() for column in frequent_words_bc.value.columns
        )
        counts, adapted, original = (
            np.append(column.to_numpy(), 0) for column in columns
        )
        for texts in batches:
            words = spaced_words(texts)
            indices = words.places_in(frequent_words)
            is_rare = indices < 0
            marginals = np.column_stack([adapted[indices], original[indices]])
            marginals[is_rare] = marginal_log_probabilities(
                vocabulary, log_weights, words.distinct.filter(is_rare)
            )
            n_rare = words.totals(is_rare.astype(np.int64))
            sums = {
                "n_words": words.lengths,
                "n_known": words.lengths - n_rare,
                "log_counts": words.totals(np.log10(counts[indices] + 1)),
                "score": words.totals(marginals[:, 0]) / np.log(10),
                "vocabulary_score": words.totals(marginals[:, 1]) / np.log(10),
                "rare": pa.ListArray.from_arrays(
                    offsets(n_rare), words.distinct.take(words.ids[is_rare[words.ids]])
                ),
            }
            yield pa.record_batch(sums).to_struct_array()

    return map_texts(sum_scores, _WORD_TOTALS_SCHEMA, F.col("text"))


def _collect_frequent_words(model: LanguageModel, max_bytes: int) -> pa.Table:
    """Collect the most frequent words that fit in ``max_bytes``, with their counts and marginal log probabilities."""
    vocabulary = model.vocabulary
    log_weights = model.log_weights
    entry_bytes = F.octet_length("word") + _ENTRY_OVERHEAD_BYTES
    bucket = F.floor(F.log2(F.col("count") / entry_bytes) * 4)
    histogram = sorted(
        model.word_counts.groupBy(bucket).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    )
    top_buckets = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total <= max_bytes
    ]

    def score_words(batches):
        for batch in batches:
            adapted, original = marginal_log_probabilities(
                vocabulary, log_weights, batch["word"]
            ).T
            yield {
                "word": batch["word"],
                "count": batch["count"],
                "adapted": adapted,
                "own": original,
            }

    frequent_df = model.word_counts.filter(bucket.isin(top_buckets))
    return map_batches(
        frequent_df, score_words, "word string, count long, adapted double, own double"
    ).toArrow()
