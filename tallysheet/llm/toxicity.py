"""k-nearest-neighbour toxicity classification using exact TF-IDF cosine similarity.

Toxicity usually comes from a few words, which barely affect a cosine computed over all words. Features are therefore
restricted to terms associated with the toxic label, as is standard for nearest-neighbour text classification (Yang and
Pedersen, 1997). A term is a lowercased word with punctuation removed.
"""

from dataclasses import dataclass, replace
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.block_max import BlockMaxIndex
from tallysheet.llm.minhash import CirculantMinHash
from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.tasks import map_batches, map_texts
from tallysheet.llm.words import count_words, offsets, plain_words
from tallysheet.sources.workspace import Scratch

# Weight of a non-toxic pseudo-neighbour, which limits the influence of a few distant toxic neighbours.
_VOTE_SMOOTHING = 0.25


@dataclass(frozen=True)
class TermSelectionConfig:
    """Feature selection settings: keep the ``max_terms`` most significant terms that exceed ``min_odds_ratio``.

    Significance is measured by a G-test, with a Benjamini-Hochberg cutoff at ``false_discovery_rate``.
    """

    max_terms: int = 20_000
    min_odds_ratio: float = 3.0
    false_discovery_rate: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model. Rows of ``index`` align with rows of ``examples``, which holds ``(doc_id, digest, toxic)``."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    examples: pa.RecordBatch
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 200_000,
    max_postings: int = 2_000_000,
    term_selection: TermSelectionConfig = TermSelectionConfig(),
) -> ToxicityModel:
    """Index the documents that have a ``(doc_id, toxic)`` row in ``labels``. Document frequencies cover all ``docs``.

    The model is broadcast, so it is fitted on a hash-based sample of at most ``max_examples`` labels and
    ``max_postings`` postings. Null ids and labels are ignored. Duplicate texts and repeated labels are merged into
    one example with the mean label, and near duplicates in the same class are dropped. If there are no examples,
    every score is 0.5.

    Votes are calibrated by Platt scaling on leave-one-out predictions.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = labels.select("doc_id", F.col("toxic").cast("double")).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
        doc_labels = broadcast_if_small(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
            scratch.new_location(),
        )
        texts = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest")
        )
        deduped_labels = broadcast_if_small(
            _deduplicate_examples(texts.join(doc_labels, "doc_id"), scratch),
            scratch.new_location(),
        )

        def join_labels(df: DataFrame) -> DataFrame:
            return df.join(deduped_labels, ["digest", "doc_id"]).dropDuplicates(
                ["digest"]
            )

        terms = _select_discriminative_terms(
            join_labels(texts), deduped_labels, term_selection, scratch
        )
        term_counts = texts.select(
            "doc_id", "digest", _term_counts_column(terms).alias("found")
        )
        term_counts, metrics = scratch.keep_measured(
            term_counts.select("doc_id", "digest", "found.*")
        )
        docs_per_term = (
            term_counts.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_frequencies = np.bincount(
            docs_per_term["term"].to_numpy(),
            docs_per_term["count"].to_numpy(),
            len(terms),
        )
        idf = np.log((metrics["rows"] + 1) / (doc_frequencies + 1)) + 1

        examples = scratch.keep(join_labels(term_counts))
        cumulative_postings = F.sum(F.size("terms")).over(Window.orderBy("digest"))
        indexable = examples.filter(F.size("terms") > 0).withColumn(
            "postings", cumulative_postings
        )
        model = _build_model(
            indexable.filter(F.col("postings") <= max_postings).toArrow(),
            terms,
            idf,
            neighbours,
        )
        return replace(model, calibration=_calibrate(examples, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, vote, evidence)`` for every row, using only its text and without a shuffle.

    ``evidence`` lists the nearest examples as ``(example_id, cosine, toxic)``, nearest first, with ties broken by
    text content. Neighbours are weighted by squared cosine; ``vote`` is the weighted toxic fraction and ``score``
    the calibrated probability. A text with none of the model's terms, such as a null or empty one, has no neighbours
    and a vote of 0. Long texts are not truncated, duplicate rows and null ids are scored like any other row, extra
    columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunks(chunks):
        local_model = broadcast_model.value
        for texts in chunks:
            text_indices, example_rows, cosines = _find_nearest_examples(
                local_model,
                _compute_term_counts(texts, local_model.terms),
                local_model.neighbours,
            )
            nearest = local_model.examples.take(example_rows)
            evidence = pa.record_batch(
                {
                    "example_id": nearest["doc_id"],
                    "cosine": cosines,
                    "toxic": nearest["toxic"],
                }
            )
            list_offsets = offsets(np.bincount(text_indices, minlength=len(texts)))
            columns = {
                "vote": _compute_weighted_votes(
                    text_indices, cosines, nearest["toxic"].to_numpy(), len(texts)
                ),
                "evidence": pa.ListArray.from_arrays(
                    list_offsets, evidence.to_struct_array()
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    result_schema = "vote double, evidence array<struct<example_id: long, cosine: double, toxic: double>>"
    predictions = docs.select(
        "doc_id", map_texts(score_chunks, result_schema, F.col("text")).alias("verdict")
    )
    intercept, slope = model.calibration
    score = 1 / (1 + F.exp(-(intercept + slope * F.col("verdict.vote"))))
    return predictions.select("doc_id", score.alias("score"), "verdict.*")


def _is_toxic() -> Column:
    return F.col("toxic") >= 0.5


def _deduplicate_examples(labelled_texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(digest, doc_id, toxic)`` for texts with the lowest digest of their class in all their MinHash buckets.

    Without this, many near duplicates of one toxic text would make all of its words look discriminative.
    """
    buckets = CirculantMinHash(bands=16, rows=3, universe_bits=18).sketch(
        F.col("text")
    )["buckets"]
    texts = labelled_texts.select(
        "digest", "doc_id", "toxic", buckets.alias("buckets")
    ).groupBy("digest", "buckets")
    texts = scratch.keep(
        texts.agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))
    )
    bucket_minima = texts.select("*", F.explode("buckets").alias("bucket")).groupBy(
        "bucket", _is_toxic()
    )
    bucket_minima = (
        bucket_minima.agg(F.min("digest").alias("digest")).groupBy("digest").count()
    )
    is_min_in_all_buckets = F.zeroifnull("count") == F.size("buckets")
    return (
        texts.join(bucket_minima, "digest", "left")
        .filter(is_min_in_all_buckets)
        .select("digest", "doc_id", "toxic")
    )


def _select_discriminative_terms(
    texts: DataFrame, labels: DataFrame, config: TermSelectionConfig, scratch: Scratch
) -> pa.Array:
    n_texts, n_toxic = labels.agg(F.count("*"), F.count_if(_is_toxic())).first()
    toxic, total = F.col("toxic"), F.col("total")
    counts = (
        count_words(texts, _is_toxic(), plain_words, once_per_text=True)
        .groupBy("word")
        .agg(
            F.sum(F.col("group") * F.col("count")).alias("toxic"),
            F.sum("count").alias("total"),
        )
    )
    counts, metrics = scratch.keep_measured(counts.filter(total > 1))

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    g_statistic = 2 * (
        log_likelihood(toxic, total)
        + log_likelihood(n_toxic - toxic, n_texts - total)
        - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    exceeds_odds_ratio = (
        toxic * (n_texts - n_toxic) > config.min_odds_ratio * (total - toxic) * n_toxic
    )
    candidates = counts.filter(exceeds_odds_ratio).select(
        "word", g_statistic.alias("g")
    )
    top_terms = (
        candidates.orderBy(F.desc("g"), "word").limit(config.max_terms).collect()
    )
    significant_ranks = [
        rank
        for rank, row in enumerate(top_terms, start=1)
        if erfc(sqrt(max(row.g, 0) / 2)) / 2
        <= config.false_discovery_rate * rank / metrics["rows"]
    ]
    return pa.array(
        [row.word for row in top_terms[: max(significant_ranks, default=0)]],
        pa.string(),
    )


def _term_counts_column(terms: pa.Array) -> Column:
    def count_terms(chunks):
        return (
            _compute_term_counts(texts, terms).to_struct_array() for texts in chunks
        )

    return map_texts(
        count_terms, "terms array<long>, counts array<long>", F.col("text")
    )


def _compute_term_counts(texts: pa.Array, terms: pa.Array) -> pa.RecordBatch:
    """Return each text's term ids in ascending order (``terms``) and their frequencies (``counts``)."""
    words = plain_words(texts)
    stride = max(len(terms), 1)
    term_ids = words.places_in(terms)[words.ids]
    keys, counts = np.unique(
        (words.owners * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    list_offsets = keys.searchsorted(np.arange(len(texts) + 1) * stride)
    columns = {"terms": keys % stride, "counts": counts}
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays(list_offsets, values)
            for name, values in columns.items()
        }
    )


def _compute_tfidf_vectors(
    term_counts: pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors as ``(rows, term_ids, weights)``, using sublinear term frequencies."""
    rows = np.repeat(
        np.arange(len(term_counts)),
        pc.list_value_length(term_counts["terms"]).to_numpy(),
    )
    term_ids = term_counts["terms"].flatten().to_numpy()
    weights = (1 + np.log(term_counts["counts"].flatten().to_numpy())) * idf[term_ids]
    return rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _build_model(
    examples: pa.Table, terms: pa.Array, idf: np.ndarray, neighbours: int
) -> ToxicityModel:
    """Build the model, clustering examples by their highest-weighted term to keep the block-max bounds tight."""
    examples = pa.record_batch(
        {name: examples[name].combine_chunks() for name in examples.column_names}
    )
    rows, term_ids, weights = _compute_tfidf_vectors(examples, idf)
    top_entries = np.lexsort((-weights, rows))[
        rows.searchsorted(np.arange(len(examples)))
    ]
    examples = examples.take(
        np.lexsort((examples["digest"], -weights[top_entries], term_ids[top_entries]))
    )
    index = BlockMaxIndex(*_compute_tfidf_vectors(examples, idf))
    return ToxicityModel(
        terms, idf, index, examples.select(["doc_id", "digest", "toxic"]), neighbours
    )


def _find_nearest_examples(
    model: ToxicityModel, term_counts: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, example rows and cosines of each text's top ``k`` examples, by text and descending cosine."""
    text_indices, term_ids, weights = _compute_tfidf_vectors(term_counts, model.idf)
    results = [(text_indices[:0], text_indices[:0], weights[:0])]
    for text_index, start, size in zip(
        *np.unique(text_indices, return_index=True, return_counts=True)
    ):
        example_rows, cosines = model.index.search(
            term_ids[start : start + size], weights[start : start + size], k
        )
        results.append((np.full(len(example_rows), text_index), example_rows, cosines))
    return tuple(map(np.concatenate, zip(*results)))


def _compute_weighted_votes(
    text_indices: np.ndarray, cosines: np.ndarray, toxic: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, cosines**2 * toxic, n_texts) / (
        np.bincount(text_indices, cosines**2, n_texts) + _VOTE_SMOOTHING
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Return the Platt scaling intercept and slope, fitted to a histogram of leave-one-out votes."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_votes(batches):
        local_model = broadcast_model.value
        for batch in batches:
            text_indices, example_rows, cosines = _find_nearest_examples(
                local_model, batch, local_model.neighbours + 1
            )
            non_self = np.flatnonzero(
                local_model.examples["digest"].to_numpy()[example_rows]
                != batch["digest"].to_numpy()[text_indices]
            )
            top_k = non_self[
                np.arange(len(non_self))
                - text_indices[non_self].searchsorted(text_indices[non_self])
                < local_model.neighbours
            ]
            toxic = local_model.examples["toxic"].to_numpy()[example_rows[top_k]]
            yield {
                "vote": _compute_weighted_votes(
                    text_indices[top_k], cosines[top_k], toxic, len(batch)
                ).round(3),
                "toxic": batch["toxic"],
            }

    repartitioned_df = examples.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    votes_df = map_batches(
        repartitioned_df, compute_leave_one_out_votes, "vote double, toxic double"
    )
    histogram = sorted(
        votes_df.groupBy("vote")
        .agg(F.sum("toxic"), F.sum(1 - F.col("toxic")))
        .collect()
    )
    broadcast_model.destroy()
    votes, positives, negatives = np.array(histogram).reshape(-1, 3).T
    # Platt's label smoothing keeps the coefficients finite when the votes separate the classes perfectly.
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([np.ones_like(votes), votes])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * (
            (positives + negatives) * probs * (1 - probs)
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (targets - (positives + negatives) * probs) - 1e-3 * coefs,
        )
        coefs += step / max(1, np.abs(step).max())
    return tuple(coefs.tolist())
