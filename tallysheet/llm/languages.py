"""Language identification using one subword unigram model per language over a fixed, shared vocabulary."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.expressions import let
from tallysheet.llm.pieces import (
    Vocabulary,
    fit_piece_counts,
    log_normalise,
    marginal_log_probabilities,
)
from tallysheet.llm.tasks import map_texts
from tallysheet.llm.words import WordCache, count_words, plain_words
from tallysheet.sources.workspace import Scratch

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model holding ``log_weights[language, piece]`` and ``log_priors[language]``, sorted by language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_weights: np.ndarray
    log_priors: np.ndarray


def fit_language_identifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    texts_per_language: int = 5_000,
    steps: int = 3,
) -> LanguageIdentifier:
    """Fit subword probabilities for each ``lang``, ignoring rows with a null label or no letters.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many using a hash of the
    text. Priors are computed before sampling. The model is broadcast to every task, so more than ``MAX_LANGUAGES``
    distinct labels raise a ``ValueError``.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).select("lang", "text")
    lang_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def lookup_by_lang(values: list, data_type: str) -> Column:
        langs = F.lit([lang for lang, _ in lang_counts]).cast("array<string>")
        return F.map_from_arrays(langs, F.lit(values).cast(f"array<{data_type}>"))[
            F.col("lang")
        ]

    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sample_df = labelled_df.filter(
        uniform_hash
        < lookup_by_lang(
            [texts_per_language / count for _, count in lang_counts], "double"
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        word_counts = scratch.keep(
            count_words(
                sample_df,
                lookup_by_lang(list(range(len(lang_counts))), "int"),
                plain_words,
            )
        )
        log_weights = log_normalise(
            fit_piece_counts(word_counts, vocabulary, len(lang_counts), steps)
        )
    log_priors = log_normalise(np.array([count for _, count in lang_counts], float))
    return LanguageIdentifier(
        vocabulary, [lang for lang, _ in lang_counts], log_weights, log_priors
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, share)`` for every row, using only its text and without a shuffle.

    A language's likelihood is marginalized over all segmentations of the text's words, excluding numbers. ``score``
    is the posterior probability of the most likely language, with ties broken alphabetically. ``share`` is that
    language's mean per-word posterior, which helps detect mixed-language texts.

    Null and letterless texts are labelled ``und`` with both values 0, as is every text if the model has no languages.
    Long texts are processed in full, duplicate rows and null ids are scored like any other, extra columns are
    ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _predict_language(docs, identifier).alias("best")
    ).select("doc_id", "best.*")


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = 0.65,
    min_share: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that meet both thresholds for a ``wanted`` language (any by default), preserving all columns.

    Rows are evaluated independently, so duplicates are kept or dropped together. Null, empty and letterless texts
    are always dropped. If the model has no languages and ``wanted`` is not set, all other rows are kept.
    """
    if not identifier.languages and wanted is None:
        return docs.filter(_has_letter(F.col("text")))
    allowed_langs = [
        lang
        for lang in (identifier.languages if wanted is None else wanted)
        if lang != UNDETERMINED_LANGUAGE
    ]

    def is_accepted(pred: Column) -> Column:
        return (
            pred.lang_pred.isin(allowed_langs)
            & (pred.score >= min_score)
            & (pred.share >= min_share)
        )

    return docs.filter(let(_predict_language(docs, identifier), is_accepted))


def _compute_posteriors(log_joint: np.ndarray) -> np.ndarray:
    unnormalised = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return unnormalised / unnormalised.sum(axis=1, keepdims=True)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_language(docs: DataFrame, identifier: LanguageIdentifier) -> Column:
    undetermined = F.expr(
        f"struct('{UNDETERMINED_LANGUAGE}' AS lang_pred, 0D AS score, 0D AS share)"
    )
    if not identifier.languages:
        return undetermined
    broadcast_model = docs.sparkSession.sparkContext.broadcast(identifier)

    def predict(batches):
        model = broadcast_model.value
        cache = WordCache(
            partial(marginal_log_probabilities, model.vocabulary, model.log_weights)
        )
        for texts in batches:
            words = plain_words(texts)
            is_non_numeric = 1 - pc.utf8_is_numeric(words.distinct).to_numpy(
                zero_copy_only=False
            )
            marginals = cache.values(words) * is_non_numeric[:, None]
            posteriors = _compute_posteriors(
                np.column_stack(list(map(words.totals, marginals.T))) + model.log_priors
            )
            posterior_sums = np.column_stack(
                list(
                    map(words.totals, _compute_posteriors(marginals).T * is_non_numeric)
                )
            )
            best_idx = posteriors.argmax(axis=1)
            columns = {
                "lang_pred": pa.array(model.languages).take(best_idx),
                "score": posteriors.max(axis=1),
                "share": posterior_sums[np.arange(len(best_idx)), best_idx]
                / np.maximum(words.totals(is_non_numeric), 1),
            }
            yield pa.record_batch(columns).to_struct_array()

    prediction = map_texts(
        predict, "lang_pred string, score double, share double", F.col("text")
    )
    return F.when(_has_letter(F.col("text")), prediction).otherwise(undetermined)
