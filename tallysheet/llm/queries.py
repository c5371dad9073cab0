"""Queries that run each operator with its production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.llm.corpus import in_fold, read_table
from tallysheet.llm.decontamination import find_contamination
from tallysheet.llm.languages import fit_language_identifier, identify_languages
from tallysheet.llm.likelihood import fit_language_model, score_likelihood
from tallysheet.llm.mixing import MixConfig, allocate_mix, cyclic_weights
from tallysheet.llm.near_duplicates import group_near_duplicates
from tallysheet.llm.neighbours import find_nearest_neighbours
from tallysheet.llm.pieces import load_vocabulary
from tallysheet.llm.secret_scan import BASE_RULES, find_secrets
from tallysheet.llm.token_counts import count_tokens
from tallysheet.llm.toxicity import fit_toxicity_model, score_toxicity
from tallysheet.sources.workspace import Scratch

# DuckDB reference query for near_duplicate_groups, without hashing. Only for small tables with unique ids.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
lists AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list
    FROM documents
),
words AS (SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM lists),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER five_words AS shingle
    FROM words
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""


def lattice_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one of seven folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    with Scratch(spark) as scratch:
        model = fit_language_model(
            docs.filter(~held_out), load_vocabulary(), scratch.new_location()
        )
        scores = score_likelihood(docs, model)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "vocabulary_score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, holding out one of five label folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    scores = score_toxicity(
        docs,
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "vote", "evidence"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    identifier = fit_language_identifier(docs.filter(~held_out), load_vocabulary())
    return identify_languages(docs, identifier).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, allowing edits to at most 20% of an item's words."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size in bytes and in tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), load_vocabulary())


def default_mix_config() -> MixConfig:
    """Return the default mix: cyclic source weights 3, 1, 2, a 150% corpus budget and at most two copies per document."""
    return MixConfig(cyclic_weights([3, 1, 2]), scale=1.5, max_copies=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document under the default mix config."""
    allocation = allocate_mix(
        read_table(spark, sf_dir, "documents"), default_mix_config()
    )
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )
