"""An exact similarity join of strings within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.operators.joins import no_broadcast


def find_pairs_within_one_edit(typed_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return every ``(typed, known, distance)`` with an edit distance of 0 or 1.

    Each input has one column of distinct strings, named ``typed`` and ``known`` respectively. Two strings one
    edit apart become equal when at most one character is deleted from each. Both sides are therefore joined on
    the hashes of these deletion variants, and only the resulting candidate pairs are compared. The number of
    strings that can share a variant is bounded by their length and alphabet, not by the row count.
    """
    matches_df = _hash_deletion_variants(typed_df, "typed").join(
        no_broadcast(_hash_deletion_variants(known_df, "known")), "variant"
    )
    candidates_df = matches_df.drop("variant").distinct()
    return (
        candidates_df.join(
            typed_df.withColumn("typed_id", F.xxhash64("typed")), "typed_id"
        )
        .join(known_df.withColumn("known_id", F.xxhash64("known")), "known_id")
        .select(
            "typed",
            "known",
            F.levenshtein("typed", "known", threshold=1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def _hash_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Hash each string and its single-character deletions. The position past the end yields the original string."""
    text, position = F.col(column), F.col("place")
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    return (
        df.withColumn(f"{column}_id", F.xxhash64(text))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .select(f"{column}_id", F.xxhash64(variant).alias("variant"))
    )
