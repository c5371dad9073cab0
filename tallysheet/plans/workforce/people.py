"""Worker directory and identity resolution from ids and names entered manually on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import count_distinct_non_blank, sums
from tallysheet.operators.columns import add_missing_columns, convert
from tallysheet.operators.joins import lookup, stack
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.plans.analytics.logged import compare_logged_to_assigned
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch


def build_worker_directory(assignments: DataFrame) -> DataFrame:
    """Return one record per raw worker id. ``is_remote`` and ``dl`` come from the latest assignment."""
    parsed = parse_assignments(assignments.filter(cells.is_non_blank("worker_id")))
    name_counts = parsed.groupBy("worker_id", "worker_name").agg(
        F.count("*").alias("assignment_count")
    )
    latest = F.max(
        F.when(
            F.col("first_day").isNotNull(),
            F.struct("start_at", "row_id", "is_remote", "dl"),
        )
    )
    worker_stats = parsed.groupBy("worker_id").agg(
        F.count("*").alias("assignment_count"),
        count_distinct_non_blank("batch").alias("batch_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        latest["is_remote"].alias("is_remote"),
        latest["dl"].alias("dl"),
    )
    return _get_most_frequent_names(name_counts, "worker_id").join(
        worker_stats, "worker_id"
    )


def _get_most_frequent_names(name_counts: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent trimmed name and its number of name variants. Ties go to the smallest name."""
    by_frequency = F.when(
        cells.is_non_blank("name"), F.struct(-F.col("assignment_count"), "name")
    )
    return (
        name_counts.groupBy(key, cells.trim_whitespace("worker_name").alias("name"))
        .agg(
            *sums("assignment_count"),
            F.count_if(cells.is_non_blank("worker_name")).alias("name_variants")
        )
        .groupBy(key)
        .agg(F.min(by_frequency)["name"].alias("worker_name"), *sums("name_variants"))
    )


@with_scratch
def resolve_people(
    assignments: DataFrame, logs: DataFrame, *, scratch: Scratch
) -> DataFrame:
    """Resolve each distinct raw ``(worker_id, worker_name)`` in the assignments or time logs to a person.

    Time logs have no names, so their rows get a blank one. ``matched_by`` records the matching rule:

    - ``id``: the id is the person's most frequent spelling, which is their ``person_id``;
    - ``spelling``: the id differs from ``person_id`` only in case, punctuation, spaces or leading zeros;
    - ``number``: the id has no letter prefix, and only one person has that number;
    - ``name``: the id is blank, and only one person has a name with the same words;
    - ``none``: the id is blank and the name has no unique match, so the row is unresolved.

    Ids with different numbers are never merged, even if the names match: near-identical ids and shared names
    are both common, and a false match would credit one person with another's hours.
    """
    occurrences = stack(
        assignments.select(
            "worker_id", "worker_name", F.lit(1).alias("assignment_count")
        ),
        logs.select("worker_id", F.lit(1).alias("entry_count")),
    )
    aliases = scratch.keep(
        occurrences.fillna("")
        .fillna(0)
        .groupBy("worker_id", "worker_name")
        .agg(*sums("assignment_count", "entry_count"))
        .withColumns(
            {"id_key": _normalize_worker_id(), "name_key": _normalize_worker_name()}
        )
    )
    id_number = F.nullif(F.regexp_extract("id_key", r"^\p{L}+([0-9]+)$", 1), F.lit(""))
    number_matches = _get_unambiguous_matches(
        aliases.select(id_number, "id_key"), "id_key", "number_owner"
    )
    aliases = lookup(aliases, number_matches, ["id_key"]).withColumn(
        "person", F.coalesce("number_owner", "id_key")
    )
    name_matches = _get_unambiguous_matches(
        aliases.select("name_key", "person"), "name_key", "name_owner"
    )
    aliases = lookup(aliases, name_matches, ["name_key"]).withColumn(
        "person", F.coalesce("person", "name_owner")
    )
    aliases = scratch.keep(aliases)

    usage_count = F.sum(F.col("assignment_count") + F.col("entry_count"))
    canonical_ids = (
        aliases.filter(F.col("id_key") == F.col("person"))
        .groupBy("person", "worker_id")
        .agg(usage_count.alias("uses"))
        .groupBy("person")
        .agg(
            F.min(F.struct(-F.col("uses"), "worker_id"))["worker_id"].alias("person_id")
        )
    )
    canonical_names = _get_most_frequent_names(aliases, "person").select(
        "person", F.col("worker_name").alias("person_name")
    )
    matched_by = (
        F.when(F.col("person").isNull(), "none")
        .when(F.col("worker_id") == F.col("person_id"), "id")
        .when(F.col("id_key") == F.col("person"), "spelling")
        .when(F.col("id_key").isNotNull(), "number")
        .otherwise("name")
    )
    return lookup(
        aliases, canonical_ids.join(canonical_names, "person"), ["person"]
    ).select(
        "worker_id",
        "worker_name",
        "person_id",
        "person_name",
        matched_by.alias("matched_by"),
        "assignment_count",
        "entry_count",
    )


def apply_resolved_ids(df: DataFrame, people: DataFrame) -> DataFrame:
    """Replace ``worker_id`` in assignments or time logs with the resolved person id, or blank if unresolved."""
    join_keys = ["worker_id", "worker_name"]
    prepared = convert(add_missing_columns(df, join_keys, ""), join_keys, cells.text)
    resolved = lookup(prepared, people.select(*join_keys, "person_id"), join_keys)
    return resolved.withColumn("worker_id", cells.text("person_id")).select(df.columns)


def _normalize_worker_id() -> Column:
    """Uppercase the id and strip non-alphanumeric characters and leading zeros; null if nothing remains."""
    alphanumeric = F.regexp_replace(F.upper("worker_id"), r"[^\p{L}\p{N}]+", "")
    return F.nullif(
        F.regexp_replace(alphanumeric, r"(?<![0-9])0+(?=[0-9])", ""), F.lit("")
    )


def _normalize_worker_name() -> Column:
    """Uppercase the name and sort its words; null if it has fewer than two."""
    words = F.sort_array(
        F.regexp_extract_all(F.upper("worker_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return F.when(F.size(words) > 1, F.array_join(words, " "))


def _get_unambiguous_matches(
    candidates: DataFrame, key_col: str, match_col: str
) -> DataFrame:
    """Reduce (key, candidate) pairs to one row per key with its only candidate, or null if there are several."""
    return (
        candidates.toDF(key_col, match_col)
        .dropna()
        .groupBy(key_col)
        .agg(
            F.when(F.min(match_col) == F.max(match_col), F.min(match_col)).alias(
                match_col
            )
        )
    )


def worker_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidate conflicting assignment rows into one record per worker, with a count of name variants."""
    return build_worker_directory(SourceTables(spark, sf_dir).assignments)


def resolve_worker_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve mistyped ids and name variants in the assignments and time logs to people."""
    tables = SourceTables(spark, sf_dir)
    return resolve_people(tables.assignments, tables.time_logs)


def assigned_vs_logged_by_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare credited and logged hours per batch and resolved person, so that mistyped ids still match."""
    tables = SourceTables(spark, sf_dir)
    people = resolve_people(tables.assignments, tables.time_logs)
    assignments = apply_resolved_ids(tables.assignments, people)
    logs = apply_resolved_ids(tables.time_logs, people)
    return compare_logged_to_assigned(assignments, logs).withColumnRenamed(
        "worker_id", "person_id"
    )
