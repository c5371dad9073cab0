"""Audit the batch-to-task lookup for duplicate names, unmatched batches and likely typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import hours, sums
from tallysheet.operators.industries import first_task_per_key
from tallysheet.operators.joins import first_per_key
from tallysheet.operators.spelling import find_pairs_within_one_edit
from tallysheet.operators.timesheets import parse_assignments, parse_entries
from tallysheet.schema import NOT_SET
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch


def _aggregate_assignments_by_batch(assignments: DataFrame) -> DataFrame:
    parsed_df = parse_assignments(assignments)
    return parsed_df.groupBy("batch").agg(
        F.count("*").alias("assignment_count"), *sums("final_hours")
    )


def find_duplicate_task_names(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return batches that match multiple tasks, with the hours overcounted in reports due to join fan-out."""
    duplicates = (
        tasks.groupBy("batch")
        .agg(
            F.count("*").alias("task_count"),
            F.count_distinct("task_id").alias("distinct_tasks"),
            F.count_distinct("industry").alias("industry_count"),
        )
        .filter(F.col("task_count") > 1)
    )
    return (
        duplicates.join(_aggregate_assignments_by_batch(assignments), "batch", "left")
        .fillna(0)
        .withColumn("excess_hours", F.col("final_hours") * (F.col("task_count") - 1))
    )


def find_unmapped_batches(
    assignments: DataFrame, logs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return batches from either sheet that have no industry due to a missing task, value or dropdown option."""
    log_totals = (
        parse_entries(logs)
        .groupBy("batch")
        .agg(F.count("*").alias("entry_count"), *hours("logged"))
    )
    reason = (
        F.when(F.col("value_kind").isNull(), "no_task")
        .when(F.col("value_kind").isin("absent", "null"), "no_value")
        .otherwise("unresolved")
    )
    return (
        _aggregate_assignments_by_batch(assignments)
        .join(log_totals, "batch", "full")
        .join(
            first_task_per_key(tasks, "batch", "industry", "value_kind"),
            "batch",
            "left",
        )
        .filter(F.coalesce("industry", F.lit(NOT_SET)) == NOT_SET)
        .select(
            "batch",
            reason.alias("reason"),
            "assignment_count",
            "final_hours",
            "entry_count",
            "logged_hours",
        )
        .fillna(0)
    )


@with_scratch
def suggest_batch_names(
    assignments: DataFrame, logs: DataFrame, tasks: DataFrame, *, scratch: Scratch
) -> DataFrame:
    """Match each unmatched batch to the closest task name within edit distance 1, ignoring case and padding."""
    sheet_batches = (
        assignments.select("batch")
        .union(logs.select("batch"))
        .withColumn("is_task", F.lit(False))
    )
    names = scratch.keep(
        sheet_batches.union(tasks.select("batch", F.lit(True)))
        .filter(cells.is_non_blank("batch"))
        .groupBy("batch")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_task").alias("is_task"))
        .withColumn("spelling", cells.label("batch"))
    )
    unmatched_df = names.filter(~F.col("is_task")).withColumnRenamed(
        "spelling", "typed"
    )
    task_names = (
        names.filter("is_task")
        .groupBy(F.col("spelling").alias("known"))
        .agg(F.min("batch").alias("suggestion"), F.count("*").alias("candidate_count"))
    )
    candidates = (
        find_pairs_within_one_edit(
            unmatched_df.select("typed").distinct(), task_names.select("known")
        )
        .join(task_names, "known")
        .groupBy("typed", "distance")
        .agg(F.min("suggestion").alias("suggestion"), *sums("candidate_count"))
    )
    return (
        unmatched_df.join(
            first_per_key(candidates, ["typed"], ["distance"]), "typed", "left"
        )
        .select("batch", "suggestion", "distance", "candidate_count", "row_count")
        .fillna({"candidate_count": 0})
    )


def duplicate_task_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find batch names shared by multiple tasks and the hours overcounted in reports as a result."""
    tables = SourceTables(spark, sf_dir)
    return find_duplicate_task_names(tables.assignments, tables.industry_tasks)


def unmapped_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List batches with no industry, along with the reason and the affected hours."""
    tables = SourceTables(spark, sf_dir)
    return find_unmapped_batches(
        tables.assignments, tables.time_logs, tables.industry_tasks
    )


def batch_name_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the intended task name for each mistyped batch."""
    tables = SourceTables(spark, sf_dir)
    return suggest_batch_names(tables.assignments, tables.time_logs, tables.tasks)
