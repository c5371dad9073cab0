"""Load tasks, dropdown options and batch industries from the tracker's saved API responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions.dropdowns import get_custom_field
from tallysheet.operators.industries import (
    decode_dropdown,
    get_field_options,
    log_option_count,
    with_task_industry,
)
from tallysheet.schema import INDUSTRY_FIELD
from tallysheet.sources import tracker
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import cached, new_temp_path, save_with_metrics

log = logging.getLogger(__name__)


def load_task_pages(
    task_pages: DataFrame, tasks_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the tasks from readable pages, quarantining unreadable pages in full."""
    pages = tracker.parse_pages(task_pages).withColumn(
        "body", F.when(~F.col("readable"), F.col("body"))
    )
    millis = F.when(
        F.col("date_created").rlike(r"\A[0-9]{1,13}\z"),
        F.col("date_created").cast("long"),
    )
    task_columns = (
        "fetch_id",
        "task_pos",
        "task_id",
        F.col("batch").alias("task_name"),
        "parent_id",
        "status",
        "archived",
        (
            F.expr("timestamp_ntz '1970-01-01'")
            + F.expr("interval 1 millisecond") * millis
        ).alias("created_at"),
        F.zeroifnull(F.array_size("custom_fields")).alias("field_count"),
        "custom_fields",
    )
    reason = (
        F.when(F.col("http_status") != 200, "failed")
        .otherwise("broken")
        .alias("reason")
    )
    with cached(pages):
        saved_df, task_metrics = save_with_metrics(
            tracker.explode_tasks(pages).select(*task_columns), tasks_path
        )
        unreadable_pages = pages.filter(~F.col("readable")).select(
            *task_pages.columns, reason
        )
        _, quarantine_metrics = save_with_metrics(unreadable_pages, quarantine_path)
    log.info("loaded %d tasks into %s", task_metrics["rows"], tasks_path)
    if quarantine_metrics["rows"]:
        log.warning(
            "set %d unreadable pages aside in %s",
            quarantine_metrics["rows"],
            quarantine_path,
        )
    return saved_df


def load_industry_dimension(
    task_pages: DataFrame,
    field_defs: DataFrame,
    path: str,
    field_id: str = INDUSTRY_FIELD,
) -> DataFrame:
    """Write and return one ``(batch, industry)`` row per listed task; batches are not deduplicated."""
    log_option_count(field_defs, field_id)
    with cached(tracker.parse_pages(task_pages).select("readable", "tasks")) as pages:
        if unreadable_count := pages.agg(F.count_if(~F.col("readable"))).first()[0]:
            log.warning(
                "skipped %d unreadable task pages; their batches may lack an industry",
                unreadable_count,
            )
        tasks = with_task_industry(tracker.explode_tasks(pages), field_defs, field_id)
        saved_df, metrics = save_with_metrics(tasks.select("batch", "industry"), path)
    log.info("stored the industry of %d tasks in %s", metrics["rows"], path)
    return saved_df


def explode_dropdown_options(field_defs: DataFrame) -> DataFrame:
    """Return one row per dropdown option in each field's first definition, with its zero-based position."""
    return (
        get_field_options(field_defs)
        .select(
            "field_id",
            "option_names",
            F.posexplode("option_ids").alias("pos", "option_id"),
        )
        .select(
            "field_id",
            "pos",
            "option_id",
            F.get("option_names", "pos").alias("option_name"),
        )
    )


def decode_all_dropdowns(tasks: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Return one decoded row per task and dropdown field, including fields missing from the task.

    Dropdown fields are tracker configuration, so their number stays small regardless of the task count.
    """
    dropdowns = get_field_options(field_defs).filter(F.col("field_type") == "drop_down")
    field_ids = dropdowns.agg(F.collect_list("field_id")).scalar()
    fields = tasks.withColumn("field_id", F.explode(field_ids)).select(
        "fetch_id",
        "task_pos",
        "field_id",
        get_custom_field(F.col("field_id")).alias("field"),
    )
    return decode_dropdown(fields, field_defs)


def ingest_task_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the saved pages into a task table, quarantining failed and malformed pages."""
    base_path = new_temp_path(spark, "tracker")
    tasks = load_task_pages(
        SourceTables(spark, sf_dir).task_pages,
        f"{base_path}/tasks",
        f"{base_path}/quarantine",
    )
    return tasks.drop("custom_fields")


def industry_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the batch-to-industry table from the saved task pages and field definitions."""
    tables = SourceTables(spark, sf_dir)
    return load_industry_dimension(
        tables.task_pages, tables.field_defs, new_temp_path(spark, "industries")
    )


def ingest_dropdown_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the field definitions in the tracker's JSON format, read them back and list their options."""
    path = new_temp_path(spark, "field-definitions")
    tracker.write_field_file(SourceTables(spark, sf_dir).field_defs, path)
    return explode_dropdown_options(tracker.read_field_file(spark, path))


def decode_task_dropdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve every task's dropdown fields to their labels, regardless of how the tracker encoded them."""
    tables = SourceTables(spark, sf_dir)
    return decode_all_dropdowns(tables.tasks, tables.field_defs)
