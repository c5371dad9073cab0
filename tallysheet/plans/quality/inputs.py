"""Input completeness checks for sheet tab headers, task list pagination and dropdown options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions.dropdowns import get_custom_field
from tallysheet.operators.industries import (
    decode_dropdown,
    get_field_options,
    log_option_count,
    option_count,
)
from tallysheet.plans.ingest.tabs import ASSIGNMENT_TABS, LOG_TABS
from tallysheet.schema import INDUSTRY_FIELD, NOT_SET
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.tracker import PAGE_SIZE, parse_pages
from tallysheet.sources.workspace import Scratch, with_scratch


def find_header_drift(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per tab and missing, unknown or duplicate header. Column order is ignored."""
    tab_kinds = (ASSIGNMENT_TABS, LOG_TABS)
    expected_headers = F.coalesce(
        *[
            F.when(F.col("tab_kind") == k.name, F.lit(list(k.headers.values())))
            for k in tab_kinds
        ]
    )
    actual_headers = F.transform("cells", lambda cell: F.coalesce(cell, F.lit("")))
    rows = sheet_rows.filter(F.col("tab_kind").isin([kind.name for kind in tab_kinds]))
    tabs = (
        rows.groupBy("tab_id", "tab_kind")
        .agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
        .join(rows.filter(F.col("line_no") == 1), ["tab_id", "tab_kind"], "left")
        .withColumns(
            {
                "found": F.coalesce(actual_headers, F.array()),
                "expected": expected_headers,
            }
        )
    )
    problem = (
        F.when(~F.array_contains("expected", F.col("header")), "unknown")
        .when(F.col("occurrences") == 0, "missing")
        .when(F.col("occurrences") > 1, "repeated")
    )
    return (
        tabs.withColumn("header", F.explode(F.array_union("expected", "found")))
        .withColumn(
            "occurrences",
            F.size("found") - F.size(F.array_remove("found", F.col("header"))),
        )
        .select(
            "tab_id",
            "tab_kind",
            "header",
            problem.alias("problem"),
            "occurrences",
            "data_lines",
        )
        .filter(F.col("problem").isNotNull())
    )


@with_scratch
def check_listings(task_pages: DataFrame, *, scratch: Scratch) -> DataFrame:
    """Check, per task list, that every page from page 0 through the first partial page was read.

    A page with fewer than ``PAGE_SIZE`` tasks ends pagination, regardless of its ``last_page`` flag.
    """
    parsed_pages = parse_pages(task_pages).select(
        "list_id", "page_no", "readable", F.col("tasks.id").alias("ids")
    )
    pages = scratch.keep(parsed_pages)

    task_count = F.zeroifnull(F.array_size("ids"))
    response_stats = pages.groupBy("list_id").agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.sum(task_count).alias("task_count"),
        F.min(
            F.when(F.col("readable") & (task_count < PAGE_SIZE), F.col("page_no"))
        ).alias("end_page"),
    )
    distinct_task_counts = (
        pages.select("list_id", F.explode_outer("ids").alias("task_id"))
        .groupBy("list_id")
        .agg(F.count_distinct("task_id").alias("distinct_tasks"))
    )
    return (
        response_stats.join(distinct_task_counts, "list_id")
        .join(_find_first_missing_pages(pages), "list_id")
        .select(
            "list_id",
            "responses",
            "unreadable",
            "task_count",
            "distinct_tasks",
            "end_page",
            "first_gap",
            F.coalesce(F.col("end_page") < F.col("first_gap"), F.lit(False)).alias(
                "is_complete"
            ),
        )
    )


def _find_first_missing_pages(pages: DataFrame) -> DataFrame:
    """Return the first missing or unreadable page number of each task list.

    That page is either page 0 or directly follows a saved page, so no sort is needed.
    """
    page_no = F.col("page_no").cast("long")
    return (
        pages.withColumn(
            "candidate", F.explode(F.array(F.lit(0), page_no, page_no + 1))
        )
        .groupBy("list_id", "candidate")
        .agg(
            F.bool_or(F.col("readable") & (F.col("candidate") == page_no)).alias(
                "was_read"
            )
        )
        .filter((F.col("candidate") >= 0) & ~F.col("was_read"))
        .groupBy("list_id")
        .agg(F.min("candidate").cast("int").alias("first_gap"))
    )


def audit_dropdowns(
    tasks: DataFrame, field_defs: DataFrame, industry_field: str = INDUSTRY_FIELD
) -> DataFrame:
    """Count each dropdown field's options and the task values that do not resolve to a label.

    The industry field is always included, even if it is undefined or not a dropdown.
    """
    log_option_count(field_defs, industry_field)
    definitions = get_field_options(field_defs).join(
        field_defs.groupBy("field_id").count(), "field_id"
    )
    audited_fields = definitions.filter(F.col("field_type") == "drop_down").select(
        "field_id"
    )
    audited_fields = audited_fields.union(
        field_defs.sparkSession.range(1).select(F.lit(industry_field))
    ).distinct()
    # Use explode_outer: with explode, Spark would infer a filter that re-parses every page.
    task_fields = tasks.select(
        F.explode_outer(F.array_distinct("custom_fields.id")).alias("field_id"),
        "custom_fields",
    )
    has_value = ~F.col("value_kind").isin("absent", "null")
    value_counts = (
        decode_dropdown(
            task_fields.select(
                "field_id", get_custom_field(F.col("field_id")).alias("field")
            ),
            field_defs,
        )
        .groupBy("field_id")
        .agg(
            F.count_if(has_value).alias("values"),
            F.count_if(has_value & (F.col("label") == NOT_SET)).alias("lost"),
        )
    )
    status = (
        F.when(F.col("count").isNull(), "undefined")
        .when(option_count() == 0, "no_options")
        .otherwise("loaded")
    )
    return (
        audited_fields.join(definitions, "field_id", "left")
        .join(value_counts, "field_id", "left")
        .select(
            "field_id",
            status.alias("status"),
            F.zeroifnull("count").alias("definition_count"),
            option_count().alias("option_count"),
            F.zeroifnull("values").alias("value_count"),
            F.zeroifnull("lost").alias("unresolved_count"),
        )
    )


def dropdown_field_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each dropdown's options and the task values that silently default to ``Not Set``."""
    tables = SourceTables(spark, sf_dir)
    return audit_dropdowns(tables.tasks, tables.field_defs)


def sheet_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the tabs in which a mistyped header silently yields blanks or zeros."""
    return find_header_drift(SourceTables(spark, sf_dir).sheet_rows)


def task_listing_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether pagination completed for each task list."""
    return check_listings(SourceTables(spark, sf_dir).task_pages)
