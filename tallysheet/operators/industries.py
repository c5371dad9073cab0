"""Decode the tracker's dropdown fields and assign an industry to each batch."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions.dropdowns import (
    get_custom_field,
    resolve_dropdown_label,
    json_kind,
)
from tallysheet.operators.joins import first_per_key, lookup
from tallysheet.schema import INDUSTRY_FIELD, NOT_SET

log = logging.getLogger(__name__)

LISTING_ORDER = ("fetch_id", "task_pos")


def get_field_options(field_defs: DataFrame) -> DataFrame:
    """Return each field's first definition, with its options as the arrays ``option_ids`` and ``option_names``.

    Options with a duplicate id all take the name of the last occurrence.
    """
    ids = F.col("type_config.options.id")
    names = F.col("type_config.options.name")

    def resolve_option_name(option_id, index):
        last_index = F.size(ids) - F.array_position(F.reverse(ids), option_id).cast(
            "int"
        )
        return F.get(names, F.coalesce(last_index, index))

    return first_per_key(field_defs, ["field_id"], ["def_id"]).withColumns(
        {"option_ids": ids, "option_names": F.transform(ids, resolve_option_name)}
    )


def option_count() -> Column:
    """Count the distinct non-null option ids in a row returned by :func:`get_field_options`."""
    return F.zeroifnull(
        F.array_size(F.array_distinct(F.array_compact("option_ids")))
    ).cast("long")


def log_option_count(field_defs: DataFrame, field_id: str) -> None:
    """Log how many options a dropdown has. If it has none, all ids and indices decode as ``Not Set``."""
    matching_defs = field_defs.filter(F.col("field_id") == field_id).withColumn(
        "option_ids", F.col("type_config.options.id")
    )
    count_row = matching_defs.orderBy("def_id").select(option_count()).first()
    log.info(
        "read %d options of the field %s", count_row[0] if count_row else 0, field_id
    )
    if count_row is None:
        log.warning("the tracker has no definition of the field %s", field_id)
    elif not count_row[0]:
        log.warning("the tracker's field %s has no options", field_id)


def decode_dropdown(rows: DataFrame, field_defs: DataFrame) -> DataFrame:
    """Replace ``field``, a nullable ``(id, value)`` struct, with ``value_kind`` and ``label`` columns."""
    options = get_field_options(field_defs).select(
        F.col("field_id").alias("_field_id"), "option_ids", "option_names"
    )
    value = F.col("field.value")
    value_kind = F.when(F.col("field").isNull(), "absent").otherwise(json_kind(value))
    label = resolve_dropdown_label(
        value, F.col("value_kind"), F.col("option_ids"), F.col("option_names")
    )
    return (
        rows.withColumns({"_field_id": F.col("field.id"), "value_kind": value_kind})
        .transform(lookup, options, ["_field_id"])
        .withColumn("label", F.coalesce(label, F.lit(NOT_SET)))
        .drop("field", *options.columns)
    )


def with_task_industry(
    tasks: DataFrame, field_defs: DataFrame, field_id: str = INDUSTRY_FIELD
) -> DataFrame:
    """Add each task's ``industry``, and ``value_kind``, the JSON type of the tracker's raw value."""
    tasks_with_field = tasks.withColumn("field", get_custom_field(F.lit(field_id)))
    return decode_dropdown(tasks_with_field, field_defs).withColumnRenamed(
        "label", "industry"
    )


def first_task_per_key(tasks: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the given columns of the first listed task for each non-null value of ``key``."""
    projected = tasks.filter(F.col(key).isNotNull()).select(
        key, *columns, *LISTING_ORDER
    )
    return first_per_key(projected, [key], LISTING_ORDER).drop(*LISTING_ORDER)


def first_industry_per_batch(tasks: DataFrame) -> DataFrame:
    """Return one ``(batch, industry)`` row per task name, taken from the first listed task with that name."""
    return first_task_per_key(tasks, "batch", "industry")


def join_industry(
    rows: DataFrame, industries: DataFrame, block_column: str | None = None
) -> DataFrame:
    """Look up the industry by exact match on ``batch``. Any existing ``industry`` column is stale and is dropped.

    If ``rows`` is already partitioned by batch and ``block_column``, which ``industries`` must also have, it is not
    shuffled again.
    """
    rows = rows.drop("industry")
    joined = (
        rows.join(industries, ["batch", block_column], "left")
        if block_column
        else lookup(rows, industries, ["batch"])
    )
    return joined.fillna({"industry": NOT_SET})


def task_counts(tasks: DataFrame) -> DataFrame:
    """Count the tasks per batch and industry.

    Reports count an assignment once for each task whose name matches its batch. Multiplying sums by this count
    gives the same totals as joining to every task, without the join fan-out.
    """
    return tasks.groupBy("batch", "industry").agg(F.count("*").alias("task_count"))
