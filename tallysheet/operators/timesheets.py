"""Typed views of the assignments and time logs. Jobs start from these; Spark parses only the columns a job uses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import row_total
from tallysheet.operators.columns import filter_not_null_no_pushdown
from tallysheet.operators.periods import with_period
from tallysheet.schema import (
    CORE_MINUTE_COLUMNS,
    MINUTE_COLUMNS,
    MEASURES,
    OTHER_MINUTE_COLUMNS,
    SHEET_COLUMNS,
)

NumberParser = Callable[[str], Column]


def parse_assignments(
    assignments: DataFrame, parse_number: NumberParser = cells.finite_number
) -> DataFrame:
    """Parse measures as numbers and other cells as text, and add the period columns and ``is_remote``.

    Any resource type other than ``REMOTE``, including blanks and typos, is treated as in-house.
    """
    parsed_columns = {
        name: parse_number(name) if name in MEASURES else cells.text(name)
        for name in SHEET_COLUMNS
    }
    parsed_columns["is_remote"] = cells.label("resource_type") == "REMOTE"
    return with_period(assignments).withColumns(parsed_columns)


def parse_dated_assignments(
    assignments: DataFrame, parse_number: NumberParser = cells.finite_number
) -> DataFrame:
    """Parse assignments and keep those that have a period."""
    return filter_not_null_no_pushdown(
        parse_assignments(assignments, parse_number), "first_day"
    )


def parse_entries(
    logs: DataFrame, parse_number: NumberParser = cells.finite_number
) -> DataFrame:
    """Parse the minute columns of time log entries as numbers, and add their subtotals and ``work_day``.

    ``core_min`` sums annotation and QA, ``other_min`` the other ten activities and ``logged_min`` all twelve.
    ``work_day`` is the date the worker entered, falling back to the submission date, or null if neither is usable.
    """
    parsed_columns = {name: parse_number(name) for name in MINUTE_COLUMNS}
    parsed_columns |= {name: cells.text(name) for name in ("batch", "worker_id")}
    parsed_columns["work_day"] = F.coalesce(
        cells.try_timestamp("work_date"), "submitted_at"
    ).cast("date")
    core_min = row_total(CORE_MINUTE_COLUMNS)
    other_min = row_total(OTHER_MINUTE_COLUMNS)
    return (
        _add_missing_date_columns(logs)
        .withColumns(parsed_columns)
        .withColumns(
            {
                "core_min": core_min,
                "other_min": other_min,
                "logged_min": core_min + other_min,
            }
        )
    )


def parse_dated_entries(logs: DataFrame) -> DataFrame:
    """Parse time log entries and keep those that have a work day."""
    return filter_not_null_no_pushdown(parse_entries(logs), "work_day")


def _add_missing_date_columns(logs: DataFrame) -> DataFrame:
    """Add missing date columns as nulls, since exported tabs of the form do not include them."""
    column_types = {"work_date": "string", "submitted_at": "timestamp_ntz"}
    existing_columns = set(logs.columns)
    return logs.withColumns(
        {
            name: F.lit(None).cast(column_types[name])
            for name in column_types
            if name not in existing_columns
        }
    )
