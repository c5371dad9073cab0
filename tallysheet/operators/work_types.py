"""Pivot the free-text work types of a sheet into columns."""

import json
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import finite_sql

# Display headers for the common work types. Any other type uses its own name as the header.
WORK_TYPE_HEADERS = {
    "ANNOTATION": "Annotation Hours",
    "QC": "QC Hours",
    "TRACKING": "Tracking Hours",
}

_COLUMN_PREFIX = "type_"


def work_type() -> Column:
    """Return the work type upper-cased but not trimmed, so ``'QC '`` is distinct from ``'QC'``."""
    return F.upper(cells.text("work_type"))


def collect_work_types(assignments: DataFrame) -> list[str]:
    """Collect the distinct work types in the sheet, sorted by code point.

    Each type becomes a column, so exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    max_values = int(assignments.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    type_rows = (
        assignments.select(work_type().alias("type"))
        .distinct()
        .orderBy("type")
        .limit(max_values + 1)
        .collect()
    )
    if len(type_rows) > max_values:
        raise ValueError(
            f"more than {max_values} work types; clean the column or raise spark.sql.pivotMaxValues"
        )
    return [row.type for row in type_rows]


def hours_by_type() -> Column:
    """Return an aggregate that maps ``work_type`` to ``final_hours``. Rows must already be aggregated by type."""
    return F.map_from_entries(F.collect_list(F.struct("work_type", "final_hours")))


def to_zero_filled_array(hours: Column, types: Sequence[str]) -> Column:
    """Convert an hours-by-type map to a zero-filled array in ``types`` order, kept as one column through joins."""
    type_names = F.from_json(F.lit(json.dumps(list(types))), "array<string>")
    return F.transform(type_names, lambda name: F.zeroifnull(hours[name]))


def widened(
    rows: DataFrame, columns: Iterable[str], hours: str, types: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and expand the ``hours`` array into one column per type. Non-finite values become null."""
    type_exprs = [
        f"{finite_sql(f'{hours}[{index}]')} AS `{work_type_column_name(name)}`"
        for index, name in enumerate(types)
    ]
    return rows.selectExpr(*columns, *type_exprs)


def work_type_column_name(name: str) -> str:
    """Return a safe column name for a work type, even one that is blank, contains dots or matches another column."""
    return _COLUMN_PREFIX + quote(name, safe="").replace(".", "%2E")


def get_work_type_columns(wide_df: DataFrame) -> dict[str, str]:
    """Map each work type column of a wide table to its decoded work type."""
    return {
        name: unquote(name.removeprefix(_COLUMN_PREFIX))
        for name in wide_df.columns
        if name.startswith(_COLUMN_PREFIX)
    }


def work_type_header(name: str) -> str:
    return WORK_TYPE_HEADERS.get(name, name)
