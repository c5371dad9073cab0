"""Arithmetic helpers for hour totals and ratios."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour totals within this tolerance of zero are treated as floating-point error.
ZERO_TOLERANCE = 1e-6


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(F.col, columns))


def is_infinite(value: Column) -> Column:
    return F.abs(value) == math.inf


def finite_sql(expr: str) -> str:
    """Build a SQL expression that replaces infinite and NaN values with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def finite_or_null(column: str) -> Column:
    return F.expr(finite_sql(f"`{column}`"))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator exceeds ``ZERO_TOLERANCE``."""
    return F.when(denominator > ZERO_TOLERANCE, numerator / denominator)


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def hours(*activities: str) -> list[Column]:
    """Return aggregates that sum ``<activity>_min`` into ``<activity>_hours``, dividing once per group."""
    return [F.expr(f"sum({name}_min) / 60 AS {name}_hours") for name in activities]


def minutes_to_hours(*activities: str) -> list[Column]:
    """Convert ``<activity>_min`` to ``<activity>_hours`` for each row."""
    return [F.expr(f"{name}_min / 60 AS {name}_hours") for name in activities]


def count_distinct_non_blank(column: str) -> Column:
    """Return the exact count of distinct non-blank values in a group."""
    return F.count_distinct(F.nullif(column, F.lit("")))
