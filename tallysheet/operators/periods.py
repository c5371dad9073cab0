"""Operators on periods, represented by the inclusive date columns ``first_day`` and ``last_day``."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.functions.calendar import (
    inclusive_day_count,
    month_label,
    trunc_to_month,
    month_diff,
    trunc_to_week,
)
from tallysheet.functions.cells import try_timestamp
from tallysheet.operators.columns import convert


def with_period(
    rows: DataFrame, start_column: str = "start_date", end_column: str = "end_date"
) -> DataFrame:
    """Parse two date columns into ``start_at`` and ``end_at``, and derive ``first_day`` and ``last_day``.

    A missing or unparseable end defaults to the start. A period lasts one day plus one for every full 24 hours
    elapsed, so 31 January 18:00 to 1 February 06:00 is one day in January. ``first_day`` and ``last_day`` are null
    if the start is missing, unparseable or after the end.
    """
    first_day = F.when(
        F.col("start_at") <= F.col("end_at"), F.col("start_at").cast("date")
    )
    whole_days = F.extract(F.lit("day"), F.col("end_at") - F.col("start_at"))
    return (
        rows.withColumns(
            {
                "start_at": try_timestamp(start_column),
                "end_at": try_timestamp(end_column),
            }
        )
        .withColumn("end_at", F.coalesce("end_at", "start_at"))
        .withColumns(
            {"first_day": first_day, "last_day": F.date_add(first_day, whole_days)}
        )
    )


def overlaps_any_month(months: Iterable[str]) -> Column:
    """Check whether a period overlaps any of the ``yyyy-MM`` months, using one predicate per contiguous range."""
    month_ranges = defaultdict(list)
    for index, month in enumerate(sorted(months)):
        year, month_number = map(int, month.split("-"))
        month_ranges[year * 12 + month_number - index].append(month)
    predicates = [
        f"last_day >= date '{month_range[0]}' AND first_day <= last_day(date '{month_range[-1]}')"
        for month_range in month_ranges.values()
    ]
    return F.expr(" OR ".join(predicates))


def explode_months(rows: DataFrame) -> DataFrame:
    """Explode each period into one row per calendar month, adding ``month_start``. Drops rows with a null period."""
    offsets = F.sequence(F.lit(0), month_diff("first_day", "last_day"))
    return (
        rows.withColumn("_offset", F.explode(offsets))
        .withColumn("month_start", F.add_months(trunc_to_month("first_day"), "_offset"))
        .drop("_offset")
    )


def explode_weeks(rows: DataFrame) -> DataFrame:
    """Explode each period into one row per week it overlaps, with that week's Monday as ``week_start``."""
    return _explode_date_sequence(
        rows, "week_start", trunc_to_week("first_day"), days=7
    )


def expand_days(rows: DataFrame) -> DataFrame:
    """Explode each period into one row per ``day``."""
    return _explode_date_sequence(rows, "day", F.col("first_day"), days=1)


def _explode_date_sequence(
    rows: DataFrame, output_column: str, start: Column, days: int
) -> DataFrame:
    epoch_days = F.sequence(F.unix_date(start), F.unix_date("last_day"), F.lit(days))
    return rows.withColumn(output_column, F.explode(epoch_days)).withColumn(
        output_column, F.date_from_unix_date(output_column)
    )


def prorate_by_month(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Split each row by month, prorating ``measures`` by day count. Other columns are repeated unchanged."""
    overlap_days = inclusive_day_count(
        F.greatest("first_day", "month_start"),
        F.least("last_day", F.last_day("month_start")),
    )
    monthly_rows = explode_months(rows).withColumns(
        {
            "report_month": month_label("month_start"),
            "overlap_days": overlap_days,
            "total_days": inclusive_day_count(),
            "month_share": overlap_days / inclusive_day_count(),
        }
    )
    return convert(
        monthly_rows, measures, lambda name: F.col(name) * F.col("month_share")
    )


def with_island_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    slack: Column,
) -> DataFrame:
    """Group each key's intervals into islands (gaps and islands) and add each island's start as ``run_start``.

    Intervals share an island if they overlap or are at most ``slack`` apart. Pre-aggregate to one interval per key
    and time bucket, so that window partition size is bounded by the date range rather than the data volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_column)
    previous_max_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(
        F.col(start_column) > previous_max_end + slack, F.lit(True)
    )
    flagged = intervals.withColumn(
        "run_start", F.when(is_island_start, F.col(start_column))
    )
    return flagged.withColumn("run_start", F.max("run_start").over(window))


def merge_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent periods into maximal contiguous date ranges."""
    longest_per_start = rows.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return (
        with_island_start(
            longest_per_start, keys, "first_day", "last_day", slack=F.lit(1)
        )
        .groupBy(*keys, F.col("run_start").alias("first_day"))
        .agg(F.max("last_day").alias("last_day"))
    )
