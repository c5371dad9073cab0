"""Date arithmetic helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_to_month(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def trunc_to_week(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_label(date_col: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("date").cast("string"), 1, 7)


def month_diff(start_col: str, end_col: str) -> Column:
    """Count the month boundaries between two dates or timestamps; negative if the end month precedes the start."""
    start_date = F.col(start_col).cast("date")
    end_date = F.col(end_col).cast("date")
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def inclusive_day_count(
    start: Column | str = "first_day", end: Column | str = "last_day"
) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1
