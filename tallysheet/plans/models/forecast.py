"""Forecast daily logged hours per industry."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions.arithmetic import hours, sums
from tallysheet.operators.industries import join_industry
from tallysheet.operators.periods import expand_days
from tallysheet.operators.timesheets import parse_dated_entries
from tallysheet.schema import MINUTES_PER_DAY
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch

FORECAST_START = date(2025, 12, 1)

# Per-week exponential decay factors for the industry level and the day-of-week seasonality.
_LEVEL_DECAY = 0.92
_SHAPE_DECAY = 0.98


def daily_industry_hours(
    logs: DataFrame, industries: DataFrame, max_minutes: float = MINUTES_PER_DAY
) -> DataFrame:
    """Sum hours per industry and day, both as logged and with entries clipped to ``[0, max_minutes]`` for fitting."""
    clipped_minutes = F.least(F.greatest("logged_min", F.lit(0)), F.lit(max_minutes))
    batch_totals = (
        parse_dated_entries(logs)
        .withColumn("plausible_min", clipped_minutes)
        .groupBy("batch", F.col("work_day").alias("day"))
        .agg(*sums("logged_min", "plausible_min"))
    )
    return (
        join_industry(batch_totals, industries)
        .groupBy("industry", "day")
        .agg(*hours("logged", "plausible"))
    )


@with_scratch
def forecast_hours(
    daily: DataFrame, start: date, days: int = 28, *, scratch: Scratch
) -> DataFrame:
    """Forecast ``days`` days from the history before ``start``, with actuals and a trailing daily mean baseline.

    The forecast is an exponentially weighted mean of the industry's weekly hours, multiplied by the weekday's
    share of hours across all industries. Weeks without entries count as 0, without gap-filling the history.
    """
    daily = scratch.keep(daily)
    history = daily.filter(F.col("day") < start).withColumn(
        "age", F.datediff(F.lit(start), "day")
    )
    weeks_ago = F.floor((F.col("age") - 1) / 7)

    def sum_weighted_hours(decay: float) -> Column:
        return F.sum(F.col("plausible_hours") * F.pow(F.lit(decay), weeks_ago))

    total_weight = (1 - F.pow(F.lit(_LEVEL_DECAY), F.max(weeks_ago) + 1)) / (
        1 - _LEVEL_DECAY
    )
    levels = history.groupBy("industry").agg(
        (sum_weighted_hours(_LEVEL_DECAY) / total_weight).alias("weekly_hours"),
        (
            F.sum(F.when(F.col("age") <= days, F.col("logged_hours")).otherwise(0))
            / days
        ).alias("baseline_hours"),
    )
    seasonality = history.groupBy(F.weekday("day").alias("weekday")).agg(
        sum_weighted_hours(_SHAPE_DECAY).alias("load")
    )
    weekday_share = F.try_divide("load", seasonality.agg(F.sum("load")).scalar())
    return (
        levels.withColumns(
            {"first_day": F.lit(start), "last_day": F.lit(start + timedelta(days - 1))}
        )
        .transform(expand_days)
        .withColumn("weekday", F.weekday("day"))
        .join(seasonality, "weekday", "left")
        .join(daily, ["industry", "day"], "left")
        .select(
            "industry",
            F.col("day").alias("forecast_day"),
            F.zeroifnull("logged_hours").alias("actual_hours"),
            "baseline_hours",
            F.zeroifnull(F.col("weekly_hours") * weekday_share).alias("forecast_hours"),
        )
    )


def forecast_industry_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast four weeks of daily logged hours per industry and compare with actuals."""
    tables = SourceTables(spark, sf_dir)
    return forecast_hours(
        daily_industry_hours(tables.time_logs, tables.industries), FORECAST_START
    )
