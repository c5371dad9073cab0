"""Worker engagement metrics from time logs: rolling utilization and monthly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import safe_ratio, sums
from tallysheet.functions.calendar import month_label, trunc_to_month, month_diff
from tallysheet.operators.timesheets import parse_dated_entries
from tallysheet.sources.tables import SourceTables


def compute_rolling_utilization(logs: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute hours per worker and logged day, and the share of core hours over a trailing calendar-day window."""
    trailing_window = (
        Window.partitionBy("worker_id")
        .orderBy(F.unix_date("work_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        parse_dated_entries(logs.filter(cells.is_non_blank("worker_id")))
        .groupBy("worker_id", "work_day")
        .agg(*sums("logged_min", "core_min"))
        .select(
            "worker_id",
            "work_day",
            (F.col("logged_min") / 60).alias("day_hours"),
            F.count("*").over(trailing_window).cast("int").alias("window_days"),
            (F.sum("logged_min").over(trailing_window) / 60).alias(
                "window_logged_hours"
            ),
            (F.sum("core_min").over(trailing_window) / 60).alias("window_core_hours"),
        )
        .withColumn(
            "utilization",
            safe_ratio(F.col("window_core_hours"), F.col("window_logged_hours")),
        )
    )


def compute_cohort_retention(logs: DataFrame) -> DataFrame:
    """Group workers into cohorts by first logged month and compute each cohort's monthly retention."""
    cohort_size = F.max("active_workers").over(Window.partitionBy("cohort_month"))
    return (
        parse_dated_entries(logs.filter(cells.is_non_blank("worker_id")))
        .select("worker_id", trunc_to_month("work_day").alias("month_start"))
        .distinct()
        .withColumn(
            "joined", F.min("month_start").over(Window.partitionBy("worker_id"))
        )
        .groupBy(
            month_label("joined").alias("cohort_month"),
            month_diff("joined", "month_start").alias("months_since"),
        )
        .agg(F.count("*").alias("active_workers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_workers") / F.col("cohort_size"))
    )


def worker_rolling_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each worker's daily logged hours and share of core work over the trailing 28 days."""
    return compute_rolling_utilization(SourceTables(spark, sf_dir).time_logs)


def worker_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the workers who still log time in each month after their first."""
    return compute_cohort_retention(SourceTables(spark, sf_dir).time_logs)
