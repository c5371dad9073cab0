"""Scorecards for leads and workers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import count_distinct_non_blank, sums
from tallysheet.operators.industries import join_industry
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.sources.tables import SourceTables


def build_lead_scorecards(assignments: DataFrame) -> DataFrame:
    """Aggregate totals and two accuracy metrics per pair of leads (``pdl``, ``dl``).

    ``mean_accuracy`` is the unweighted mean used in the reports, where unrated rows count as 0.
    ``weighted_accuracy`` includes only rated rows with positive final hours and weights them by those hours.
    """
    rating = F.col("rating")
    weight = F.when(
        rating.isNotNull() & (F.col("final_hours") > 0), F.col("final_hours")
    )
    return (
        parse_assignments(assignments)
        .withColumn("rating", cells.try_parse_ratio("accuracy"))
        .groupBy("pdl", "dl")
        .agg(
            F.count("*").alias("assignment_count"),
            count_distinct_non_blank("worker_id").alias("worker_count"),
            F.count(rating).alias("rated_count"),
            *sums("final_hours", "bonus", "penalty"),
            F.avg(F.zeroifnull(rating)).alias("mean_accuracy"),
            (F.sum(rating * weight) / F.sum(weight)).alias("weighted_accuracy"),
        )
    )


def rank_workers(
    assignments: DataFrame, industries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` workers by final hours in each industry; ties go to the smaller id.

    Spark keeps only the ``top_n`` rows per industry in each partition before the window's shuffle.
    """
    rank_window = Window.partitionBy("industry").orderBy(
        F.desc("final_hours"), "worker_id"
    )
    parsed = parse_assignments(assignments.filter(cells.is_non_blank("worker_id")))
    return (
        join_industry(
            parsed.withColumn("rating", cells.try_parse_ratio("accuracy")), industries
        )
        .groupBy("industry", "worker_id")
        .agg(
            *sums("final_hours"),
            count_distinct_non_blank("batch").alias("batch_count"),
            F.avg("rating").alias("mean_accuracy"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "industry",
            "place",
            "worker_id",
            "final_hours",
            "batch_count",
            "mean_accuracy",
        )
    )


def lead_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hours, bonus, penalty and accuracy per pair of leads."""
    return build_lead_scorecards(SourceTables(spark, sf_dir).assignments)


def top_workers_by_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten workers by final hours in each industry, with their accuracy."""
    tables = SourceTables(spark, sf_dir)
    return rank_workers(tables.assignments, tables.industries)
