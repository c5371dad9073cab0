"""Consistency checks of the sheet's manually entered labels against tracker industries and assignment dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.industries import join_industry
from tallysheet.operators.periods import prorate_by_month
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.schema import NOT_SET
from tallysheet.sources.tables import SourceTables

# Regexes for English month names and their common abbreviations, followed by the supported month/year label formats.
_MONTH_PATTERNS = (
    "JAN(UARY)?",
    "FEB(RUARY)?",
    "MAR(CH)?",
    "APR(IL)?",
    "MAY",
    "JUNE?",
    "JULY?",
    "AUG(UST)?",
    "SEP(T|TEMBER)?",
    "OCT(OBER)?",
    "NOV(EMBER)?",
    "DEC(EMBER)?",
)
_NAME_FIRST_PATTERN = r"\A([A-Z]+)\.?(?:[ ,/'-]*([0-9]{4}|[0-9]{2}))?\z"
_NUMBER_FIRST_PATTERN = r"\A([0-9][0-9]?)[ ./-]([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"\A([0-9]{4})[ ./-]([A-Z]+|[0-9][0-9]?)\z"


def compare_industries(assignments: DataFrame, industries: DataFrame) -> DataFrame:
    """Aggregate batch counts and hours by trimmed sheet industry and the tracker industry that overrides it."""
    match_status = (
        F.when(F.col("sheet_industry") == "", "not_in_sheet")
        .when(F.upper("sheet_industry") == F.upper("industry"), "same")
        .when(F.col("industry") == NOT_SET, "not_in_tracker")
        .otherwise("different")
    )
    batch_totals = (
        parse_assignments(assignments)
        .groupBy("batch", cells.trim_whitespace("industry").alias("sheet_industry"))
        .agg(F.count("*").alias("assignment_count"), *sums("final_hours"))
    )
    return (
        join_industry(batch_totals, industries)
        .groupBy("sheet_industry", "industry")
        .agg(
            match_status.alias("verdict"),
            F.count("*").alias("batch_count"),
            *sums("assignment_count", "final_hours"),
        )
    )


def compare_month_labels(assignments: DataFrame) -> DataFrame:
    """Break down each calendar month's prorated final hours by whether the row's month label matches that month.

    A valid label is a full or abbreviated month name with an optional year, or a month number with a year:
    ``March``, ``Mar-24``, ``March, 2024``, ``2024-03`` or ``3/2024``. A label without a year matches its month in
    any year. Any other text counts as unlabelled.
    """
    label = F.regexp_replace(cells.label("month_label"), _YEAR_FIRST_PATTERN, "$2 $1")
    month, year = (
        F.concat(
            F.regexp_extract(label, _NAME_FIRST_PATTERN, group),
            F.regexp_extract(label, _NUMBER_FIRST_PATTERN, group),
        )
        for group in (1, 2)
    )
    month_matches = [
        F.col("month_text").rlike(rf"\A({pattern}|0?{number})\z")
        for number, pattern in enumerate(_MONTH_PATTERNS, start=1)
    ]
    labelled_assignments = (
        parse_assignments(assignments)
        .withColumns({"month_text": month, "named_year": year})
        .withColumn("named_month", F.array_position(F.array(*month_matches), True))
    )
    has_label = F.col("named_month") > 0
    is_same_year = F.year("month_start").cast("string").endswith(F.col("named_year"))
    is_same_month = (F.col("named_month") == F.month("month_start")) & is_same_year

    def sum_hours_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("final_hours")).otherwise(0.0))

    return (
        prorate_by_month(labelled_assignments, ["final_hours"])
        .groupBy("report_month")
        .agg(
            *sums("final_hours"),
            sum_hours_if(is_same_month).alias("same_month_hours"),
            sum_hours_if(has_label & ~is_same_month).alias("other_month_hours"),
            sum_hours_if(~has_label).alias("unlabelled_hours"),
        )
    )


def stale_industry_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the hours that are reclassified when the tracker's industry overrides the sheet's."""
    tables = SourceTables(spark, sf_dir)
    return compare_industries(tables.assignments, tables.industries)


def month_label_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each month's hours the project report groups under a different month label."""
    return compare_month_labels(SourceTables(spark, sf_dir).assignments)
