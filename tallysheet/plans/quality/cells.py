"""Detect the cells and rows that lenient parsing silently coerces to zero or drops."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import is_infinite
from tallysheet.operators.columns import where_computed
from tallysheet.operators.periods import with_period
from tallysheet.schema import MINUTE_COLUMNS, MEASURES
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import new_temp_path, save_with_metrics

log = logging.getLogger(__name__)

_DATE_COLUMNS = ("start_date", "end_date", "work_date")


def _validation_errors() -> Column:
    """Return an array of the names of the checks a raw assignment fails. Requires the parsed period columns."""

    def is_invalid(column_name: str, parsed_value: Column) -> Column:
        return cells.is_non_blank(column_name) & parsed_value.isNull()

    def any_of(conditions: list[Column]) -> Column:
        return F.array_contains(F.array(*conditions), True)

    parsed_measures = {name: cells.try_number(name) for name in MEASURES}
    score = cells.try_parse_score("accuracy")
    checks = {
        "bad_start": F.col("start_at").isNull(),
        "bad_end": is_invalid("end_date", cells.try_timestamp("end_date")),
        "end_before_start": F.col("end_at") < F.col("start_at"),
        "blank_batch": ~cells.is_non_blank("batch"),
        "blank_worker": ~cells.is_non_blank("worker_id"),
        "junk_number": any_of(
            [is_invalid(name, value) for name, value in parsed_measures.items()]
        ),
        "infinite_number": any_of(
            [is_infinite(value) for value in parsed_measures.values()]
        ),
        "junk_accuracy": is_invalid("accuracy", score),
        "percent_accuracy": score.isNotNull() & F.col("accuracy").contains("%"),
    }
    return F.array_remove(
        F.array(
            *[F.when(failed, name).otherwise("") for name, failed in checks.items()]
        ),
        "",
    )


def triage_assignments(
    assignments: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write raw assignments with their ``problems``, quarantining those without a period; return all saved rows."""
    df = with_period(assignments).withColumn("quarantined", F.col("first_day").isNull())
    output_columns = [
        *assignments.columns,
        _validation_errors().alias("problems"),
        "quarantined",
    ]
    valid_df = where_computed(df, ~F.col("quarantined"))
    invalid_df = where_computed(df, F.col("quarantined"))
    accepted_df, accepted_metrics = save_with_metrics(
        valid_df.select(output_columns), accepted_path
    )
    quarantined_df, quarantine_metrics = save_with_metrics(
        invalid_df.select(output_columns), quarantine_path
    )
    log.info(
        "accepted %d assignments and quarantined %d",
        accepted_metrics["rows"],
        quarantine_metrics["rows"],
    )
    return accepted_df.union(quarantined_df)


def profile_cells(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Count the blank, invalid and valid cells per column and report the most frequent invalid value.

    Cells are grouped by raw text first, so each distinct value in a column is parsed only once.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "cell")
        .groupBy("column_name", "cell")
        .agg(F.count("*").alias("n"))
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(""), F.lit(0)
    )
    is_date = F.col("column_name").isin(*_DATE_COLUMNS)
    parsed_value = F.when(
        F.col("column_name") == "accuracy", cells.try_parse_score("cell")
    ).when(~is_date, cells.try_number("cell"))
    is_valid = F.when(is_date, cells.try_timestamp("cell").isNotNull()).otherwise(
        F.col("value").isNotNull()
    )
    is_invalid = cells.is_non_blank("cell") & ~F.col("is_good")

    def count_cells(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        value_counts.union(placeholder_rows)
        .withColumn("value", parsed_value)
        .withColumn("is_good", is_valid)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            count_cells(~cells.is_non_blank("cell")).alias("blank_cells"),
            count_cells(is_invalid).alias("junk_cells"),
            count_cells(F.col("is_good")).alias("good_cells"),
            count_cells(F.col("value") < 0).alias("negative_cells"),
            count_cells(is_infinite(F.col("value"))).alias("infinite_cells"),
            F.min(F.when(is_invalid, F.struct(-F.col("n"), "cell")))["cell"].alias(
                "top_junk"
            ),
        )
    )


def validate_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine assignments without a period and return one row per validation error."""
    base_path = new_temp_path(spark, "validation")
    df = triage_assignments(
        SourceTables(spark, sf_dir).assignments,
        f"{base_path}/accepted",
        f"{base_path}/quarantine",
    )
    return df.select("row_id", F.explode("problems").alias("problem"), "quarantined")


def cell_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the blank, invalid and valid cells in every typed column of both sheets."""
    tables = SourceTables(spark, sf_dir)
    typed_columns = (*MEASURES, "accuracy", "start_date", "end_date")
    return profile_cells(tables.assignments, "assignments", typed_columns).union(
        profile_cells(tables.time_logs, "time_logs", (*MINUTE_COLUMNS, "work_date"))
    )
