"""Reconciliation of the two reports' column totals against the source sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions.arithmetic import hours, sums
from tallysheet.functions.calendar import month_diff
from tallysheet.operators.joins import no_broadcast
from tallysheet.operators.timesheets import parse_assignments, parse_entries
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.project import build_project_report
from tallysheet.plans.reports.worker_month import build_worker_month_report
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch


def reconcile_reports(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compare each batch's hours in the source sheet with its totals in each report.

    Both reports count a batch once per matching task. The worker-month report also drops rows without a period
    and repeats billing hours in every month.
    """

    def sum_or_zero(value: Column) -> Column:
        return F.zeroifnull(F.sum(value))

    is_dropped = F.col("first_day").isNull()
    final_hours = F.col("final_hours")
    month_count = month_diff("first_day", "last_day") + 1
    report_aggs = {
        "project_hours": sum_or_zero(final_hours),
        "dropped_hours": sum_or_zero(F.when(is_dropped, final_hours)),
        "merged_hours": sum_or_zero(F.when(~is_dropped, final_hours)),
        "project_billing": sum_or_zero(F.col("billing_hours")),
        "merged_billing": sum_or_zero(F.col("billing_hours") * month_count),
    }
    batch_totals = (
        parse_assignments(assignments)
        .groupBy("batch")
        .agg(
            F.count_if(is_dropped).alias("dropped_rows"),
            *[expr.alias(name) for name, expr in report_aggs.items()],
        )
    )
    return (
        batch_totals.join(
            tasks.groupBy("batch").agg(F.count("*").alias("task_factor")),
            "batch",
            "left",
        )
        .fillna({"task_factor": 1})
        .select(
            "batch",
            "task_factor",
            "dropped_rows",
            F.col("project_hours").alias("sheet_hours"),
            *[(F.col(name) * F.col("task_factor")).alias(name) for name in report_aggs],
        )
    )


@with_scratch
def reconcile_logged_hours(
    assignments: DataFrame, logs: DataFrame, tasks: DataFrame, *, scratch: Scratch
) -> DataFrame:
    """Compare each batch's logged hours with the sum of the ``logged_hours`` column in each report.

    The project report repeats the batch total on every row of the batch. The worker-month report repeats a worker's
    total on each of their rows, and drops the hours of workers with no rows. Both reports null out a total that
    includes an infinite value; the ``blanked`` columns hold the finite hours lost as a result.
    """
    inputs = ReportInputs.of(assignments, logs, tasks).condensed(scratch.keep)
    join_keys = ["batch", "worker_id"]

    def aggregate_report(report: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        aggs = F.count("*").alias(f"{prefix}_rows"), F.sum("logged_hours").alias(
            f"{prefix}_hours"
        )
        return no_broadcast(report.groupBy(*keys).agg(*aggs))

    def logged_hours_if(condition: Column) -> Column:
        return F.when(condition, F.col("logged_hours")).otherwise(0.0)

    def get_nulled_hours(prefix: str) -> Column:
        return logged_hours_if(
            F.isnotnull(f"{prefix}_rows") & F.isnull(f"{prefix}_hours")
        )

    return (
        parse_entries(logs)
        .groupBy(*join_keys)
        .agg(*hours("logged"))
        .join(
            aggregate_report(build_worker_month_report(inputs), join_keys, "merged"),
            join_keys,
            "left",
        )
        .groupBy("batch")
        .agg(
            *sums("logged_hours", "merged_hours"),
            F.sum(logged_hours_if(F.isnull("merged_rows"))).alias("dropped_hours"),
            F.sum(get_nulled_hours("merged")).alias("merged_blanked_hours"),
        )
        .join(
            aggregate_report(
                build_project_report(inputs, types=[]), ["batch"], "project"
            ),
            "batch",
            "left",
        )
        .select(
            "batch",
            "logged_hours",
            F.zeroifnull("project_hours").alias("project_hours"),
            F.zeroifnull("merged_hours").alias("merged_hours"),
            "dropped_hours",
            get_nulled_hours("project").alias("project_blanked_hours"),
            "merged_blanked_hours",
        )
    )


def report_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down the discrepancies between the source sheet and the two reports by batch."""
    tables = SourceTables(spark, sf_dir)
    return reconcile_reports(tables.assignments, tables.tasks)


def logged_hours_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show, per batch, how the reports duplicate and drop logged hours."""
    tables = SourceTables(spark, sf_dir)
    return reconcile_logged_hours(
        tables.assignments, tables.time_logs, tables.industry_tasks
    )
