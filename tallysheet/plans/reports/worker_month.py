"""The worker-month report: assignments prorated by calendar month and joined with logged time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.columns import convert, null_non_finite, where_computed
from tallysheet.operators.industries import join_industry
from tallysheet.operators.joins import find_hot_key_hashes, stack
from tallysheet.operators.periods import prorate_by_month, overlaps_any_month
from tallysheet.operators.timesheets import parse_dated_assignments
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.summaries import aggregate_logs_by_worker
from tallysheet.schema import (
    ACTIVITIES,
    ASSIGNMENT_HEADERS,
    LOG_HEADERS,
    MEASURES,
    WORKED_HOUR_COLUMNS,
)
from tallysheet.sources.sheets import write_sheet
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import materialize

_ASSIGNMENT_KEYS = (
    "start_date",
    "end_date",
    "batch",
    "worker_id",
    "worker_name",
    "client_source",
    "industry",
    "tool_type",
    "project",
    "resource_type",
    "allocation",
    "dl",
    "pdl",
)
_ASSIGNMENT_METRICS = (
    "effective_hours",
    "final_hours",
    "bonus",
    "penalty",
    "accuracy",
    "billing_hours",
)
_ASSIGNMENT_GROUP_KEYS = (
    *[key for key in _ASSIGNMENT_KEYS if key != "industry"],
    "first_day",
    "last_day",
)
_LOG_HOUR_COLUMNS = tuple(f"{activity}_hours" for activity in (*ACTIVITIES, "logged"))

REPORT_KEYS = ("report_month", *_ASSIGNMENT_KEYS)


def build_report_headers(
    assignment_headers: Mapping[str, str], log_headers: Mapping[str, str]
) -> dict[str, str]:
    """Map the report columns, in order, to their source headers. Time log headers say minutes but label hours."""
    return {
        "report_month": "REPORT_MONTH",
        **{
            name: assignment_headers[name]
            for name in (*_ASSIGNMENT_KEYS, *_ASSIGNMENT_METRICS)
        },
        **{
            f"{activity}_hours": log_headers[f"{activity}_min"]
            for activity in ACTIVITIES
        },
        "logged_hours": "Total Logged Hours",
    }


REPORT_HEADERS = build_report_headers(ASSIGNMENT_HEADERS, LOG_HEADERS)


def build_worker_month_report(
    inputs: ReportInputs, months: Sequence[str] = ()
) -> DataFrame:
    """Build the report with one row per combination of :data:`REPORT_KEYS`, optionally filtered to ``months``.

    An assignment counts once for each task whose name matches its batch, and is dropped if it has no period.
    Only effective and final hours are prorated across months. Bonus, penalty and billing hours are repeated
    in full in every month, as is the worker's all-time logged time on the batch, which is null if there
    are no logs.

    The period is part of the grouping key, so rows are aggregated and joined before being exploded by month.
    The aggregation and both joins share one shuffle, and the exploded rows are never shuffled.
    """
    assignments = parse_dated_assignments(inputs.assignments, cells.number)
    if months:
        assignments = where_computed(assignments, overlaps_any_month(months))
    assignments = assignments.withColumns(
        {
            "start_date": F.col("start_at"),
            "end_date": F.col("end_at"),
            "resource_type": F.upper("resource_type"),
            "accuracy": cells.ratio("accuracy"),
        }
    )
    colocated, task_counts = _colocate_batches(
        assignments.select(*_ASSIGNMENT_GROUP_KEYS, *MEASURES, "accuracy"), inputs
    )
    # This key order lets the aggregation, the window and the join share one sort.
    worker_keys = ["batch", "block", "worker_id"]
    assignment_totals = (
        colocated.groupBy(
            *worker_keys,
            *[key for key in _ASSIGNMENT_GROUP_KEYS if key not in worker_keys],
        )
        .agg(*_assignment_aggregates(), F.first("logged").alias("logged"))
        .withColumn(
            "logged",
            F.first("logged", ignorenulls=True).over(Window.partitionBy(worker_keys)),
        )
        .filter(F.col("first_day").isNotNull())
        .select(*_ASSIGNMENT_GROUP_KEYS, "block", *MEASURES, "accuracy", "logged.*")
    )
    report = (
        join_industry(assignment_totals, task_counts, "block")
        .fillna({"task_count": 1})
        .transform(convert, MEASURES, lambda name: F.col(name) * F.col("task_count"))
        .transform(prorate_by_month, WORKED_HOUR_COLUMNS)
        .select(*REPORT_HEADERS)
        .transform(null_non_finite)
    )
    return report.filter(F.col("report_month").isin(*months)) if months else report


def _assignment_aggregates() -> list[Column]:
    return [*sums(*MEASURES), F.avg("accuracy").alias("accuracy")]


def _colocate_batches(
    assignments: DataFrame, inputs: ReportInputs
) -> tuple[DataFrame, DataFrame]:
    """Return assignments unioned with ``logged`` hours, partitioned by batch and ``block``, and matching task counts.

    ``block`` is a salt, constant for a batch unless a first pass over the keys finds it hot. A hot batch is salted
    by worker, and a hot worker's rows are pre-aggregated and salted by the assignment grouping key. Lookup rows
    are replicated to every salt value that needs them.
    """
    pair_keys = ["batch", "worker_id"]
    assigned_pairs = inputs.assignments.select(
        *[cells.text(name).alias(name) for name in pair_keys]
    )
    hot_batches = find_hot_key_hashes(
        stack(assigned_pairs, inputs.minutes.select(pair_keys)), ["batch"]
    )
    in_hot_batch = F.xxhash64("batch").isin(hot_batches)
    hot_pairs = (
        find_hot_key_hashes(assigned_pairs.filter(in_hot_batch), pair_keys)
        if hot_batches
        else []
    )
    in_hot_pair = F.xxhash64(*pair_keys).isin(hot_pairs)
    if hot_pairs:
        assignments = assignments.groupBy(*_ASSIGNMENT_GROUP_KEYS).agg(
            *_assignment_aggregates()
        )

    num_salts = int(assignments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    worker_salt, assignment_salt = (
        F.pmod(F.xxhash64(*keys), num_salts)
        for keys in (pair_keys, _ASSIGNMENT_GROUP_KEYS)
    )
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1).cast("long"))

    def add_salt(df: DataFrame, hot_salts: Column) -> DataFrame:
        return df.withColumn(
            "block",
            F.explode_outer(
                F.when(in_hot_batch, hot_salts).otherwise(F.array(F.lit(0)))
            ),
        )

    logs = aggregate_logs_by_worker(inputs.minutes).select(
        *pair_keys, F.struct(*_LOG_HOUR_COLUMNS).alias("logged")
    )
    salted = stack(
        add_salt(
            assignments,
            F.array(F.when(in_hot_pair, assignment_salt).otherwise(worker_salt)),
        ),
        add_salt(logs, F.when(in_hot_pair, all_salts).otherwise(F.array(worker_salt))),
    )
    return salted.repartition("batch", "block"), add_salt(inputs.task_counts, all_salts)


def write_worker_month_sheet(
    report: DataFrame,
    location: str,
    headers: Mapping[str, str] = REPORT_HEADERS,
    compression: str = "none",
) -> int:
    """Write the report as a sheet with display headers, sorted by the report keys."""
    return write_sheet(
        report, headers, location, order=REPORT_KEYS, compression=compression
    )


def worker_month_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize and return the worker-month report."""
    report = build_worker_month_report(
        ReportInputs.from_tables(SourceTables(spark, sf_dir))
    )
    return materialize(report, "worker-month-report")
