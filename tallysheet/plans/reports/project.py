"""The project report: totals per report key, alongside batch-level totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import finite_sql, sums
from tallysheet.operators import work_types
from tallysheet.operators.columns import convert, null_non_finite
from tallysheet.operators.joins import no_broadcast, lookup
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.summaries import (
    remote_and_inhouse_hours,
    aggregate_logs_by_batch,
)
from tallysheet.schema import ASSIGNMENT_HEADERS, MEASURES, NOT_SET
from tallysheet.sources.sheets import write_sheet
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import materialize

KEY_COLUMNS = (
    "batch",
    "month_label",
    "client_source",
    "start_date",
    "end_date",
    "tool_type",
    "industry",
    "project",
    "dl",
)

# The report's fixed columns in output order, mapped to their display headers. The work type columns follow them.
HEADERS = {
    **{key: ASSIGNMENT_HEADERS[key] for key in KEY_COLUMNS},
    "effective_hours": "SUM of Effective Work Hour",
    "bonus": "SUM of Bonus",
    "penalty": "SUM of Penalty",
    "final_hours": "SUM of Final Working Hour",
    "accuracy": "AVERAGE of Accuracy",
    "billing_hours": "SUM of Client Billing Hours",
    "remote_hours": "Remote Hours",
    "inhouse_hours": "Inhouse Hours",
    "logged_hours": "Internal Logged Hours",
    "other_hours": "Other Hours (Excl. Anno+QA)",
    "core_hours": "Internal Logged Hours (Anno+QA)",
}

_RESOURCE_CLASS_HOUR_COLUMNS = ("remote_hours", "inhouse_hours")
_LOG_HOUR_COLUMNS = ("logged_hours", "other_hours", "core_hours")


def build_project_report(
    inputs: ReportInputs, types: Sequence[str] | None = None
) -> DataFrame:
    """Build the report with one row per combination of :data:`KEY_COLUMNS` and one ``type_`` column per work type.

    An assignment is counted once per task whose name matches its batch. Dates are grouped by their raw text. Columns
    from ``remote_hours`` onward are batch-level totals repeated on every row of the batch, so they are not additive
    across rows. Passing ``types`` sets the work type columns explicitly and skips the scan that discovers them.
    """
    if types is None:
        types = work_types.collect_work_types(inputs.assignments)

    assignments = parse_assignments(inputs.assignments, cells.number).withColumns(
        {"work_type": work_types.work_type(), "accuracy": cells.plain_ratio("accuracy")}
    )
    totals_by_key = assignments.groupBy(
        *[key for key in KEY_COLUMNS if key != "industry"]
    ).agg(*sums(*MEASURES), F.avg("accuracy").alias("accuracy"))
    industry_task_counts = inputs.task_counts.withColumn(
        "batch_tasks", F.sum("task_count").over(Window.partitionBy("batch"))
    )

    def scale_by_batch_tasks(hours: Column) -> Column:
        return hours * F.col("batch_tasks")

    batch_totals = (
        assignments.groupBy("batch", "work_type")
        .agg(*remote_and_inhouse_hours(), *sums("final_hours"))
        .groupBy("batch")
        .agg(
            *sums(*_RESOURCE_CLASS_HOUR_COLUMNS),
            work_types.hours_by_type().alias("type_hours"),
        )
        .join(no_broadcast(aggregate_logs_by_batch(inputs.minutes)), "batch", "left")
        .join(industry_task_counts, "batch", "left")
        .fillna({"industry": NOT_SET, "task_count": 1, "batch_tasks": 1})
        .transform(convert, _LOG_HOUR_COLUMNS, F.zeroifnull)
        .transform(
            convert,
            _RESOURCE_CLASS_HOUR_COLUMNS,
            lambda name: scale_by_batch_tasks(F.col(name)),
        )
        .withColumn(
            "type_hours",
            F.transform(
                work_types.to_zero_filled_array(F.col("type_hours"), types),
                scale_by_batch_tasks,
            ),
        )
    )
    return (
        lookup(totals_by_key, batch_totals, ["batch"])
        .transform(convert, MEASURES, lambda name: F.col(name) * F.col("task_count"))
        .transform(null_non_finite)
        .transform(work_types.widened, HEADERS, "type_hours", types)
    )


def collapse_other_work_types(report: DataFrame) -> DataFrame:
    """Return the report with a fixed schema: the three standard work types, and one column summing all others."""
    column_by_type = {
        name: column
        for column, name in work_types.get_work_type_columns(report).items()
    }
    standard_columns = [
        (F.col(column_by_type[name]) if name in column_by_type else F.lit(0.0)).alias(
            f"{name.lower()}_hours"
        )
        for name in work_types.WORK_TYPE_HEADERS
    ]
    other_exprs = [
        "0D",
        *[
            f"`{column}`"
            for name, column in column_by_type.items()
            if name not in work_types.WORK_TYPE_HEADERS
        ],
    ]
    other_hours_sql = f"aggregate(array({', '.join(other_exprs)}), 0D, (a, b) -> a + b, total -> {finite_sql('total')})"
    return report.select(
        *HEADERS, *standard_columns, F.expr(other_hours_sql).alias("other_type_hours")
    )


def write_project_sheet(
    report: DataFrame, location: str, compression: str = "none"
) -> int:
    """Write the report as a sheet with display headers, sorted by its key columns."""
    type_headers = {
        column: work_types.work_type_header(name)
        for column, name in work_types.get_work_type_columns(report).items()
    }
    return write_sheet(
        report,
        HEADERS | type_headers,
        location,
        order=KEY_COLUMNS,
        compression=compression,
    )


def project_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the project report with a column per work type, and return it with non-standard types collapsed."""
    report = build_project_report(ReportInputs.from_tables(SourceTables(spark, sf_dir)))
    return collapse_other_work_types(materialize(report, "project-report"))
