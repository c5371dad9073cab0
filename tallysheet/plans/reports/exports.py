"""Export each report as a sheet and read it back to verify the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import snap_to_zero
from tallysheet.operators.columns import where_computed
from tallysheet.operators.joins import stack
from tallysheet.operators.periods import with_period
from tallysheet.plans.reports import project, worker_month
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.sources import sheets
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path


def summarise_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with a sheet's data row count, column count, and first and last headers."""
    header = sheets.read_header(spark, location)
    return sheets.read_lines(spark, location, len(header)).agg(
        F.count("*").alias("data_rows"),
        F.lit(len(header)).alias("header_columns"),
        F.lit(header[0]).alias("first_header"),
        F.lit(header[-1]).alias("last_header"),
    )


def profile_sheet_columns(
    spark: SparkSession, location: str, key_count: int
) -> DataFrame:
    """Return one row per sheet column with its header, blank cell count and, for non-key columns, its total."""
    header = sheets.read_header(spark, location)

    def profile_column(index: int, name: str) -> Column:
        cell = F.col(f"cell_{index}")
        total = (
            F.coalesce(F.sum(cell.cast("double")), F.lit(0.0))
            if index >= key_count
            else F.lit(None)
        )
        return F.struct(
            F.lit(index + 1).alias("col_no"),
            F.lit(name).alias("header"),
            F.count_if(cell.isNull()).alias("blank_cells"),
            total.cast("double").alias("total"),
        )

    profiles = F.array(
        *[profile_column(index, name) for index, name in enumerate(header)]
    )
    return (
        sheets.read_lines(spark, location, len(header))
        .agg(profiles.alias("all"))
        .select(F.inline("all"))
    )


def profile_sheet_months(spark: SparkSession, location: str) -> DataFrame:
    """Profile a worker-month sheet by month and column: header, non-null cell count and total (non-key columns only)."""
    header = sheets.read_header(spark, location)

    def profile_column(index: int, name: str) -> Column:
        cell = F.col(f"cell_{index}")
        total = (
            snap_to_zero(F.zeroifnull(F.sum(cell.cast("double"))))
            if index >= len(worker_month.REPORT_KEYS)
            else F.lit(None)
        )
        return F.struct(
            F.lit(index + 1).alias("col_no"),
            F.lit(name).alias("header"),
            F.count(cell).alias("filled_cells"),
            total.cast("double").alias("total"),
        )

    by_month = sheets.read_lines(spark, location, len(header)).groupBy(
        F.col("cell_0").alias("report_month")
    )
    profiles = F.array(
        *[profile_column(index, name) for index, name in enumerate(header)]
    )
    return by_month.agg(profiles.alias("all")).select("report_month", F.inline("all"))


def export_project_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the project report as a sheet and return control totals for its columns."""
    location = new_temp_path(spark, "project-sheet")
    report = project.build_project_report(
        ReportInputs.from_tables(SourceTables(spark, sf_dir))
    )
    project.write_project_sheet(report, location)
    return profile_sheet_columns(spark, location, len(project.KEY_COLUMNS))


def export_worker_month_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the worker-month report as a sheet and return its main columns with line numbers."""
    location = new_temp_path(spark, "worker-month-sheet")
    _export_worker_months(
        ReportInputs.from_tables(SourceTables(spark, sf_dir)), location
    )
    exported_df = sheets.read_lines(
        spark, location, len(worker_month.REPORT_HEADERS)
    ).toDF(*worker_month.REPORT_HEADERS)
    selected_df = exported_df.fillna("").select(
        "report_month",
        "start_date",
        "end_date",
        "batch",
        "worker_id",
        "industry",
        "resource_type",
        cells.try_number("final_hours").alias("final_hours"),
        cells.try_number("logged_hours").alias("logged_hours"),
    )
    return sheets.with_line_numbers(selected_df)


def republish_empty_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the worker-month report, overwrite it with an empty one, and summarise the output of each run."""
    location = new_temp_path(spark, "worker-month-sheet")
    summaries = []
    with Scratch(spark) as scratch:
        full_inputs = ReportInputs.from_tables(SourceTables(spark, sf_dir)).condensed(
            scratch.keep
        )
        without_period = where_computed(
            with_period(full_inputs.assignments), F.col("first_day").isNull()
        )
        for run_no, inputs in enumerate(
            (full_inputs, full_inputs.with_assignments(without_period)), start=1
        ):
            _export_worker_months(inputs, location)
            summary = summarise_sheet(spark, location).select(
                F.lit(run_no).alias("run_no"), "*"
            )
            summaries.append(materialize(summary, "sheet-outline"))
    return stack(*summaries)


def _export_worker_months(inputs: ReportInputs, location: str) -> None:
    worker_month.write_worker_month_sheet(
        worker_month.build_worker_month_report(inputs), location
    )
