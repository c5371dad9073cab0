"""End-to-end reporting job that reads the sheet and tracker files and writes both reports."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet import schema
from tallysheet.functions import cells
from tallysheet.operators.industries import (
    log_option_count,
    task_counts,
    with_task_industry,
)
from tallysheet.operators.timesheets import parse_entries
from tallysheet.plans.reports import project, worker_month
from tallysheet.plans.reports.inputs import ReportInputs, total_minutes
from tallysheet.sources import files, sheets, tracker
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, run_in_parallel, new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishLocations:
    """Input paths for the two sheets and two tracker API responses, and output paths for the two reports."""

    assignments: str
    time_logs: str
    task_pages: str
    field_defs: str
    project_report: str
    merged_report: str


@dataclass(frozen=True)
class InputLayout:
    """Input format options for teams whose files differ from the default layout.

    The header mappings map column names to sheet headers, which the merged report preserves. Tracker pages are
    stored one per file, or one per line if ``json_lines`` is set. A row with more or fewer cells than the header
    causes the file to be treated as corrupt, unless ``ragged`` is set.
    """

    assignment_headers: Mapping[str, str] = field(
        default_factory=schema.ASSIGNMENT_HEADERS.copy
    )
    log_headers: Mapping[str, str] = field(default_factory=schema.LOG_HEADERS.copy)
    industry_field: str = schema.INDUSTRY_FIELD
    json_lines: bool = False
    ragged: bool = False


def publish(
    spark: SparkSession,
    locations: PublishLocations,
    layout: InputLayout = InputLayout(),
    compression: str = "none",
) -> None:
    """Build both reports from the input files and overwrite both outputs.

    Every input is fully read into a snapshot first, so an unreadable file fails the job before any output
    is modified, text is parsed only once, and both reports see the same data even if a file changes mid-run.
    The job is idempotent: the outputs depend only on the inputs, so rerunning after a failure repairs them.

    Report rows contain a lot of repeated text, so ``compression="gzip"`` is recommended for large reports.
    """
    _validate_locations(spark, **asdict(locations))
    tasks = tracker.read_task_files(spark, locations.task_pages, layout.json_lines)
    field_defs = tracker.read_field_file(spark, locations.field_defs)
    with Scratch(spark) as scratch:
        inputs = _read_inputs(
            locations.assignments,
            locations.time_logs,
            tasks,
            field_defs,
            layout,
            scratch,
        )
        run_in_parallel(
            spark,
            lambda: _write_project_report(
                inputs, locations.project_report, compression
            ),
            lambda: _write_merged_report(
                inputs, locations.merged_report, layout, compression
            ),
        )


def publish_merged(
    assignments_path: str,
    time_logs_path: str,
    tasks: DataFrame,
    field_defs: DataFrame,
    location: str,
    layout: InputLayout = InputLayout(),
) -> None:
    """Like :func:`publish`, but write only the merged report, from two sheet directories and the tracker tables."""
    spark = tasks.sparkSession
    _validate_locations(
        spark,
        assignments=assignments_path,
        time_logs=time_logs_path,
        merged_report=location,
    )
    with Scratch(spark) as scratch:
        _write_merged_report(
            _read_inputs(
                assignments_path, time_logs_path, tasks, field_defs, layout, scratch
            ),
            location,
            layout,
        )


def _validate_locations(spark: SparkSession, **locations: str) -> None:
    """Raise if a location is not specified, or if overwriting an output would delete other data."""
    if missing := [name for name, location in locations.items() if not location]:
        raise ValueError(f"no location given for {', '.join(missing)}")
    qualified_paths = {
        name: files.qualify_path(spark, location).rstrip("/") + "/"
        for name, location in locations.items()
    }
    for report in (name for name in qualified_paths if name.endswith("_report")):
        for other in qualified_paths:
            if other != report and qualified_paths[other].startswith(
                qualified_paths[report]
            ):
                raise ValueError(f"writing {report} would overwrite {other}")
        files.check_safe_to_overwrite(spark, locations[report])


def _read_inputs(
    assignments_path: str,
    time_logs_path: str,
    tasks: DataFrame,
    field_defs: DataFrame,
    layout: InputLayout,
    scratch: Scratch,
) -> ReportInputs:
    spark = tasks.sparkSession

    def read_assignments() -> DataFrame:
        assignments = sheets.read_sheet(
            spark,
            assignments_path,
            layout.assignment_headers,
            schema.ASSIGNMENT_CELL_DEFAULT,
            layout.ragged,
        )
        return _write_snapshot(scratch, "assignments", assignments)

    def read_minutes() -> DataFrame:
        logs = sheets.read_sheet(
            spark,
            time_logs_path,
            layout.log_headers,
            schema.LOG_CELL_DEFAULT,
            layout.ragged,
        )
        totals = total_minutes(parse_entries(logs, cells.number))
        totals, metrics = scratch.keep_measured(
            totals, entries=F.zeroifnull(F.sum("entry_count"))
        )
        log.info("read %d time logs", metrics["entries"])
        return totals

    def read_task_counts() -> DataFrame:
        definitions = _write_snapshot(scratch, "field definitions", field_defs)
        log_option_count(definitions, layout.industry_field)
        counts = task_counts(
            with_task_industry(tasks, definitions, layout.industry_field)
        )
        counts, metrics = scratch.keep_measured(
            counts, tasks=F.zeroifnull(F.sum("task_count"))
        )
        log.info("read %d tasks", metrics["tasks"])
        return counts

    return ReportInputs(
        *run_in_parallel(spark, read_assignments, read_minutes, read_task_counts)
    )


def _write_project_report(
    inputs: ReportInputs, location: str, compression: str
) -> None:
    project.write_project_sheet(
        project.build_project_report(inputs), location, compression
    )


def _write_merged_report(
    inputs: ReportInputs, location: str, layout: InputLayout, compression: str = "none"
) -> None:
    headers = worker_month.build_report_headers(
        layout.assignment_headers, layout.log_headers
    )
    report = worker_month.build_worker_month_report(inputs)
    worker_month.write_worker_month_sheet(report, location, headers, compression)


def _write_snapshot(scratch: Scratch, name: str, df: DataFrame) -> DataFrame:
    snapshot, metrics = scratch.keep_measured(df)
    log.info("read %d %s", metrics["rows"], name)
    return snapshot


def export_inputs(tables: SourceTables, locations: PublishLocations) -> None:
    """Export the source tables unchanged in the file formats that :func:`publish` reads, gzipping the large ones."""
    write_sheet = partial(sheets.write_sheet, compression="gzip")
    run_in_parallel(
        tables.spark,
        lambda: write_sheet(
            tables.assignments, schema.ASSIGNMENT_HEADERS, locations.assignments
        ),
        lambda: write_sheet(tables.time_logs, schema.LOG_HEADERS, locations.time_logs),
        lambda: tracker.write_task_files(tables.task_pages, locations.task_pages),
        lambda: tracker.write_field_file(tables.field_defs, locations.field_defs),
    )


def compute_control_totals(
    spark: SparkSession, report_name: str, location: str, headers: dict[str, str]
) -> DataFrame:
    """Read back a published report and return one row of counts and sums."""
    selected_headers = {
        name: headers[name] for name in ("batch", "final_hours", "logged_hours")
    }
    return sheets.read_sheet(spark, location, selected_headers).agg(
        F.lit(report_name).alias("report"),
        F.count("*").alias("row_count"),
        F.lit(len(sheets.read_header(spark, location))).alias("column_count"),
        F.count_distinct("batch").alias("batch_count"),
        F.zeroifnull(F.sum(cells.try_number("final_hours"))).alias("final_hours"),
        F.zeroifnull(F.sum(cells.try_number("logged_hours"))).alias("logged_hours"),
    )


def publish_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the source tables to files, run the job end to end, and return the gzipped reports' control totals."""
    output_dir = new_temp_path(spark, "publication")
    with Scratch(spark) as scratch:
        input_paths = {
            name: scratch.new_location()
            for name in ("assignments", "time_logs", "task_pages", "field_defs")
        }
        locations = PublishLocations(
            **input_paths,
            project_report=f"{output_dir}/Project Report",
            merged_report=f"{output_dir}/Merged",
        )
        export_inputs(SourceTables(spark, sf_dir), locations)
        publish(spark, locations, InputLayout(json_lines=True), compression="gzip")
    return compute_control_totals(
        spark, "Project Report", locations.project_report, project.HEADERS
    ).union(
        compute_control_totals(
            spark, "Merged", locations.merged_report, worker_month.REPORT_HEADERS
        )
    )
