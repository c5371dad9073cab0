"""Incrementally refresh a stored project report after late sheet edits and tracker updates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.operators import work_types
from tallysheet.operators.industries import task_counts
from tallysheet.operators.joins import lookup
from tallysheet.plans.changes.assignments import (
    apply_edits_to_sheet,
    get_latest_edits,
    edits_to_rows,
)
from tallysheet.plans.changes.industries import current_tasks, decode_updates
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.project import (
    HEADERS,
    build_project_report,
    collapse_other_work_types,
)
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_hash,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path

log = logging.getLogger(__name__)


def get_project_table(
    spark: SparkSession, location: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    """Return the project report table. Rows are hashed on more keys than just the batch to avoid partition skew."""
    return RangePartitionedTable(
        spark,
        location,
        position_by_hash("batch", "month_label", "start_date", "end_date"),
        partition_rows,
    )


def touched_batches(
    previous_inputs: ReportInputs, edits: DataFrame, current_counts: DataFrame
) -> DataFrame:
    """Return the old and new batches of edited rows, plus batches whose task counts per industry have changed."""
    latest_edits_df = get_latest_edits(edits)
    versions_df = previous_inputs.assignments.join(
        latest_edits_df, "row_id", "left_semi"
    ).unionByName(edits_to_rows(latest_edits_df))
    comparison_df = previous_inputs.task_counts.join(
        current_counts.withColumnRenamed("task_count", "now"),
        ["batch", "industry"],
        "full",
    )
    reclassified_df = comparison_df.filter(
        ~F.col("task_count").eqNullSafe(F.col("now"))
    )
    return (
        versions_df.select(cells.text("batch").alias("batch"))
        .union(reclassified_df.select("batch"))
        .distinct()
    )


def refresh_batches(
    table: RangePartitionedTable, current_inputs: ReportInputs, batches: DataFrame
) -> None:
    """Recompute the rows of the given batches from the current inputs and replace the stored ones.

    Rows of other batches are copied without recomputation: within the affected partitions, or across the whole table
    if an added or removed work type changes the schema. The new rows do not depend on the old, so this is idempotent.
    """
    types = work_types.collect_work_types(current_inputs.assignments)
    filtered_inputs = [
        lookup(
            df.withColumn("batch", cells.text("batch")), batches, ["batch"], "left_semi"
        )
        for df in (
            current_inputs.assignments,
            current_inputs.minutes,
            current_inputs.task_counts,
        )
    ]
    table.resume()
    stored_df = table.read()
    stored_type_columns = work_types.get_work_type_columns(stored_df)
    with Scratch(table.spark) as scratch:
        refreshed_df, metrics = scratch.keep_measured(
            build_project_report(ReportInputs(*filtered_inputs), types)
        )
        if list(stored_type_columns.values()) == types:
            partitions = table.partitions_of(
                lookup(stored_df, batches, ["batch"], "left_semi").unionByName(
                    refreshed_df
                )
            )
            unchanged_df = lookup(
                table.read(partitions), batches, ["batch"], "left_anti"
            )
            table.replace(unchanged_df.unionByName(refreshed_df), partitions)
        else:
            type_exprs = [
                f"`{name}`" if name in stored_type_columns else f"0D AS `{name}`"
                for name in work_types.get_work_type_columns(refreshed_df)
            ]
            table.rewrite(
                lookup(stored_df, batches, ["batch"], "left_anti")
                .selectExpr(*HEADERS, *type_exprs)
                .union(refreshed_df)
            )
    log.info("wrote %d refreshed rows to %s", metrics["rows"], table.location)


def refresh_project_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the project report, refresh the batches affected by late changes and return all its rows."""
    tables = SourceTables(spark, sf_dir)
    table = get_project_table(spark, new_temp_path(spark, "project-report"))
    with Scratch(spark) as scratch:
        tasks_df = scratch.keep(tables.industry_tasks.drop("custom_fields"))
        previous_inputs = ReportInputs.of(
            tables.assignments, tables.time_logs, tasks_df
        ).condensed(scratch.keep)
        table.create(build_project_report(previous_inputs))

        updates_df = decode_updates(tables.task_updates, tables.field_defs)
        counts_df = scratch.keep(task_counts(current_tasks(tasks_df, updates_df)))
        current_inputs = ReportInputs(
            apply_edits_to_sheet(tables.assignments, tables.assignment_edits),
            previous_inputs.minutes,
            counts_df,
        )
        batches_df = materialize(
            touched_batches(previous_inputs, tables.assignment_edits, counts_df),
            "touched-batches",
        )
        refresh_batches(table, current_inputs, batches_df)
    report_df = lookup(
        collapse_other_work_types(table.read()),
        batches_df.withColumn("touched", F.lit(True)),
        ["batch"],
    )
    return report_df.fillna({"touched": False})
