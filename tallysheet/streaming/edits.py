"""Incrementally maintain prorated hours per project and month from sheet inserts, updates and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallysheet.functions.arithmetic import snap_to_zero
from tallysheet.operators.joins import filter_newer_versions
from tallysheet.operators.periods import prorate_by_month
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.plans.changes.assignments import (
    EDIT_ORDER,
    to_baseline_edits,
    get_latest_edits,
    get_assignment_table,
)
from tallysheet.schema import WORKED_HOUR_COLUMNS
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_month,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import cached, new_temp_path
from tallysheet.streaming.increments import for_each_micro_batch, replay


def _open_totals_table(
    spark: SparkSession, folder: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark,
        f"{folder}/project_months",
        position_by_month("date(report_month)", "project"),
        partition_rows,
    )


def _to_row_versions(edits: DataFrame) -> DataFrame:
    """Select the key, version and aggregation input columns from edits. Deletes get a null ``first_day``."""
    first_day = F.when(~F.col("is_deleted"), F.col("first_day")).alias("first_day")
    return parse_assignments(edits).select(
        "row_id", *EDIT_ORDER, "project", first_day, "last_day", *WORKED_HOUR_COLUMNS
    )


def _compute_monthly_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute each sheet row's contribution to its months. A ``sign`` of -1 retracts the contribution.

    Extreme outliers are aggregated separately, under a ``magnitude`` above 0. Adding one to a normal total
    would lose floating-point precision, which correcting the typo later would not restore.
    """
    log_hours = F.log10(F.greatest(F.lit(1), *map(F.abs, WORKED_HOUR_COLUMNS)))
    return prorate_by_month(signed_df, WORKED_HOUR_COLUMNS).select(
        "report_month",
        "project",
        F.floor(log_hours / 5).alias("magnitude"),
        F.col("sign").alias("assignment_count"),
        *[(F.col(name) * F.col("sign")).alias(name) for name in WORKED_HOUR_COLUMNS],
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", F.lit(sign))


def _aggregate_totals(
    df: DataFrame, keys: Sequence[str] = ("report_month", "project", "magnitude")
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("assignment_count").alias("assignment_count"),
        *[snap_to_zero(F.sum(name)).alias(name) for name in WORKED_HOUR_COLUMNS],
    )


def _apply_deltas(stored: DataFrame, differences: DataFrame) -> DataFrame:
    return _aggregate_totals(stored.unionByName(differences)).filter(
        F.col("assignment_count") > 0
    )


def track_project_months(
    edits: DataFrame,
    assignments: DataFrame,
    folder: str,
    partition_rows: int = PARTITION_ROWS,
) -> DataStreamWriter:
    """Apply streaming edits to the monthly totals, which are initialized once from ``assignments``.

    A narrow state table holds each row's current version. A newer edit retracts that version's contribution;
    stale and duplicate edits are ignored. Totals are updated first, exactly once per micro-batch, so the
    previous versions are still available if a retry needs them.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        versions_table = get_assignment_table(
            df.sparkSession, f"{folder}/row_versions", partition_rows
        )
        totals_table = _open_totals_table(df.sparkSession, folder, partition_rows)
        if not versions_table.resume():
            versions_table.create(_to_row_versions(to_baseline_edits(assignments)))
        if not totals_table.resume():
            totals_table.create(
                _aggregate_totals(
                    _compute_monthly_deltas(_with_sign(versions_table.read(), 1))
                )
            )

        with cached(get_latest_edits(df)) as latest_df:
            existing_df = versions_table.read_around(latest_df)
            with cached(
                filter_newer_versions(latest_df, existing_df, "row_id", EDIT_ORDER)
            ) as updates_df:
                superseded_df = existing_df.join(updates_df, "row_id", "left_semi")
                deltas_df = _compute_monthly_deltas(
                    _with_sign(updates_df, 1).unionByName(_with_sign(superseded_df, -1))
                )
                totals_table.merge(
                    _aggregate_totals(deltas_df), _apply_deltas, micro_batch_id
                )
                versions_table.replace_keys(updates_df.select("row_id"), updates_df)

    return for_each_micro_batch(_to_row_versions(edits), folder, process_micro_batch)


def read_project_months(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate_totals(
        _open_totals_table(spark, folder).read(), ["report_month", "project"]
    )


def stream_edited_month_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the sheet edits as a stream and return the prorated hours per project and month."""
    tables = SourceTables(spark, sf_dir)
    folder = new_temp_path(spark, "project-months")
    assignments = tables.assignments
    replay(
        lambda edits: track_project_months(edits, assignments, folder),
        tables.assignment_edits,
    )
    return read_project_months(spark, folder)
