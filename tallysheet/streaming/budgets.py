"""Alerts for batches whose logged hours reach a percentage of their billing hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.joins import no_broadcast
from tallysheet.operators.timesheets import parse_dated_entries, parse_assignments
from tallysheet.sources.stored import (
    PARTITION_ROWS,
    RangePartitionedTable,
    position_by_hash,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import cached, new_temp_path
from tallysheet.streaming.increments import (
    merge_into_totals,
    for_each_micro_batch,
    replay,
)

ALERT_THRESHOLDS = (50, 100, 150)


def compute_batch_budgets(assignments: DataFrame) -> DataFrame:
    """Sum billing hours per non-blank batch, keeping only positive totals."""
    return (
        parse_assignments(assignments.filter(cells.is_non_blank("batch")))
        .groupBy("batch")
        .agg(F.sum("billing_hours").alias("budget_hours"))
        .filter(F.col("budget_hours") > 0)
    )


def find_alerts(
    daily_totals: DataFrame,
    budgets: DataFrame,
    thresholds: Sequence[int] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Return the first work day on which each batch's cumulative minutes reach each percentage of its budget."""
    cumulative_minutes = F.sum("logged_min").over(
        Window.partitionBy("batch").orderBy("work_day")
    )
    # Avoid division so that rounding errors cannot hide a threshold that is met exactly.
    is_reached = F.col("minutes_so_far") * 100 >= F.col("budget_hours") * 60 * F.col(
        "threshold_percent"
    )
    return (
        no_broadcast(daily_totals)
        .join(budgets, "batch")
        .withColumn("minutes_so_far", cumulative_minutes)
        .withColumn("threshold_percent", F.explode(F.lit(list(thresholds))))
        .filter(is_reached)
        .groupBy("batch", "threshold_percent", "budget_hours")
        .agg(
            F.min("work_day").alias("reached_day"),
            (F.min_by("minutes_so_far", "work_day") / 60).alias("hours_by_then"),
        )
    )


def _open_table(
    spark: SparkSession, folder: str, name: str, partition_rows: int = PARTITION_ROWS
) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark, f"{folder}/{name}", position_by_hash("batch"), partition_rows
    )


def watch_budgets(
    entries: DataFrame,
    budgets: DataFrame,
    folder: str,
    partition_rows: int = PARTITION_ROWS,
) -> DataStreamWriter:
    """Incrementally maintain the alerts table. A late or negative entry can change an alert's date or retract it.

    Each micro-batch is merged into the stored daily totals, then alerts are recomputed for the affected ``batch``
    keys. Budgets are snapshotted on the first run, and all three tables are partitioned by a hash of ``batch``.
    """
    keys = ["batch", "work_day"]
    agg_exprs = sums("logged_min")
    parsed_df = parse_dated_entries(entries.filter(cells.is_non_blank("batch"))).select(
        *keys, "logged_min"
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        budgets_table, daily_table, alerts_table = (
            _open_table(df.sparkSession, folder, name, partition_rows)
            for name in ("budgets", "batch_days", "alerts")
        )
        if not budgets_table.resume():
            budgets_table.create(budgets)
        with cached(df.groupBy(*keys).agg(*agg_exprs)) as daily_df, cached(
            daily_df[["batch"]].distinct()
        ) as affected_keys:
            merge_into_totals(daily_table, daily_df, keys, agg_exprs, micro_batch_id)
            pruned_dfs = [
                table.read_around(affected_keys)
                for table in (daily_table, budgets_table)
            ]
            alerts_df = find_alerts(
                *[
                    pruned_df.join(affected_keys, "batch", "left_semi")
                    for pruned_df in pruned_dfs
                ]
            )
            if alerts_table.resume():
                alerts_table.replace_keys(affected_keys, alerts_df)
            else:
                alerts_table.create(alerts_df)

    return for_each_micro_batch(parsed_df, folder, process_micro_batch)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _open_table(spark, folder, "alerts").read()


def stream_budget_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the time logs through the budget alert job and return the final alerts."""
    tables = SourceTables(spark, sf_dir)
    folder = new_temp_path(spark, "budget-alerts")
    replay(
        lambda entries: watch_budgets(
            entries, compute_batch_budgets(tables.assignments), folder
        ),
        tables.time_logs,
    )
    return read_alerts(spark, folder)
