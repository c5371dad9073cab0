"""Roll up hours over the tracker's hierarchy of follow-up tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.operators.graphs import roll_up_forest
from tallysheet.operators.industries import first_task_per_key
from tallysheet.operators.joins import lookup
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, materialize


def roll_up_task_hours(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task with its batch's final hours, its root and depth, and its subtree's task count and hours.

    The last four are null for a task that is part of, or descends from, a cycle of parent links.
    """
    batch_hours_df = (
        parse_assignments(assignments.filter(cells.is_non_blank("batch")))
        .groupBy("batch")
        .agg(F.sum("final_hours").alias("value"))
    )
    nodes_df = (
        lookup(
            first_task_per_key(tasks, "task_id", "batch", "parent_id"),
            batch_hours_df,
            ["batch"],
        )
        .fillna({"value": 0.0})
        .withColumnsRenamed({"task_id": "node", "parent_id": "parent"})
    )
    with Scratch(tasks.sparkSession) as scratch:
        nodes_df = scratch.keep(nodes_df)
        rollup_df = nodes_df.join(
            roll_up_forest(nodes_df, scratch), "node", "left"
        ).selectExpr(
            "node AS task_id",
            "batch",
            "value AS own_hours",
            "root AS root_id",
            "int(depth) AS depth",
            "subtree_size AS subtree_tasks",
            "subtree_value AS subtree_hours",
        )
        return materialize(rollup_df, "task-trees")


def task_tree_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up batch hours through the hierarchy of follow-up tasks, to any depth."""
    tables = SourceTables(spark, sf_dir)
    return roll_up_task_hours(tables.assignments, tables.tasks)
