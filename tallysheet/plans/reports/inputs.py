"""Inputs shared by the project report and the worker-month report."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.industries import task_counts
from tallysheet.operators.timesheets import parse_entries
from tallysheet.schema import MINUTE_COLUMNS
from tallysheet.sources.tables import SourceTables


def total_minutes(entries: DataFrame) -> DataFrame:
    """Aggregate parsed time log entries by batch and worker, the finest grain that either report needs."""
    totals = sums(*MINUTE_COLUMNS, "core_min", "other_min", "logged_min")
    return entries.groupBy("batch", "worker_id").agg(
        F.count("*").alias("entry_count"), *totals
    )


@dataclass(frozen=True)
class ReportInputs:
    """Raw assignments, parsed time log minutes, and task counts per batch and industry."""

    assignments: DataFrame
    minutes: DataFrame
    task_counts: DataFrame

    @classmethod
    def of(cls, assignments: DataFrame, logs: DataFrame, tasks: DataFrame) -> Self:
        """Build the inputs from the two raw sheets and one ``(batch, industry)`` row per task."""
        return cls(assignments, parse_entries(logs, cells.number), task_counts(tasks))

    @classmethod
    def from_tables(cls, tables: SourceTables) -> Self:
        return cls.of(tables.assignments, tables.time_logs, tables.industry_tasks)

    def with_assignments(self, assignments: DataFrame) -> Self:
        return replace(self, assignments=assignments)

    def condensed(self, persist: Callable[[DataFrame], DataFrame]) -> Self:
        """Pre-aggregate and ``persist`` the log and tracker data so that it is parsed only once across reports."""
        return replace(
            self,
            minutes=persist(total_minutes(self.minutes)),
            task_counts=persist(self.task_counts),
        )
