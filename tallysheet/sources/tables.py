"""Readers for the source tables used by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallysheet import schema
from tallysheet.operators.industries import first_industry_per_batch, with_task_industry
from tallysheet.sources.tracker import explode_tasks, parse_pages


@dataclass(frozen=True)
class SourceTables:
    """Lazy readers with explicit schemas for the ``<name>.parquet`` files or directories in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def assignments(self) -> DataFrame:
        return self._read("assignments", schema.ASSIGNMENTS)

    @property
    def time_logs(self) -> DataFrame:
        return self._read("time_logs", schema.TIME_LOGS)

    @property
    def sheet_rows(self) -> DataFrame:
        return self._read("sheet_rows", schema.SHEET_ROWS)

    @property
    def field_defs(self) -> DataFrame:
        return self._read("field_defs", schema.FIELD_DEFS)

    @property
    def task_pages(self) -> DataFrame:
        return self._read("task_pages", schema.TASK_PAGES)

    @property
    def assignment_edits(self) -> DataFrame:
        return self._read("assignment_edits", schema.ASSIGNMENT_EDITS)

    @property
    def task_updates(self) -> DataFrame:
        return self._read("task_updates", schema.TASK_UPDATES)

    @property
    def tasks(self) -> DataFrame:
        """All tasks from valid pages, including duplicates."""
        return explode_tasks(parse_pages(self.task_pages))

    @property
    def industry_tasks(self) -> DataFrame:
        """Tasks enriched with their decoded industry."""
        return with_task_industry(self.tasks, self.field_defs)

    @property
    def industries(self) -> DataFrame:
        """One industry per batch, taken from the first task whose name matches the batch."""
        return first_industry_per_batch(self.industry_tasks)

    def _read(self, name: str, table_schema: str) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )
