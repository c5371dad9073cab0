"""Folders on shared storage for results in progress.

Lineage is cut by writing a table under ``spark.checkpoint.dir``. Such a table outlives any executor, and
unlike a checkpointed RDD it tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from itertools import count
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallysheet.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for checkpoints. Only a local session may do without one."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallysheet-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """A location in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def save_table(rows: DataFrame, location: str) -> DataFrame:
    """Create or fully replace a Parquet table, and return it as read back."""
    files.check_safe_to_overwrite(rows.sparkSession, location)
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def save_with_metrics(
    rows: DataFrame, location: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`save`, also giving the count of ``rows`` and further aggregates from the same pass."""
    observation = Observation()
    named = [
        value.alias(name) for name, value in {"rows": F.count("*"), **metrics}.items()
    ]
    return save_table(rows.observe(observation, *named), location), observation.get


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once, into the shared folder, for plans that read them several times."""
    return save_table(rows, new_temp_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Hold rows in the executors' cache for a ``with`` block. Lost parts are recomputed from lineage."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """The results of independent steps, run side by side. A failure is raised once all have ended."""
    with ThreadPoolExecutor() as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [step.result() for step in running]


class Scratch:
    """A folder of its own for intermediate tables, removed when the ``with`` block ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._numbers = count(1)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = files.resolve_path(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        return save_table(rows, self.new_location())

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        return save_with_metrics(rows, self.new_location(), **metrics)

    def new_location(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"


def with_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Supply a job of DataFrames with its ``scratch`` argument. Its result is stored, and all else removed."""

    @wraps(job)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        with Scratch(rows.sparkSession) as scratch:
            return materialize(
                job(rows, *arguments, scratch=scratch, **options), job.__name__
            )

    return run
