"""Partitioned Parquet tables that are updated incrementally by overwriting only the affected partitions."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log2
from statistics import median

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallysheet.operators.columns import empty_dataframe
from tallysheet.operators.joins import last_per_key, filter_newer_versions
from tallysheet.sources import files
from tallysheet.sources.workspace import cached, run_in_parallel

PARTITION_ROWS = 50_000

_PARTITION_COLUMN = "range_start"
_MAX_RANGE_BITS = 62
_HASH_BITS = 30
_NUM_QUANTILES = 256
# Repartition into narrower ranges once the modified partitions average this multiple of the target row count.
_SPLIT_FACTOR = 4
# Compact a partition after an append if it has more files than this.
_MOST_FILES = 16


def overwrite_partitions(
    rows: DataFrame,
    location: str,
    *columns: str,
    keep_others: bool,
    rebalance: bool = True,
) -> set:
    """Overwrite a table, or only the partitions in ``rows``, and return the first partition column's written values.

    Rebalancing avoids small files and splits partitions that are too large for one task.
    It can be skipped if the rows are already ordered by partition.
    """
    if not keep_others:
        files.check_safe_to_overwrite(rows.sparkSession, location)
    observation = Observation()
    (
        (rows.hint("rebalance", columns[0]) if rebalance else rows)
        .observe(observation, F.collect_set(columns[0]).alias("partitions"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*columns)
        .parquet(location)
    )
    return set(observation.get["partitions"])


def replace_partitions(
    rows: DataFrame, location: str, column: str, partitions: Sequence
) -> None:
    """Overwrite the listed partitions with ``rows``, truncating any that receive no rows.

    Dynamic partition overwrite skips partitions without new rows, so those are overwritten with an empty DataFrame.
    Their directories remain, because this library never deletes a caller-supplied or data-derived path.
    """
    spark = rows.sparkSession
    unwritten = set(partitions) - overwrite_partitions(
        rows, location, column, keep_others=True
    )
    empty_df = empty_dataframe(spark, rows.drop(column).schema)
    stale_paths = [
        path
        for value in unwritten
        if files.exists(spark, path := f"{location}/{column}={value}")
    ]
    run_in_parallel(
        spark,
        *[partial(empty_df.write.parquet, path, "overwrite") for path in stale_paths],
    )


def position_by_hash(*columns: str) -> str:
    """Return a SQL position expression that distributes rows evenly by key hash."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), {64 - _HASH_BITS})"


def position_by_day(date_expr: str, *columns: str) -> str:
    """Return a SQL position expression that clusters rows by day, then distributes them by key hash."""
    return f"shiftleft(bigint(unix_date(date({date_expr}))), {_HASH_BITS}) + {position_by_hash(*columns)}"


def position_by_month(date_expr: str, *columns: str) -> str:
    """Like :func:`position_by_day`, but cluster by month. Null dates sort first."""
    return f"shiftleft(coalesce(year({date_expr}) * 12L + month({date_expr}), 0), {_HASH_BITS}) + {position_by_hash(*columns)}"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A single-writer table that is updated in place and is readable as plain Parquet.

    ``position`` is a SQL expression that maps each row to a non-null integer, and partitions are equal-width
    ranges of it. The width targets about ``partition_rows`` rows per partition and shrinks as the table grows, so
    the cost of updating a row is independent of table size.

    New data is derived from existing data, so a failure during an overwrite would lose rows permanently.
    Each change is therefore staged in full under ``_change``, then committed by copying it into the table.
    A manifest is written after each step; if the two manifests differ, the commit is incomplete.
    """

    spark: SparkSession
    location: str
    position: str
    partition_rows: int = PARTITION_ROWS

    def create(self, rows: DataFrame, increment: int | None = None) -> None:
        """Create or overwrite the table. An initial pass over the positions determines the range width."""
        bits = self._fitting_bits(rows)
        overwrite_partitions(
            self._placed(rows, bits),
            self.location,
            _PARTITION_COLUMN,
            keep_others=False,
        )
        self._write_note("applied", self._describe(rows, [], bits, increment))

    def resume(self) -> bool:
        """Complete any interrupted commit and return whether the table exists. Writers must call this first."""
        manifest, is_committed = self._latest_change()
        if not is_committed:
            self._copy_into_place(manifest)
        return bool(manifest)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others. Never modifies the table."""
        manifest, is_committed = self._latest_change()
        if not manifest:
            raise FileNotFoundError(f"no table has been created at {self.location}")
        paths = (
            [self.location]
            if partitions is None
            else [self._folder(p) for p in partitions]
        )
        rows = self._scan(manifest, self.location, paths)
        partition_col = F.col(_PARTITION_COLUMN)
        if not is_committed:
            staged_df = self._staged(manifest).filter(
                F.lit(True) if partitions is None else partition_col.isin(partitions)
            )
            is_unchanged = (
                ~partition_col.isin(manifest["partitions"])
                if manifest["partitions"]
                else F.lit(False)
            )
            rows = rows.filter(is_unchanged).unionByName(staged_df)
        return rows.drop(_PARTITION_COLUMN)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to."""
        return self.read(self.partitions_of(rows))

    def has_applied(self, increment: int) -> bool:
        """Return whether micro-batch ``increment`` is already applied, e.g. when it is retried after a restart."""
        return self._is_about(self._latest_change()[0], increment)

    def has_begun(self, increment: int) -> bool:
        """Return whether :meth:`append` may already have written some or all of micro-batch ``increment``."""
        return self._is_about(self._read_note("begun"), increment)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        manifest, _ = self._latest_change()
        return sorted(
            row[0]
            for row in rows.select(self._range_start(manifest["bits"]))
            .distinct()
            .collect()
        )

    def replace(
        self, rows: DataFrame, partitions: Sequence[int], increment: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from the table itself."""
        if not partitions:
            return
        bits = self._latest_change()[0]["bits"]
        self._narrow_if_overfull(
            self._apply(rows, partitions, bits, increment) / len(partitions),
            bits,
            increment,
        )

    def append(self, rows: DataFrame, increment: int) -> None:
        """Append rows as new files. Each task should hold one range of positions.

        Appends are not staged, so a failure may leave a partial write. A retry must pass only the missing rows.
        """
        with cached(rows):
            if not self.resume():
                files.check_safe_to_overwrite(self.spark, self.location)
                self._write_note(
                    "applied", self._describe(rows, [], self._fitting_bits(rows), None)
                )
            bits = self._latest_change()[0]["bits"]
            partitions = self.partitions_of(rows)
            if not partitions:
                return
            if not self.has_begun(increment):
                self._write_note("begun", {"increment": increment})
            self._placed(rows, bits).write.mode("append").partitionBy(
                _PARTITION_COLUMN
            ).parquet(self.location)
        if not self._narrow_if_overfull(
            self.read(partitions).count() / len(partitions), bits, increment
        ):
            to_compact = [
                p
                for p in partitions
                if len(files.list_names(self.spark, self._folder(p))) > _MOST_FILES
            ]
            if to_compact:
                self._apply(self.read(to_compact), to_compact, bits, increment)

    def rewrite(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but overwrite the whole table. The schema may change."""
        self._apply(rows, [], self._latest_change()[0]["bits"], None)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        increment: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        Creates the table from ``changes`` if it does not exist. An already merged ``increment`` is skipped.
        """
        with cached(changes):
            if not self.resume():
                self.create(changes, increment)
            elif increment is None or not self.has_applied(increment):
                partitions = self.partitions_of(changes)
                self.replace(
                    merge_fn(self.read(partitions), changes), partitions, increment
                )

    def upsert(
        self, changes: DataFrame, key: str, version_columns: Sequence[str]
    ) -> None:
        """Keep the highest version of each key, regardless of duplicates or arrival order.

        Deletes must be passed as tombstone rows. They are retained so that older changes cannot restore the key.
        """

        def merge_latest(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
            updates_df = filter_newer_versions(
                latest_df, existing_df, key, version_columns
            )
            return existing_df.join(updates_df, key, "left_anti").unionByName(
                updates_df
            )

        self.merge(last_per_key(changes, [key], version_columns), merge_latest)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys_df`` and insert ``rows``. The key columns must determine the position."""
        partitions = self.partitions_of(keys_df)
        self.replace(
            self.read(partitions)
            .join(keys_df, keys_df.columns, "left_anti")
            .unionByName(rows),
            partitions,
        )

    def _is_about(self, manifest: dict, increment: int) -> bool:
        last_increment = manifest.get("increment")
        if last_increment is not None and last_increment > increment:
            raise ValueError(
                f"{self.location} is ahead of its stream; the two do not belong together"
            )
        return last_increment == increment

    def _narrow_if_overfull(
        self, mean_rows: float, bits: int, increment: int | None
    ) -> bool:
        """Repartition the table if the modified partitions are oversized, and return whether it was repartitioned."""
        load_factor = mean_rows / self.partition_rows
        if load_factor < _SPLIT_FACTOR or not bits:
            return False
        new_bits = max(
            min(self._fitting_bits(self.read()), bits - round(log2(load_factor))), 0
        )
        self._apply(self.read(), [], new_bits, increment)
        return True

    def _fitting_bits(self, rows: DataFrame) -> int:
        """Estimate log2 of the range width that holds ``partition_rows`` rows at median density."""
        percentiles = ", ".join(
            f"{i / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES + 1)
        )
        count, quantiles = rows.selectExpr(
            "count(*)", f"percentile_approx({self.position}, array({percentiles}))"
        ).first()
        gaps = [high - low for low, high in pairwise(quantiles or ()) if high > low]
        if count <= self.partition_rows or not gaps:
            return _MAX_RANGE_BITS
        return min(
            max(round(log2(median(gaps) * len(gaps) * self.partition_rows / count)), 0),
            _MAX_RANGE_BITS,
        )

    def _range_start(self, bits: int) -> Column:
        return F.expr(f"shiftleft(shiftright(bigint({self.position}), {bits}), {bits})")

    def _placed(self, rows: DataFrame, bits: int) -> DataFrame:
        return rows.withColumn(_PARTITION_COLUMN, self._range_start(bits))

    def _apply(
        self,
        rows: DataFrame,
        partitions: Sequence[int],
        bits: int,
        increment: int | None,
    ) -> int:
        """Stage and commit an overwrite of ``partitions`` (all if empty), and return the number of rows written."""
        manifest = self._describe(rows, partitions, bits, increment)
        observation = Observation()
        self.resume()
        staged_df = self._placed(rows, bits).observe(
            observation, F.count("*").alias("rows")
        )
        staged_df.write.mode("overwrite").parquet(self._staging("rows"))
        self._write_note("staged", manifest)
        self._copy_into_place(manifest)
        return observation.get["rows"]

    def _describe(
        self,
        rows: DataFrame,
        partitions: Sequence[int],
        bits: int,
        increment: int | None,
    ) -> dict:
        return {
            "id": uuid.uuid4().hex,
            "increment": increment,
            "position": self.position,
            "bits": bits,
            "partitions": list(partitions),
            "schema": self._placed(rows, bits).schema.jsonValue(),
        }

    def _latest_change(self) -> tuple[dict, bool]:
        """Return the latest manifest (empty if the table does not exist) and whether it is committed."""
        staged = self._read_note("staged")
        applied = self._read_note("applied")
        latest = staged or applied
        if latest and latest["position"] != self.position:
            raise ValueError(f"{self.location} is partitioned by {latest['position']}")
        return latest, latest == applied

    def _scan(self, manifest: dict, base_path: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        existing_paths = [p for p in paths if files.exists(self.spark, p)]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*existing_paths)
        )

    def _staged(self, manifest: dict) -> DataFrame:
        return self._scan(manifest, self._staging("rows"), [self._staging("rows")])

    def _copy_into_place(self, manifest: dict) -> None:
        partitions = manifest["partitions"] or [
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, self.location)
            if "=" in name
        ]
        replace_partitions(
            self._staged(manifest), self.location, _PARTITION_COLUMN, partitions
        )
        self._write_note("applied", manifest)

    def _read_note(self, name: str) -> dict:
        """Read a manifest. A missing or partially written one means its step did not finish, and reads as empty."""
        try:
            return json.loads(
                files.read_text_file(self.spark, self._staging(f"{name}.json"))
            )
        except json.JSONDecodeError:
            return {}

    def _write_note(self, name: str, manifest: dict) -> None:
        files.write_text_file(
            self.spark, self._staging(f"{name}.json"), json.dumps(manifest)
        )

    def _folder(self, partition: int) -> str:
        return f"{self.location}/{_PARTITION_COLUMN}={partition}"

    def _staging(self, name: str) -> str:
        return f"{self.location}/_change/{name}"
