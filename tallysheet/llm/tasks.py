"""Helpers for running Arrow and NumPy code inside Spark tasks on size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.sources import files
from tallysheet.sources.workspace import new_temp_path

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split non-null texts into slices of up to ``max_bytes``. The last text in a slice may overrun the limit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
    )[1]
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Prepare text for tasks by replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    text: Column,
) -> Column:
    """Map each text to one value with an Arrow UDF. ``func`` is called once per task and yields an array per chunk."""
    _configure_session(SparkSession.active())

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[chunk]
            for texts in _release_memory_per_batch(batches)
            for chunk in iter_chunks(texts)
        )

    return F.arrow_udf(apply_to_chunks, result_type)(sanitise_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Map Arrow batches to any number of rows. ``func`` is called once per task and yields dicts of columns."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(pa.record_batch, func(_release_memory_per_batch(batches))),
        schema,
    )


def _release_memory_per_batch(batches: Iterator) -> Iterator:
    """Release unused Arrow memory after each batch. Workers are reused across tasks and would otherwise retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and default the Arrow batch limit to one chunk, as each batch is held off-heap in two processes."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so that it need not be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_temp_path(spark, _PACKAGE_DIR.name)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _shipped_app_ids.add(sc.applicationId)
