"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Expected contents of a job's output directory: data files, marker files, their checksums and staging directories.
_OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-\d{5,}\b[\w.-]*|_SUCCESS|_metadata|_common_metadata)(\.crc)?"
)
_STAGING_DIR_PATTERN = re.compile(r"_temporary|_change|\.spark-staging-[0-9a-f-]{36}")
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that equivalent locations compare equal."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    file_system, path = resolve_path(spark, directory)
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def get_total_bytes(spark: SparkSession, locations: Iterable[str]) -> int:
    resolved = (resolve_path(spark, location) for location in locations)
    return sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved
    )


def check_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    """Raise ``FileExistsError`` if the location contains anything but job output, to guard against mistyped paths."""
    file_system, path = resolve_path(spark, location)
    for entry in file_system.listStatus(path) if file_system.exists(path) else ():
        name = entry.getPath().getName()
        is_dir = entry.isDirectory()
        if is_dir and _PARTITION_DIR_PATTERN.fullmatch(name):
            check_safe_to_overwrite(spark, entry.getPath().toString())
        elif not (_STAGING_DIR_PATTERN if is_dir else _OUTPUT_FILE_PATTERN).fullmatch(
            name
        ):
            raise FileExistsError(
                f"will not replace {location}: {name} is not the output of a job"
            )


def read_first_bytes(spark: SparkSession, location: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing it based on its extension."""
    file_system, path = resolve_path(spark, location)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = (
        None
        if location.endswith((".csv", ".txt"))
        else codec_factory(file_system.getConf()).getCodec(path)
    )
    stream = (
        codec.createInputStream(file_system.open(path))
        if codec
        else file_system.open(path)
    )
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, content: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, location, content.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
