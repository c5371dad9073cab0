"""Read and write sheets, stored as directories of CSV files that each have a header row.

Cells may contain line breaks, so the files are not splittable; store a large sheet as many files.
"""

import csv
import io
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import finite_or_null
from tallysheet.operators.joins import lookup, stack
from tallysheet.sources import files
from tallysheet.sources.workspace import Scratch, run_in_parallel, materialize

log = logging.getLogger(__name__)

# RFC 4180 quoting, so that whitespace, quotes, backslashes and line breaks survive a round trip.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "header": True,
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    # This defaults to NUL, which would drop NUL characters from quoted cells.
    "charToEscapeQuoteEscaping": '"',
}
# Cap the rows per file so that the output can be read in parallel.
_LINES_PER_FILE = 40_000
# Repartition after reading if there are fewer files than cores and their average size exceeds this.
_LARGE_FILE_BYTES = 16 << 20


def write_sheet(
    rows: DataFrame,
    headers: Mapping[str, str],
    location: str,
    order: Sequence[str] = (),
    compression: str = "none",
) -> int:
    """Create or overwrite a sheet with the columns in ``headers``, and return its row count.

    Timestamps are truncated to dates, and null or non-finite values become blank cells. With ``order``, rows are
    globally sorted ascending by those columns, across files in file name order. Empty input produces only the
    header row. With ``compression="gzip"`` the same rows are written as ``.csv.gz`` files.
    """
    files.check_safe_to_overwrite(rows.sparkSession, location)
    dtypes = dict(rows.dtypes)
    observation = Observation()
    with Scratch(rows.sparkSession) as scratch:
        # A global sort samples its input first, so materialize the rows to avoid computing them twice.
        (
            (scratch.keep(rows).orderBy(*order) if order else rows)
            .observe(observation, F.count("*").alias("rows"))
            .select(
                *[
                    _to_cell_value(name, dtypes[name]).alias(header)
                    for name, header in headers.items()
                ]
            )
            .write.mode("overwrite")
            .options(
                **_CSV_DIALECT,
                header=True,
                quoteAll=True,
                maxRecordsPerFile=0 if order else _LINES_PER_FILE,
            )
            .csv(location, compression=compression)
        )
    row_count = observation.get["rows"]
    if row_count:
        log.info("wrote %d rows to %s", row_count, location)
    else:
        log.warning("the sheet is empty: wrote only its header to %s", location)
    return row_count


def _to_cell_value(name: str, spark_type: str) -> Column:
    if spark_type == "double":
        return finite_or_null(name)
    return (
        F.col(name).cast("date") if spark_type.startswith("timestamp") else F.col(name)
    )


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return the raw header row of a sheet's first file."""
    return _read_file_header(spark, min(_list_sheet_files(spark, location)))[0]


def read_lines(
    spark: SparkSession,
    location: str | list[str],
    width: int,
    line_end: str = "\n",
    ragged: bool = False,
) -> DataFrame:
    """Read data rows into the string columns ``cell_0``, ``cell_1``, ..., with blank cells as null.

    A malformed row fails the read. So does one with more or fewer than ``width`` cells, unless ``ragged`` is set.
    """
    reader = spark.read.schema(
        ", ".join(f"cell_{position} string" for position in range(width))
    )
    return reader.options(
        **_CSV_READ_OPTIONS,
        lineSep=line_end,
        mode="PERMISSIVE" if ragged else "FAILFAST",
    ).csv(location)


def read_sheet(
    spark: SparkSession,
    location: str,
    headers: Mapping[str, str],
    absent: str = "",
    ragged: bool = False,
) -> DataFrame:
    """Read the columns in ``headers`` as raw strings, resolving their positions from each file's header row.

    Headers must match exactly, and the rightmost duplicate is used. A column missing from a file is filled with
    ``absent``. With ``ragged``, short rows are padded with blank cells and extra cells are dropped.
    """
    paths = _list_sheet_files(spark, location)
    layouts_by_format = defaultdict(dict)
    missing_counts = Counter()
    file_headers = run_in_parallel(
        spark, *[partial(_read_file_header, spark, path) for path in paths]
    )
    for path, (header, line_end) in zip(paths, file_headers):
        positions = {title: position for position, title in enumerate(header)}
        layouts_by_format[len(header), line_end][path] = tuple(
            positions.get(title) for title in headers.values()
        )
        missing_counts.update(
            title for title in headers.values() if title not in positions
        )
    if missing_counts:
        log.warning(
            "in %s, so many files lack these columns, which read as %r: %s",
            location,
            absent,
            dict(missing_counts),
        )

    def read_file_group(csv_format: tuple[int, str]) -> DataFrame:
        escaped_paths = [
            re.sub(r"([][{}*?\\])", r"\\\1", unquote(uri))
            for uri in layouts_by_format[csv_format]
        ]
        return _align_columns(
            read_lines(spark, escaped_paths, *csv_format, ragged),
            layouts_by_format[csv_format],
            absent,
        ).toDF(*headers)

    lines = stack(*map(read_file_group, layouts_by_format))
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(paths) < num_cores
        and files.get_total_bytes(spark, map(unquote, paths))
        > len(paths) * _LARGE_FILE_BYTES
    )
    return lines.repartition(num_cores) if needs_repartition else lines


def _list_sheet_files(spark: SparkSession, location: str) -> list[str]:
    """Recursively list the URIs of the data files in a directory."""
    paths = spark.read.text(location, recursiveFileLookup=True).inputFiles()
    if not paths:
        raise ValueError(f"no header line in {location}")
    return paths


def _read_file_header(spark: SparkSession, uri: str) -> tuple[list[str], str]:
    """Return a file's first non-empty row and its line terminator, reading only the start of the file."""
    read_size = 4096
    while True:
        prefix = files.read_first_bytes(spark, unquote(uri), read_size)
        buffer = io.StringIO(prefix.decode("utf-8-sig", "replace"), newline="")
        header = next(filter(None, csv.reader(buffer)), None)
        line_end = re.search(r"\r\n?\Z", buffer.getvalue()[: buffer.tell()])
        if header and (buffer.read(1) or len(prefix) < read_size):
            return header, line_end[0] if line_end else "\n"
        if len(prefix) < read_size:
            raise ValueError(f"no header line in {uri}")
        read_size *= 4


def _align_columns(
    lines: DataFrame, layouts: Mapping[str, tuple], absent: str
) -> DataFrame:
    """Select the requested columns from direct :func:`read_lines` output, given their positions in each file."""
    first_layout, *other_layouts = set(layouts.values())
    if not other_layouts:
        return lines.select(
            *[
                F.lit(absent) if position is None else cells.text(f"cell_{position}")
                for position in first_layout
            ]
        )

    def normalize_uri(uri: str) -> Column:
        return F.regexp_replace(uri, "^([^/]*)///", "$1/").alias("file")

    def get_cell(position: Column) -> Column:
        return F.when(position.isNull(), absent).otherwise(
            F.coalesce(F.get("cells", position), F.lit(""))
        )

    file_layouts = lines.sparkSession.createDataFrame(
        layouts.items(), "uri string, places array<int>"
    )
    cell_arrays = lines.select(
        normalize_uri("_metadata.file_path"), F.array(lines.columns).alias("cells")
    )
    joined = lookup(
        cell_arrays, file_layouts.select(normalize_uri("uri"), "places"), ["file"]
    )
    aligned = joined.select(F.transform("places", get_cell).alias("cells"))
    return aligned.selectExpr(
        *[f"cells[{index}]" for index in range(len(first_layout))]
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Materialize direct :func:`read_lines` output and add a 1-based ``line_no``, ordering files by name.

    Each file is read in order by a single task, so its rows get consecutive ids. One offset per file is
    enough to convert those ids to line numbers, which avoids sorting the rows.
    """
    origin_columns = {
        "_file": F.input_file_name(),
        "_id": F.monotonically_increasing_id(),
    }
    lines_with_ids = materialize(lines.withColumns(origin_columns), "sheet-lines")
    file_window = Window.orderBy(F.length("_file"), "_file")
    offsets = (
        lines_with_ids.groupBy("_file")
        .agg(F.count("*").alias("lines"), F.max("_id").alias("last_id"))
        .select(
            "_file",
            (F.sum("lines").over(file_window) - F.col("last_id")).alias("_offset"),
        )
    )
    return lookup(lines_with_ids, offsets, ["_file"]).select(
        (F.col("_id") + F.col("_offset")).alias("line_no"), *lines.columns
    )
