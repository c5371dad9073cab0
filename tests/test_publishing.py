"""Tests for CSV sheet I/O and the end-to-end publish job. The malformed files are synthetic."""

import csv
import gzip
import json
import logging
from dataclasses import asdict, replace
from itertools import product
from pathlib import Path

import pytest

from tallysheet.__main__ import main
from tallysheet.plans.reports.publish import (
    InputLayout,
    PublishLocations,
    export_inputs,
    publish,
)
from tallysheet.schema import ASSIGNMENT_HEADERS, LOG_HEADERS
from tallysheet.sources import files, sheets
from tallysheet.sources.tables import SourceTables
from tests.support import values


def read_csv_lines(directory) -> list[list[str]]:
    """Read CSV output as an external consumer would: one header, then the data rows of each file in name order."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1 if rows else 0 :]
    return rows


def read_csv_records(directory) -> list[dict]:
    header, *rows = read_csv_lines(directory)
    return [dict(zip(header, row, strict=True)) for row in rows]


@pytest.fixture
def locations(tmp_path) -> PublishLocations:
    task = {"name": "007", "custom_fields": [{"id": "cf_industry", "value": 0}]}
    field = {
        "id": "cf_industry",
        "type_config": {"options": [{"id": "a", "name": "Retail"}]},
    }
    contents = {
        "assignments/a.csv": "Final Working Hour,Extra,Project Batch,START DATE,COMPLETION DATE,Worker ID\r\n"
        '"1,200",x,007,1/31/2024,2024-02-01 9:00:00,0\r\n',
        "time_logs/a.csv": "Project you worked on,QA Time (Minutes)\n007,90\n7,30\n",
        "task_pages/0.json": json.dumps({"tasks": [task]}, indent=2),
        "task_pages/1.json": "{}",
        "field_defs/fields.json": json.dumps({"fields": [field]}, indent=2),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    dir_names = [
        "assignments",
        "time_logs",
        "task_pages",
        "field_defs",
        "Project Report",
        "Merged",
    ]
    return PublishLocations(*[str(tmp_path / name) for name in dir_names])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = ["", " ", '"', "\\", ",", "\n", "\r", "\t", "#", "é😀", "\0"]
    texts = sorted(
        {"".join(parts) for parts in product(fragments, repeat=3)} | {"x" * 25_000}
    )
    headers = {"left": "Left (a.b)", "right": 'Right, "quoted"'}
    df = spark.createDataFrame(
        [(text, text) for text in texts], "left string, right string"
    )
    assert sheets.write_sheet(df, headers, str(tmp_path), order=["left"]) == len(texts)
    assert read_csv_lines(tmp_path) == [
        list(headers.values()),
        *[[text, text] for text in texts],
    ]
    assert values(sheets.read_sheet(spark, str(tmp_path), headers)) == [
        (text, text) for text in texts
    ]


def test_lines_are_numbered_across_files(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.minPartitionNum": 2,
        }
    )
    df = spark.range(1, 1001).repartition(3)
    sheets.write_sheet(df, {"id": "Id"}, str(tmp_path), order=["id"])
    assert len(list(tmp_path.glob("*.csv"))) == 8
    numbered_df = sheets.with_line_numbers(sheets.read_lines(spark, str(tmp_path), 1))
    assert values(numbered_df) == [(n, str(n)) for n in range(1, 1001)]


def test_duplicate_headers_resolve_to_rightmost_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,a,,A\n1,2,3,4\n")
    assert values(
        sheets.read_sheet(spark, str(tmp_path), {"x": "A", "y": "B"}, absent="0")
    ) == [("4", "0")]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    contents = {
        "trailing comma.csv": b"Batch,Bonus,Penalty,\nB1,10,1,\n",
        "swapped [100%].csv": b"Batch,Penalty,Bonus,\nB2,2,20,\n",
        "more/added.csv": b'\xef\xbb\xbfBonus,"Two\nlines'
        + b"." * 9_000
        + b'",Penalty,Batch,Bonus\r\n0,x,3,B3,30\r\n',
        "lacking.csv.gz": gzip.compress(b"\nBatch\nB4"),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    result_df = sheets.read_sheet(
        spark,
        str(tmp_path),
        {"batch": "Batch", "bonus": "Bonus", "penalty": "Penalty"},
        "0",
    )
    assert values(result_df) == [
        ("B1", "10", "1"),
        ("B2", "20", "2"),
        ("B3", "30", "3"),
        ("B4", "0", "0"),
    ]


def test_ragged_option_pads_or_truncates_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,B\n1\n""\n1,2,3\n')
    result_df = sheets.read_sheet(
        spark, str(tmp_path), {"a": "A", "b": "B"}, ragged=True
    )
    assert values(result_df) == [("", ""), ("1", ""), ("1", "2")]


def test_single_large_file_is_repartitioned_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheets, "_LARGE_FILE_BYTES", 1_000)
    (tmp_path / "a.csv").write_text("A\n" + "1\n" * 1_000)
    df = sheets.read_sheet(spark, str(tmp_path), {"a": "A"})
    assert (
        df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "name",
    [
        ".git/HEAD",
        "_drafts/a",
        "part-time staff.xlsx",
        "_notes.txt",
        "year=2024/plan.doc",
    ],
)
def test_refuses_to_overwrite_directory_with_non_spark_files(spark, tmp_path, name):
    spark.range(2).selectExpr("id", "2024 AS year").write.mode("overwrite").partitionBy(
        "year"
    ).parquet(str(tmp_path))
    files.check_safe_to_overwrite(spark, str(tmp_path))
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).touch()
    with pytest.raises(FileExistsError):
        files.check_safe_to_overwrite(spark, str(tmp_path))


def test_merged_report_preserves_input_headers(spark, locations):
    Path(locations.assignments, "a.csv").write_text(
        "Project Batch,START DATE,Staff No.\n007,2024-01-31,W1\n"
    )
    Path(locations.time_logs, "a.csv").write_text(
        'Project you worked on,Your Worker ID,"Checks, all"\n007,W1,90\n'
    )
    headers = ASSIGNMENT_HEADERS | {"worker_id": "Staff No."}, LOG_HEADERS | {
        "qa_min": "Checks, all"
    }
    publish(spark, locations, InputLayout(*headers))
    [row] = read_csv_records(locations.merged_report)
    assert (row["Staff No."], row["Checks, all"], len(row)) == ("W1", "1.5", 33)


def test_cli_publishes_both_reports(spark, locations, caplog):
    cli_args = [
        f"--{name.replace('_', '-')}={location}"
        for name, location in asdict(locations).items()
    ]
    main(["publish", *cli_args])

    [project_row] = read_csv_records(locations.project_report)
    assert len(project_row) == 21
    assert [
        project_row[name] for name in ("Industry Type", "Internal Logged Hours", "")
    ] == ["Retail", "1.5", "1200.0"]
    columns = (
        "REPORT_MONTH",
        "COMPLETION DATE",
        "Final Working Hour",
        "QA Time (Minutes)",
    )
    assert [
        [row[name] for name in columns]
        for row in read_csv_records(locations.merged_report)
    ] == [
        ["2024-01", "2024-02-01", "600.0", "1.5"],
        ["2024-02", "2024-02-01", "600.0", "1.5"],
    ]
    assert {"read 1 assignments", "read 2 time logs", "read 1 tasks"} <= set(
        caplog.messages
    )
    assert "read 1 options of the field cf_industry" in caplog.messages


def test_gzipped_reports_overwrite_uncompressed_reports_with_same_content(
    spark, locations
):
    def read_part_files(decode) -> list[list[bytes]]:
        report_dirs = Path(locations.project_report), Path(locations.merged_report)
        return [
            [decode(path.read_bytes()) for path in sorted(report_dir.glob("part-*"))]
            for report_dir in report_dirs
        ]

    publish(spark, locations)
    uncompressed = read_part_files(bytes)
    cli_args = [
        f"--{name.replace('_', '-')}={location}"
        for name, location in asdict(locations).items()
    ]
    main(["publish", *cli_args, "--compression=gzip"])
    assert all(uncompressed) and read_part_files(gzip.decompress) == uncompressed


def test_exported_inputs_are_gzipped_and_preserve_all_values(
    spark, odd_folder, tmp_path
):
    tables = SourceTables(spark, odd_folder)
    export_locations = PublishLocations(*[str(tmp_path / str(n)) for n in range(6)])
    export_inputs(tables, export_locations)
    for location in (
        export_locations.assignments,
        export_locations.time_logs,
        export_locations.task_pages,
    ):
        assert {path.suffix for path in Path(location).glob("part-*")} == {".gz"}
    exported_df = sheets.read_sheet(
        spark, export_locations.assignments, ASSIGNMENT_HEADERS
    )
    assert values(exported_df) == values(
        tables.assignments.select(*ASSIGNMENT_HEADERS).fillna("")
    )


def test_empty_report_overwrites_output_with_header_only(spark, locations, caplog):
    publish(spark, locations)
    Path(locations.merged_report, "part-00009-half-written.csv").write_text(
        "left,by\na,stop"
    )
    Path(locations.assignments, "a.csv").write_text(
        "Project Batch,START DATE\n007,TBD\n"
    )
    with caplog.at_level(logging.WARNING):
        publish(spark, locations)
    [header] = read_csv_lines(locations.merged_report)
    assert len(header) == 33
    assert "empty" in caplog.text


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("task_pages/1.json", '{"tasks":[{"name":"cut', "unreadable tracker answer"),
        (
            "field_defs/fields.json",
            "<html>Bad gateway</html>",
            "unreadable tracker answer",
        ),
        ("field_defs/fields.json", "", "empty"),
        (
            "time_logs/a.csv",
            "Project you worked on,QA Time (Minutes),Extra\n007,90,x\n007,90\n",
            "MALFORMED",
        ),
        (
            "time_logs/b.csv",
            "QA Time (Minutes),Project you worked on\n90,007,x\n",
            "MALFORMED",
        ),
        ("time_logs/b.csv", "", "no header line"),
        ("assignments/a.csv", "", "no header line"),
    ],
)
def test_malformed_input_fails_before_any_write(
    spark, locations, tmp_path, name, content, complaint
):
    (tmp_path / name).write_text(content)
    with pytest.raises(Exception, match=complaint):
        publish(spark, locations)
    assert (
        not Path(locations.project_report).exists()
        and not Path(locations.merged_report).exists()
    )


def test_locations_are_validated_before_any_write(spark, locations, tmp_path):
    with pytest.raises(ValueError, match="no location given for merged_report"):
        publish(spark, replace(locations, merged_report=""))
    with pytest.raises(ValueError, match="would overwrite assignments"):
        publish(spark, replace(locations, merged_report=f"file:{tmp_path}/"))
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents" / "letter.txt").touch()
    with pytest.raises(FileExistsError, match="letter.txt"):
        publish(spark, replace(locations, merged_report=str(tmp_path / "documents")))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish(spark, replace(locations, task_pages=str(tmp_path / "absent")))
    assert not Path(locations.project_report).exists()
