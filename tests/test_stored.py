"""Tests for stored tables under repeated, out-of-order and interrupted writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallysheet.definitions import load_sql_definitions
from tallysheet.operators.joins import stack
from tallysheet.plans.changes import assignments, project
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.project import build_project_report
from tallysheet.sources import stored, workspace
from tallysheet.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    values,
)


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).glob("*.parquet"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        records, "id int, version int, cell string"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = stored.RangePartitionedTable(
        spark, str(tmp_path), "id div 10", partition_rows=2
    )
    table.create(rows((1, 1, "a"), (2, 1, "b"), (11, 1, "c")))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, rows, tmp_path):
    unaffected_files = list_data_files(tmp_path / "range_start=1")
    table.upsert(
        rows((1, 2, "new"), (2, 0, "old"), (21, 1, "added")), "id", ["version"]
    )
    assert (
        unaffected_files
        and list_data_files(tmp_path / "range_start=1") == unaffected_files
    )
    assert values(spark.read.parquet(str(tmp_path)), "id cell") == [
        (1, "new"),
        (2, "b"),
        (11, "c"),
        (21, "added"),
    ]


def test_failure_after_truncating_partition_loses_no_data(
    spark, table, rows, monkeypatch
):
    replace_partitions = stored.replace_partitions

    def truncate_then_fail(df, *args):
        replace_partitions(df.limit(0), *args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stored, "replace_partitions", truncate_then_fail)
        table.upsert(rows((1, 2, "new")), "id", ["version"])
    expected = [(1, "new"), (2, "b"), (11, "c")]
    assert values(table.read(), "id cell") == expected
    assert values(spark.read.parquet(table.location), "id cell") == [(11, "c")]

    table.upsert(rows((1, 2, "new")), "id", ["version"])
    assert values(spark.read.parquet(table.location), "id cell") == expected


@pytest.mark.parametrize(
    "position", ["id", "id * 1000003 - 5000", stored.position_by_hash("id")]
)
@pytest.mark.parametrize("size", [400, 4_000])
def test_upsert_write_amplification_is_independent_of_table_size(
    spark, tmp_path, position, size
):
    table = stored.RangePartitionedTable(
        spark, str(tmp_path), position, partition_rows=200
    )
    table.create(spark.range(size).selectExpr("id", "1 AS version"))
    files_before = set(tmp_path.glob("range*/*.parquet"))
    table.upsert(spark.sql("SELECT 100L AS id, 2 AS version"), "id", ["version"])
    [rewritten_file] = set(tmp_path.glob("range*/*.parquet")) - files_before
    assert 100 <= pq.read_metadata(rewritten_file).num_rows <= 300


def test_growing_table_splits_partitions_despite_failure(spark, tmp_path, monkeypatch):
    table = stored.RangePartitionedTable(
        spark, str(tmp_path), stored.position_by_day("day", "id"), partition_rows=100
    )
    rows = spark.range(1_000).selectExpr("id", "date '2024-01-01' + int(id % 3) AS day")
    table.create(rows.filter("id < 10"))
    replace_partitions = stored.replace_partitions

    def fail_during_split(df, *args):
        replace_partitions(df, *args)
        if len(list(tmp_path.glob("range*"))) > 1:
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stored, "replace_partitions", fail_during_split)
        table.merge(rows.filter("id >= 10"), stack, increment=1)
    assert values(table.read()) == values(rows)
    table.merge(rows.filter("id >= 10"), stack, increment=1)
    assert values(spark.read.parquet(str(tmp_path)), "id day") == values(rows)
    assert 50 < table.read_around(rows.filter("id = 7")).count() < 150


def test_partially_written_staging_metadata_is_ignored(table, tmp_path):
    (tmp_path / "_change" / "staged.json").write_text('{"id": "cut')
    assert table.read().count() == 3


def test_table_rejects_mismatched_partitioning_or_stream(spark, table, rows):
    with pytest.raises(ValueError, match="partitioned by id div 10"):
        stored.RangePartitionedTable(spark, table.location, "id div 5").read()
    table.merge(rows((3, 1, "d")), lambda old, new: old.union(new), increment=4)
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.has_applied(0)


def test_merge_edits_is_order_independent(spark, odd_folder, tmp_path):
    tables = SourceTables(spark, odd_folder)
    table = assignments.get_assignment_table(spark, str(tmp_path), partition_rows=50)
    assignments.init_assignment_table(tables.assignments, table)
    for predicate in ("year(edited_at) > 2024", "is_deleted", "NOT is_deleted", "true"):
        assignments.merge_edits(tables.assignment_edits.filter(predicate), table)
    expected = run_sql(odd_folder, load_sql_definitions()["merge_assignment_edits"])
    assert_same_rows(assignments.read_assignments(table).toArrow(), expected)


def test_refresh_overwrites_affected_months_and_drops_empty_partitions(spark, tmp_path):
    assignments_df = make_dataframe(
        spark,
        "assignments",
        make_records(
            "start_date final_hours", ("2024-01-05", "1"), ("2024-02-05", "2")
        ),
    )
    month_edit = {
        "row_id": 2,
        "edited_at": datetime(2026, 1, 1),
        "is_deleted": False,
        "start_date": "2024-03-05",
    }
    edits_df = make_dataframe(
        spark, "assignment_edits", [month_edit | {"final_hours": "3"}]
    )
    empty_tasks_df = spark.createDataFrame([], "batch string, industry string")
    inputs = ReportInputs.of(
        assignments_df, make_dataframe(spark, "time_logs", []), empty_tasks_df
    )
    assignments.write_report_table(inputs, str(tmp_path))
    january_files = list_data_files(tmp_path / "report_month=2024-01")

    for _ in range(2):
        assert assignments.refresh_report(inputs, edits_df, str(tmp_path)) == [
            "2024-02",
            "2024-03",
        ]
        assert values(
            spark.read.parquet(str(tmp_path)), "report_month final_hours"
        ) == [("2024-01", 1), ("2024-03", 3)]
    assert list_data_files(tmp_path / "report_month=2024-01") == january_files


@pytest.mark.parametrize("new_type", ["Review", "Demo"])
def test_incremental_project_refresh_matches_full_rebuild(spark, tmp_path, new_type):
    records = make_records(
        "batch work_type final_hours",
        ("B0", "Review", "1"),
        *[(f"B{n}", "QC", "2") for n in range(1, 40)],
    )
    batch_edit = {
        "row_id": 1,
        "edited_at": datetime(2026, 1, 1),
        "is_deleted": False,
        "batch": "B1",
        "final_hours": "5",
    }
    edits_df = make_dataframe(
        spark, "assignment_edits", [batch_edit | {"work_type": new_type}]
    )
    assignments_df = make_dataframe(spark, "assignments", records)
    logs_df = make_dataframe(spark, "time_logs", [])
    tasks_df = spark.createDataFrame(
        [("B2", "Retail")], "batch string, industry string"
    )
    old_inputs = ReportInputs.of(assignments_df, logs_df, tasks_df.limit(0))
    new_inputs = ReportInputs.of(assignments_df, logs_df, tasks_df)
    new_inputs = new_inputs.with_assignments(
        assignments.apply_edits_to_sheet(assignments_df, edits_df)
    )
    table = project.get_project_table(spark, str(tmp_path), partition_rows=5)
    table.create(build_project_report(old_inputs))
    files_before = set(tmp_path.glob("range*/*.parquet"))

    batches_df = project.touched_batches(old_inputs, edits_df, new_inputs.task_counts)
    assert values(batches_df) == [("B0",), ("B1",), ("B2",)]
    expected = build_project_report(new_inputs).toArrow()
    for _ in range(2):
        project.refresh_batches(table, new_inputs, batches_df)
        assert_same_rows(
            spark.read.parquet(str(tmp_path)).drop("range_start").toArrow(), expected
        )
    assert bool(files_before & set(tmp_path.glob("range*/*.parquet"))) == (
        new_type == "Review"
    )


def test_scratch_directory_uses_shared_storage_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    materialized_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.Scratch(spark) as scratch:
        assert scratch.keep(materialized_df).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["lasting"]


def test_cluster_requires_checkpoint_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
