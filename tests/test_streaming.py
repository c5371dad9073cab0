"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, arrival order and failures."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallysheet import schema
from tallysheet.definitions import load_sql_definitions
from tallysheet.sources import stored
from tallysheet.sources.stored import RangePartitionedTable
from tallysheet.sources.tables import SourceTables
from tallysheet.streaming import budgets, edits, intake, sittings, totals
from tallysheet.streaming.increments import read_file_stream, run_available_now
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    values,
)

# Maps each job name to a function that builds its streaming query and one that reads its output.
STREAMS = {
    "stream_log_ingest": (
        lambda df, _, job_dir: intake.ingest_entries(df, job_dir),
        intake.intake_totals,
    ),
    "stream_log_dedup": (
        lambda df, _, job_dir: intake.deduplicate_entries(df, job_dir),
        intake.read_submissions,
    ),
    "stream_downtime_windows": (
        lambda df, _, job_dir: totals.monitor_downtime(df, job_dir),
        totals.read_downtime,
    ),
    "stream_submission_sessions": (
        lambda df, _, job_dir: sittings.track_sittings(df, job_dir),
        sittings.read_sittings,
    ),
    "stream_worker_month_totals": (
        lambda df, _, job_dir: totals.total_worker_months(df, job_dir),
        totals.read_worker_months,
    ),
    "stream_daily_industry_hours": (
        lambda df, tables, job_dir: totals.aggregate_industry_days(
            df, tables.industries, job_dir
        ),
        totals.read_industry_days,
    ),
    "stream_budget_alerts": (
        lambda df, tables, job_dir: budgets.watch_budgets(
            df, budgets.compute_batch_budgets(tables.assignments), job_dir
        ),
        budgets.read_alerts,
    ),
    "stream_edited_month_hours": (
        lambda df, tables, job_dir: edits.track_project_months(
            df, tables.assignments, job_dir
        ),
        edits.read_project_months,
    ),
}


class LandingZone:
    """An input directory read as a file stream, one file per micro-batch."""

    def __init__(self, spark, directory, source_schema=schema.TIME_LOGS):
        directory.mkdir()
        self.names = (directory / f"{n}.parquet" for n in count())
        self.stream = read_file_stream(
            spark, str(directory), source_schema, max_files=1
        )

    def deliver(self, table) -> None:
        pq.write_table(table, next(self.names))


def fail_before_commit(monkeypatch, failing_batch_id: int) -> None:
    """Inject a failure after the given micro-batch is written but before it is committed to the checkpoint."""
    foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped for the test")

        return foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", STREAMS)
def test_restarted_stream_matches_batch_result(
    spark, odd_folder, tmp_path, monkeypatch, job
):
    build_query, read_output = STREAMS[job]
    source = "assignment_edits" if job == "stream_edited_month_hours" else "time_logs"
    landing = LandingZone(spark, tmp_path / "landing", SCHEMAS[source])
    job_dir = str(tmp_path / "job")
    source_table = pq.read_table(f"{odd_folder}/{source}.parquet")
    for offset in (2, 0, 1):
        landing.deliver(
            source_table.take(list(range(offset, source_table.num_rows, 3)))
        )
    landing.deliver(
        source_table
        if job in ("stream_log_dedup", "stream_edited_month_hours")
        else source_table.slice(0, 0)
    )

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_before_commit(patched, 1)
        run_available_now(
            build_query(landing.stream, SourceTables(spark, odd_folder), job_dir)
        )
    run_available_now(
        build_query(landing.stream, SourceTables(spark, odd_folder), job_dir)
    )
    assert_same_rows(
        read_output(spark, job_dir).toArrow(),
        run_sql(odd_folder, load_sql_definitions()[job]),
    )


@pytest.mark.parametrize("job", ["dedup", "sittings", "totals", "budgets", "edits"])
def test_late_record_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch, job
):
    days_by_key = {f"K{n}": datetime(2024, 1 + n % 4, 1 + n % 28) for n in range(400)}
    entries = make_records(
        "batch worker_id submitted_at qa_min",
        *[(key, key, day, "40") for key, day in days_by_key.items()],
    )
    assignment_records = make_records(
        "batch project start_date billing_hours",
        *[(key, key, str(day), "1") for key, day in days_by_key.items()],
    )
    assignments_df = make_dataframe(spark, "assignments", assignment_records)
    source = "assignment_edits" if job == "edits" else "time_logs"
    landing = LandingZone(spark, tmp_path / "landing", SCHEMAS[source])
    job_dir = tmp_path / "job"
    build_query, *static_dfs = {
        "dedup": [intake.deduplicate_entries],
        "sittings": [sittings.track_sittings],
        "totals": [totals.total_worker_months],
        "budgets": [
            budgets.watch_budgets,
            budgets.compute_batch_budgets(assignments_df),
        ],
        "edits": [edits.track_project_months, assignments_df],
    }[job]
    edit = assignment_records[6] | {
        "row_id": 7,
        "edited_at": datetime(2026, 1, 1),
        "is_deleted": False,
        "final_hours": "2",
    }
    initial_records, late_record = (
        ([edit], edit | {"edit_id": 2})
        if job == "edits"
        else (entries, entries[6] | {"qa_min": "50"})
    )

    def run_micro_batch(records: list[dict]) -> set:
        landing.deliver(make_arrow_table(source, records))
        run_available_now(
            build_query(landing.stream, *static_dfs, str(job_dir), partition_rows=50)
        )
        return set(job_dir.glob("*/range*/*.parquet"))

    files_before = run_micro_batch(initial_records)
    original_read = RangePartitionedTable.read
    partitions_read = []
    monkeypatch.setattr(
        RangePartitionedTable,
        "read",
        lambda table, parts=None: partitions_read.append(parts)
        or original_read(table, parts),
    )
    new_files = run_micro_batch([late_record]) - files_before
    assert {len(parts) for parts in partitions_read} == {1}
    assert (
        0
        < len(new_files)
        == len({path.parents[1] for path in new_files})
        < len(files_before) / 4
    )
    assert max(pq.read_metadata(path).num_rows for path in new_files) < 100


def submit(landing: LandingZone, job_dir, worker_ids: range, **options) -> set:
    """Run the deduplication stream on one entry per worker and return the digest table's data files."""
    entries = [
        {"worker_id": f"W{n:03}", "submitted_at": datetime(2024, 1, 1 + n % 4)}
        for n in worker_ids
    ]
    landing.deliver(make_arrow_table("time_logs", entries))
    run_available_now(
        intake.deduplicate_entries(landing.stream, str(job_dir), **options)
    )
    return set(job_dir.glob("digests/range*/*.parquet"))


def assert_deduplicated(spark, job_dir, worker_ids: range) -> None:
    assert values(intake.read_submissions(spark, str(job_dir)), "worker_id") == [
        (f"W{n:03}",) for n in worker_ids
    ]
    assert spark.read.parquet(str(job_dir / "digests")).count() == len(worker_ids)


def test_existing_digests_are_not_rewritten(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing")
    job_dir = tmp_path / "job"
    files_before = submit(landing, job_dir, range(40))
    files_after = submit(landing, job_dir, range(30, 50))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 10
    )
    assert_deduplicated(spark, job_dir, range(50))


def test_digest_partitions_are_compacted_and_split_as_they_grow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MOST_FILES", 2)
    landing = LandingZone(spark, tmp_path / "landing")
    job_dir = tmp_path / "job"
    file_counts = [
        len(submit(landing, job_dir, range(size), partition_rows=20))
        for size in (5, 10, 15, 200, 201)
    ]
    assert file_counts[:3] == [1, 2, 1] and 4 < file_counts[3] == file_counts[4] - 1
    assert_deduplicated(spark, job_dir, range(201))


def test_partial_digest_write_neither_loses_nor_duplicates_submissions(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path / "landing")
    job_dir = tmp_path / "job"
    original_append = RangePartitionedTable.append

    def append_subset_then_fail(table, df, increment):
        original_append(table, df.filter("day(sent_day) < 3"), increment)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patched.setattr(RangePartitionedTable, "append", append_subset_then_fail)
        submit(landing, job_dir, range(40))
    submit(landing, job_dir, range(50))
    assert_deduplicated(spark, job_dir, range(50))


def test_late_entry_merges_sessions_across_month_boundary(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    first_ts = datetime(2024, 1, 31, 23, 20)
    middle_ts = datetime(2024, 1, 31, 23, 50)
    last_ts = datetime(2024, 2, 1, 0, 20)

    def run_micro_batch(*timestamps):
        landing.deliver(
            make_arrow_table(
                "time_logs",
                [{"worker_id": "W1", "submitted_at": ts} for ts in timestamps],
            )
        )
        run_available_now(sittings.track_sittings(landing.stream, job_dir))
        return values(
            sittings.read_sittings(spark, job_dir), "first_at last_at entry_count"
        )

    assert run_micro_batch(first_ts, last_ts) == [
        (first_ts, first_ts, 1),
        (last_ts, last_ts, 1),
    ]
    assert run_micro_batch(middle_ts) == [(first_ts, last_ts, 3)]
    same_session_ts = datetime(2024, 2, 1, 0, 50)
    new_session_ts = datetime(2024, 2, 1, 1, 20, 1)
    assert run_micro_batch(same_session_ts, new_session_ts) == [
        (first_ts, same_session_ts, 4),
        (new_session_ts, new_session_ts, 1),
    ]


def test_late_entries_update_and_retract_alerts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    budgets_df = budgets.compute_batch_budgets(
        make_dataframe(spark, "assignments", [{"batch": "B1", "billing_hours": "10"}])
    )

    def run_micro_batch(day, minutes):
        landing.deliver(
            make_arrow_table(
                "time_logs",
                make_records(
                    "batch work_date qa_min", ("B1", f"2024-01-{day}", minutes)
                ),
            )
        )
        run_available_now(budgets.watch_budgets(landing.stream, budgets_df, job_dir))
        return {
            row.threshold_percent: row.reached_day.day
            for row in budgets.read_alerts(spark, job_dir).collect()
        }

    assert run_micro_batch(9, "300") == {50: 9}
    assert run_micro_batch(5, "300") == {50: 5, 100: 9}
    assert run_micro_batch(1, "-301") == {}


@pytest.mark.parametrize("step", ["merge", "replace_keys"])
def test_edits_apply_exactly_once_after_failure_before_either_table_write(
    spark, tmp_path, monkeypatch, step
):
    landing = LandingZone(spark, tmp_path / "landing", schema.ASSIGNMENT_EDITS)
    job_dir = str(tmp_path / "job")
    assignments_df = make_dataframe(
        spark,
        "assignments",
        make_records(
            "start_date final_hours", ("2024-01-05", "1"), ("2024-01-06", "2")
        ),
    )

    def make_edit(row_id, day, **fields):
        return {
            "row_id": row_id,
            "edited_at": datetime(2026, 1, day),
            "is_deleted": not fields,
            **fields,
        }

    def fail(*_):
        raise InterruptedError("stopped for the test")

    landing.deliver(
        make_arrow_table(
            "assignment_edits",
            [
                make_edit(1, 9),
                make_edit(2, 9, start_date="2024-02-01", final_hours="5"),
            ],
        )
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patched.setattr(RangePartitionedTable, step, fail)
        run_available_now(
            edits.track_project_months(landing.stream, assignments_df, job_dir)
        )
    landing.deliver(
        make_arrow_table(
            "assignment_edits",
            [make_edit(1, 2, start_date="2024-01-05", final_hours="7")],
        )
    )
    run_available_now(
        edits.track_project_months(landing.stream, assignments_df, job_dir)
    )
    assert values(
        edits.read_project_months(spark, job_dir), "report_month final_hours"
    ) == [("2024-02", 5)]


def test_deleting_extreme_value_restores_total_without_precision_loss(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", schema.ASSIGNMENT_EDITS)
    job_dir = str(tmp_path / "job")
    records = make_records(
        "start_date final_hours", ("2024-01-05", "1e30"), ("2024-01-06", "2.1")
    )
    landing.deliver(
        make_arrow_table(
            "assignment_edits",
            make_records("row_id edited_at is_deleted", (1, datetime.max, True)),
        )
    )
    run_available_now(
        edits.track_project_months(
            landing.stream, make_dataframe(spark, "assignments", records), job_dir
        )
    )
    assert values(
        edits.read_project_months(spark, job_dir), "assignment_count final_hours"
    ) == [(1, 2.1)]
