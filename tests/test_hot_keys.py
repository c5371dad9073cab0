"""Tests for jobs on skewed data (a third of the rows share one key) and for cleanup of intermediate files."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallysheet.definitions import load_sql_definitions
from tallysheet.jobs import JOBS
from tallysheet.operators import joins
from tallysheet.operators.joins import join_many_to_many
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.worker_month import build_worker_month_report
from tallysheet.sources import workspace
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory) -> str:
    rng = random.Random(4)

    def skewed_key(prefix: str) -> str:
        return f"{prefix}{max(rng.randrange(-20, 40), 0)}"

    def random_timestamp() -> datetime:
        return datetime(2024, 1, 25) + timedelta(hours=rng.randrange(300))

    def random_assignment() -> tuple:
        start = date(2024, 1, 1) + timedelta(rng.randrange(10))
        return (
            skewed_key("W"),
            skewed_key("B"),
            str(start),
            str(start + timedelta(rng.randrange(4))),
        )

    def random_update() -> tuple:
        return (
            "t",
            random_timestamp(),
            False,
            skewed_key("B"),
            [{"id": "cf_industry", "value": f'{{"name": "{skewed_key("I")}"}}'}],
        )

    return write_tables(
        tmp_path_factory.mktemp("hot"),
        assignments=make_records(
            "worker_id batch start_date end_date",
            *[random_assignment() for _ in range(1_200)],
        ),
        time_logs=make_records(
            "batch submitted_at qa_min",
            *[(skewed_key("B"), random_timestamp(), "30") for _ in range(1_200)],
        ),
        task_updates=make_records(
            "task_id updated_at is_deleted task_name custom_fields",
            *[random_update() for _ in range(600)],
        ),
    )


@pytest.mark.parametrize("job", ["overlapping_assignments"])
def test_job_matches_sql_on_skewed_data(spark, hot_folder, job):
    assert_same_rows(
        JOBS[job](spark, hot_folder).toArrow(),
        run_sql(hot_folder, load_sql_definitions()[job]),
    )


@pytest.mark.parametrize("hot_rows", [1, 12])
def test_salting_batch_and_worker_keys_does_not_change_report(
    spark, odd_folder, monkeypatch, settings, hot_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "_HOT_ROWS", hot_rows)
    job = "worker_month_report"
    assert_same_rows(
        JOBS[job](spark, odd_folder).toArrow(),
        run_sql(odd_folder, load_sql_definitions()[job]),
    )


@pytest.mark.parametrize("workers", [1, 400])
def test_report_rows_for_hot_batch_are_spread_across_partitions(
    spark, monkeypatch, settings, workers
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    monkeypatch.setattr(joins, "_HOT_ROWS", 50)
    assignments = make_records(
        "batch worker_id dl start_date",
        *[("B", f"W{n % workers}", str(n), "1/5/2024") for n in range(400)],
    )
    logs = make_records(
        "batch worker_id qa_min", *[("B", f"W{n}", "30") for n in range(workers)]
    )
    tasks_df = spark.createDataFrame([("B", "Retail")], "batch string, industry string")
    inputs = ReportInputs.of(
        make_dataframe(spark, "assignments", assignments),
        make_dataframe(spark, "time_logs", logs),
        tasks_df,
    )
    report_rows = values(
        build_worker_month_report(inputs).selectExpr(
            "spark_partition_id()", "industry", "qa_hours"
        )
    )
    assert [row[1:] for row in report_rows] == [("Retail", 0.5)] * 400
    assert max(Counter(row[0] for row in report_rows).values()) < 100


@pytest.mark.parametrize(("copies", "merged_first"), [(2, False), (300, True)])
def test_pre_aggregates_before_shuffle_only_for_heavily_duplicated_rows(
    spark, monkeypatch, capsys, copies, merged_first
):
    monkeypatch.setattr(joins, "_HOT_ROWS", 50)
    df = spark.range(1 - copies, 500).selectExpr(
        "greatest(id, 0) AS key", "'x' AS cell"
    )
    new_rows_df = joins.deduplicate_new_rows(
        df, spark.range(400, 600).toDF("key"), F.col("key") % 7
    )
    new_rows_df.explain()
    assert ("Aggregate" in capsys.readouterr().out) == merged_first
    assert values(new_rows_df) == [(key, "x") for key in range(400)]


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(size).selectExpr("id div 1000 AS key", f"id AS id_{size}")
        for size in (900, 50)
    )
    by_partition = (
        join_many_to_many(left, right, ["key"], block_rows=10)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    partition_sizes = [size for (size,) in values(by_partition.count(), "count")]
    assert (
        sum(partition_sizes) == 900 * 50
        and len(partition_sizes) == 8
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    "job", ["overlapping_assignments", "log_outliers", "publish_reports"]
)
def test_job_cleans_up_intermediate_files(
    spark, hot_folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    JOBS[job](spark, hot_folder).count()
    assert len(list(tmp_path.iterdir())) == 1
