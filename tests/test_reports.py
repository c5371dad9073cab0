"""Tests for the project and worker-month reports on a small dataset with hand-computed results."""

import pytest

from tallysheet.operators.work_types import collect_work_types, get_work_type_columns
from tallysheet.plans.quality.reconciliation import reconcile_logged_hours
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.project import (
    build_project_report,
    collapse_other_work_types,
)
from tallysheet.plans.reports.worker_month import build_worker_month_report
from tests.support import make_dataframe, make_records, values

ASSIGNMENTS = make_records(
    "batch worker_id start_date end_date effective_hours final_hours bonus penalty billing_hours accuracy "
    "resource_type work_type industry",
    (
        "B1",
        "W1",
        "2024-01-22",
        "2024-02-10",
        "40",
        "44",
        "5",
        "1",
        "50",
        "95%",
        "remote",
        "Annotation",
        "stale",
    ),
    (
        "B1",
        "W1",
        "2024-01-22",
        "2024-02-10",
        "10",
        "10",
        "0",
        "0",
        "12",
        "85",
        "remote",
        "QC",
        "older",
    ),
    ("B1", "W2", "2024-02-05", "", "8", "8", "x", "", "8", "0.9", "", "qc", "stale"),
    (
        "B2",
        "W1",
        "2023-12-31",
        "2024-03-01",
        "62",
        "124",
        "2",
        "0",
        "100",
        "150",
        " Remote ",
        "Tracking",
        "",
    ),
    (
        "B3",
        "W3",
        "2024-03-20",
        "2024-03-10",
        "6",
        "6",
        "0",
        "0",
        "6",
        "",
        "Inhouse",
        "Review",
        "stale",
    ),
    (
        "B3",
        "W3",
        "TBD",
        "",
        "4",
        "4",
        "0",
        "0",
        "0",
        "-5",
        "Inhouse",
        "Review",
        "stale",
    ),
)
LOGS = make_records(
    "batch worker_id annotation_min qa_min meeting_min break_min",
    ("B1", "W1", "120", "30", "30", "60"),
    ("B1", "W1", "60", "", "n/a", "0"),
    ("B1", "W9", "0", "60", "0", "0"),
    ("B2", "W1", "0", "0", "90", "0"),
    ("B9", "W1", "600", "0", "0", "0"),
)
TASKS = [("B1", "Health"), ("B2", "Energy")]


@pytest.fixture
def inputs(spark):
    def make_inputs(assignments=ASSIGNMENTS, logs=LOGS, tasks=TASKS):
        tasks_df = spark.createDataFrame(tasks, "batch string, industry string")
        return ReportInputs.of(
            make_dataframe(spark, "assignments", assignments),
            make_dataframe(spark, "time_logs", logs),
            tasks_df,
        )

    return make_inputs


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_project_report_aggregates_assignments(inputs):
    columns = "batch start_date industry effective_hours bonus penalty final_hours accuracy billing_hours"
    assert values(build_project_report(inputs()), columns) == approx_rows(
        ("B1", "2024-01-22", "Health", 50, 5, 1, 54, 0.425, 62),
        ("B1", "2024-02-05", "Health", 8, 0, 0, 8, 0.9, 8),
        ("B2", "2023-12-31", "Energy", 62, 2, 0, 124, 1, 100),
        ("B3", "2024-03-20", "Not Set", 6, 0, 0, 6, 0, 6),
        ("B3", "TBD", "Not Set", 4, 0, 0, 4, 0, 0),
    )


def test_project_report_repeats_batch_totals(inputs):
    report_df = build_project_report(inputs())
    assert report_df.columns[20:] == [
        "type_ANNOTATION",
        "type_QC",
        "type_REVIEW",
        "type_TRACKING",
    ]
    assert values(report_df, " ".join(["batch", *report_df.columns[15:]])) == [
        *[("B1", 54, 8, 6, 1.5, 4.5, 44, 18, 0, 0)] * 2,
        ("B2", 124, 0, 1.5, 1.5, 0, 0, 0, 0, 124),
        *[("B3", 0, 10, 0, 0, 0, 0, 0, 10, 0)] * 2,
    ]


def test_worker_month_report_prorates_hours_and_repeats_other_measures(inputs):
    key_columns = "report_month batch worker_id resource_type"
    measure_columns = "final_hours bonus accuracy billing_hours qa_hours logged_hours"
    assert values(
        build_worker_month_report(inputs()), f"{key_columns} {measure_columns}"
    ) == approx_rows(
        ("2023-12", "B2", "W1", " REMOTE ", 2, 2, 1, 100, 0, 1.5),
        ("2024-01", "B1", "W1", "REMOTE", 27, 5, 0.9, 62, 0.5, 5),
        ("2024-01", "B2", "W1", " REMOTE ", 62, 2, 1, 100, 0, 1.5),
        ("2024-02", "B1", "W1", "REMOTE", 27, 5, 0.9, 62, 0.5, 5),
        ("2024-02", "B1", "W2", "", 8, 0, 0.9, 8, None, None),
        ("2024-02", "B2", "W1", " REMOTE ", 58, 2, 1, 100, 0, 1.5),
        ("2024-03", "B2", "W1", " REMOTE ", 2, 2, 1, 100, 0, 1.5),
    )


def test_duplicate_tasks_fan_out_assignment_hours_but_not_logged_hours(inputs):
    report_inputs = inputs(
        assignments=ASSIGNMENTS[:2],
        tasks=[("B1", "Health"), ("B1", "Health"), ("B1", "Retail")],
    )
    assert values(
        build_project_report(report_inputs),
        "industry final_hours accuracy remote_hours logged_hours",
    ) == approx_rows(("Health", 108, 0.425, 162, 6), ("Retail", 54, 0.425, 162, 6))
    january_df = build_worker_month_report(report_inputs, months=["2024-01"])
    assert values(january_df, "industry final_hours logged_hours") == [
        ("Health", 54, 5),
        ("Retail", 27, 5),
    ]


def test_reports_handle_empty_logs_and_tasks(inputs):
    report_inputs = inputs(logs=[], tasks=[])
    assert set(
        values(build_project_report(report_inputs), "industry logged_hours")
    ) == {("Not Set", 0)}
    assert set(
        values(build_worker_month_report(report_inputs), "industry logged_hours")
    ) == {("Not Set", None)}


def test_sum_of_opposite_infinities_is_null(inputs):
    logs = make_records(
        "batch worker_id qa_min break_min",
        ("B2", "W1", "inf", "30"),
        ("B2", "W1", "-inf", "30"),
    )
    report_df = build_project_report(inputs(assignments=ASSIGNMENTS[3:4], logs=logs))
    assert values(report_df, "logged_hours core_hours other_hours") == [(None, None, 1)]


def test_pivot_supports_arbitrary_work_type_names(inputs):
    work_types = ["", "Project", "Q.C.", "Q%2EC%2E", "QC ", "k", "\N{KELVIN SIGN}"]
    report_df = build_project_report(
        inputs(
            assignments=[{"work_type": name, "final_hours": "1"} for name in work_types]
        )
    )
    assert list(get_work_type_columns(report_df).values()) == sorted(
        name.upper() for name in work_types
    )
    assert values(report_df, " ".join(get_work_type_columns(report_df))) == [
        (1,) * len(work_types)
    ]


def test_raises_when_work_types_exceed_pivot_limit(spark, settings):
    settings({"spark.sql.pivotMaxValues": 3})
    with pytest.raises(ValueError, match="more than 3 work types"):
        collect_work_types(make_dataframe(spark, "assignments", ASSIGNMENTS))


def test_other_work_type_hours_are_null_on_overflow(inputs):
    records = make_records(
        "work_type final_hours", ("Review", "1e308"), ("Demo", "1e308"), ("QC", "2")
    )
    assert values(
        collapse_other_work_types(build_project_report(inputs(records))),
        "qc_hours other_type_hours",
    ) == [(2, None)]


def test_aggregate_count_does_not_grow_with_work_type_cardinality(inputs):
    records = make_records(
        "batch work_type final_hours",
        *[(f"B{n % 2}", f"Kind {n % 1000}", "1") for n in range(2000)],
    )
    report_df = build_project_report(inputs(records))
    assert report_df._jdf.queryExecution().optimizedPlan().toString().count("sum(") < 30
    row = report_df.filter("batch = 'B0'").first()
    assert len(get_work_type_columns(report_df)) == 1000
    assert (row["type_KIND%20998"], row["type_KIND%20999"]) == (2, 0)
    assert values(collapse_other_work_types(report_df), "other_type_hours") == [
        (1000,),
        (1000,),
    ]


def test_reconciled_logged_hours_match_report_totals(spark, inputs):
    logs = [
        *LOGS,
        {"batch": "B1", "worker_id": "W2", "qa_min": "inf", "break_min": "30"},
    ]
    tasks_df = spark.createDataFrame(TASKS, "batch string, industry string")
    reconciled_df = reconcile_logged_hours(
        make_dataframe(spark, "assignments", ASSIGNMENTS),
        make_dataframe(spark, "time_logs", logs),
        tasks_df,
    )
    for column, build_report in (
        ("project_hours", build_project_report),
        ("merged_hours", build_worker_month_report),
    ):
        hours_by_batch = dict(
            build_report(inputs(logs=logs))
            .groupBy("batch")
            .sum("logged_hours")
            .collect()
        )
        assert values(reconciled_df, f"batch {column}") == [
            (batch, hours_by_batch.get(batch) or 0) for batch in ("B1", "B2", "B9")
        ]
    assert values(reconciled_df)[0] == ("B1", 6.5, 0, 10, 1, 6.5, 0.5)
