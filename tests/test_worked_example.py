"""Tests for the jobs on a small sample dataset with hand-computed expected rows. Names and figures are fictional."""

import json
from datetime import date, datetime

import pytest
from tallysheet.plans.analytics.assigned import measure_turnaround
from tallysheet.plans.quality.labels import compare_month_labels
from tallysheet.plans.quality.rows import find_outlying_entries
from tallysheet.plans.workforce.calendars import find_bench_gaps
from tallysheet.plans.workforce.engagement import compute_cohort_retention
from tests.support import make_dataframe, make_records, values

JAN = "2024-01"
FEB = "2024-02"
APR = "2024-04"
MAY = "2024-05"
NOON = datetime(2024, 1, 30, 12)
JUST_AFTER = datetime(2024, 4, 1, 0, 0, 1)


def day(month: str, day_of_month: int) -> date:
    return date.fromisoformat(f"{month}-{day_of_month:02}")


def industry(value) -> list[dict]:
    return [{"id": "cf_industry", "value": value}]


# Row 2 duplicates row 1, row 3 starts on their end date, and row 4 follows a gap of exactly seven unassigned days.
ASSIGNMENTS = make_records(
    "batch worker_id worker_name start_date end_date effective_hours final_hours bonus billing_hours accuracy "
    "resource_type client_source dl month_label industry",
    (
        "B1",
        "W1",
        "Ann",
        "2024-1-30",
        "2/2/2024",
        "8",
        "12",
        "4",
        "20",
        "90%",
        "remote",
        "web",
        "L1",
        "Jan",
        "retail",
    ),
    (
        "B1",
        "W1",
        "Ann",
        "2024-1-30",
        "2/2/2024",
        "8",
        "12",
        "4",
        "20",
        "90%",
        "remote",
        "web",
        "L1",
        "Jan",
        "retail",
    ),
    (
        "B2",
        "W1",
        "Ann ",
        "2024-02-02",
        "",
        "5",
        "6",
        "x",
        "3",
        "",
        "",
        "web",
        "L2",
        "2024-02",
        "Media",
    ),
    (
        "B1",
        "W1",
        "Anne",
        "2024-02-10",
        "",
        "2",
        "2",
        "",
        "0",
        "50",
        " Remote",
        "web",
        "L1",
        "Junk",
        "",
    ),
    ("B3", "W2", "Bo", "TBD", "", "1", "1", "", "inf", "", "", "", "L2", "", "Media"),
    (
        "B1",
        "W0",
        "Cy",
        "2024-04-01",
        "",
        "26",
        "26",
        "",
        "13",
        "1",
        "",
        "web",
        "L1",
        "March, 2024",
        "",
    ),
)
# Entry 3 falls on day 28, counting entry 1's date as day 1. Entry 4 logs exactly 24 hours.
TIME_LOGS = make_records(
    "batch worker_id work_date submitted_at qa_min break_min",
    ("B1", "W1", "", NOON, "60", "60"),
    ("B1", "W1", "2024-02-03", datetime(2024, 4, 1), "1,500", ""),
    ("B2", "W1", "2024-02-26", datetime(2024, 2, 26, 9), "0", "300"),
    ("B4", "W1", "2024-02-27", None, "1440", ""),
    ("B9", "W2", "", None, "-60", ""),
)
TASKS = make_records(
    "id name custom_fields",
    ("t1", "B1", industry("a")),
    ("t2", "B2", industry(1)),
    ("t3", "B2", industry("a")),
    ("t4", "B3", []),
    ("t5", "B4", industry("z")),
)
TABLES = {
    "assignments": ASSIGNMENTS,
    "time_logs": TIME_LOGS,
    "field_defs": make_records(
        "field_id field_type type_config",
        (
            "cf_industry",
            "drop_down",
            {
                "options": make_records(
                    "id name", ("a", "Retail"), ("b", "Care"), ("b", "Health")
                )
            },
        ),
        ("cf_industry", "text", None),
        ("cf_region", "drop_down", None),
    ),
    "task_pages": make_records(
        "list_id page_no fetched_at http_status body",
        (1, 0, datetime(2026, 1, 1), 200, json.dumps({"tasks": TASKS})),
        (2, 0, datetime(2026, 1, 1), 500, ""),
        (2, 1, datetime(2026, 1, 1), 200, "{}"),
    ),
    "assignment_edits": make_records(
        "row_id edited_at is_deleted batch start_date final_hours work_type",
        (3, datetime(2026, 1, 2), True, None, None, None, None),
        (4, datetime(2026, 1, 2), False, "B1", "2024-02-10", "3", None),
        (6, datetime(2026, 1, 2), False, "B1", "2024-05-01", "26", "qc"),
    ),
    # The first update has the same timestamp as entry 1, and the third is one second after entry 2.
    "task_updates": make_records(
        "task_id updated_at is_deleted task_name custom_fields",
        ("t1", NOON, False, "B1", industry('"b"')),
        ("t1", datetime(2024, 3, 1), False, "B1", industry("1")),
        ("t1", JUST_AFTER, False, "B1", industry('"a"')),
        ("t1", datetime(2024, 5, 1), True, None, None),
    ),
    # Tab 2 has no header row (line 1).
    "sheet_rows": make_records(
        "tab_id tab_kind line_no cells",
        (1, "assignments", 1, ["Worker ID", "Bonus", "Extra", "Bonus"]),
        (1, "assignments", 2, ["007", "1", "x", "2", "surplus"]),
        (1, "assignments", 3, [None]),
        (2, "time_logs", 2, ["B1"]),
        (3, "time_logs", 1, ["QA Time (Minutes)", "Your Worker ID"]),
        (3, "time_logs", 2, ["30"]),
    ),
}
# Filter large results down to the rows worth asserting on.
RESULT_FILTERS = {
    "industry_month_cube": "total_level IN (0, 5, 7)",
    "activity_mix": "hours != 0",
    "sheet_header_drift": "problem != 'missing' OR header = 'Your Worker ID'",
    "cell_quality_profile": "junk_cells + negative_cells + infinite_cells > 0",
}


def test_outliers_require_more_than_six_deviations_and_at_least_twenty_entries(spark):
    totals = [3, 4, *[9, 11] * 8, 16, 17]
    rows = [("W1", str(total)) for total in totals] + [
        ("W2", str(total)) for total in [*totals[:18], 900]
    ]
    outliers_df = find_outlying_entries(
        make_dataframe(spark, "time_logs", make_records("worker_id qa_min", *rows))
    )
    assert values(outliers_df) == [
        (1, "W1", 3, 10, 1, "low"),
        (20, "W1", 17, 10, 1, "high"),
    ]


def test_bench_gap_requires_at_least_seven_unassigned_days(spark):
    assignments_df = make_dataframe(
        spark,
        "assignments",
        make_records(
            "worker_id start_date", *[("W1", f"2024-01-{n}") for n in (1, 8, 16)]
        ),
    )
    assert values(
        find_bench_gaps(assignments_df, make_dataframe(spark, "time_logs", []))
    ) == [("W1", day(JAN, 9), day(JAN, 15), 7, 0, 0)]


def test_turnaround_quantiles_are_interpolated(spark):
    rows = [
        (f"B{days}", "2024-01-01", f"2024-01-{days}", str(10 * days))
        for days in (1, 2, 4, 14)
    ]
    assignments_df = make_dataframe(
        spark,
        "assignments",
        make_records("batch start_date end_date final_hours", *rows),
    )
    [actual] = values(
        measure_turnaround(
            assignments_df, spark.createDataFrame([], "batch string, industry string")
        )
    )
    assert actual == pytest.approx(("Not Set", 4, 3, 11, 14, 30, 110))


def test_cohort_retention_counts_workers_returning_after_inactivity(spark):
    rows = [
        ("W1", "2023-12-31"),
        ("W2", "2023-12-01"),
        ("W1", "2024-2-1"),
        ("W1", "2024-2-2"),
        ("W3", "2024-2-3"),
    ]
    retention_df = compute_cohort_retention(
        make_dataframe(spark, "time_logs", make_records("worker_id work_date", *rows))
    )
    assert values(retention_df) == [
        ("2023-12", 0, 2, 2, 1),
        ("2023-12", 2, 1, 2, 0.5),
        (FEB, 0, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("column", "labels"),
    [
        (
            "same_month_hours",
            [
                "March",
                " mar. ",
                "Mar-24",
                "March, 2024",
                "2024-03",
                "3/2024",
                "2024 March",
                "Mar'24",
            ],
        ),
        ("other_month_hours", ["Sept", "March 2023", "2024-04", "12.2024"]),
        (
            "unlabelled_hours",
            ["Marketing", "Junk", "2024-13", "3", "2024", "March and April", "", None],
        ),
    ],
)
def test_month_label_parsing_requires_full_match(spark, column, labels):
    rows = [
        {"start_date": "2024-03-05", "final_hours": "1", "month_label": label}
        for label in labels
    ]
    assert values(
        compare_month_labels(make_dataframe(spark, "assignments", rows)), column
    ) == [(len(labels),)]
