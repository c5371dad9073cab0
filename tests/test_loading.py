"""Tests for the output and logging of the load jobs. The malformed tracker responses are synthetic."""

import json
from tallysheet.plans.ingest.tasks import load_industry_dimension, load_task_pages
from tallysheet.plans.quality.cells import triage_assignments
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.tracker import parse_pages
from tests.support import make_dataframe, make_records, values

OPTIONS = make_records("id name", ("a", "Retail"), ("b", "Health"), ("c", "Energy"))
EXPECTED_LABELS = {
    '{"name":"Media","id":"a"}': "Media",
    '{"name":"","id":"c"}': "Energy",
    '{"id":"z"}': "Not Set",
    '"b"': "Health",
    '"Health"': "Not Set",
    "0": "Retail",
    "1": "Health",
    '"1"': "Not Set",
    "1.0": "Not Set",
    "3": "Not Set",
    "-1": "Not Set",
    "true": "Health",
    '["a"]': "Not Set",
    "null": "Not Set",
}
PAGE = json.dumps(
    {
        "tasks": [
            {
                "name": v,
                "custom_fields": [{"id": "cf_industry", "value": json.loads(v)}],
            }
            for v in EXPECTED_LABELS
        ]
    }
)
API_RESPONSES = make_records(
    "http_status body",
    (200, PAGE),
    (500, PAGE),
    (200, PAGE[:-9]),
    (200, PAGE + " and more"),
)


def test_resolves_all_dropdown_value_formats(spark, tmp_path, caplog):
    field_defs_df = make_dataframe(
        spark,
        "field_defs",
        [{"field_id": "cf_industry", "type_config": {"options": OPTIONS}}],
    )
    dimension_df = load_industry_dimension(
        make_dataframe(spark, "task_pages", API_RESPONSES), field_defs_df, str(tmp_path)
    )
    assert dict(
        values(dimension_df)
    ) == EXPECTED_LABELS and dimension_df.count() == len(EXPECTED_LABELS)
    assert "skipped 3 unreadable task pages" in caplog.text


def test_warns_on_missing_field_definition(spark, tmp_path, caplog):
    dimension_df = load_industry_dimension(
        make_dataframe(spark, "task_pages", API_RESPONSES),
        make_dataframe(spark, "field_defs", []),
        str(tmp_path),
    )
    assert set(values(dimension_df, "industry")) == {("Media",), ("Not Set",)}
    assert "no definition of the field cf_industry" in caplog.text


def test_warns_on_field_without_options(spark, tmp_path, caplog):
    field_defs_df = make_dataframe(spark, "field_defs", [{"field_id": "cf_industry"}])
    load_industry_dimension(
        make_dataframe(spark, "task_pages", API_RESPONSES), field_defs_df, str(tmp_path)
    )
    assert "cf_industry has no options" in caplog.text


def test_logs_skipped_count_when_all_pages_are_unreadable(
    spark, tmp_path, caplog, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    pages_df = make_dataframe(spark, "task_pages", API_RESPONSES[1:])
    field_defs_df = make_dataframe(spark, "field_defs", [{"field_id": "other"}])
    assert load_industry_dimension(pages_df, field_defs_df, str(tmp_path)).isEmpty()
    assert "skipped 3 unreadable task pages" in caplog.text


def test_unreadable_pages_are_quarantined_unchanged(spark, tmp_path):
    tasks_df = load_task_pages(
        make_dataframe(spark, "task_pages", API_RESPONSES),
        f"{tmp_path}/tasks",
        f"{tmp_path}/quarantine",
    )
    assert values(tasks_df, "fetch_id custom_fields.id") == [
        (1, ["cf_industry"])
    ] * len(EXPECTED_LABELS)
    quarantined_rows = values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "http_status body"
    )
    assert quarantined_rows == sorted(
        (response["http_status"], response["body"]) for response in API_RESPONSES[1:]
    )


def test_every_assignment_is_accepted_or_quarantined_unchanged(
    spark, odd_folder, tmp_path
):
    assignments_df = SourceTables(spark, odd_folder).assignments
    triage_assignments(assignments_df, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert values(
        accepted_df.union(quarantined_df).select(assignments_df.columns)
    ) == values(assignments_df)
    fatal_errors = {"bad_start", "end_before_start"}
    assert {
        bool(fatal_errors & set(row.problems)) for row in quarantined_df.collect()
    } == {True}
    assert {
        bool(fatal_errors & set(row.problems)) for row in accepted_df.collect()
    } == {False}


def test_page_is_readable_only_if_it_matches_documented_schema(spark):
    readable_by_task = {
        '{"name": "7", "parent": null, "custom_fields": [{"id": "f", "value": {"id": 7, "name": 7}}]}': True,
        '{"extra": {"name": 7}}': True,
        '{"name": 7}': False,
        '{"status": {"status": "open"}}': False,
        '{"archived": "no"}': False,
        '{"custom_fields": {}}': False,
        "7": False,
    }
    pages_df = make_dataframe(
        spark,
        "task_pages",
        [
            {"http_status": 200, "body": f'{{"tasks": [null, {t}]}}'}
            for t in readable_by_task
        ],
    )
    assert values(parse_pages(pages_df), "fetch_id readable") == list(
        enumerate(readable_by_task.values(), start=1)
    )
