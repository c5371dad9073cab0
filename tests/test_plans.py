"""Tests that the physical plans avoid Python UDFs, prune unused columns and parse each value only once."""

import re

import pytest

from tallysheet.plans.ingest.cleaning import clean_assignments, clean_time_logs
from tallysheet.plans.reports.inputs import ReportInputs
from tallysheet.plans.reports.project import build_project_report
from tallysheet.plans.reports.worker_month import build_worker_month_report
from tallysheet.plans.workforce.engagement import worker_cohort_retention
from tallysheet.plans.workforce.scorecards import top_workers_by_industry
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings(
        {
            "spark.sql.debug.maxToStringFields": 1000,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )


@pytest.fixture
def inputs(spark, sample_folder) -> ReportInputs:
    return ReportInputs.from_tables(SourceTables(spark, sample_folder))


@pytest.mark.parametrize("build", [build_project_report, build_worker_month_report])
def test_reports_use_equi_joins_and_prune_free_text_columns(inputs, build):
    plan = get_physical_plan(build(inputs))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search("notes|remarks", plan)
    assert plan.count("from_json(StructField(values") == 1


def test_months_are_exploded_after_last_shuffle(inputs):
    plan = get_physical_plan(build_worker_month_report(inputs))
    assert plan.index("explode(sequence") < plan.index("Exchange")


def test_assignments_and_aggregated_logs_are_shuffled_once(spark, inputs, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    with Scratch(spark) as scratch:
        plan = get_physical_plan(
            build_worker_month_report(inputs.condensed(scratch.keep))
        )
    # The second Exchange shuffles the task counts.
    assert plan.count("Exchange") == 2


def test_filter_on_parsed_date_does_not_duplicate_parsing(spark, sample_folder):
    plan = get_physical_plan(worker_cohort_retention(spark, sample_folder))
    assert (
        sum("regexp_replace(work_date" in operator for operator in plan.splitlines())
        == 1
    )
    assert (
        "ReadSchema: struct<submitted_at:timestamp_ntz,work_date:string,worker_id:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(worker_id), Not(EqualTo(worker_id,))]" in plan


def test_top_workers_applies_window_group_limit_before_shuffle(spark, sample_folder):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_workers_by_industry(spark, sample_folder)
    )


def test_codegen_methods_stay_below_jit_size_limit(
    spark, inputs, sample_folder, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    cleaned_dfs = [
        job(spark, sample_folder) for job in (clean_assignments, clean_time_logs)
    ]
    for df in (
        *cleaned_dfs,
        build_project_report(inputs),
        build_worker_month_report(inputs),
    ):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
