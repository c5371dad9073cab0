"""End-to-end tests for every job: parity with its SQL definition, edge-case inputs and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallysheet.definitions import load_sql_definitions
from tallysheet.jobs import JOBS
from tests.support import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()
EMPTY_INPUT_ROW_COUNTS = {
    "cell_quality_profile": 21,
    "dropdown_field_audit": 1,
    "export_project_sheet": 20,
    "publish_reports": 2,
    "republish_empty_report": 2,
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected jobs concurrently, since query planning dominates the runtime on small tables."""

    def run_job(job: str, folder: str):
        return JOBS[job](spark, folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_job_matches_sql_definition(request, runs, tables, job):
    expected = run_sql(request.getfixturevalue(tables), SQL_DEFINITIONS[job])
    assert expected.num_rows > 0
    assert_same_rows(runs[job, tables].result(), expected)


@pytest.mark.parametrize("job", [name for name in JOBS if name not in SQL_DEFINITIONS])
@pytest.mark.parametrize("tables", ["odd_folder"])
def test_job_without_sql_handles_edge_case_rows(runs, tables, job):
    assert runs[job, tables].result().num_rows > 0


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["empty_folder"])
def test_job_handles_empty_tables(runs, tables, job):
    assert runs[job, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
