"""Tests for the matching and entity resolution jobs, using brute-force references and worked examples."""

from collections import Counter, defaultdict

import pytest

from tallysheet.plans.analytics.logged import assigned_vs_logged
from tallysheet.plans.quality.batches import batch_name_suggestions
from tallysheet.plans.workforce.people import (
    assigned_vs_logged_by_person,
    resolve_people,
    resolve_worker_identities,
)
from tallysheet.plans.workforce.pools import staffing_pools
from tests.brute_force import components, edit_distance
from tests.support import make_dataframe, query_typed_views, make_records, values


@pytest.fixture(params=["odd", "small"])
def folder(request, odd_folder, data_dir) -> str:
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.001")


def test_batch_name_suggestions(spark, folder):
    known_names = {
        name for name, in query_typed_views(folder, "SELECT batch FROM listed")
    } - {""}
    usage_counts = Counter(
        b
        for b, in query_typed_views(
            folder, "SELECT batch FROM sheet UNION ALL SELECT batch FROM text_logs"
        )
    )
    expected = []
    for batch in sorted(set(usage_counts) - known_names - {""}):
        normalized = batch.strip().upper()
        distances = {
            name: edit_distance(normalized, name.strip().upper())
            for name in known_names
        }
        min_distance = min(distances.values())
        closest = [name for name in known_names if distances[name] == min_distance <= 1]
        expected.append(
            (
                batch,
                min(closest, default=None),
                min_distance if closest else None,
                len(closest),
                usage_counts[batch],
            )
        )
    assert {row[2] for row in expected} >= {None, 1}
    assert values(batch_name_suggestions(spark, folder)) == expected


def test_staffing_pools(spark, folder):
    teams_by_month = defaultdict(list)
    from_clause = "sheet_months WHERE batch != '' AND worker_id != ''"
    for month, _, team in query_typed_views(
        folder,
        f"SELECT report_month, batch, list(worker_id) FROM {from_clause} GROUP BY ALL",
    ):
        teams_by_month[month].append(set(team))
    assert values(staffing_pools(spark, folder)) == sorted(
        (
            month,
            worker,
            min(pool),
            len(pool),
            sum(team <= pool for team in teams_by_month[month]),
        )
        for month in teams_by_month
        for pool in components(teams_by_month[month])
        for worker in pool
    )


def test_resolve_people_links_only_unambiguous_matches(spark):
    expected = {
        ("W007", "Ada Lund"): ("W007", "id"),
        ("w-7 ", "Ada"): ("W007", "spelling"),
        ("007", ""): ("W007", "number"),
        ("", "LUND, Ada"): ("W007", "name"),
        ("", "Ada"): (None, "none"),
        ("W008", "Bo Ek"): ("W008", "id"),
        ("X008", "Bo Ek"): ("X008", "id"),
        ("8", ""): ("8", "id"),
        ("", "Bo Ek"): (None, "none"),
        ("", ""): (None, "none"),
    }
    assignments = make_records(
        "worker_id worker_name",
        ("W007", "Ada Lund"),
        *[alias for alias in expected if alias[1]],
    )
    logs = [
        {"worker_id": worker_id or None} for worker_id, name in expected if not name
    ]
    actual = resolve_people(
        make_dataframe(spark, "assignments", assignments),
        make_dataframe(spark, "time_logs", logs),
    ).collect()
    assert {
        (row.worker_id, row.worker_name): (row.person_id, row.matched_by)
        for row in actual
    } == expected
    assert {row.person_name for row in actual if row.person_id == "W007"} == {
        "Ada Lund"
    }


def test_mistyped_worker_ids_resolve_to_canonical_person_id(spark, sample_folder):
    identities_pdf = resolve_worker_identities(spark, sample_folder).toPandas()
    with_id_pdf = identities_pdf[identities_pdf.worker_id != ""]
    assert (
        with_id_pdf.person_id == "W" + with_id_pdf.worker_id.str.extract(r"(\d+)")[0]
    ).all()
    assert [
        (identities_pdf.assignment_count.sum(), identities_pdf.entry_count.sum())
    ] == query_typed_views(
        sample_folder,
        "SELECT (SELECT count(*) FROM assignments) AS rows, count(*) FROM time_logs",
    )


def test_join_by_person_merges_aliases_and_preserves_counts(spark, folder):
    identities = resolve_worker_identities(spark, folder).collect()
    person_by_alias = {
        (row.worker_id, row.worker_name): row.person_id or "" for row in identities
    }
    assignment_counts, entry_counts = (
        Counter(
            (batch, person_by_alias[worker_id, name])
            for batch, worker_id, name in query_typed_views(folder, query)
        )
        for query in (
            "SELECT batch, worker_id, worker_name FROM sheet",
            "SELECT batch, worker_id, '' FROM text_logs",
        )
    )
    actual = values(
        assigned_vs_logged_by_person(spark, folder),
        "batch person_id assignment_count entry_count",
    )
    assert actual == sorted(
        (*key, assignment_counts[key], entry_counts[key])
        for key in assignment_counts | entry_counts
    )
    assert len(actual) < assigned_vs_logged(spark, folder).count()
