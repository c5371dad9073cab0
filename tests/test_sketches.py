"""Tests that the sketch-based approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallysheet.operators.columns import add_missing_columns
from tallysheet.plans.analytics import sketches
from tallysheet.schema import LOG_HEADERS
from tests.support import query_typed_views, values


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowded_logs(spark):
    """Return time logs with more distinct batches and workers than the sketches can track exactly."""
    batch_expr = """CASE WHEN id % 3 = 1 THEN 'hot' WHEN id % 498 = 0 THEN 'heavy' WHEN id % 1002 = 3 THEN 'light'
                    ELSE string(id) END"""
    df = spark.range(0, 300_000, 1, 6).select(
        F.expr(batch_expr).alias("batch"),
        F.expr("'W' || id % 90000").alias("worker_id"),
        F.expr("if(id < 150000, '2024-01-05', '2024-02-05')").alias("work_date"),
    )
    return add_missing_columns(df, LOG_HEADERS, "0")


def test_approx_active_workers_within_error_bounds(spark, folder):
    exact_rows = query_typed_views(
        folder,
        """SELECT kind, span, industry, count(*), count(DISTINCT worker_id) FROM (
               SELECT *, unnest(['month', 'quarter', 'year']) AS kind,
                   unnest([work_month, work_month[:5] || 'Q' || quarter(work_day), work_month[:4]]) AS span
               FROM dated_logs JOIN batch_industries USING (batch) WHERE worker_id != '' AND work_day IS NOT NULL
           ) GROUP BY ALL""",
    )
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert values(sketches.approx_active_workers(spark, folder)) == expected


def test_rollup_deduplicates_workers_across_months_at_high_cardinality(
    spark, crowded_logs
):
    monthly_df = sketches.sketch_workers(
        crowded_logs, spark.createDataFrame([], "batch string, industry string")
    )
    assert (
        values(sketches.roll_up_workers(monthly_df), "approx_workers")
        == [(pytest.approx(90_000, rel=0.05),)] * 4
    )


def test_approx_entry_quantiles_within_rank_error_bounds(spark, folder):
    exact_rows = query_typed_views(
        folder,
        """SELECT work_month, activity, list(minutes ORDER BY minutes)
           FROM activities WHERE work_day IS NOT NULL AND minutes > 0 GROUP BY ALL""",
    )
    for row, (*group_key, minutes) in zip(
        values(sketches.approx_entry_quantiles(spark, folder)), exact_rows, strict=True
    ):
        assert row[:4] == (*group_key, len(minutes), minutes[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in minutes
            assert bisect_left(minutes, estimate) <= (q + 0.005) * len(minutes)
            assert bisect_right(minutes, estimate) >= (q - 0.005) * len(minutes)


def test_heavy_hitter_batches_within_error_bounds(spark, folder):
    exact_rows = query_typed_views(
        folder,
        """SELECT work_month, batch, count(*), sum(count(*)) OVER (PARTITION BY work_month)::BIGINT
           FROM dated_logs WHERE work_day IS NOT NULL GROUP BY work_month, batch""",
    )
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_heavy_batches(spark, folder).collect()
    }
    assert {row[:2] for row in exact_rows if row[2] >= 0.002 * row[3]} <= set(actual)
    allowed = {
        (m, b): (total, pytest.approx(n, abs=0.001 * total))
        for m, b, n, total in exact_rows
        if n >= 0.001 * total
    }
    assert actual == {key: allowed[key] for key in actual}


def test_heavy_hitter_batches_at_high_cardinality(crowded_logs):
    assert values(
        sketches.sketch_heavy_hitter_batches(crowded_logs),
        "work_month batch approx_entries",
    ) == [
        (month, batch, pytest.approx(entry_count, abs=150))
        for month in ("2024-01", "2024-02")
        for batch, entry_count in (("heavy", 301), ("hot", 50_000))
    ]
