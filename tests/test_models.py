"""Tests that the models outperform their baselines on holdout data and have no target leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.operators.columns import convert
from tallysheet.plans.models import (
    accuracy,
    assignments,
    forecast,
    industries,
    recommendations,
    segments,
)
from tallysheet.plans.models.learning import TRAINING_CUTOFF
from tallysheet.schema import MEASURES
from tallysheet.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    query_typed_views,
    make_records,
    values,
)


def change_later_rows(df, columns, transform):
    is_holdout = cells.try_timestamp("start_date").cast("date") >= TRAINING_CUTOFF
    return convert(
        df,
        columns,
        lambda name: F.when(is_holdout, transform(name)).otherwise(F.col(name)),
    )


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_adjusted_accuracy_matches_ridge_regression_solution(request, spark, tables):
    folder = request.getfixturevalue(tables)
    from_clause = "sheet WHERE rating IS NOT NULL AND '' NOT IN (worker_id, batch)"
    rows = query_typed_views(
        folder, f"SELECT worker_id, batch, rating FROM {from_clause}"
    )
    entities = sorted(
        {("worker", row[0]) for row in rows} | {("batch", row[1]) for row in rows}
    )
    design_matrix = np.array(
        [[e in (("worker", w), ("batch", b)) for e in entities] for w, b, _ in rows],
        dtype=float,
    )
    ratings = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(entities)),
        design_matrix.T @ (ratings - ratings.mean()),
    )

    expected = zip(
        entities,
        design_matrix.sum(axis=0),
        design_matrix.T @ ratings,
        ratings.mean() + effects,
    )
    assert values(accuracy.adjusted_accuracy(spark, folder)) == [
        pytest.approx((*entity, n, total / n, adjusted), abs=1e-7)
        for entity, n, total, adjusted in expected
    ]


def test_predicted_hours_outperform_median_baseline(spark, sample_folder):
    predictions_df = assignments.predict_assignment_hours(spark, sample_folder)
    assert values(
        predictions_df, "row_id actual_hours baseline_hours"
    ) == query_typed_views(
        sample_folder,
        """SELECT row_id, effective_hours, median(effective_hours) FILTER (first_day < '2025-07-01') OVER ()
           FROM sheet WHERE effective_hours > 0 QUALIFY first_day >= '2025-07-01'""",
    )
    pdf = predictions_df.toPandas()
    model_mae, baseline_mae = (
        (pdf[name] - pdf.actual_hours).abs().mean()
        for name in ("predicted_hours", "baseline_hours")
    )
    assert model_mae <= 0.7 * baseline_mae


def test_low_accuracy_risk_meets_auc_threshold_and_is_calibrated(spark, large_folder):
    predictions_df = assignments.predict_low_accuracy(spark, large_folder)
    expected = query_typed_views(
        large_folder,
        "SELECT row_id, rating < 0.9 FROM sheet WHERE first_day >= '2025-07-01'",
    )
    assert values(predictions_df, "row_id is_low") == expected
    rated_pdf = predictions_df.dropna().toPandas()
    n_pos = rated_pdf.is_low.sum()
    roc_auc = (
        rated_pdf.risk.rank()[rated_pdf.is_low].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(rated_pdf) - n_pos))
    assert roc_auc >= 0.7
    assert rated_pdf.risk.mean() == pytest.approx(rated_pdf.is_low.mean(), abs=0.03)


def test_holdout_outcomes_do_not_leak_into_predictions(spark, odd_folder):
    assignments_df = SourceTables(spark, odd_folder).assignments
    perturbed_df = change_later_rows(
        assignments_df,
        MEASURES,
        lambda name: (cells.finite_number(name) * 9).cast("string"),
    )
    perturbed_df = change_later_rows(perturbed_df, ["accuracy"], lambda _: F.lit("10%"))
    for model, prediction_col in (
        (assignments.estimate_hours, "predicted_hours"),
        (assignments.score_accuracy_risk, "risk"),
    ):
        original, perturbed = (
            model(df, TRAINING_CUTOFF).select("row_id", prediction_col).toArrow()
            for df in (assignments_df, perturbed_df)
        )
        assert_same_rows(original, perturbed)
        assert (
            np.isfinite(original[prediction_col]).all()
            and min(original[prediction_col].to_pylist()) >= 0
        )


def test_models_fit_on_single_training_row(spark):
    columns = "start_date effective_hours accuracy tool_type"
    df = make_dataframe(
        spark,
        "assignments",
        make_records(
            columns, ("2024-01-01", "8", "95", "A"), ("2025-08-01", "3", "", "B")
        ),
    )
    assert values(assignments.estimate_hours(df, TRAINING_CUTOFF)) == [
        pytest.approx((2, 3, 8, 8))
    ]
    assert values(assignments.score_accuracy_risk(df, TRAINING_CUTOFF)) == [
        (2, None, 1 / 3)
    ]
    assert assignments.estimate_hours(df, date(2020, 1, 1)).isEmpty()


def test_industry_classifier_meets_accuracy_threshold(spark, large_folder):
    predictions_df = industries.infer_missing_industry(spark, large_folder)
    assert values(predictions_df, "batch role known_industry") == query_typed_views(
        large_folder,
        """SELECT batch, if(industry = 'Not Set', 'unlabelled', 'test'), industry
           FROM sheet JOIN batch_industries USING (batch) WHERE batch != '' GROUP BY batch, industry
           HAVING industry = 'Not Set' OR count(*) FILTER (first_day < '2025-07-01') = 0""",
    )
    holdout_pdf = predictions_df.where("role = 'test'").toPandas()
    assert (holdout_pdf.predicted_industry == holdout_pdf.known_industry).mean() >= 0.55
    assert holdout_pdf.confidence.between(0, 1).all()


def test_industry_classifier_has_no_label_leakage(spark):
    records = make_records(
        "batch project start_date industry",
        *[
            (batch, project, "2024-01-01", "")
            for batch, project in (("A1", "A"), ("B1", "B"), ("B2", "B"))
        ],
        ("A2", "A", "2025-08-01", "Health"),
        ("C1", "C", "", "Retail"),
    )
    labels = [("A1", "Retail"), ("B1", "Health"), ("B2", "Health"), ("A2", "Energy")]
    predictions_df = industries.classify_batches(
        make_dataframe(spark, "assignments", records),
        spark.createDataFrame(labels, ["batch", "industry"]),
        TRAINING_CUTOFF,
    )
    assert values(predictions_df) == [
        pytest.approx(("A2", "test", "Energy", "Retail", 2 / 3)),
        pytest.approx(("C1", "unlabelled", "Not Set", "Health", 2 / 3)),
    ]


def test_segments_explain_most_of_the_variance(spark, sample_folder):
    worker_minutes = query_typed_views(
        sample_folder,
        """SELECT worker_id, list(total ORDER BY activity) FROM (
               SELECT worker_id, activity, sum(if(minutes BETWEEN 0 AND 1440, minutes, 0)) AS total
               FROM activities WHERE worker_id != '' GROUP BY ALL HAVING count(*) >= 20
           ) GROUP BY ALL""",
    )
    segments_pdf = (
        segments.worker_activity_segments(spark, sample_folder)
        .toPandas()
        .sort_values("worker_id")
    )
    assert list(segments_pdf.worker_id) == [row[0] for row in worker_minutes]
    profiles = np.array(
        [np.array(totals) / sum(totals) for _, totals in worker_minutes]
    )
    centroids = np.array(
        [profiles[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    np.testing.assert_allclose(
        segments_pdf.distance,
        np.linalg.norm(profiles - centroids[segments_pdf.segment], axis=1),
    )
    assert (segments_pdf.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_forecast_outperforms_recent_mean_baseline(spark, large_folder):
    pdf = forecast.forecast_industry_hours(spark, large_folder).toPandas()
    model_error, baseline_error = (
        (pdf[name] - pdf.actual_hours).abs().sum()
        for name in ("forecast_hours", "baseline_hours")
    )
    assert model_error <= 0.95 * baseline_error


def test_forecast_uses_only_historical_data(spark, odd_folder):
    tables = SourceTables(spark, odd_folder)
    daily_df = forecast.daily_industry_hours(tables.time_logs, tables.industries)
    forecast_df = forecast.forecast_hours(daily_df, forecast.FORECAST_START)
    history_only_df = forecast.forecast_hours(
        daily_df.where(F.col("day") < forecast.FORECAST_START), forecast.FORECAST_START
    )
    assert_same_rows(
        forecast_df.drop("actual_hours").toArrow(),
        history_only_df.drop("actual_hours").toArrow(),
    )
    expected = query_typed_views(
        odd_folder,
        """SELECT industry, day, sum(if(work_day = day, logged_min, 0)) / 60,
               sum(if(work_day BETWEEN '2025-11-03' AND '2025-11-30', logged_min, 0)) / 60 / 28
           FROM (SELECT *, DATE '2025-12-01' + unnest(range(28))::INT AS day FROM entries)
           JOIN batch_industries USING (batch) GROUP BY industry, day HAVING min(work_day) < '2025-12-01'""",
    )
    assert values(forecast_df.drop("forecast_hours")) == [
        pytest.approx(row) for row in expected
    ]


def test_recommendations_meet_precision_threshold(spark, large_folder):
    from_clause = (
        "sheet WHERE first_day >= '2025-07-01' AND '' NOT IN (project, worker_id)"
    )
    holdout_pairs = set(
        query_typed_views(large_folder, f"SELECT project, worker_id FROM {from_clause}")
    )
    active_projects = {project for project, _ in holdout_pairs}
    actual = recommendations.recommend_workers(spark, large_folder).collect()
    assert all(
        row.hit == ((row.project, row.worker_id) in holdout_pairs) for row in actual
    )
    assert (
        np.mean([row.hit for row in actual if row.project in active_projects]) >= 0.08
    )


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_recommendations_are_top_k_of_workers_new_to_project(request, spark, tables):
    folder = request.getfixturevalue(tables)
    workers_by_project = defaultdict(set)
    from_clause = (
        "sheet WHERE first_day < '2025-07-01' AND '' NOT IN (project, worker_id)"
    )
    for project, worker in query_typed_views(
        folder, f"SELECT project, worker_id FROM {from_clause}"
    ):
        workers_by_project[project].add(worker)
    all_workers = set().union(*workers_by_project.values())

    ranking_df = recommendations.recommend(
        SourceTables(spark, folder).assignments,
        TRAINING_CUTOFF,
        places=len(all_workers),
    )
    assert values(ranking_df, "project worker_id") == sorted(
        (p, w) for p in workers_by_project for w in all_workers - workers_by_project[p]
    )
    masked_df = change_later_rows(
        SourceTables(spark, folder).assignments, ["project"], lambda _: F.lit("")
    )
    top_k_df = recommendations.recommend(masked_df, TRAINING_CUTOFF)
    assert_same_rows(
        top_k_df.drop("hit").toArrow(),
        ranking_df.where("place <= 5").drop("hit").toArrow(),
    )
