"""Predict assignment outcomes from the features available at booking time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.calendar import inclusive_day_count
from tallysheet.operators.columns import convert, empty_dataframe, where_computed
from tallysheet.operators.quantiles import exact_quantiles
from tallysheet.operators.timesheets import parse_dated_assignments
from tallysheet.plans.models.learning import (
    CATEGORICAL_COLUMNS,
    TRAINING_CUTOFF,
    fit_hashed_linear_model,
    with_group_effect,
)
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch

# Natural log of the largest double, rounded down, so that exp() cannot overflow.
_MAX_LOG_HOURS = 709.0
_ESTIMATES_SCHEMA = (
    "row_id bigint, actual_hours double, baseline_hours double, predicted_hours double"
)


@with_scratch
def estimate_hours(
    assignments: DataFrame, cutoff: date, plausible_days: int = 90, *, scratch: Scratch
) -> DataFrame:
    """Predict effective hours for assignments starting on or after ``cutoff``, with the training median as baseline.

    Duration, allocation, work type and worker speed affect hours multiplicatively, so the model is log-linear.
    Exponentiating the prediction estimates the median, which suits an absolute error metric. A period longer
    than ``plausible_days`` is assumed to have a mistyped year and is predicted without the duration feature.
    """
    is_history = F.col("first_day") < cutoff
    actual_hours = F.col("effective_hours")
    is_plausible = inclusive_day_count() <= plausible_days
    examples, metrics = scratch.keep_measured(
        convert(parse_dated_assignments(assignments), CATEGORICAL_COLUMNS, cells.label)
        .transform(where_computed, actual_hours > 0)
        .select(
            "row_id",
            "worker_id",
            *CATEGORICAL_COLUMNS,
            is_plausible.alias("is_plausible"),
            F.when(is_plausible, F.log(inclusive_day_count()))
            .otherwise(0.0)
            .alias("log_days"),
            actual_hours.alias("actual_hours"),
            F.when(is_history, F.log(actual_hours)).alias("target"),
        ),
        training=F.count("target"),
    )
    train_df = examples.filter(F.col("target").isNotNull())
    test_df = examples.filter(F.col("target").isNull())
    if not metrics["training"]:
        return empty_dataframe(assignments.sparkSession, _ESTIMATES_SCHEMA)

    baseline = exact_quantiles(
        train_df, [], F.col("actual_hours"), {"median": 0.5}
    ).first()["median"]
    model = fit_hashed_linear_model(
        train_df, [*CATEGORICAL_COLUMNS, "is_plausible", "log_days"]
    )
    residual = F.col("target") - F.col("expected")
    log_hours = F.least(
        F.col("expected") + F.col("worker_id_effect"), F.lit(_MAX_LOG_HOURS)
    )
    return with_group_effect(
        model.transform(test_df), model.transform(train_df), "worker_id", residual
    ).select(
        "row_id",
        "actual_hours",
        F.lit(baseline).alias("baseline_hours"),
        F.exp(log_hours).alias("predicted_hours"),
    )


@with_scratch
def score_accuracy_risk(
    assignments: DataFrame,
    cutoff: date,
    low: float = 0.9,
    floor_margin: float = 0.1,
    *,
    scratch: Scratch
) -> DataFrame:
    """Predict the probability of an accuracy below ``low`` for each assignment starting on or after ``cutoff``.

    Ratings are more informative than a pass/fail label, so the first stage estimates the rating from categorical
    features, a worker effect and a project effect. A logistic regression maps those three estimates to a probability.
    Training ratings are floored at ``low - floor_margin``, because lower values are often typos.
    """
    rating = F.col("rating")
    target = F.when(
        (F.col("first_day") < cutoff) & rating.isNotNull(),
        F.greatest(rating, F.lit(low - floor_margin)),
    )
    examples, metrics = scratch.keep_measured(
        convert(parse_dated_assignments(assignments), CATEGORICAL_COLUMNS, cells.label)
        .withColumn("rating", cells.try_parse_ratio("accuracy"))
        .withColumns({"is_low": rating < low, "target": target})
        .select(
            "row_id",
            "worker_id",
            "project",
            *CATEGORICAL_COLUMNS,
            "first_day",
            "is_low",
            "target",
        ),
        training=F.count("target"),
        low=F.count_if(F.col("target") < low),
    )
    is_training = F.col("target").isNotNull()
    is_test = F.col("first_day") >= cutoff
    if metrics["low"] in (0, metrics["training"]):
        base_rate = (metrics["low"] + 1) / (metrics["training"] + 2)
        return examples.filter(is_test).select(
            "row_id", "is_low", F.lit(base_rate).alias("risk")
        )

    rating_model = fit_hashed_linear_model(
        examples.filter(is_training), CATEGORICAL_COLUMNS
    )
    feature_columns = ["expected", "worker_id_effect", "project_effect"]
    scored_df = scratch.keep(
        rating_model.transform(examples).drop("hashed", *CATEGORICAL_COLUMNS)
    )
    train_df = scored_df.filter(is_training)
    for key in ("worker_id", "project"):
        scored_df = with_group_effect(
            scored_df, train_df, key, F.col("target") - F.col("expected")
        )

    labelled_df = scored_df.filter(is_training).withColumn(
        "label", F.col("is_low").cast("double")
    )
    features_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(labelled_df)
    classifier = LogisticRegression(regParam=1e-3, tol=1e-4).fit(features_df)
    log_odds = sum(
        F.col(name) * float(weight)
        for name, weight in zip(feature_columns, classifier.coefficients)
    )
    risk = 1 / (1 + F.exp(-log_odds - classifier.intercept))
    return scored_df.filter(is_test).select("row_id", "is_low", risk.alias("risk"))


def predict_assignment_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict effective hours per assignment, for planning and quoting new work."""
    return estimate_hours(SourceTables(spark, sf_dir).assignments, TRAINING_CUTOFF)


def predict_low_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the risk that an assignment ends below 90% accuracy, to prioritize quality checks."""
    return score_accuracy_risk(SourceTables(spark, sf_dir).assignments, TRAINING_CUTOFF)
