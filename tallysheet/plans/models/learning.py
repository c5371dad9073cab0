"""Shared modelling utilities: the time-based train/test split, categorical features and group effects."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.operators.joins import lookup

# Assignments that start before this date form the training set.
TRAINING_CUTOFF = date(2025, 7, 1)

CATEGORICAL_COLUMNS = ("allocation", "work_type", "tool_type")

# Number of zero-residual pseudo-observations used to shrink each group effect towards 0.
_PRIOR_WEIGHT = 3


def fit_hashed_linear_model(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression of ``target`` in a single pass, with ``expected`` as the prediction column.

    Feature hashing avoids collecting a vocabulary of free-text labels and handles unseen values without errors.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="hashed", numFeatures=1024
    )
    regression = LinearRegression(
        featuresCol="hashed",
        labelCol="target",
        predictionCol="expected",
        solver="normal",
        regParam=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def with_group_effect(
    df: DataFrame, train_df: DataFrame, key: str, residual: Column
) -> DataFrame:
    """Add ``<key>_effect``: the smoothed mean residual of the key's training rows, or 0 for an unseen key.

    Rows that have a residual use a leave-one-out estimate, so a downstream model can train on the effect
    without target leakage. The effects stay in a DataFrame, so high-cardinality keys are supported.
    """
    group_totals = (
        train_df.filter(cells.is_non_blank(key))
        .groupBy(key)
        .agg(F.sum(residual).alias("_sum"), F.count(residual).alias("_count"))
    )
    leave_one_out_count = F.col("_count") - residual.isNotNull().cast("int")
    effect = (F.col("_sum") - F.zeroifnull(residual)) / (
        leave_one_out_count + _PRIOR_WEIGHT
    )
    return (
        lookup(df, group_totals, [key])
        .withColumn(f"{key}_effect", F.zeroifnull(effect))
        .drop("_sum", "_count")
    )
