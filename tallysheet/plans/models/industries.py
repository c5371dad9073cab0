"""Predict a batch's industry from its project, sales channel, lead and tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.operators.columns import convert, empty_dataframe
from tallysheet.operators.industries import join_industry
from tallysheet.operators.joins import lookup, inner_lookup
from tallysheet.operators.timesheets import parse_assignments
from tallysheet.plans.models.learning import TRAINING_CUTOFF
from tallysheet.schema import NOT_SET
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch

_FEATURE_COLUMNS = ["project", "client_source", "dl", "tool_type"]
_RESULT_SCHEMA = "batch string, role string, known_industry string, predicted_industry string, confidence double"


@with_scratch
def classify_batches(
    assignments: DataFrame, industries: DataFrame, cutoff: date, *, scratch: Scratch
) -> DataFrame:
    """Train on labelled batches that started before ``cutoff`` and predict the industry of all other batches.

    Uses naive Bayes, weighting each feature value by its share of the batch's rows. Each value's industry counts
    are smoothed with one pseudo-batch distributed according to the class priors. An industry that never co-occurs
    with any of a batch's feature values therefore keeps its prior weight, so only co-occurring industries need a row.
    """
    spark = assignments.sparkSession
    parsed_df = parse_assignments(assignments.filter(cells.is_non_blank("batch")))
    role = (
        F.when(F.col("industry") == NOT_SET, "unlabelled")
        .when(F.col("began") < cutoff, "training")
        .otherwise("test")
    )
    is_training = F.col("role") == "training"
    batches = parsed_df.groupBy("batch").agg(
        F.min("first_day").alias("began"), F.count("*").alias("batch_rows")
    )
    batches, metrics = scratch.keep_measured(
        join_industry(batches, industries).withColumn("role", role),
        training=F.count_if(is_training),
    )
    if not metrics["training"]:
        return empty_dataframe(spark, _RESULT_SCHEMA)

    priors = (
        batches.filter(is_training)
        .groupBy("industry")
        .agg((F.count("*") / metrics["training"]).alias("prior"))
    )
    majority_class = priors.orderBy(F.desc("prior"), "industry").first()
    features = scratch.keep(
        convert(parsed_df, _FEATURE_COLUMNS, cells.label)
        .unpivot("batch", _FEATURE_COLUMNS, "clue", "value")
        .groupBy("batch", "clue", "value")
        .count()
        .transform(lookup, batches, ["batch"])
        .select(
            "batch",
            "role",
            "industry",
            "clue",
            "value",
            (F.col("count") / F.col("batch_rows")).alias("share"),
        )
    ).filter(cells.is_non_blank("value"))
    feature_counts = (
        features.filter(is_training)
        .groupBy("clue", "value", "industry")
        .agg(F.sum("share").alias("seen"))
        .transform(lookup, priors, ["industry"])
    )
    lift = F.exp(F.sum(F.col("share") * F.log1p(F.col("seen") / F.col("prior"))))
    batch_scores = (
        inner_lookup(
            features.filter(~is_training).drop("industry"),
            feature_counts,
            ["clue", "value"],
        )
        .groupBy("batch", "industry", "prior")
        .agg((F.col("prior") * lift).alias("weight"))
        .groupBy("batch")
        .agg(
            F.max(F.struct("weight", "industry")).alias("best"),
            F.sum(F.col("weight") - F.col("prior")).alias("gained"),
        )
    )
    fallback = F.struct(
        F.lit(majority_class.prior).alias("weight"),
        F.lit(majority_class.industry).alias("industry"),
    )
    prediction = F.greatest("best", fallback)
    return (
        batches.filter(~is_training)
        .join(batch_scores, "batch", "left")
        .select(
            "batch",
            "role",
            F.col("industry").alias("known_industry"),
            prediction["industry"].alias("predicted_industry"),
            F.least(
                prediction["weight"] / (1 + F.zeroifnull("gained")), F.lit(1.0)
            ).alias("confidence"),
        )
    )


def infer_missing_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict an industry for unlabelled batches, using recent labelled batches as a holdout set."""
    tables = SourceTables(spark, sf_dir)
    return classify_batches(tables.assignments, tables.industries, TRAINING_CUTOFF)
