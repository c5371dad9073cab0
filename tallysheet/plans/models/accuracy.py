"""Estimate worker accuracy while controlling for batch difficulty.

A rating is modelled as the global mean plus a worker effect plus a batch effect, fitted by L2-regularized
least squares. There is one coefficient per worker and per batch, too many to hold on a single machine, so
every vector is stored as a DataFrame. Worker effects are solved with the conjugate gradient method; given
those, the batch effects have a closed-form solution.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.joins import lookup
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, materialize

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000


def adjust_accuracy(
    assignments: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return raw and adjusted accuracy (global mean plus effect, within ``tolerance``) per worker and per batch."""
    rating_totals = (
        assignments.filter(
            cells.is_non_blank("worker_id") & cells.is_non_blank("batch")
        )
        .withColumn("rating", cells.try_parse_ratio("accuracy"))
        .groupBy("worker_id", "batch")
        .agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
        .filter(F.col("n") > 0)
    )
    with Scratch(assignments.sparkSession) as scratch:
        pairs, metrics = scratch.keep_measured(
            rating_totals, mean=F.zeroifnull(F.sum("total") / F.sum("n"))
        )
        pairs = pairs.withColumn(
            "excess", F.col("total") - F.col("n") * metrics["mean"]
        )
        worker_effects = _solve_worker_effects(pairs, penalty, tolerance, scratch)
        pairs = lookup(pairs, worker_effects, ["worker_id"])

        def summarize(subject_kind: str, key: str, effect: Column) -> DataFrame:
            return pairs.groupBy(
                F.lit(subject_kind).alias("subject_kind"), F.col(key).alias("subject")
            ).agg(
                F.sum("n").alias("rated_count"),
                (F.sum("total") / F.sum("n")).alias("raw_accuracy"),
                (effect + metrics["mean"]).alias("adjusted_accuracy"),
            )

        batch_effect = F.sum(F.col("excess") - F.col("n") * F.col("effect")) / (
            F.sum("n") + penalty
        )
        result = summarize("worker", "worker_id", F.max("effect")).union(
            summarize("batch", "batch", batch_effect)
        )
        return materialize(result, "adjusted-accuracy")


def _compute_batch_absorption(
    pairs: DataFrame, amounts: DataFrame, penalty: float
) -> DataFrame:
    """Fit batch effects to ``amount`` and return the portion they explain per worker as ``absorbed``."""
    batch_effects = amounts.groupBy("batch").agg(
        (F.sum("amount") / (F.sum("n") + penalty)).alias("batch_effect")
    )
    return (
        lookup(pairs, batch_effects, ["batch"])
        .groupBy("worker_id")
        .agg(
            *sums("n", "excess"),
            F.sum(F.col("n") * F.col("batch_effect")).alias("absorbed"),
        )
    )


def _solve_worker_effects(
    pairs: DataFrame, penalty: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Solve for worker effects using Jacobi-preconditioned conjugate gradients (Chronopoulos and Gear, 1989).

    This variant needs only one reduction per iteration, so the inner products are collected as metrics while
    the iteration's state is written. The system is diagonally dominant by a margin of at least ``penalty``,
    so the error in any effect is bounded by the maximum absolute residual divided by ``penalty``.
    """
    residual = F.col("residual")
    diagonal = F.col("weight")
    matvec = F.col("image")
    scaled_residual = residual / diagonal
    state = scratch.keep(
        _compute_batch_absorption(
            pairs, pairs.withColumn("amount", F.col("excess")), penalty
        ).select(
            "worker_id",
            (F.col("n") + penalty).alias("weight"),
            (F.col("excess") - F.col("absorbed")).alias("residual"),
            *[
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ],
        )
    )
    prev_gamma = step_size = None
    for iteration in range(_MAX_ITERATIONS):
        amounts = lookup(pairs, state, ["worker_id"]).withColumn(
            "amount", F.col("n") * scaled_residual
        )
        state, metrics = scratch.keep_measured(
            state.join(
                _compute_batch_absorption(pairs, amounts, penalty), "worker_id"
            ).select(*state.columns, (residual - F.col("absorbed")).alias("image")),
            energy=F.sum(residual * scaled_residual),
            curvature=F.sum(matvec * scaled_residual),
            worst=F.zeroifnull(F.max(F.abs(residual))),
        )
        if metrics["worst"] <= tolerance * penalty:
            log.info("worker effects converged after %d steps", iteration)
            return state.select("worker_id", "effect")

        gamma = metrics["energy"]
        curvature = metrics["curvature"]
        beta = 0.0
        if iteration:
            beta = gamma / prev_gamma
            curvature -= beta * gamma / step_size
        prev_gamma, step_size = gamma, gamma / curvature
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        ).drop("image")
    raise ArithmeticError(
        f"worker effects did not come within {tolerance} in {_MAX_ITERATIONS} steps"
    )


def adjusted_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate worker and batch accuracy, each adjusted for the effect of the other."""
    return adjust_accuracy(SourceTables(spark, sf_dir).assignments)
