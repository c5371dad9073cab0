"""Recommend workers for projects they have not worked on yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallysheet.functions import cells
from tallysheet.functions.arithmetic import sums
from tallysheet.operators.joins import last_per_key, lookup, inner_lookup
from tallysheet.operators.timesheets import parse_dated_assignments
from tallysheet.operators.windows import bucketed_window
from tallysheet.plans.models.learning import TRAINING_CUTOFF
from tallysheet.sources.tables import SourceTables
from tallysheet.sources.workspace import Scratch, with_scratch

# Sentinel key for the team containing all workers. Other teams are keyed by their lead, so they are never blank.
_GLOBAL_TEAM_KEY = ""
# Age in days at which an assignment's recency weight falls to 0.25.
_RECENCY_DECAY_DAYS = 120
_NUM_RANK_BUCKETS = 1000


@with_scratch
def recommend(
    assignments: DataFrame, cutoff: date, places: int = 5, *, scratch: Scratch
) -> DataFrame:
    """Return the top ``places`` new workers per project as of ``cutoff``, flagging those who joined it later.

    Leads staff projects from their own teams, so a worker scores from 1 to 2 based on recent activity under
    the project's primary lead, or otherwise from 0 to 1 based on overall recent activity. The top-k result is
    exact without a cross join of projects and workers; see :func:`_find_available_ranks`.
    """
    is_history = F.col("first_day") < cutoff
    recency_weight = F.pow(
        1 + F.datediff(F.lit(cutoff), "first_day") / _RECENCY_DECAY_DAYS, -2
    )
    interactions = scratch.keep(
        parse_dated_assignments(
            assignments.filter(
                cells.is_non_blank("project") & cells.is_non_blank("worker_id")
            )
        )
        .groupBy("project", "worker_id", cells.label("dl").alias("lead"))
        .agg(
            F.sum(F.when(is_history, recency_weight)).alias("activity"),
            F.bool_or(~is_history).alias("later"),
        )
    )
    history = interactions.filter(F.col("activity").isNotNull())
    team_key = F.explode(
        F.array_distinct(F.array("lead", F.lit(_GLOBAL_TEAM_KEY)))
    ).alias("team")

    team_rankings = scratch.keep(
        _rank_team_members(history.select("worker_id", "activity", team_key))
    )
    leads = history.groupBy("project", "lead").agg(*sums("activity"))
    project_teams = scratch.keep(
        last_per_key(leads, ["project"], ["activity", "lead"]).select(
            "project", team_key
        )
    )
    existing_workers = lookup(
        history.select("project", "worker_id"), project_teams, ["project"]
    )
    excluded_ranks = inner_lookup(
        existing_workers, team_rankings, ["team", "worker_id"]
    )

    score_window = Window.partitionBy("project").orderBy(F.desc("score"), "worker_id")
    ground_truth = (
        interactions.filter("later")
        .groupBy("project", "worker_id")
        .agg(F.lit(True).alias("hit"))
    )
    return (
        inner_lookup(
            _find_available_ranks(project_teams, excluded_ranks, places),
            team_rankings,
            ["team", "rank"],
        )
        .groupBy("project", "worker_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= places)
        .join(ground_truth, ["project", "worker_id"], "left")
        .fillna({"hit": False})
        .select("project", "place", "worker_id", "score", "hit")
    )


def _rank_team_members(members: DataFrame) -> DataFrame:
    """Return each team's workers with their ``score`` and 1-based ``rank`` by descending score."""
    activity = F.sum("activity")
    # Round so that identical histories tie regardless of floating-point summation order.
    score = F.round(
        activity / (1 + activity) + (F.col("team") != _GLOBAL_TEAM_KEY).cast("int"), 6
    )
    scores = members.groupBy("team", "worker_id").agg(
        score.alias("score"), (-score).alias("order"), F.lit(1).alias("workers")
    )
    bucket = F.floor(F.col("order") * _NUM_RANK_BUCKETS)
    ranked = bucketed_window(
        scores, ["team"], ["order", "worker_id"], bucket, summed=["workers"]
    )
    return ranked.select(
        "team", "worker_id", "score", F.col("running_workers").alias("rank")
    )


def _find_available_ranks(
    project_teams: DataFrame, excluded_ranks: DataFrame, top_k: int
) -> DataFrame:
    """Return a superset of the best ``top_k`` ranks per project and team not held by the project's own workers.

    Each of those is at most ``top_k`` positions after rank 0 or an excluded rank, so only these ranges are checked.
    """
    keys = ["project", "team"]
    start_ranks = excluded_ranks.select(*keys, "rank").union(
        project_teams.select(*keys, F.lit(0))
    )
    return (
        start_ranks.withColumn("below", F.explode(F.sequence(F.lit(0), F.lit(top_k))))
        .groupBy(*keys, (F.col("rank") + F.col("below")).alias("rank"))
        .agg(F.min("below").alias("below"))
        .filter(F.col("below") > 0)
    )


def recommend_workers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five new workers for each project based on assignment history."""
    return recommend(SourceTables(spark, sf_dir).assignments, TRAINING_CUTOFF)
