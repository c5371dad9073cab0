"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source first contributes as many full copies of its documents as fit within its target. The remainder is an
unequal-probability sample with a fixed word budget. A document's inclusion probability is proportional to its
importance and capped at 1, in which case it is always selected. The other documents are ranked by their random
odds divided by their inclusion odds, and selected in that order until the budget is reached.

Only sizes and random draws are shuffled. They produce a plan with one row per source, from which each document's
copy count is computed independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.sizing import broadcast_if_small
from tallysheet.llm.words import WORD_PATTERN
from tallysheet.operators.windows import bucketed_window
from tallysheet.sources.workspace import Scratch, materialize, new_temp_path

# Each source's ranks are split into this many range buckets, which are sorted independently.
_NUM_RANK_BUCKETS = 1024


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up weights by source name. Null or unlisted sources default to ``others``."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(others))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The total budget is ``scale`` times the corpus word count, split by ``weight``, an expression over ``source``.
    Each source is capped at ``max_copies`` times its word count, and any shortfall is redistributed by weight.
    ``importance`` maps a positive document size to a positive sampling weight. The default downweights very short
    documents without letting long ones dominate, and a constant samples uniformly within each source.
    """

    weight: Column
    scale: float = 1.0
    max_copies: int = 2
    importance: Callable[[Column], Column] = F.log1p
    seed: int = 0


def allocate_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, inclusion, copies, taken)`` per row, sizes in words.

    ``inclusion`` is the probability of one extra copy on top of the source's full copies. Each source is within
    half a document of its target. A null source is treated as its own source, and texts with no words are never
    selected. Random draws are hashes of id and text, so results are deterministic, and rows in a source with the
    same id and text are sampled as one document. Different texts with a null or duplicate id are drawn
    independently. Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            docs.select(_doc_summary().alias("doc")).select("doc.*")
        )
        with_plan = _join_source_plan(
            doc_sizes,
            broadcast_if_small(
                _build_source_plan(doc_sizes, config, scratch), scratch.new_location()
            ),
        )
        with_copies = with_plan.withColumns(
            {"inclusion": _inclusion_probability(config), "copies": _copy_count(config)}
        )
        allocation = with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
        )
        return materialize(
            allocation.withColumn("taken", F.col("copies") * F.col("size")), "mix"
        )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to :func:`allocate_mix`, numbering the copies from 1 in ``copy``.

    All input columns are preserved, except that an existing ``copy`` column is overwritten.
    """
    rows = docs.select(_doc_summary().alias("doc"), F.struct("*").alias("row")).select(
        "doc.*", "row"
    )
    with Scratch(docs.sparkSession) as scratch:
        plan = _build_source_plan(scratch.keep(rows.drop("row")), config, scratch)
        with_plan = _join_source_plan(
            rows, broadcast_if_small(plan, new_temp_path(docs.sparkSession, "mix-plan"))
        )
    replicated = with_plan.select(
        "row",
        F.posexplode(F.array_repeat(F.lit(True), _copy_count(config).cast("int"))),
    )
    return replicated.select(
        F.col("row").withField("copy", F.col("pos") + 1).alias("row")
    ).select("row.*")


def _doc_summary() -> Column:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return F.struct(
        "doc_id",
        "source",
        word_count.alias("size"),
        F.xxhash64("doc_id", "text").alias("ticket"),
    )


def _join_source_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "planned")
    return df.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left").drop(
        "planned"
    )


def _build_source_plan(
    doc_sizes: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's ``target``, ``whole`` copies, importance-to-probability ``factor`` and rank cutoff."""
    size_histogram = scratch.keep(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("room"))
    )
    source_size = F.col("source_size")
    target = F.col("target")
    sources = size_histogram.groupBy("source").agg(F.sum("room").alias("source_size"))
    sources = sources.withColumns(
        {"pull": config.weight, "room": source_size * config.max_copies}
    )
    sources = sources.withColumn(
        "wanted", F.sum(source_size).over(Window.partitionBy()) * float(config.scale)
    )
    targets = (
        _solve_capped_allocation(sources, [])
        .select(
            "source",
            source_size,
            F.least("room", F.col("factor") * F.col("pull")).alias("target"),
        )
        .withColumn("whole", F.zeroifnull(F.floor(F.try_divide(target, source_size))))
        .withColumn("wanted", target - F.col("whole") * source_size)
    )
    weight = F.when(F.col("size") > 0, config.importance(F.col("size")) * F.col("room"))
    with_factor = _solve_capped_allocation(
        _join_source_plan(size_histogram.withColumn("pull", weight), targets),
        ["source"],
    )
    plan = broadcast_if_small(
        with_factor.select(*targets.columns, "factor").distinct(),
        scratch.new_location(),
    )

    rank = F.col("rank")
    candidates = (
        _join_source_plan(doc_sizes, plan)
        .filter(_inclusion_probability(config) > 0)
        .withColumn("rank", _sampling_rank(config))
    )
    words_by_rank = candidates.groupBy("source", "wanted", rank).agg(
        F.sum("size").alias("words")
    )
    words_by_rank = words_by_rank.withColumn("key", F.array("source"))
    running_totals = bucketed_window(
        words_by_rank,
        ["key"],
        ["rank"],
        F.floor(rank / (1 + rank) * _NUM_RANK_BUCKETS),
        summed=["words"],
    )
    within_budget = running_totals.filter(
        F.col("running_words") - F.col("words") / 2 <= F.col("wanted")
    )
    return _join_source_plan(
        plan, within_budget.groupBy("source").agg(F.max(rank).alias("last_rank"))
    )


def _solve_capped_allocation(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``factor`` at which ``sum(min(room, factor * pull))`` reaches ``wanted``, or every row is saturated.

    This is water-filling with capacity ``room`` and weight ``pull``. Assuming that the first n rows are saturated
    never overestimates the factor and is exact for some n, so the largest estimate is the solution.
    """
    group_window = Window.partitionBy(*keys)
    saturation_window = group_window.orderBy(
        F.try_divide("room", "pull").asc_nulls_last()
    )
    prior_capacity = F.zeroifnull(
        F.sum("room").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    prior_weight = F.zeroifnull(
        F.sum("pull").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    estimate = F.when(
        F.col("pull") > 0,
        F.try_divide(
            F.col("wanted") - prior_capacity,
            F.sum("pull").over(group_window) - prior_weight,
        ),
    )
    return df.withColumn("factor", estimate).withColumn(
        "factor", F.zeroifnull(F.max("factor").over(group_window))
    )


def _inclusion_probability(config: MixConfig) -> Column:
    size = F.col("size")
    return F.when(
        size > 0, F.least(F.lit(1.0), F.col("factor") * config.importance(size))
    ).otherwise(0.0)


def _sampling_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "ticket"), 12) + 0.5
    ) / float(1 << 52)
    inclusion = _inclusion_probability(config)
    return F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)


def _copy_count(config: MixConfig) -> Column:
    is_sampled = F.coalesce(_sampling_rank(config) <= F.col("last_rank"), F.lit(False))
    return F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("long")
    ).otherwise(0)
