"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallysheet.operators.graphs import connected_components, roll_up_forest
from tallysheet.operators.joins import lookup
from tallysheet.operators.quantiles import exact_quantiles
from tallysheet.operators.spelling import find_pairs_within_one_edit
from tallysheet.operators.windows import bucketed_window
from tallysheet.sources.workspace import Scratch
from tests.brute_force import components, edit_distance
from tests.support import values


def test_lookup_uses_skew_join_with_adjacent_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS cell"
    )
    joined_df = (
        lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("cell"), F.max("count"))
    )
    assert len(joined_df.collect()) == 1000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_window_matches_unbucketed_window(spark):
    rng = random.Random(1)
    series = {
        key: sorted(rng.sample(range(500), size))
        for key, size in [("hot", 200), ("few", 5), ("one", 1)]
    }
    df = spark.createDataFrame(
        [(key, ts) for key, times in series.items() for ts in times],
        "key string, at int",
    )
    result_df = bucketed_window(
        df,
        ["key"],
        ["at"],
        F.expr("at div 7"),
        previous=["at"],
        following=["at"],
        summed=["at"],
    )
    assert values(
        result_df, "key at previous_at next_at running_at total_at"
    ) == sorted(
        (
            key,
            ts,
            [None, *times][i],
            [*times, None][i + 1],
            sum(times[: i + 1]),
            sum(times),
        )
        for key, times in series.items()
        for i, ts in enumerate(times)
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=500) * 10.0 ** rng.integers(-8, 12, size=500),
        "tied": rng.integers(-2, 3, size=400).astype(float),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([-0.0]),
    }
    df = spark.createDataFrame(
        [(key, float(x)) for key, xs in groups.items() for x in xs],
        "key string, x double",
    )
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    actual = values(exact_quantiles(df, ["key"], F.col("x"), quantiles))
    expected = [
        (key, len(xs), *np.quantile(xs, list(quantiles.values())))
        for key, xs in sorted(groups.items())
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_finds_all_pairs_within_one_edit(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab😀", repeat=length)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "typed string")
    distances = [(a, b, edit_distance(a, b)) for a, b in product(texts, repeat=2)]
    assert values(find_pairs_within_one_edit(df, df.toDF("known"))) == sorted(
        row for row in distances if row[2] <= 1
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    graphs = {
        "chain": [(n, n + 1) for n in range(400)],
        "star": [(0, n) for n in range(1, 300)] * 2,
        "random": [tuple(rng.sample(range(300), 2)) for _ in range(170)],
    }
    edges_df = spark.createDataFrame(
        [(g, *edge) for g in graphs for edge in graphs[g]],
        "g string, node int, other int",
    )
    nodes_by_component = defaultdict(set)
    with Scratch(spark) as scratch:
        for name, node, component in connected_components(
            edges_df, ["g"], scratch
        ).collect():
            nodes_by_component[name, component].add(node)
    assert sorted(
        (name, sorted(nodes)) for (name, _), nodes in nodes_by_component.items()
    ) == sorted(
        (name, sorted(nodes)) for name in graphs for nodes in components(graphs[name])
    )


def test_roll_up_forest_handles_deep_trees_and_cycles(spark):
    rng = random.Random(4)
    parents = {n: n - 1 for n in range(260)}
    parents |= {n: rng.randrange(n) for n in range(260, 400)}
    parents |= {400: None, 401: 401, 402: 403, 403: 404, 404: 402, 405: 404}

    paths = {}
    for node in range(401):
        paths[node] = [*paths.get(parents[node], []), node]
    sizes, totals = Counter(), Counter()
    for node, path in paths.items():
        sizes.update(path)
        totals.update(dict.fromkeys(path, node))

    nodes_df = spark.createDataFrame(
        [(n, p, float(n)) for n, p in parents.items()],
        "node int, parent int, value double",
    )
    with Scratch(spark) as scratch:
        actual = values(
            roll_up_forest(nodes_df, scratch),
            "node root depth subtree_size subtree_value",
        )
    assert actual == [
        (node, path[0], len(path) - 1, sizes[node], totals[node])
        for node, path in paths.items()
    ]
