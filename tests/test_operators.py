"""Test generic operators against reference implementations, using small blocks and tiles to force groups to split."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.league import NAN, table
from tests.support import (
    assert_rows_equal,
    reference_effects,
    reference_greedy_match,
    collect_rows,
    session_options,
)
from valuelink.operators import graph
from valuelink.operators.backfitting import fit_additive_effects
from valuelink.operators.bootstrap import bootstrap_mean_intervals
from valuelink.operators.graph import connected_components, greedy_matching
from valuelink.operators.knapsack import solve_knapsack
from valuelink.operators.lookup import BROADCAST_CONFIG_KEY, MAX_BROADCAST_BYTES, Lookup
from valuelink.operators.neighbours import find_nearest_neighbours
from valuelink.operators.profiling import find_empty_columns
from valuelink.operators.range_join import join_within_days
from valuelink.operators.ranking import (
    count_lower,
    first_per_key,
    last_per_key,
    number_rows,
    with_lookback,
)
from valuelink.operators.tiling import TILE_COLUMNS, find_skewed_keys, assign_tiles


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_first_and_last_per_key_sort_nulls_first():
    df = table(
        [("a", None, "x"), ("a", 1, None), (None, 2, "y")],
        "key string, rank int, note string",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["rank"]), [("a", None, "x"), (None, 2, "y")]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["rank"]), [("a", 1, None), (None, 2, "y")]
    )


def test_number_rows_across_partitions():
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), value)
        for value in rng.sample(range(900), 400)
    ]
    group_sizes = Counter(group for group, _ in rows)
    expected = [
        (g, n, sum(g == other and m >= n for other, m in rows), group_sizes[g])
        for g, n in rows
    ]
    numbered_df = number_rows(table(rows, "g string, n int"), [F.desc("n")], ["g"])
    assert_rows_equal(numbered_df.select("g", "n", "place", "group_size"), expected)


def test_count_lower_is_equal_for_ties_across_blocks():
    rng = random.Random(0)
    rows = [
        (row_id, rng.choice("ab"), rng.choice([1.0, 2.0, 2.0, 2.0, 0.0, -0.0]))
        for row_id in range(200)
    ]
    numbered_df = number_rows(
        table(rows, "id int, g string, x double"), ["x", "id"], ["g"]
    )
    expected = [
        (row_id, sum(g == other and y < x for _, other, y in rows))
        for row_id, g, x in rows
    ]
    assert_rows_equal(
        count_lower(numbered_df, "x", ["g"], block=7).select("id", "lower"), expected
    )


@pytest.mark.parametrize("block", [1, 4, 25])
def test_lookback_spans_blocks_but_not_groups(block):
    values_by_group = {"hot": range(120), "one": range(1), "few": range(5)}
    df = table(
        [(group, n) for group, values in values_by_group.items() for n in values],
        "g string, n int",
    )

    def add_rolling_total(blocks_df, window):
        return blocks_df.withColumn("total", F.sum("n").over(window.rowsBetween(-3, 0)))

    expected = [
        (g, n, sum(values[max(n - 3, 0) : n + 1]))
        for g, values in values_by_group.items()
        for n in values
    ]
    assert_rows_equal(
        with_lookback(df, ["g"], ["n"], 3, add_rolling_total, block), expected
    )


def test_tiling_splits_skewed_key_and_emits_each_pair_once():
    rows = [("hot", n) for n in range(60)] + [("cold", 0), ("cold", 1)]
    left = table([*rows, ("alone", 0)], "key string, a int")
    right = table(rows, "key string, b int")
    tiled_left, tiled_right = assign_tiles(
        left, right, "key", find_skewed_keys(left, right, "key", 10)
    )
    joined_df = tiled_left.join(tiled_right, ["key", *TILE_COLUMNS])
    assert_rows_equal(
        joined_df.drop(*TILE_COLUMNS), collect_rows(left.join(right, "key"))
    )
    assert (
        joined_df.groupBy("key", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
        < 60 * 60 / 8
    )


def test_connected_components_of_chain_star_and_clique():
    nodes = [f"n{node_id:03}" for node_id in random.Random(0).sample(range(999), 300)]
    chain = nodes[:150]
    star = nodes[150:290]
    clique = nodes[290:]
    edges = [
        *pairwise(chain),
        *product(star[:1], star),
        *product(clique, clique),
        ("self", "self"),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, clique)
        for node in component
    ]
    assert_rows_equal(
        connected_components(table(edges, "a string, b string")), expected
    )


@pytest.mark.parametrize("ranges", [1, 3, 25])
def test_greedy_matching_equals_sequential_reference(ranges):
    rng = random.Random(0)
    pairs = sorted(
        (rng.randint(0, 3), a, b)
        for a, b in rng.sample(list(product("abcdefghijkl", repeat=2)), 50)
    )
    pairs_df = table(pairs, "cost int, a string, b string")
    result_df = greedy_matching(pairs_df, "a", "b", ["cost", "a", "b"], ranges)
    assert_rows_equal(
        result_df.select("a", "b"),
        reference_greedy_match(pair[1:] for pair in pairs).items(),
    )


def test_greedy_matching_resolves_long_conflict_chain_in_at_most_one_pass_per_range(
    monkeypatch,
):
    chain = [(cost, f"a{cost // 2}", f"b{(cost + 1) // 2}") for cost in range(20_000)]
    store_spy = Mock(wraps=graph.store_and_count)
    monkeypatch.setattr(graph, "store_and_count", store_spy)
    result_df = greedy_matching(
        table(chain, "cost int, a string, b string"), "a", "b", ["cost"], ranges=4
    )
    assert_rows_equal(result_df, chain[::2])
    assert store_spy.call_count <= 1 + 2 * 4


def test_knapsack_matches_brute_force():
    rng = random.Random(0)
    items = [
        ("abcde"[n % 5], f"item {n}", rng.randint(1, 40) / 10, rng.randint(-3, 12) / 4)
        for n in range(25)
    ]
    items += [("useless", "u", 1.0, 0.0), ("dear", "d", 99.0, 50.0)]
    budgets = [-1.0, 0.3, 2.0, 4.5, 7.0, 30.0]
    groups = sorted({item[0] for item in items})
    choices = (
        [(0.0, 0.0), *(item[2:] for item in items if item[0] == group)]
        for group in groups
    )
    totals = [
        tuple(map(sum, zip(*choice, strict=True))) for choice in product(*choices)
    ]
    df = table(items, "g string, id string, price double, gain double")
    actual = collect_rows(
        solve_knapsack(df, "g", "price", "gain", budgets).select(
            "budget", "total_worth", *df.columns
        )
    )
    assert sorted((budget, group) for budget, _, group, *_ in actual) == list(
        product(budgets, groups)
    )
    for budget in budgets:
        max_gain = max(
            (gain for price, gain in totals if price <= budget + 1e-6), default=0
        )
        selected = [row[2:] for row in actual if row[0] == budget and row[3]]
        assert (
            {row[1] for row in actual if row[0] == budget}
            == {max_gain}
            == {sum(item[3] for item in selected)}
        )
        assert (
            set(selected) <= set(items)
            and sum(item[2] for item in selected) <= max(budget, 0) + 1e-6
        )
    assert_rows_equal(solve_knapsack(df.limit(0), "g", "price", "gain", budgets), [])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(how):
    fact_df = table(
        [(["hot", None, str(n % 20)][n % 3], n) for n in range(300)],
        "key string, n int",
    )
    dim_df = table(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_rows_equal(
        Lookup(dim_df, max_bytes=0).attach(fact_df, "key", how),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_skewed_composite_key_is_salted_across_partitions(spark):
    fact_df = table(
        [(["hot", None, "cold"][n % 3], n % 3 * n, n) for n in range(900)],
        "name string, day int, n int",
    )
    dim_df = table(
        [("hot", 0, 1), ("hot", 5, 2), ("cold", 4, 3), (None, 1, 4)],
        "name string, day long, found int",
    )
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, options | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = Lookup(dim_df, max_bytes=0).attach(fact_df, ["name", "day"])
        assert_rows_equal(
            joined_df, collect_rows(fact_df.join(dim_df, ["name", "day"], "left"))
        )
        assert (
            max(
                Counter(
                    collect_rows(joined_df.selectExpr("spark_partition_id()"))
                ).values()
            )
            < 150
        )


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_nearest_neighbours_with_clusters_duplicates_and_outliers(spark, max_bytes):
    rng = random.Random(0)
    vectors = (
        [(0.0, 0.0, 0.0)] * 150
        + [(1.0, rng.random(), 0.0) for _ in range(200)]
        + [(1e6, -1e6, 3.0)]
    )
    vectors += [
        (rng.gauss(0, 1), rng.gauss(0, 1), float(rng.randint(0, 3))) for _ in range(300)
    ]
    points = [("big", f"p{i:03}", *vector) for i, vector in enumerate(vectors)]
    points += [
        ("pair", "q1", 0.0, 0.0, 0.0),
        ("pair", "q2", 0.0, 3.0, 4.0),
        ("unpaid", "q3", 0.0, 0.0, 0.0),
    ]
    candidates = points[:-3:2] + points[-3:-1]
    expected = []
    for group, key, *vector in points:
        neighbours = sorted(
            (math.dist(vector, v), other)
            for g, other, *v in candidates
            if g == group and other != key
        )
        expected += [
            (key, other, distance, rank)
            for rank, (distance, other) in enumerate(neighbours[:5], start=1)
        ]
    schema = "g string, id string, x double, y double, z double"
    with session_options(spark, {BROADCAST_CONFIG_KEY: str(max_bytes)}):
        result_df = find_nearest_neighbours(
            table(points, schema), table(candidates, schema), "g", "id", "xyz", 5
        )
    assert_rows_equal(result_df, expected)


def test_range_join_bounds_are_inclusive():
    days = [("k", date(1969, 12, 20) + timedelta(offset)) for offset in range(30)]
    joined_df = join_within_days(
        table(days, "k string, a date"),
        table(days, "k string, b date"),
        "k",
        "a",
        "b",
        (1, 7),
    )
    assert_rows_equal(
        joined_df,
        [
            ("k", a, b)
            for (_, a), (_, b) in product(days, days)
            if 1 <= (b - a).days <= 7
        ],
    )


def test_additive_effects_are_independent_of_sharding():
    rng = random.Random(0)
    rows = [
        (rng.choice("aaab"), rng.choice("abcdefg"), rng.gauss(0, 1)) for _ in range(200)
    ]
    factors = {"first": "x", "second": "y"}
    result_df = fit_additive_effects(
        table(rows, "x string, y string, v double"),
        factors,
        "v",
        5,
        3,
        links_per_shard=10,
    )
    assert_rows_equal(result_df, reference_effects(rows, list(factors), 5, 3))


def test_bootstrap_of_chunked_group_is_accurate_and_reproducible():
    rng = np.random.default_rng(0)
    groups = {"hot": [*rng.normal(size=2_000), *[3.0] * 1_000], "constant": [0.1] * 100}
    df = table(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    sizes_df = table(
        [(key, len(values)) for key, values in groups.items()], "key string, rows int"
    )

    def compute_intervals(values_df, seed):
        return collect_rows(
            bootstrap_mean_intervals(
                values_df, sizes_df, "key", "x", 0.9, 400, seed, values_per_chunk=300
            )
        )

    constant_interval, (_, low, high) = sorted(actual := compute_intervals(df, seed=1))
    mean = np.mean(groups["hot"])
    std_error = np.std(groups["hot"]) / math.sqrt(3_000)
    assert constant_interval == ("constant", 0.1, 0.1)
    assert (low, high) == pytest.approx(
        (mean - 1.645 * std_error, mean + 1.645 * std_error), abs=0.4 * std_error
    )
    assert_rows_equal(
        table(
            compute_intervals(df.repartition(5), seed=1),
            "key string, low double, high double",
        ),
        actual,
    )
    assert sorted(compute_intervals(df, seed=2)) != sorted(actual)


def test_find_empty_columns_handles_special_characters_in_names():
    df = table(
        [("", 0, NAN, None), (None, None, None, None)],
        "text string, zero int, `a.b` double, `c d` date",
    )
    assert_rows_equal(find_empty_columns(df), [("a.b", 2), ("c d", 2)])
    assert find_empty_columns(df.limit(0)).count() == 4
