"""Test that skewed joins return correct results and spread hot keys across tasks when broadcasting is disabled."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from tests.league import table
from tests.support import (
    assert_rows_equal,
    collect_rows,
    session_options,
    shuffles_written,
)
from valuelink.operators import graph, lookup
from valuelink.operators.backfitting import fit_additive_effects
from valuelink.operators.bootstrap import bootstrap_mean_intervals
from valuelink.operators.lookup import BROADCAST_CONFIG_KEY, MAX_BROADCAST_BYTES, Lookup
from valuelink.operators.salting import salted_join
from valuelink.plans.contracts import attach_terms
from valuelink.schemas import FINANCIALS
from valuelink.sources.sheet import prepare_sheet


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, options | {BROADCAST_CONFIG_KEY: "0"}):
        yield


def max_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(collect_rows(df.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_identical_rows_are_spread_across_partitions(spark):
    skewed = spark.range(0, 3_200, numPartitions=32).selectExpr("'hot' AS key")
    joined = Lookup(table([("hot", 1), ("cold", 2)], "key string, found int")).attach(
        skewed, "key"
    )
    assert_rows_equal(joined, [("hot", 1)] * 3_200)
    assert max_task_share(joined) < 0.6


def test_partition_assignment_is_independent_of_row_order(spark):
    skewed = spark.range(0, 200, numPartitions=4).selectExpr("'hot' AS key", "id")
    lookup = Lookup(table([("hot", 1)], "key string, found int"))
    asc_result, desc_result = (
        lookup.attach(
            skewed.sortWithinPartitions("id", ascending=ascending), "key"
        ).selectExpr("id", "spark_partition_id()")
        for ascending in (True, False)
    )
    assert_rows_equal(desc_result, collect_rows(asc_result))


def test_high_degree_node_edges_are_spread_across_partitions(monkeypatch):
    joins = []

    def salted_join_spy(*args):
        joins.append(salted_join(*args))
        return joins[-1]

    monkeypatch.setattr(graph, "salted_join", salted_join_spy)
    edges = [
        *((0, neighbor) for neighbor in range(1, 400)),
        *pairwise(range(399, 403)),
        (500, 501),
    ]
    components = graph.connected_components(
        table(edges, "a long, b long"), links_per_task=10
    )
    assert_rows_equal(
        components,
        [*((node, 0, 403) for node in range(403)), (500, 500, 2), (501, 500, 2)],
    )
    assert max_task_share(joins[0]) < 0.6


def test_hot_factor_level_is_spread_across_partitions_without_changing_effects(
    monkeypatch,
):
    joins = []

    def salted_join_spy(*args):
        joins.append(salted_join(*args))
        return joins[-1]

    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    passes = table(
        [("hub", f"r{n}", n % 3 - 1.0) for n in range(300)],
        "passer string, receiver string, epa double",
    )
    effects = fit_additive_effects(
        passes,
        {"passer": "passer", "receiver": "receiver"},
        "epa",
        shrinkage=1.0,
        sweeps=1,
    )
    expected_receivers = [("receiver", f"r{n}", 1, (n % 3 - 1) / 2) for n in range(300)]
    assert_rows_equal(effects, [("passer", "hub", 300, 0.0), *expected_receivers])
    assert len(joins) == 2 and all(max_task_share(joined) < 0.5 for joined in joins)


def test_hot_key_in_feed_joins_each_matching_sheet_row_once():
    names = ["Hot Name", " hot name"] * 150 + ["Twice Listed", "Unlisted", ""]
    lines = [
        (1, "HOT NAME"),
        (2, "Hot Name"),
        (3, "Twice Listed"),
        (4, None),
        (90_000, "twice listed"),
    ]
    sheet = prepare_sheet(
        table(
            [{"line_no": line_no, "player_name": name} for line_no, name in lines],
            FINANCIALS,
        )
    )
    contracts = attach_terms(
        table(enumerate(names), "signing int, player_name string"), sheet
    )
    hot_matches = [(signing, line_no) for signing in range(300) for line_no in (1, 2)]
    assert_rows_equal(
        contracts.select("signing", "line_no"),
        [*hot_matches, (300, 3), (300, 90_000), (301, None), (302, None)],
    )
    assert max_task_share(contracts) < 0.6


def test_hot_key_in_sheet_is_spread_across_partitions():
    hot_lines = [(n * 2_000, "Hot Name") for n in range(400)]
    lines = [*hot_lines, (1, "Twice Listed"), (90_001, "twice listed")]
    sheet = prepare_sheet(
        table([{"line_no": n, "player_name": name} for n, name in lines], FINANCIALS)
    )
    names = ["hot name", "Twice Listed", "Unlisted", None]
    contracts = attach_terms(
        table(enumerate(names), "signing int, player_name string"), sheet
    )
    hot_matches = [(0, n) for n, _ in hot_lines]
    assert_rows_equal(
        contracts.select("signing", "line_no"),
        [*hot_matches, (1, 1), (1, 90_001), (2, None), (3, None)],
    )
    assert max_task_share(contracts) < 0.6


def test_join_with_large_sheet_shuffles_signings_once(spark):
    names = [f"Player {i}" for i in range(1_000)]
    sheet = prepare_sheet(
        table(
            [{"line_no": n, "player_name": name} for n, name in enumerate(names)],
            FINANCIALS,
        )
    )
    with shuffles_written(spark) as shuffle_metrics:
        contracts = attach_terms(
            table(enumerate(names), "signing int, player_name string"), sheet
        )
        assert_rows_equal(
            contracts.select("signing", "line_no"), [(i, i) for i in range(len(names))]
        )
    # Each side needs one shuffle to count its join keys and one to join its rows.
    assert 0 < shuffle_metrics["rows"] <= 4 * len(names)


def test_salting_does_not_change_bootstrap_intervals(spark):
    skewed = table(
        [("hot" if n % 10 else "cold", n % 7 / 2) for n in range(500)],
        "key string, x double",
    )
    sizes = table([("hot", 450), ("cold", 50)], "key string, rows int")
    salted = bootstrap_mean_intervals(skewed, sizes, "key", "x", 0.9, 50, seed=1)
    with session_options(spark, {BROADCAST_CONFIG_KEY: str(MAX_BROADCAST_BYTES)}):
        assert_rows_equal(
            salted,
            collect_rows(
                bootstrap_mean_intervals(skewed, sizes, "key", "x", 0.9, 50, seed=1)
            ),
        )
