"""Test queries with no SQL equivalent against reference implementations or their error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.league import NAN, make_play
from tests.support import (
    assert_rows_equal,
    data_dir,
    reference_effects,
    reference_greedy_match,
    plain_ratio,
    collect_rows,
    run_sql,
)
from valuelink.queries import market, names, plays, valuation
from valuelink.queries.feed_sql import MONTHLY_SIGNINGS
from valuelink.queries.names_sql import NAME_LOOKUP, RESOLVED_NAMES
from valuelink.queries.plays_sql import PRIMARY_ROLE_EPA, ROLE_CREDITS
from valuelink.queries.sql_fragments import name_key
from valuelink.queries.valuation_sql import VALUED_CONTRACTS


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir) -> str:
    return data_dir("sf0.001") if request.param == "sample" else awkward_dir


def sorted_values_by_group(sql: str, folder: str) -> dict[tuple, list]:
    """Return the last column's non-null values in ascending order, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in collect_rows(run_sql(sql, folder)):
        if value is not None:
            groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def values_near_quantile(
    values: list[float], probability: float, relative_error: float
) -> list[float]:
    tolerance = relative_error * len(values) + 1
    return [
        value
        for rank, value in enumerate(values, start=1)
        if abs(rank - probability * len(values)) <= tolerance
    ]


def test_adjusted_passing_epa_matches_reference(spark, folder):
    passes = run_sql(
        """
        SELECT DISTINCT ON (game_id, play_id) passer_player_id, receiver_player_id, defteam, epa FROM play_by_play
        WHERE season = 2025 AND play_type = 'pass' AND NOT isnan(epa)
        """,
        folder,
    )
    expected = reference_effects(
        collect_rows(passes.drop_null()),
        ["passer", "receiver", "defence"],
        shrinkage=20,
        sweeps=10,
    )
    assert_rows_equal(plays.adjusted_passing_epa(spark, folder), expected)


def test_one_to_one_matches_equal_greedy_reference(spark, folder):
    feed_keys, stats_keys = (
        set(run_sql(sql, folder).column(0).to_pylist()) - {""}
        for sql in (
            f"SELECT {name_key('player_name')} FROM ({MONTHLY_SIGNINGS})",
            NAME_LOOKUP,
        )
    )
    ratios = {pair: plain_ratio(*pair) for pair in product(feed_keys, stats_keys)}
    pairs = [pair for pair, ratio in ratios.items() if round(ratio) >= 85]
    matches = reference_greedy_match(
        sorted(pairs, key=lambda pair: (pair[0] != pair[1], -ratios[pair], pair))
    )
    expected = [(*pair, round(ratios[pair])) for pair in matches.items()]
    expected += [(key, None, None) for key in feed_keys - set(matches)]
    assert_rows_equal(names.one_to_one_name_matches(spark, folder), expected)


def test_approx_epa_quantiles_are_within_error_bound(spark, folder):
    groups = sorted_values_by_group(
        f"SELECT player_id, role, epa FROM ({ROLE_CREDITS})", folder
    )
    actual = collect_rows(plays.approx_epa_quantiles(spark, folder))
    expected_counts = sorted(
        (*key, len(values)) for key, values in groups.items() if len(values) >= 100
    )
    assert actual and sorted(row[:3] for row in actual) == expected_counts
    for player_id, role, _, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in values_near_quantile(
                groups[player_id, role], probability, 0.01
            )


def test_approx_tier_edges_are_within_error_bound(spark, folder):
    groups = sorted_values_by_group(
        f"SELECT position, value_metric FROM ({VALUED_CONTRACTS})", folder
    )
    actual = collect_rows(valuation.approx_tier_edges(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, q, len(v)) for k, v in groups.items() for q in (1, 2, 3)
    )
    for position, quartile, _, edge in actual:
        assert edge in values_near_quantile(groups[position,], quartile / 4, 0.005)


def test_approx_distinct_player_counts_are_within_error_bound(spark, folder):
    ids_expr = "unnest([passer_player_id, rusher_player_id, receiver_player_id])"
    ids_by_group = defaultdict(list)
    ids_by_team = sorted_values_by_group(
        f"SELECT season, posteam, {ids_expr} FROM play_by_play WHERE posteam IS NOT NULL",
        folder,
    )
    for (season, team), player_ids in ids_by_team.items():
        for key in (
            ("team", season, team),
            ("season", season, "ALL"),
            ("history", 0, "ALL"),
        ):
            ids_by_group[key] += player_ids
    actual = collect_rows(plays.approx_distinct_players(spark, folder))
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(values)) for key, values in ids_by_group.items()
    )
    for row in actual:
        assert row[4] == pytest.approx(len(set(ids_by_group[row[:3]])), rel=0.05, abs=2)


def test_bootstrap_intervals_match_normal_approximation(spark, folder):
    groups = sorted_values_by_group(
        f"SELECT player_id, role, epa FROM ({ROLE_CREDITS}) WHERE season = 2025", folder
    )
    actual = plays.epa_bootstrap_intervals(spark, folder).toArrow()
    columns = "player_id, role, plays, epa_per_play"
    eligible_players = run_sql(
        f"SELECT {columns} FROM ({PRIMARY_ROLE_EPA}) WHERE plays >= 100", folder
    )
    assert len(actual)
    assert_rows_equal(actual.select(range(4)), collect_rows(eligible_players))
    for player_id, role, count, mean, low, high in collect_rows(actual):
        std_error = np.std(groups[player_id, role], ddof=1) / math.sqrt(count)
        assert (low, high) == pytest.approx(
            (mean - 1.645 * std_error, mean + 1.645 * std_error), abs=0.75 * std_error
        )


def test_tier_is_firm_only_if_both_interval_bounds_are_in_same_tier(spark, make_inputs):
    epa_deviations = {"steady": 0.01, "erratic": 3.0, "unpaid": 0.01}
    inputs = make_inputs(
        play_by_play=[
            make_play(
                play_id, 0.2 + deviation * (-1) ** play_id, player_id, game_id=game_id
            )
            for game_id, (player_id, deviation) in enumerate(epa_deviations.items())
            for play_id in range(100)
        ],
        fact_contracts=[
            {"player_id": key, "aav": NAN if key == "unpaid" else 2.0}
            for key in (*epa_deviations, "idle")
        ],
    )
    actual = market.tier_confidence(spark, inputs.folder)
    assert_rows_equal(
        actual.select(
            "player_id", "lowest_tier", "value_tier", "highest_tier", "is_firm"
        ),
        [
            ("steady", "solid", "solid", "solid", True),
            ("erratic", "overpaid", "solid", "elite", False),
        ],
    )


def test_review_sample_is_stratified_by_score_and_deterministic(spark, folder):
    fuzzy_matches = {
        row[:3]
        for row in collect_rows(run_sql(RESOLVED_NAMES, folder))
        if row[3] == "fuzzy"
    }
    stratum_sizes = Counter(score for *_, score in fuzzy_matches)
    sample = collect_rows(names.match_review_sample(spark, folder))
    assert {row[:3] for row in sample} <= fuzzy_matches
    expected_counts = {
        (score, size): math.ceil(size / 10) for score, size in stratum_sizes.items()
    }
    assert Counter(row[2:] for row in set(sample)) == expected_counts
    assert_rows_equal(names.match_review_sample(spark, folder), sample)


@pytest.mark.parametrize(
    "query",
    [
        plays.adjusted_passing_epa,
        plays.approx_epa_quantiles,
        plays.epa_bootstrap_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_best_signings_within_budget_match_knapsack_reference(
    spark, awkward_dir, empty_dir, tables
):
    folder = {"sample": data_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}[
        tables
    ]
    from_clause = "dim_players JOIN fact_performance USING (player_id) JOIN fact_contracts USING (player_id)"
    where_clause = (
        "position IS NOT NULL AND isfinite(aav) AND aav > 0 AND isfinite(epa_total)"
    )
    candidates = collect_rows(
        run_sql(
            f"SELECT position, player_id, aav, epa_total FROM {from_clause} WHERE {where_clause}",
            folder,
        )
    )
    positions = sorted({position for position, *_ in candidates})
    max_epa = np.zeros(100_001)
    for position in positions:
        prev_max_epa = max_epa.copy()
        for cost, epa in (
            (round(aav * 1_000), epa)
            for pos, _, aav, epa in candidates
            if pos == position
        ):
            max_epa[cost:] = np.maximum(
                max_epa[cost:], prev_max_epa[: max(len(max_epa) - cost, 0)] + epa
            )

    actual = market.best_signings_within_budget(spark, folder)
    assert [dtype for _, dtype in actual.dtypes] == [
        "int",
        "string",
        "string",
        "double",
        "double",
        "double",
    ]
    rows = collect_rows(actual)
    assert sorted(row[:2] for row in rows) == [
        (budget, pos) for budget in range(5, 101, 5) for pos in positions
    ]
    for budget, *_, total_epa in rows:
        selected = [row[1:5] for row in rows if row[0] == budget and row[2] is not None]
        assert (
            set(selected) <= set(candidates)
            and sum(aav for _, _, aav, _ in selected) <= budget + 1e-6
        )
        assert (
            total_epa
            == pytest.approx(max_epa[budget * 1_000])
            == sum(epa for *_, epa in selected)
        )
