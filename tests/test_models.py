"""Test the models for held-out accuracy, data leakage, persistence and handling of degenerate training data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.league import NAN, make_play, table
from tests.support import assert_rows_equal, data_dir, collect_rows
from valuelink.models.archetypes import FEATURE_COLUMNS, Archetypes, train_archetypes
from valuelink.models.market_price import MarketPriceModel, train_market_price
from valuelink.models.name_matcher import NameMatcher, train_name_matcher
from valuelink.models.next_season import (
    NextSeasonEpaModel,
    with_career_history,
    train_next_season_epa,
)
from valuelink.models.play_success import PlaySuccessModel, train_play_success
from valuelink.plans.efficiency import compute_role_epa
from valuelink.queries import models
from valuelink.schemas import PLAYS, STAR_SCHEMAS
from valuelink.sources.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    return Inputs(spark, data_dir("sf0.1"))


def test_name_matcher(inputs, tmp_path):
    scored, metrics = train_name_matcher(inputs.reviews, str(tmp_path / "model"), 85)
    assert (
        metrics["test_rows"] >= 1_000
        and metrics["model_errors"] <= 0.7 * metrics["baseline_errors"]
    )

    expected = collect_rows(scored.select("review_id", "probability"))
    unlabeled = inputs.reviews.drop("same_player")
    assert_rows_equal(
        NameMatcher.load(str(tmp_path / "model"))
        .score(unlabeled)
        .select("review_id", "probability"),
        expected,
    )
    flipped = inputs.reviews.withColumn(
        "same_player", F.col("same_player") != (F.col("review_id") % 5 == 0)
    )
    rescored, _ = train_name_matcher(flipped, str(tmp_path / "other"), 85)
    assert_rows_equal(rescored.select("review_id", "probability"), expected)


def test_market_price(inputs, tmp_path):
    players, performance, contracts = map(inputs.stored, STAR_SCHEMAS)
    predictions, metrics = train_market_price(
        players, performance, contracts, str(tmp_path / "model")
    )
    assert (
        metrics["test_rows"] >= 200
        and metrics["model_error"] <= 0.7 * metrics["baseline_error"]
    )

    expected = collect_rows(predictions.select("player_id", "predicted_aav"))
    rescored = MarketPriceModel.load(str(tmp_path / "model")).score(
        players.join(performance, "player_id", "left")
    )
    assert_rows_equal(rescored.select("player_id", "predicted_aav"), expected)
    inflated = contracts.withColumn(
        "aav", F.col("aav") * F.when(F.col("player_id").rlike("[05]$"), 9).otherwise(1)
    )
    retrained_predictions, _ = train_market_price(
        players, performance, inflated, str(tmp_path / "other")
    )
    assert_rows_equal(
        retrained_predictions.select("player_id", "predicted_aav"), expected
    )


def test_next_season(inputs, tmp_path):
    columns = ["player_id", "role", "predicted_epa_per_play"]
    forecasts, metrics = train_next_season_epa(
        compute_role_epa(inputs.plays), 2025, str(tmp_path / "model")
    )
    assert metrics["test_rows"] >= 500
    assert metrics["model_error"] < min(
        0.85 * metrics["baseline_error"], metrics["mean_error"]
    )

    history = compute_role_epa(inputs.plays.where("season < 2025"))
    rescored = NextSeasonEpaModel.load(str(tmp_path / "model")).score(
        with_career_history(history).where("season = 2024 AND plays >= 20")
    )
    for actual in (
        rescored,
        train_next_season_epa(history, 2025, str(tmp_path / "other"))[0],
    ):
        assert_rows_equal(
            actual.select(*columns), collect_rows(forecasts.select(*columns))
        )


def test_play_success(inputs, tmp_path):
    scored, metrics = train_play_success(inputs.plays, 2025, str(tmp_path / "model"))
    plays = scored.toPandas()
    successes = plays.success.sum()
    failures = (~plays.success).sum()
    auc = (
        plays.probability.rank()[plays.success].mean() - (successes + 1) / 2
    ) / failures
    assert auc >= 0.57 and metrics["model_auc"] == pytest.approx(auc, abs=0.005)
    assert plays.probability.mean() == pytest.approx(plays.success.mean(), abs=0.04)

    situations = table(
        [{"play_type": "run", "down": 3, "ydstogo": yards} for yards in (1, 18)], PLAYS
    )
    short, long = (
        PlaySuccessModel.load(str(tmp_path / "model"))
        .score(situations)
        .orderBy("ydstogo")
        .collect()
    )
    assert short.probability > long.probability


def test_projected_ranking_predicts_next_season_better_than_raw_epa(spark, inputs):
    ranking = models.projected_value_ranking(spark, inputs.folder, season=2024)
    actuals = compute_role_epa(inputs.plays, 2025).selectExpr(
        "player_id", "role", "epa_per_play AS actual"
    )
    players = (
        ranking.join(actuals, ["player_id", "role"], "left")
        .toPandas()
        .sort_values("value_rank")
    )
    assert players.player_id.is_unique and list(players.value_rank) == list(
        range(1, len(players) + 1)
    )
    assert players.projected_metric.is_monotonic_decreasing
    mse = (
        players[["predicted_epa_per_play", "epa_per_play"]]
        .sub(players.actual, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_epa_per_play < 0.8 * mse.epa_per_play


def test_success_over_expected_adjusts_for_play_difficulty(spark, make_inputs):
    outcomes = [(1, 1.0)] * 45 + [(1, -1.0)] * 5 + [(15, 1.0)] * 5 + [(15, -1.0)] * 45
    history = [
        make_play(n, epa, season=2024, ydstogo=yards)
        for n, (yards, epa) in enumerate(outcomes)
    ]
    current = [
        make_play(n, epa, player_id, game_id=yards + 1, ydstogo=yards)
        for player_id, yards in (("short", 1), ("long", 15))
        for n, epa in enumerate([1.0, 0.0, NAN])
    ]
    actual = models.success_over_expected(
        spark, make_inputs(play_by_play=history + current * 2).folder
    )
    assert_rows_equal(
        actual.select(
            "player_id", "plays", "success_rate", F.round("rate_over_expected", 2)
        ),
        [("short", 2, 0.5, -0.4), ("long", 2, 0.5, 0.4)],
    )


def test_archetypes(spark, inputs, tmp_path):
    performance = inputs.stored("fact_performance")
    assignments = train_archetypes(performance, str(tmp_path / "model"))
    players = assignments.join(performance, "player_id").toPandas()
    assert len(players) == len(performance.toPandas().dropna(subset=FEATURE_COLUMNS))

    features = players[list(FEATURE_COLUMNS)].to_numpy(float)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[players.archetype == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert players.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), players.archetype], abs=1e-9
    )
    assert (players.distance**2).sum() <= 0.35 * (points**2).sum()
    assert (distances.argmin(axis=1) == players.archetype).mean() >= 0.9
    assert_rows_equal(
        Archetypes.load(spark, str(tmp_path / "model")).assign(performance),
        collect_rows(assignments),
    )


@pytest.mark.parametrize("distinct_points", [1, 4, 6, 7])
def test_archetype_count_is_capped_by_distinct_points(spark, distinct_points):
    rows = [(str(i), min(i, distinct_points - 1), 0.1, 0.5, 3.0) for i in range(300)]
    schema = "player_id string, plays int, epa_per_play double, success_rate double, fantasy_pts double"
    performance = table([*rows, ("incomplete", 1, NAN, 0.5, 3.0)], schema)
    assignments = collect_rows(Archetypes.fit(performance).assign(performance))
    assert len(assignments) == 300 and {
        cluster for _, cluster, _ in assignments
    } == set(range(min(distinct_points, 6)))


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (models.learn_name_matcher, "probability", 0, 1),
        (models.learn_play_success, "probability", 0, 1),
        (models.learn_market_price, "predicted_aav", 1e-9, 1e9),
        (models.learn_next_season_epa, "predicted_epa_per_play", -10, 10),
        (models.projected_value_ranking, "predicted_epa_per_play", -10, 10),
        (models.success_over_expected, "expected_rate", 0, 1),
        (models.player_archetypes, "distance", 0, math.inf),
    ],
)
def test_models_handle_edge_case_and_empty_input(
    spark, awkward_dir, empty_dir, query, column, low, high
):
    values = [
        value for (value,) in collect_rows(query(spark, awkward_dir).select(column))
    ]
    assert values and all(low <= value <= high for value in values)
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("verdict", "low", "high"), [(True, 0.9, 1), (False, 0, 0.1), (None, 0.49, 0.51)]
)
def test_name_matcher_with_single_class_or_null_labels(
    make_inputs, tmp_path, verdict, low, high
):
    pairs = [
        {
            "review_id": n,
            "feed_name": "Ann",
            "stats_name": "Ann",
            "same_player": verdict,
        }
        for n in range(9)
    ]
    scored, _ = train_name_matcher(
        make_inputs(name_reviews=pairs).reviews, str(tmp_path / "model"), 85
    )
    assert all(
        low <= probability <= high
        for (probability,) in collect_rows(scored.select("probability"))
    )
