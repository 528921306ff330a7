"""Test batch job outputs, logging and error handling."""

import logging
from datetime import date, datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tests.league import make_sheet_row, move, page, make_play, table, make_weekly_row
from tests.support import assert_rows_equal
from valuelink.jobs.backfill import backfill_contracts, backfill_stats, backfill_weeks
from valuelink.jobs.checks import (
    DataQualityError,
    check_constraints,
    check_stored_metrics,
)
from valuelink.jobs.incremental import CurrentWeeks, RoleTotals
from valuelink.jobs.ranking import rank_signings, report_signings, value_signings
from valuelink.jobs.reviews import apply_reviews
from valuelink.plans.matching import match_contracts
from valuelink.plans.star import constraint_report, join_star_tables
from valuelink.plans.valuation import tier_histogram
from valuelink.queries import names
from valuelink.schemas import PLAYS, STAR_SCHEMAS, WEEKLY_STATS
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.tables import SnapshotTable


@pytest.fixture
def league(make_inputs) -> Inputs:
    """Build inputs with two valid players, one with an unabbreviated team, one unmatched name and a malformed page."""
    return make_inputs(
        weekly_stats=[
            make_weekly_row("1", "Ann Lee"),
            make_weekly_row("2", "Mitchell Drolisky"),
            make_weekly_row("3", "Bo Vu", "Zolmarrow Athletic"),
        ],
        play_by_play=[make_play(1, 0.5, "1"), make_play(2, 0.1, "2")],
        transaction_feed=[
            page(1, 12, move("Ann Lee", new="AVR")),
            page(
                2,
                10,
                move("Ann Lee"),
                move("Mitch Drolisky"),
                move("Bo Vu"),
                move("Stranger"),
            ),
            page(3, 11, body="<html>"),
        ],
        financials=[
            make_sheet_row(1, "Ann Lee", 2.0),
            make_sheet_row(2, "Mitch Drolisky", 4.0),
        ],
        dim_players=[{"player_id": "1", "age": 30}, {"player_id": "left"}],
        fact_contracts=[{"player_id": "left", "aav": 9.0}],
    )


def make_star_tables(**tables):
    return {
        name: table(tables.get(name, []), schema)
        for name, schema in STAR_SCHEMAS.items()
    }


def test_borderline_matches_include_scores_below_threshold(spark, league, tmp_path):
    strict_settings = Settings(threshold=95)
    expected = [("Mitch Drolisky", "Mitchell Drolisky", 90, None, "ZOL", 4.0)]
    ranking = rank_signings(league, strict_settings, str(tmp_path / "out"))
    assert_rows_equal(
        ranking.filter("player_name = 'Mitch Drolisky'").select("epa_per_play"),
        [(None,)],
    )
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path / "out" / "borderline_matches")).read(),
        expected,
    )
    assert_rows_equal(
        names.borderline_matches(spark, league.folder, strict_settings), expected
    )


def test_season_type_filter_applies_to_name_queries(spark, make_inputs):
    weekly = [
        make_weekly_row("1", "Ann Lee", season_type="POST"),
        make_weekly_row("2", "Bo Vu"),
    ]
    folder = make_inputs(
        weekly_stats=weekly, transaction_feed=[page(1, 1, move("Ann Lee"))]
    ).folder
    columns = {
        names.resolve_names: "matched_name",
        names.backfill_player_id: "player_id",
    }
    for query, column in columns.items():
        assert_rows_equal(
            query(spark, folder, Settings(season_type="REG")).select(column), [(None,)]
        )


def test_reviews_resolve_matches_and_unresolved_pairs_are_queued(
    spark, make_inputs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "valuelink")
    verdicts = [
        ("Bubba", True),
        ("Bubba", True),
        ("Bubba", False),
        ("Mitchell Drolisky", False),
    ]
    verdicts += [
        ("Mitchel Drolisk", False),
        ("Mitch Drolisky", True),
        ("MITCH DROLISKY", False),
        ("Stranger", None),
    ]
    feed_names = [
        "Bubba",
        "Mitchell Drolisky",
        "Mitchel Drolisk",
        "Mitch Drolisky",
        "Mitchel Drolisky",
        "Stranger",
    ]
    inputs = make_inputs(
        weekly_stats=[make_weekly_row("1", "Mitchell Drolisky")],
        transaction_feed=[page(1, 1, *map(move, feed_names))],
        name_reviews=[
            {"feed_name": name, "stats_name": feed_names[1], "same_player": is_match}
            for name, is_match in verdicts
        ],
    )
    matches = apply_reviews(
        inputs, Settings(threshold=95), str(tmp_path / "out")
    ).select("player_name", "status")
    statuses = [
        "confirmed",
        "exact",
        "unmatched",
        "below_threshold",
        "fuzzy",
        "unmatched",
    ]
    assert_rows_equal(matches, zip(feed_names, statuses, strict=True))
    queue = SnapshotTable(spark, str(tmp_path / "out" / "review_queue")).read()
    assert_rows_equal(
        queue, [("Mitch Drolisky", "Mitchell Drolisky", 90, "below_threshold")]
    )
    assert (
        "unmatched 2, exact 1, confirmed 1, fuzzy 1, below_threshold 1" in caplog.text
    )


def test_ranking_lists_borderline_matches(spark, league, tmp_path):
    ranking = rank_signings(league, DEFAULTS, str(tmp_path / "out"), count=3)
    assert_rows_equal(
        ranking.select("value_rank", "player_name"),
        [(1, "Ann Lee"), (2, "Ann Lee"), (3, "Mitch Drolisky")],
    )
    borderline = SnapshotTable(
        spark, str(tmp_path / "out" / "borderline_matches")
    ).read()
    assert_rows_equal(
        borderline, [("Mitch Drolisky", "Mitchell Drolisky", 90, "fuzzy", "ZOL", 4.0)]
    )


def test_report_has_match_score_but_no_value_metric_for_unmatched_names(
    spark, league, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "valuelink")
    report = report_signings(league, Settings(threshold=95), str(tmp_path / "out"))
    columns = [
        "value_rank",
        "player_id",
        "value_metric",
        "candidate_name",
        "match_score",
        "match_method",
        "needs_review",
    ]
    expected = [
        (1, "1", 0.25, "Ann Lee", 100, "exact", False),
        (2, "1", 0.25, "Ann Lee", 100, "exact", False),
        (3, None, None, "Mitchell Drolisky", 90, None, True),
        (4, "3", None, "Bo Vu", 100, "exact", False),
        (5, None, None, "Ann Lee", 40, None, False),
    ]
    assert_rows_equal(report.select(*columns), expected)
    assert_rows_equal(
        report.filter("value_rank = 1").select("signed_date"), [(date(2026, 3, 10),)]
    )
    unmatched = SnapshotTable(spark, str(tmp_path / "out" / "missed_names")).read()
    assert_rows_equal(
        unmatched,
        [
            ("Mitch Drolisky", "Mitchell Drolisky", 90, 95, 1),
            ("Stranger", "Ann Lee", 40, 95, 1),
        ],
    )
    assert "exact_rows 3, fuzzy_rows 0, unmatched_rows 2" in caplog.text
    assert_rows_equal(
        report_signings(league, Settings(month=7), str(tmp_path / "out")), []
    )


def test_valuation_fails_if_matching_drops_a_contract(league, monkeypatch):
    monkeypatch.setattr(
        "valuelink.jobs.ranking.match_contracts",
        lambda *args: match_contracts(*args).limit(4),
    )
    with pytest.raises(DataQualityError, match="5 contracts into 4"):
        value_signings(league, DEFAULTS)


def test_valuation_fails_if_metric_is_missing_despite_epa_and_aav(make_inputs):
    inputs = make_inputs(
        weekly_stats=[make_weekly_row("1", "Ann Lee")],
        play_by_play=[make_play(1, float("inf"), "1")],
        transaction_feed=[page(1, 1, move("Ann Lee"))],
        financials=[make_sheet_row(1, "Ann Lee", float("inf"))],
    )
    with pytest.raises(DataQualityError, match="Ann Lee"):
        value_signings(inputs, DEFAULTS)


def test_detects_star_schema_constraint_violations(spark):
    players = [
        {"player_id": "1", "position": "Wide Receiver"},
        {"player_id": "1"},
        {"player_id": None},
    ]
    star = make_star_tables(
        dim_players=players, fact_contracts=[{"player_id": "1"}, {"player_id": "2"}]
    )
    expected = [
        ("dim_players", 3, 1, 2, 0, 1),
        ("fact_performance", 0, 0, 0, 0, 0),
        ("fact_contracts", 2, 0, 0, 1, 0),
    ]
    assert_rows_equal(constraint_report(star), expected)
    with pytest.raises(DataQualityError, match="keys must be present and unique"):
        check_constraints(star)


def test_strict_metric_check_fails_only_on_a_missing_metric(spark):
    performance = table(
        [{"player_id": "1", "epa_per_play": 0.5}], STAR_SCHEMAS["fact_performance"]
    )

    def check_metric(metric):
        contracts = table(
            [{"player_id": "1", "aav": 2.0, "value_metric": metric}],
            STAR_SCHEMAS["fact_contracts"],
        )
        return check_stored_metrics(contracts, performance, strict=True)

    assert_rows_equal(check_metric(0.3), [("1", "stale", 0.3, 0.25)])
    with pytest.raises(DataQualityError, match="lack their value metric"):
        check_metric(None)


def test_contracts_backfill_overwrites_only_requested_months(make_inputs, tmp_path):
    output = str(tmp_path / "history")
    months = [date(2026, month, 1) for month in (1, 2, 3)]
    backfill_contracts(
        make_inputs(
            transaction_feed=[page(day.month, day, move("Old")) for day in months]
        ),
        output,
    )
    pages = [
        page(3, 1, move("Old")),
        page(4, 2, move("Late")),
        page(5, months[0], move("Not Asked For")),
    ]
    updated_inputs = make_inputs(transaction_feed=pages)
    contracts = backfill_contracts(
        updated_inputs, output, [months[1], months[2], months[2]]
    ).read()
    expected = [(months[0], "Old"), (months[2], "Old"), (months[2], "Late")]
    assert_rows_equal(contracts.select("month_start", "player_name"), expected)


def test_stats_backfill_overwrites_only_requested_seasons(make_inputs, tmp_path):
    output = str(tmp_path / "history")
    backfill_stats(
        make_inputs(
            weekly_stats=[
                make_weekly_row("1", None, season=2021),
                make_weekly_row("1", "Ann"),
                make_weekly_row("2", None),
            ]
        ),
        output,
    )
    updated_inputs = make_inputs(
        weekly_stats=[
            make_weekly_row("9", None, season=2021),
            make_weekly_row("1", "Anne"),
        ]
    )
    stats = backfill_stats(updated_inputs, output, [2025]).read()
    actual = stats.select("season", "player_id", "player_name", "player_name_abbr")
    assert_rows_equal(
        actual, [(2021, "1", "short", None), (2025, "1", "Anne", "short")]
    )


def test_unpublished_weeks_are_rebuilt_and_published_ones_reconciled(
    make_inputs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "valuelink")
    output = str(tmp_path / "history")
    corrected_at = datetime(2025, 10, 1)
    pass_play = make_play(1, None, " 1", receiver="2\xa0", yards_gained=12)
    plays = [
        pass_play,
        pass_play,
        make_play(2, 0.0, "1", "1", " "),
        make_play(3, 0.0, "1", play_type="PASS", yards_gained=50),
    ]
    plays.append(
        make_play(
            1, 0.0, rusher="1", game_id=7, season=2023, play_type="run", yards_gained=-3
        )
    )
    weekly = [
        make_weekly_row("1", "Ann", attempts=9, passing_yards=99),
        make_weekly_row("1", "Ann", published_at=corrected_at, passing_yards=70),
        make_weekly_row(
            "1\t", "Ann", published_at=corrected_at, attempts=0, passing_yards=20
        ),
        make_weekly_row("3", "Cy", carries=4),
        make_weekly_row("", "Nobody"),
    ]
    expected_2025 = [
        ("1", 2025, 1, "published", 0, 20, None, None, None, 8),
        ("2", 2025, 1, "rebuilt", 0, 0, 0, 0, 12, None),
        ("3", 2025, 1, "published", None, None, 4, None, None, None),
    ]
    backfilled = backfill_weeks(
        make_inputs(weekly_stats=weekly, play_by_play=plays), output
    )
    assert_rows_equal(
        backfilled.read(),
        [*expected_2025, ("1", 2023, 1, "rebuilt", 0, 0, 1, -3, 0, None)],
    )
    assert (
        "Season 2025: 2 player weeks published, 1 rebuilt, 1 in disagreement"
        in caplog.text
    )

    updated_inputs = make_inputs(
        weekly_stats=[make_weekly_row("1", "Ann", season=2023, rushing_yards=-3)],
        play_by_play=plays,
    )
    backfilled = backfill_weeks(updated_inputs, output, [2023])
    assert_rows_equal(
        backfilled.read(),
        [*expected_2025, ("1", 2023, 1, "published", None, None, None, -3, None, 0)],
    )


def test_merging_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    corrected_at = datetime(2025, 10, 1)
    batches = [
        [
            make_weekly_row("1", "Ann", fantasy_points=9.0),
            make_weekly_row("2", "Bo", season=2024),
            make_weekly_row("3", "Cy", carries=1),
        ],
        [
            make_weekly_row(" 1", "Ann", None, published_at=corrected_at),
            make_weekly_row("3", "Cy", carries=2),
            make_weekly_row(" ", "Nobody"),
        ],
    ]
    for i, (first, second) in enumerate(permutations(batches)):
        weeks = CurrentWeeks(spark, str(tmp_path / str(i)))
        for batch in (first, second, first):
            weeks.merge(table(batch, WEEKLY_STATS))
        actual = weeks.read().select(
            "player_id", "recent_team", "fantasy_points", "carries"
        )
        assert_rows_equal(
            actual,
            [("1", None, None, None), ("2", "KRU", None, None), ("3", "KRU", None, 2)],
        )


def test_role_totals_apply_out_of_order_weeks_exactly_once(spark, tmp_path):
    plays = table(
        [make_play(week, float(week), "1", week=week) for week in (1, 2, 3, 4)], PLAYS
    )

    def open_totals():
        return RoleTotals(spark, str(tmp_path), 2025)

    assert open_totals().add_weeks(plays, [3]) == [3]
    assert open_totals().add_weeks(plays, [1, 3]) == [1]
    assert open_totals().catch_up(plays) == [2, 4]
    assert open_totals().add_weeks(plays, [4]) == []
    assert open_totals().applied_weeks() == {1, 2, 3, 4}
    assert_rows_equal(open_totals().read(), [("1", "passer", 4, 4, 10.0, 2.5, 1.0)])


def test_late_arriving_plays_are_logged(spark, tmp_path, caplog):
    totals = RoleTotals(spark, str(tmp_path), 2025)
    plays = [make_play(1, 1.0, "1"), make_play(2, 1.0, "1", receiver="2")]
    for _ in range(2):
        totals.catch_up(table(plays[:1], PLAYS))
    assert not caplog.text
    totals.catch_up(table(plays, PLAYS))
    assert "2 credits arrived after their week was applied" in caplog.text
