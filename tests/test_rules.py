"""Test the business rules for statistics, contracts, matching and valuation on small inputs."""

from datetime import date

import pytest

from tests.league import (
    NAN,
    make_sheet_row,
    move,
    page,
    make_play,
    table,
    make_weekly_row,
)
from tests.support import assert_rows_equal
from valuelink.jobs.extract import extract_contracts
from valuelink.plans import star
from valuelink.plans.efficiency import compute_primary_role_epa
from valuelink.plans.matching import (
    backfill_player_id,
    index_names,
    match_contracts,
    build_name_lookup,
    best_candidates_for_unmatched,
)
from valuelink.plans.statistics import NoSeasonError, player_stats, season_totals
from valuelink.plans.valuation import with_value
from valuelink.schemas import PLAYS, WEEKLY_STATS, MissingColumnsError
from valuelink.settings import Settings

pytestmark = pytest.mark.usefixtures("spark")


def make_names_df(*names):
    return table([(name,) for name in names], "player_name string")


def run_name_matching(contract_names, stats_names, threshold=85):
    matched_df = match_contracts(
        make_names_df(*contract_names),
        index_names(make_names_df(*stats_names)),
        threshold,
    )
    return matched_df.select(
        "player_name", "matched_name", "match_score", "match_method"
    )


def test_season_totals_have_one_row_per_team_and_skip_null_grouping_keys():
    rows = [
        make_weekly_row("1", "Ann", "A", fantasy_points=1.5, passing_yards=10),
        make_weekly_row("1", "Ann", "A", fantasy_points=NAN, passing_yards=-3, week=2),
        make_weekly_row("1", "Ann", "B"),
        make_weekly_row("1", "Ann", "A", position=None, fantasy_points=99.0),
    ]
    totals_df = season_totals(table(rows, WEEKLY_STATS), 2025)
    result_df = totals_df.select(
        "recent_team", "week", "passing_yards", "fantasy_points"
    )
    assert_rows_equal(result_df, [("A", 3, 7, 1.5), ("B", 1, 0, 0.0)])


def test_only_weekly_stats_fall_back_and_only_to_earlier_seasons(caplog):
    weekly_df = table(
        [make_weekly_row("1", "Ann", season=season) for season in (1998, 2022, 2024)],
        WEEKLY_STATS,
    )
    plays_df = table(
        [make_play(1, 1.0, "1", season=2022), make_play(2, 0.5, "1", season=2023)],
        PLAYS,
    )
    assert_rows_equal(
        player_stats(weekly_df, plays_df, 2023).select(
            "weekly_source_season", "epa_total"
        ),
        [(2022, 0.5)],
    )
    assert "2022 stands in" in caplog.text
    for season in (2021, 1998):
        with pytest.raises(NoSeasonError):
            season_totals(weekly_df, season)


def test_player_stats_accepts_arbitrary_numeric_columns_and_missing_display_name():
    schema = "player_id string, player_name string, season int, `tackles.solo` int"
    weekly_df = table([("1", "A.Lee", 2025, 2), ("1", "A.Lee", 2025, 3)], schema)
    stats_df = player_stats(weekly_df, table([], PLAYS), 2025)
    assert_rows_equal(
        stats_df.select("player_name", "`tackles.solo`", "plays"), [("A.Lee", 5, None)]
    )
    assert_rows_equal(
        star.player_batch(stats_df), [("1", "A.Lee", None, None, None, [])]
    )


def test_primary_role_counts_plays_with_epa_and_prefers_passer():
    plays = [
        make_play(play_id, epa, passer="qb")
        for play_id, epa in enumerate([1.0, 0.0, -0.5, NAN])
    ]
    plays += [make_play(9, 2.0, rusher="qb", play_type="run")] * 3 + [
        make_play(7, None, receiver="wr")
    ]
    plays += [make_play(8, 1.0, passer="punter", play_type="punt")]
    expected = [
        ("qb", "passer", 3, 1, 0.5, 0.5 / 3, 1 / 3),
        ("wr", "receiver", 0, 0, 0.0, None, None),
    ]
    assert_rows_equal(compute_primary_role_epa(table(plays, PLAYS), 2025), expected)


def test_financials_join_key_ignores_only_case_and_surrounding_whitespace(make_inputs):
    inputs = make_inputs(
        transaction_feed=[
            page(1, 2, move("Ann Lee"), move("Ann Lee"), move("CJ Drol", "RSGN")),
            page(3, 2, move("Typo", "sgn"), move("Cut", "REL")),
            page(2, date(2026, 4, 1), move("Too Late")),
        ],
        financials=[
            make_sheet_row(1, " ANN LEE\xa0", 1.0),
            make_sheet_row(90_000, "ann lee", NAN),
            make_sheet_row(3, "C.J. Drol"),
        ],
    )
    contracts_df, count = extract_contracts(inputs, date(2026, 3, 1))
    assert_rows_equal(
        contracts_df.select("player_name", "aav_m"),
        [("Ann Lee", 1.0), ("Ann Lee", None), ("CJ Drol", None)],
    )
    assert count == 3


def test_matches_suffix_punctuation_and_nickname_variants_but_not_unrelated_names():
    # Player names as spelled in a transaction feed and in a statistics source.
    contract_names = [
        "Calvin Austin III",
        "C.J. Gardner-Johnson",
        "Mitch Trubisky",
        "Completely Made Up Player",
    ]
    stats_names = [
        "Calvin Austin",
        "CJ Gardner-Johnson",
        "Mitchell Trubisky",
        "Aaron Rodgers",
    ]
    assert_rows_equal(
        run_name_matching([*contract_names, None], stats_names),
        [
            (contract_names[0], stats_names[0], 100, "exact"),
            (contract_names[1], stats_names[1], 100, "exact"),
            (contract_names[2], stats_names[2], 90, "fuzzy"),
            (contract_names[3], None, None, None),
            (None, None, None, None),
        ],
    )
    unmatched_df = best_candidates_for_unmatched(
        make_names_df(*contract_names),
        build_name_lookup(make_names_df(*stats_names)),
        85,
    )
    assert_rows_equal(
        unmatched_df.select("player_name", "best_score"), [(contract_names[3], 33)]
    )


def test_tie_breaking_between_candidates():
    assert_rows_equal(
        run_name_matching(
            ["Jon Skelm", "Ann Lee", "Lee, Ann", "Sr."],
            ["Jen Skelm", "Jan Skelm", "Ann Lee", "Ann Lee Jr.", "Иван"],
        ),
        [
            ("Jon Skelm", "Jan Skelm", 89, "fuzzy"),
            ("Ann Lee", "Ann Lee Jr.", 100, "exact"),
            ("Lee, Ann", "Ann Lee Jr.", 100, "fuzzy"),
            ("Sr.", "Иван", 100, "exact"),
        ],
    )


@pytest.mark.parametrize(
    ("threshold", "scores"),
    [(86, []), (85, [85]), (80, [80, 85]), (12, [12, 80, 85]), (0, [0, 12, 80, 85])],
)
def test_threshold_is_inclusive_on_rounded_score(threshold, scores):
    result_df = run_name_matching(
        ["abcdefghijk", "abcdefghij", "a", "z"], ["abcdefghijklmno"], threshold
    )
    assert_rows_equal(
        result_df.select("match_score").dropna(), [(score,) for score in scores]
    )


def test_empty_stats_yield_no_matches_or_candidates():
    assert_rows_equal(
        run_name_matching(["Ann Lee"], []), [("Ann Lee", None, None, None)]
    )
    assert_rows_equal(
        best_candidates_for_unmatched(
            make_names_df("Ann", "Ann"), build_name_lookup(make_names_df()), 85
        ),
        [("Ann", None, None, 2)],
    )


def test_players_with_same_name_are_merged_with_warning(caplog):
    schema = "player_id string, player_name string, position string, epa double"
    stats_df = table([("2", "Ann", "QB", 0.75), ("1", "Ann", None, 0.25)], schema)
    matched_df = match_contracts(
        table([("Ann", "WR")], "player_name string, position string"),
        index_names(stats_df),
        85,
    )
    assert_rows_equal(
        matched_df.select("player_id", "position_x", "position_y", "epa"),
        [("1", "WR", "QB", 0.5)],
    )
    assert "1 names, such as 'Ann'" in caplog.text


def test_backfill_fills_only_missing_ids_by_exact_name():
    schema = "player_name string, player_id string"
    contracts_df = table([("Ann", None), ("Ann", "9"), ("ann", None)], schema)
    stats_df = table([("Ann", "2"), ("Ann", "1")], schema)
    assert_rows_equal(
        backfill_player_id(contracts_df, stats_df),
        [("Ann", "1"), ("Ann", "9"), ("ann", None)],
    )


def test_computes_value_metric_and_tier():
    cases = [
        (-0.2, 2.0, -0.1, "overpaid"),
        (0.2, -2.0, -0.1, "overpaid"),
        (0.0, 1.0, 0.0, "overpaid"),
        (0.05, 1.0, 0.05, "fair"),
        (0.15, 1.0, 0.15, "solid"),
        (0.16, 1.0, 0.16, "elite"),
        *(
            (epa, aav, None, None)
            for epa, aav in [
                (0.1, 0.0),
                (0.1, None),
                (0.1, NAN),
                (NAN, 1.0),
                (None, 1.0),
            ]
        ),
    ]
    assert_rows_equal(
        with_value(
            table([case[:2] for case in cases], "epa_per_play double, aav_m double")
        ),
        cases,
    )


def test_performance_batch_resolves_columns_by_name():
    touchdown_fields = "Rushing_Touchdowns int, pass_touchdown int, return_tds int"
    schema = f"player_id string, {touchdown_fields}, fantasy_points_ppr double, fantasy_points double"
    stats_df = table(
        [
            (" 1", 2, None, 7, 1.005, 9.0),
            ("2", None, None, 7, None, 9.0),
            ("", 1, 1, 1, 1.0, 1.0),
        ],
        schema,
    )
    batch_df = star.build_performance_batch(
        stats_df, table([("1",)], "player_id string")
    )
    result_df = batch_df.select("player_id", "touchdowns", "fantasy_pts", "reasons")
    assert_rows_equal(
        result_df, [("1", 2, 1.0, []), ("2", None, None, ["unknown_player"])]
    )


def test_contract_deduplication_falls_back_to_next_valid_row():
    rows = [
        ("1", "Zolmarrow Athletic", "2026-03-01"),
        ("1 ", "ZOL", "2026-03-10"),
        ("1", "AVR", "2026-04-12"),
        (None, "KRU", ""),
    ]
    contracts_df = table(rows, "player_id string, new_team string, signed_date string")
    batch_df = star.build_contract_batch(
        contracts_df, table([("1",)], "player_id string")
    )
    result_df = batch_df.select("new_team", "signing_month", "reasons")
    assert_rows_equal(
        result_df, [("Zolmarrow Athletic", 3, ["team_too_long"]), ("ZOL", 3, [])]
    )


@pytest.mark.parametrize(
    ("step", "missing"),
    [
        (index_names, "player_name"),
        (
            lambda df: match_contracts(df, index_names(make_names_df("Ann")), 85),
            "player_name",
        ),
        (with_value, "epa_per_play, aav_m"),
        (star.player_batch, "player_id, player_name"),
        (lambda df: star.build_performance_batch(df, df), "player_id"),
        (lambda df: star.build_contract_batch(df, df), "player_id"),
    ],
)
def test_steps_report_missing_columns(step, missing):
    with pytest.raises(MissingColumnsError, match=missing):
        step(table([], "other int"))


@pytest.mark.parametrize(
    "arguments", [{"month": 13}, {"threshold": 101}, {"threshold": -1}]
)
def test_settings_are_validated(arguments):
    with pytest.raises(ValueError, match="must be from"):
        Settings(**arguments)
