"""Tests for the command-line interface."""

import pytest

from tests.league import (
    make_sheet_row,
    move,
    page,
    make_play,
    make_weekly_row,
    write_parquet,
)
from tests.support import assert_rows_equal
from valuelink.cli import main
from valuelink.schemas import FEED_PAGES


@pytest.fixture
def folder(make_inputs) -> str:
    return make_inputs(
        weekly_stats=[
            make_weekly_row("id-1", "Ann Lee"),
            make_weekly_row("id-2", "Bo Vu", season=2022),
        ],
        play_by_play=[make_play(1, 0.5, "id-1")],
        transaction_feed=[page(1, 9, move("Ann Lee"))],
        financials=[make_sheet_row(1, "Ann Lee", 2.0)],
    ).folder


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("rank", "elite"),
        ("stats --season 2023", "Bo Vu"),
        ("contracts --month 2026-03", "Ann Lee"),
        ("backfill stats --only 2022", "Bo Vu"),
        ("backfill transactions --only 2026-03", "SGN"),
        ("merge-weeks", "Ann Lee"),
        ("add-weeks", "passer"),
        ("reviews", "exact"),
    ],
)
def test_jobs_print_results(folder, tmp_path, capsys, command, shown):
    assert (
        main([*command.split(), "--input", folder, "--output", str(tmp_path / "out")])
        == 0
    )
    assert shown in capsys.readouterr().out


def test_stream(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "landing" / "0.parquet", [page(1, 9, move("Ann Lee"))], FEED_PAGES
    )
    assert (
        main(
            [
                "stream",
                "signings",
                "--landing",
                str(tmp_path / "landing"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "Ann Lee" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "player"), [([], "id-2"), (["--season", "2025"], "id-1")]
)
def test_query_uses_its_defaults_unless_overridden(
    spark, folder, tmp_path, options, player
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "player_stats_fallback",
                "--input",
                folder,
                "--save",
                output_path,
                *options,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path).select("player_id"), [(player,)])


def test_failure_returns_exit_code_one(folder, tmp_path, caplog):
    assert (
        main(
            [
                "refresh",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
                "--season",
                "2001",
            ]
        )
        == 1
    )
    assert "no weekly statistics from 1999 to 2001" in caplog.text
    assert (tmp_path / "out" / "dim_players").is_dir()
