"""Tests for streaming jobs with late data, duplicate input and mid-batch failures."""

import os
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.league import (
    NAN,
    move,
    page,
    make_play,
    table,
    make_weekly_row,
    write_parquet,
)
from tests.support import (
    assert_rows_equal,
    collect_rows,
    session_options,
    shuffles_written,
)
from valuelink.plans import matching
from valuelink.settings import DEFAULTS
from valuelink.sources.folders import Folder
from valuelink.streaming.base import StreamJob
from valuelink.streaming.contracts import ContractStream
from valuelink.streaming.feed import (
    ReleaseToSigningStream,
    SigningStream,
    TeamActivityStream,
)
from valuelink.streaming.plays import PlayIngest, PrimaryRoleStream
from valuelink.streaming.weekly import CorrectedTotalsStream


@pytest.fixture
def run_with_a_stop(tmp_path, monkeypatch) -> Callable[..., StreamJob]:
    """Return a runner that processes one batch, fails the second after its first commit, then restarts to finish."""
    landing_dir = tmp_path / "landing"
    original_make_marker = Folder.make_marker

    def fail_after_commit(folder: Folder, marker: str) -> None:
        original_make_marker(folder, marker)
        if marker.endswith(".committed"):
            raise InterruptedError

    def run(make_job: Callable[[str], StreamJob], *batches: list[dict]) -> StreamJob:
        def process_batches(num_batches: int) -> StreamJob:
            job = jobs.pop()
            for batch_id, rows in enumerate(batches[:num_batches]):
                file = landing_dir / f"{batch_id}.parquet"
                if not file.exists():
                    write_parquet(file, rows, job.input_schema)
                    os.utime(file, (batch_id, batch_id))
            job.catch_up(job.landed_files(str(landing_dir), files_per_batch=1))
            return job

        jobs = [make_job(str(tmp_path / "out")) for _ in range(3)]
        process_batches(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Folder, "make_marker", fail_after_commit)
            process_batches(2)
        return process_batches(len(batches))

    return run


def players_last_written(target) -> list[str]:
    latest_dir = max(
        Path(target.path, "_data").iterdir(),
        key=lambda folder: int(folder.name.partition("=")[2]),
    )
    return sorted(
        player
        for (player,) in collect_rows(
            target.spark.read.parquet(str(latest_dir)).select("player_id")
        )
    )


def test_play_ingest_deduplicates_plays(spark, run_with_a_stop):
    first = make_play(1, 1.0)
    second = make_play(2, NAN)
    late = make_play(1, 0.5, game_id=9, season=2021)
    job = run_with_a_stop(
        lambda path: PlayIngest(spark, path),
        [first, first],
        [second],
        [],
        [late, first, second],
    )
    assert_rows_equal(
        job.read().select("game_id", "play_id", "epa"),
        [(1, 1, 1.0), (1, 2, None), (9, 1, 0.5)],
    )
    assert_rows_equal(
        job.weekly_summary(), [(2025, 1, 2, 1, 1, 1.0), (2021, 1, 1, 1, 1, 0.5)]
    )


def test_play_ingest_shuffles_each_batch_once(spark, tmp_path):
    job = PlayIngest(spark, str(tmp_path))
    first_batch, second_batch = (
        [make_play(play_id, 1.0) for play_id in range(start, start + 100)]
        for start in (0, 50)
    )
    job.apply(table(first_batch, job.input_schema))
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffles_written(spark) as metrics:
        job.apply(table(second_batch, job.input_schema))
    assert_rows_equal(
        job.read().select("play_id"), [(play_id,) for play_id in range(150)]
    )
    assert metrics["rows"] < len(first_batch) + 2 * len(second_batch)


def test_primary_role_updates_across_batches(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda path: PrimaryRoleStream(spark, path, 2025),
        [make_play(1, 1.0, passer="1", rusher="1", receiver="2")],
        [make_play(2, -1.0, rusher="1"), make_play(3, 5.0, passer="1", season=2024)],
        [make_play(2, -1.0, rusher="1")],
    )
    assert_rows_equal(
        job.read(),
        [
            ("1", "rusher", 3, 1, -1.0, -1 / 3, 1 / 3),
            ("2", "receiver", 1, 1, 1.0, 1.0, 1.0),
        ],
    )
    assert players_last_written(job.figures) == ["1"]


def test_primary_role_stream_does_not_read_stored_history(
    spark, run_with_a_stop, monkeypatch
):
    monkeypatch.setattr(PrimaryRoleStream, "read", lambda job: None)
    monkeypatch.setattr(
        Folder, "glob", Mock(side_effect=AssertionError("a stored table was listed"))
    )
    run_with_a_stop(
        lambda path: PrimaryRoleStream(spark, path, 2025),
        [make_play(1, 1.0, "1")],
        [make_play(2, 1.0, "1")],
    )


def test_corrections_reduce_totals_and_stale_versions_are_ignored(
    spark, run_with_a_stop
):
    def make_version(day, points, **columns):
        return make_weekly_row(
            " 1",
            "Ann",
            published_at=datetime(2025, 10, day),
            fantasy_points=points,
            **columns,
        )

    job = run_with_a_stop(
        lambda path: CorrectedTotalsStream(spark, path),
        [
            make_version(2, 10.0),
            make_version(2, 1.5, week=2),
            make_version(2, NAN, season=2024),
            make_weekly_row("2", "Bo"),
        ],
        [make_version(3, 4.0), make_version(3, None)],
        [make_version(1, 99.0), make_weekly_row("", "Nobody")],
    )
    assert_rows_equal(
        job.read(),
        [("1", 2025, 2, 2, 5.5), ("1", 2024, 1, 1, 0.0), ("2", 2025, 1, 1, 0.0)],
    )
    assert players_last_written(job.totals) == ["1"]


def test_signings_are_deduplicated_and_malformed_pages_quarantined(
    spark, run_with_a_stop
):
    old_date = date(2025, 9, 1)
    job = run_with_a_stop(
        lambda path: SigningStream(spark, path),
        [page(1, 9, move("Ann"), move("Cut", "REL"))],
        [page(2, 9, move("Ann"), move("Bo")), page(3, 9, body=None)],
        [page(4, 9, body="<html>")],
        [page(5, old_date, move("Ann"))],
    )
    expected = [("Ann", date(2026, 3, 9)), ("Bo", date(2026, 3, 9)), ("Ann", old_date)]
    assert_rows_equal(job.read().select("player_name", "signed_date"), expected)
    assert_rows_equal(job.quarantine.pages.read().select("doc_id"), [(4,)])


def test_signing_stream_reads_json_files(spark, tmp_path):
    day_dir = tmp_path / "feed" / "league" / "2026" / "03" / "09"
    day_dir.mkdir(parents=True)
    (day_dir / "transactions.json").write_text(page(1, 9, move("Ann"))["body"])
    job = SigningStream(spark, str(tmp_path / "out"))
    assert_rows_equal(
        job.catch_up(job.landed_files(str(tmp_path / "feed"))),
        [("Ann", "WR", "KRU", "ZOL", date(2026, 3, 9))],
    )


def test_late_page_updates_overlapping_windows(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda path: TeamActivityStream(spark, path),
        [page(1, 1, move("Ann"), move("Teamless", new=None)), page(2, 13, move("Bo"))],
        [page(3, 7, move("Cy", old="ZOL"))],
        [page(4, 1, move("Ann"))],
    )
    window_starts = {
        day: date(2026, 3, 1) + timedelta(day - 1) for day in range(-5, 14)
    }
    expected = [
        (
            "ZOL",
            start,
            sum(0 <= signing_day - day < 7 for signing_day in (1, 7, 13)),
            int(0 <= 7 - day < 7),
        )
        for day, start in window_starts.items()
    ]
    assert_rows_equal(job.read(), expected)


def test_releases_join_signings_regardless_of_arrival_order(spark, run_with_a_stop):
    job = run_with_a_stop(
        lambda path: ReleaseToSigningStream(spark, path),
        [
            page(1, 31, move("Ann Lee Jr.")),
            page(2, date(2026, 4, 1), move("Ann Lee")),
            page(3, 5, move("Bo", "REL")),
        ],
        [page(4, 1, move("ANN LEE", "REL"), move("Иван", "REL"), move("Пётр"))],
        [
            page(5, 5, move("Bo")),
            page(6, 4, move("Bo")),
            page(7, 31, move("Ann Lee", position="QB")),
        ],
    )
    assert_rows_equal(
        job.read().select("name_key", "days_unsigned"), [("ann lee", 30), ("bo", 0)]
    )


def test_stats_signatures_are_computed_once_and_batches_write_only_changes(
    make_inputs, tmp_path, monkeypatch
):
    sign_spy = Mock(wraps=matching.sign_distinct)
    monkeypatch.setattr(matching, "sign_distinct", sign_spy)
    inputs = make_inputs(
        weekly_stats=[
            make_weekly_row("1", "Mitchell Drolisky"),
            make_weekly_row("2", "Ann Skelmi"),
        ]
    )
    job = ContractStream(inputs, str(tmp_path / "out"), DEFAULTS)
    for doc_id, name in enumerate(
        ["Mitch Drolisky", "Anne Skelmi", "Mitchell Drolisky"]
    ):
        job.apply(table([page(doc_id, 9, move(name))], job.input_schema))
    assert_rows_equal(job.read().select("player_id"), [("1",), ("2",)])
    assert players_last_written(job.fact) == ["2"]
    assert (
        sum(
            call.args[0] is job.index.entries.stored for call in sign_spy.call_args_list
        )
        == 1
    )
