"""Test roster rebuilds against a sequential replay of the transactions."""

import random
from collections import Counter
from datetime import date, timedelta

from tests.league import move, page
from tests.support import assert_rows_equal
from valuelink.jobs.rosters import rebuild_rosters, get_periods_table
from valuelink.plans.rosters import STATUSES, roster_as_of
from valuelink.sources.quarantine import Quarantine


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_tracks_player_through_every_status(spark, make_inputs, tmp_path):
    feed = [
        page(1, 1, body=None),
        page(3, 2, move("Ann Lee", "TRD", new="AVR"), move("Иван"), move("Bo", "sgn")),
        page(2, 2, move("ANN LEE Jr.", new="ZOL")),
        page(4, 3, move("Ann Lee", "RSGN", new=None)),
        page(5, 4, move("Ann Lee", "IR", old="", new="ZOL")),
        page(6, 6, move("Ann Lee", "REL"), move("Ann Lee", "PSQ", new="")),
        page(7, 7, body="<html>"),
    ]
    inputs = make_inputs(transaction_feed=feed)
    output_dir = str(tmp_path / "out")
    transitions = [
        ("AVR", "active", 2),
        ("AVR", "injured", 4),
        ("", "practice_squad", 6),
    ]
    counts = [
        (march_date(day + offset), team, status, 1, 1 - offset)
        for team, status, day in transitions
        for offset in (0, 1)
    ]
    assert_rows_equal(rebuild_rosters(inputs, output_dir), counts)
    periods = [
        ("ann lee", *state, march_date(day), march_date(day + 1) if day < 6 else None)
        for *state, day in transitions
    ]
    assert_rows_equal(get_periods_table(inputs, output_dir).read(), periods)
    assert_rows_equal(
        Quarantine(spark, f"{output_dir}/quarantine").pages.read().select("doc_id"),
        [(7,)],
    )


def test_random_skewed_transactions_match_sequential_replay(make_inputs, tmp_path):
    rng = random.Random(0)
    teams = ["KRU", "ZOL", "AVR", ""]
    names = ["busy"] * 10 + [f"player {i}" for i in range(20)]
    feed = []
    states = {}
    expected_counts = []
    expected_rosters = {}
    for day in (date(2026, 2, 20) + timedelta(offset) for offset in range(25)):
        previous_states = dict(states)
        for _ in range(rng.choice([0, 0, 3, 12])):
            name, code, old_team, new_team = (
                rng.choice(names),
                rng.choice([*STATUSES, "CUT"]),
                *rng.choices(teams, k=2),
            )
            feed.append(page(len(feed), day, move(name, code, old_team, new_team)))
            if code in STATUSES:
                team = (old_team if code == "IR" else new_team) or states.get(
                    name, [""]
                )[0]
                states[name] = ("" if code == "REL" else team, STATUSES[code])
        feed.append(page(len(feed), day))
        entry_counts = Counter(
            state
            for name, state in states.items()
            if previous_states.get(name) != state
        )
        expected_counts += [
            (day, *state, count, entry_counts[state])
            for state, count in Counter(states.values()).items()
        ]
        expected_rosters[day] = [(name, *state) for name, state in states.items()]

    inputs = make_inputs(transaction_feed=rng.sample(feed, len(feed)))
    output_dir = str(tmp_path / "out")
    assert_rows_equal(rebuild_rosters(inputs, output_dir), expected_counts)
    for day in (march_date(1), march_date(2), march_date(16)):
        assert_rows_equal(
            roster_as_of(get_periods_table(inputs, output_dir).read(), day).drop(
                "first_day", "last_day"
            ),
            expected_rosters[day],
        )
