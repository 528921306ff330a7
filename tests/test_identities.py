"""Test entity resolution in the identity registry, including ID stability across runs."""

from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from tests.league import make_sheet_row, move, page, table, make_weekly_row
from tests.support import (
    assert_rows_equal,
    data_dir,
    plain_ratio,
    collect_rows,
    shuffles_written,
)
from valuelink.functions.text import name_key
from valuelink.jobs.registry import update_registry
from valuelink.plans.identities import REGISTRY_SCHEMA, build_registry
from valuelink.queries.names import player_identity_registry
from valuelink.sources.inputs import Inputs


def make_verdict(review_id, feed_name, stats_name, same_player):
    context = {
        "feed_position": "WR",
        "stats_position": "WR",
        "feed_team": "KRU",
        "stats_team": "KRU",
    }
    names = {"feed_name": feed_name, "stats_name": stats_name}
    return {"review_id": review_id, "same_player": same_player, **names, **context}


def test_merges_name_variants_and_separates_players_with_same_name(
    make_inputs, tmp_path
):
    assert (
        plain_ratio("mac vones", "jac vones") > 85
    ), "only the verdict may keep these two apart"
    inputs = make_inputs(
        weekly_stats=[
            make_weekly_row("1", "Ann Lee", "KRU"),
            make_weekly_row("2", "Ann Lee", "AVR"),
            make_weekly_row("3", "Mitchell Drolisky"),
            make_weekly_row("4", "Иван Дрол"),
            make_weekly_row("5", "Jac Vones"),
        ],
        transaction_feed=[
            page(
                1,
                1,
                move("Ann Lee Jr.", old="AVR", new="PEL"),
                move("Ann Lee", old="OLV"),
                move("Mitch Drolisky"),
            ),
            page(
                2,
                1,
                move("ИВАН ДРОЛ"),
                move("Пётр Дрол"),
                move("Mac Vones"),
                move("Bubba Drolisky"),
            ),
        ],
        financials=[
            make_sheet_row(1, "ann lee", position="WR", new_team="PEL"),
            make_sheet_row(2, "Jac Vones"),
        ],
        name_reviews=[
            make_verdict(1, "Mac Vones", "Jac Vones", False),
            *(
                make_verdict(2 + i, "Bubba Drolisky", "Mitchell Drolisky", i > 0)
                for i in range(3)
            ),
        ],
    )
    registry = update_registry(inputs, str(tmp_path / "out"), 85).filter(
        "source != 'statistics'"
    )
    assert_rows_equal(
        registry.filter("evidence != 'provisional'").select(
            "player_name", "person_id", "evidence"
        ),
        [
            ("Ann Lee Jr.", "2", "team and position"),
            ("ann lee", "2", "team and position"),
            ("Mitch Drolisky", "3", "team and position"),
            ("Bubba Drolisky", "3", "verdict"),
            ("ИВАН ДРОЛ", "4", "team and position"),
            ("Jac Vones", "5", "name"),
        ],
    )
    provisional = dict(
        collect_rows(
            registry.filter("evidence = 'provisional'").select(
                "player_name", "person_id"
            )
        )
    )
    assert (
        set(provisional) == {"Ann Lee", "Пётр Дрол", "Mac Vones"}
        and len(set(provisional.values())) == 3
    )


def test_exact_match_takes_precedence_over_fuzzy_match_on_same_team(
    make_inputs, tmp_path
):
    inputs = make_inputs(
        weekly_stats=[
            make_weekly_row("1", "Mac Vones", "KRU", position="QB"),
            make_weekly_row("2", "Jac Vones", "AVR"),
            make_weekly_row("3", "Ann Lee", "KRU"),
            make_weekly_row("4", "Anne Lee", "PEL"),
        ],
        transaction_feed=[page(1, 1, move("Mac Vones", new="AVR", position="QB"))],
        financials=[
            make_sheet_row(1, "Mac Vones", position="QB", new_team="AVR"),
            make_sheet_row(2, "Ann Lee", position="WR", new_team="PEL"),
            make_sheet_row(3, "Jac Vonesz", position="TE", new_team="AVR"),
        ],
    )
    sheet = update_registry(inputs, str(tmp_path / "out"), 85).filter(
        "source = 'sheet' and evidence != 'provisional'"
    )
    expected = [("Mac Vones", "1", "team and position"), ("Ann Lee", "3", "position")]
    assert_rows_equal(sheet.select("player_name", "person_id", "evidence"), expected)


def test_exact_matches_skip_fuzzy_candidate_generation(spark, make_inputs, tmp_path):
    # Synthetic names that all fuzzy-match each other.
    names = [
        f"Mitchell Drolisky{a}{b}" for a, b in product("abcdefghijklmno", repeat=2)
    ]
    inputs = make_inputs(
        weekly_stats=[make_weekly_row(str(i), name) for i, name in enumerate(names)],
        transaction_feed=[page(1, 1, *map(move, names), move("Mitchel Droliskyaa"))],
    )
    with shuffles_written(spark) as shuffle_metrics:
        registry = update_registry(inputs, str(tmp_path / "out"), 85).filter(
            "source = 'feed'"
        )
    expected = [
        ("Mitchel Droliskyaa", "0"),
        *((name, str(i)) for i, name in enumerate(names)),
    ]
    assert_rows_equal(registry.select("player_name", "person_id"), expected)
    assert 0 < shuffle_metrics["rows"] < 60 * len(names)


def test_fuzzy_match_uses_position_and_team_from_transactions(make_inputs, tmp_path):
    inputs = make_inputs(
        weekly_stats=[make_weekly_row("1", "Mitchell Drolisky", "KRU", position="WR")],
        transaction_feed=[
            page(1, 1, move("Mitchell Drolisky", old="KRU", new="AVR", position="TE"))
        ],
        financials=[
            make_sheet_row(1, "Mitchel Drolisky", position="TE", new_team="PEL"),
            make_sheet_row(2, "Mitchell Droliski", position=None, new_team="AVR"),
            make_sheet_row(3, "Mitchell Drolysky", position="QB", new_team="AVR"),
        ],
    )
    sheet = update_registry(inputs, str(tmp_path / "out"), 85).filter(
        "source = 'sheet' and evidence != 'provisional'"
    )
    expected = [
        ("Mitchel Drolisky", "1", "position"),
        ("Mitchell Droliski", "1", "team"),
    ]
    assert_rows_equal(sheet.select("player_name", "person_id", "evidence"), expected)


def test_precision_and_recall_on_held_out_reviews(spark):
    inputs = Inputs(spark, data_dir("sf0.1"))
    is_held_out = F.hash(name_key("feed_name")) % 2 == 0
    held_out = inputs.reviews.filter(is_held_out).dropna(subset=["same_player"])
    transactions = held_out.selectExpr(
        "feed_name player_name",
        "feed_position position",
        "feed_team old_team",
        "'' new_team",
    )
    train_reviews = inputs.reviews.filter(~is_held_out)
    person_ids = defaultdict(set)
    for row in build_registry(
        inputs.weekly,
        transactions,
        inputs.sheet,
        train_reviews,
        table([], REGISTRY_SCHEMA),
        85,
    ).collect():
        person_ids[row.source, row.player_name, row.position, row.team].add(
            row.person_id
        )
    confusion_matrix = Counter()
    for row in held_out.collect():
        feed_ids = person_ids["feed", row.feed_name, row.feed_position, row.feed_team]
        stats_ids = person_ids[
            "statistics", row.stats_name, row.stats_position, row.stats_team
        ]
        if feed_ids and stats_ids:
            confusion_matrix[bool(feed_ids & stats_ids), row.same_player] += 1
    tp = confusion_matrix[True, True]
    assert tp > 500
    assert (
        tp / (tp + confusion_matrix[True, False]) >= 0.9
        and tp / (tp + confusion_matrix[False, True]) >= 0.8
    )


def test_mention_with_unique_name_and_position_match_never_links_to_another_name(
    spark, tmp_path
):
    registry = player_identity_registry(spark, data_dir("sf0.1"), output=str(tmp_path))
    linked = registry.filter("evidence not in ('provisional', 'verdict')").withColumn(
        "key", name_key("player_name")
    )
    players = linked.filter("source = 'statistics'")
    unique_keys = (
        players.groupBy("key", "position")
        .agg(F.count_distinct("person_id").alias("n"))
        .filter("n = 1")
    )
    assert_rows_equal(
        linked.join(unique_keys, ["key", "position"]).join(
            players, ["key", "person_id"], "left_anti"
        ),
        [],
    )
    assert (tmp_path / "identities").is_dir()


def test_provisional_id_is_stable_until_player_has_stats(make_inputs, tmp_path):
    def run_update(names, weekly=()):
        inputs = make_inputs(
            transaction_feed=[page(1, 1, *map(move, names))], weekly_stats=list(weekly)
        )
        registry = update_registry(inputs, str(tmp_path / "out"), 85).filter(
            "source = 'feed'"
        )
        return set(collect_rows(registry.select("person_id", "previous_person_id")))

    name_variants = ["Mitchell Drolisky", "Mitch Drolisky"]
    ((provisional_id, _),) = run_update(name_variants[:1])
    assert run_update(name_variants) == {(provisional_id, None)}
    assert run_update(name_variants, [make_weekly_row("3", name_variants[0])]) == {
        ("3", provisional_id)
    }


def test_registry_update_is_idempotent_on_edge_case_data(spark, awkward_dir, tmp_path):
    first, second = (
        collect_rows(update_registry(Inputs(spark, awkward_dir), str(tmp_path), 85))
        for _ in range(2)
    )
    assert set(first) == set(second)
    assert len({mention_id for mention_id, *_ in first}) == len(first)
