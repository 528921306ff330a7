"""Test data builders. All players, teams, figures and malformed pages are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuelink import schemas

NAN = float("nan")

SCHEMAS = {
    "play_by_play": schemas.PLAYS,
    "weekly_stats": schemas.WEEKLY_STATS,
    "transaction_feed": schemas.FEED_PAGES,
    "financials": schemas.FINANCIALS,
    "name_reviews": schemas.NAME_REVIEWS,
    **schemas.STAR_SCHEMAS,
}


def table(rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(Path(folder) / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_weekly_row(player_id, name, team="KRU", **overrides) -> dict:
    return {
        "player_id": player_id,
        "player_name": "short",
        "player_display_name": name,
        "position": "WR",
        "recent_team": team,
        "season": 2025,
        "week": 1,
        "season_type": "REG",
        "published_at": datetime(2025, 9, 10),
        **overrides,
    }


def make_play(
    play_id, epa, passer=None, rusher=None, receiver=None, **overrides
) -> dict:
    return {
        "game_id": 1,
        "play_id": play_id,
        "season": 2025,
        "week": 1,
        "season_type": "REG",
        "game_date": date(2025, 9, 7),
        "play_type": "pass",
        "epa": epa,
        "passer_player_id": passer,
        "rusher_player_id": rusher,
        "receiver_player_id": receiver,
        **overrides,
    }


def move(name, code="SGN", old="KRU", new="ZOL", position="WR") -> dict:
    """Build a feed page player entry with a single transaction."""
    transaction = {
        "transaction_code": code,
        "from_team": {"alias": old},
        "to_team": {"alias": new},
    }
    return {"name": name, "position": position, "transactions": [transaction]}


def page(doc_id, day: date | int, *players, **overrides) -> dict:
    """Build a feed page row. An integer ``day`` is interpreted as a day in March 2026."""
    day = date(2026, 3, day) if isinstance(day, int) else day
    fetched_at = datetime.combine(day + timedelta(1), time(3))
    body = json.dumps({"players": players})
    return {
        "doc_id": doc_id,
        "feed_date": day,
        "fetched_at": fetched_at,
        "body": body,
        **overrides,
    }


def make_sheet_row(line_no, name, aav=2.0, **overrides) -> dict:
    contract_terms = {"contract_years": 1, "total_value_m": aav, "aav_m": aav}
    return {"line_no": line_no, "player_name": name, **contract_terms, **overrides}


def make_edge_case_league(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls, NaNs, duplicates, padded strings, name collisions and variants."""
    rng = random.Random(seed)
    choice = rng.choice
    long_name = " ".join(
        stem + suffix
        for stem in ("Vor", "Kel", "Bry", "Sto")
        for suffix in ("andel", "ekko", "ustin")
    )
    names = [
        f"{first} {last}"
        for first in ("Jon", "Jan", "Mitchell", "C.J.")
        for last in ("Drolathe", "Skelmi", "Vu")
    ]
    names += [
        "Jon Skelmi Jr.",
        "Skelmi, Jon",
        "José Véron",
        "Иван Дрол",
        "Jr.",
        "",
        'O\'Vu "Al"',
        "😀 Kel",
        long_name,
    ]
    ids = [f"71-{index:03}" for index in range(22)] + [
        "",
        " ",
        "71-001 ",
        "\xa071-002",
        "￥",
        "😀",
    ]
    name_by_id = {
        player_id: names[index % len(names)] for index, player_id in enumerate(ids)
    }
    teams = ["KRU", "KRU", "ZOL", "AVR", " ZOL", "", None, "Zolmarrow Athletic"]
    positions = ["WR", "WR", "WR", "QB", "QB", "", None, "Wide Receiver"]
    amounts = [0.5, 2.0, 2.0, 12.5, 0.0, -1.0, NAN, None]
    rates = [-0.5, 0.0, 0.25, 0.25, 1.0, 1.75, NAN, None]

    def random_name_variant() -> str | None:
        name = choice(names)
        reordered = ", ".join(reversed(name.split()))
        variants = [
            name.upper(),
            f"\t{name}\xa0",
            f"{name} III",
            reordered,
            name[:-1],
            name[2:],
            f"Q{name}x",
            None,
        ]
        return choice([name, name, name, "Wholly Unknown", *variants])

    def random_weekly_row() -> dict:
        player_id = choice([*ids, None])
        season = choice([2021, 2022, 2024, 2025, 2025, 2025])
        week = choice([1, 2, 3, 19])
        return make_weekly_row(
            player_id,
            (
                None
                if season == 2021
                else choice([name_by_id.get(player_id)] * 8 + [choice(names), None])
            ),
            choice(teams),
            player_name=choice(["A.Short", "A.Short", "B.Short", None]),
            position=choice(positions),
            season=season,
            week=week,
            season_type="POST" if week > 18 else "REG",
            published_at=datetime(2025, choice([9, 11, 12]), 1),
            **{
                column: choice([0, 1, 7, -2, None])
                for column in ("passing_yards", "rushing_touchdowns", "return_tds")
            },
            **{
                column: choice(rates)
                for column in ("fantasy_points", "fantasy_points_ppr")
            },
        )

    def random_play_row(play_id: int) -> dict:
        game_id = play_id % 20
        season = (2022, 2023, 2024, 2025, 2025)[game_id // 4]
        game_week = (1, 2, 19, 20)[game_id % 4]
        return make_play(
            play_id,
            choice(rates),
            choice([ids[0], ids[0], choice(ids), None]),
            choice([choice(ids), None]),
            choice([ids[0], choice(ids), choice(ids), None]),
            game_id=game_id,
            season=season,
            week=game_week,
            season_type="POST" if game_week > 18 else "REG",
            game_date=date(season, 9, 1) + timedelta(weeks=game_week),
            play_type=choice(
                ["pass"] * 6 + ["run", "run", "PASS", "run ", "punt", None]
            ),
            posteam=choice(teams),
            defteam=choice(teams),
            down=choice([1, 2, 3, None]),
            ydstogo=choice([1, 10, None]),
        )

    def random_feed_page(doc_id: int) -> dict:
        day = choice(
            [date(2026, 1, 30), date(2026, 2, 28), date(2026, 4, 1), 1, 1, 2, 9, 9, 31]
        )
        if doc_id % 9 == 0:
            truncated_json = json.dumps({"players": [move("Cut Off"), move("Short")]})[
                :-20
            ]
            invalid_schema_bodies = [
                "[]",
                '{"players": 3}',
                '{"players": [{"name": 3}]}',
            ]
            bodies = [
                None,
                "",
                "{}",
                truncated_json,
                "<html>busy</html>",
                *invalid_schema_bodies,
            ]
            return page(
                doc_id,
                day,
                body=bodies[doc_id // 9 % len(bodies)],
                fetched_at=datetime(2026, 5, 1),
            )
        players = []
        for _ in range(rng.randint(0, 5)):
            codes = rng.choices(
                ["SGN", "SGN", "RSGN", "REL", "REL", "sgn", "TRD", None],
                k=rng.randint(0, 3),
            )
            transactions = [
                move(None, code, choice(teams), choice(teams))["transactions"][0]
                for code in codes
            ]
            players.append(
                {
                    "name": random_name_variant(),
                    "position": choice(positions),
                    "transactions": transactions,
                }
            )
        return page(doc_id, day, *players, *players[:1], None)

    weekly_rows = [random_weekly_row() for _ in range(500)]
    play_rows = [random_play_row(i) for i in range(1_500)]
    existing_ids = [*ids[2:20], "71-003 ", "", "71-gone"]
    return {
        "weekly_stats": weekly_rows + weekly_rows[::9],
        "play_by_play": play_rows + play_rows[::9],
        "transaction_feed": [
            random_feed_page(doc_id) for doc_id in rng.sample(range(90), 90)
        ],
        "financials": [
            make_sheet_row(index * 7_000, random_name_variant(), choice(amounts))
            | {
                "contract_years": choice([0, 1, 3, None]),
                "total_value_m": choice(amounts),
            }
            for index in range(70)
        ],
        "name_reviews": [
            {
                "review_id": review_id,
                "feed_name": random_name_variant(),
                "stats_name": choice([*names, None]),
            }
            | {f"{source}_position": choice(positions) for source in ("feed", "stats")}
            | {f"{source}_team": choice(teams) for source in ("feed", "stats")}
            | {"same_player": choice([True, False, None])}
            for review_id in range(120)
        ],
        "dim_players": [
            {
                "player_id": player_id,
                "full_name": name_by_id.get(player_id),
                "position": choice(positions[:-1]),
            }
            | {"team_2025": choice(teams[:-1]), "age": choice([25, None, None])}
            for player_id in existing_ids
        ],
        "fact_performance": [
            {
                "player_id": player_id,
                "season": 2024,
                "plays": choice([0, 7, 120, 301, None]),
                "epa_per_play": rng.random(),
            }
            | {
                column: choice(rates)
                for column in ("epa_total", "success_rate", "fantasy_pts")
            }
            for player_id in existing_ids[1:]
        ],
        "fact_contracts": [
            {
                "player_id": player_id,
                "new_team": choice(teams[:-1]),
                "aav": choice(amounts),
                "value_metric": choice(rates),
            }
            | {"value_tier": choice(["elite", "fair", None])}
            for player_id in existing_ids[:-2]
        ],
    }
