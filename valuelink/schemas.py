"""Schemas for the input and star schema tables. Monetary values are in millions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def quoted(name: str) -> str:
    """Backtick-quote a dynamic column name so that Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any ``required`` columns, listing all that are missing."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{label} lacks required columns: {', '.join(missing)}"
        )


def numeric_fields(df: DataFrame) -> list[StructField]:
    """Return the numeric fields in the schema of ``df``."""
    return [field for field in df.schema if isinstance(field.dataType, NumericType)]


PLAYS = columns(
    game_id=BIGINT,
    play_id=BIGINT,
    season=INT,
    week=INT,
    season_type=STRING,
    game_date=DATE,
    played_at=TIMESTAMP,
    posteam=STRING,
    defteam=STRING,
    down=INT,
    ydstogo=INT,
    yardline_100=INT,
    play_type=STRING,
    yards_gained=INT,
    epa=DOUBLE,
    passer_player_id=STRING,
    rusher_player_id=STRING,
    receiver_player_id=STRING,
)

WEEKLY_STATS = columns(
    player_id=STRING,
    player_name=STRING,
    player_display_name=STRING,
    position=STRING,
    recent_team=STRING,
    season=INT,
    week=INT,
    season_type=STRING,
    attempts=INT,
    passing_yards=INT,
    passing_touchdowns=INT,
    carries=INT,
    rushing_yards=INT,
    rushing_touchdowns=INT,
    receptions=INT,
    receiving_yards=INT,
    receiving_touchdowns=INT,
    return_tds=INT,
    target_share=DOUBLE,
    fantasy_points=DOUBLE,
    fantasy_points_ppr=DOUBLE,
    published_at=TIMESTAMP,
)

FEED_PAGES = columns(doc_id=BIGINT, feed_date=DATE, fetched_at=TIMESTAMP, body=STRING)

FINANCIALS = columns(
    line_no=BIGINT,
    player_name=STRING,
    position=STRING,
    new_team=STRING,
    contract_years=INT,
    total_value_m=DOUBLE,
    aav_m=DOUBLE,
)

NAME_REVIEWS = columns(
    review_id=BIGINT,
    feed_name=STRING,
    stats_name=STRING,
    feed_position=STRING,
    stats_position=STRING,
    feed_team=STRING,
    stats_team=STRING,
    same_player=BOOLEAN,
)

DIM_PLAYERS = columns(
    player_id=STRING, full_name=STRING, position=STRING, age=SMALLINT, team_2025=STRING
)

FACT_PERFORMANCE = columns(
    player_id=STRING,
    season=SMALLINT,
    plays=INT,
    epa_total=DOUBLE,
    epa_per_play=DOUBLE,
    success_rate=DOUBLE,
    touchdowns=INT,
    fantasy_pts=DOUBLE,
)

FACT_CONTRACTS = columns(
    player_id=STRING,
    new_team=STRING,
    contract_years=SMALLINT,
    total_value=DOUBLE,
    aav=DOUBLE,
    value_metric=DOUBLE,
    value_tier=STRING,
    signing_month=SMALLINT,
)

# Star schema tables in load order: both fact tables reference the dimension by player_id.
STAR_SCHEMAS = {
    "dim_players": DIM_PLAYERS,
    "fact_performance": FACT_PERFORMANCE,
    "fact_contracts": FACT_CONTRACTS,
}
