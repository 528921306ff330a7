"""Efficiency metrics from play-by-play data. Expected points added (EPA) is a signed value supplied with each play."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelink.functions.numbers import nan_to_null, sum_or_zero
from valuelink.operators.ranking import first_per_key

SCRIMMAGE_TYPES = ("pass", "run")

# Player ID column for each role, in tie-breaking order.
ROLE_ID_COLUMNS = {
    "passer": "passer_player_id",
    "rusher": "rusher_player_id",
    "receiver": "receiver_player_id",
}

PLAY_KEY = ("game_id", "play_id")
COUNTER_COLUMNS = ("plays", "success_count", "epa_total")


def filter_scrimmage_plays(
    plays_df: DataFrame,
    season: int | None = None,
    play_types: Sequence[str] = SCRIMMAGE_TYPES,
) -> DataFrame:
    """Filter to passes and runs, optionally for one season, and replace NaN EPA with null. Duplicates are kept."""
    filtered_df = plays_df.filter(F.col("play_type").isin(*play_types))
    if season is not None:
        filtered_df = filtered_df.filter(F.col("season") == season)
    return filtered_df.withColumn("epa", nan_to_null("epa"))


def get_distinct_scored_plays(
    plays_df: DataFrame, keep_cols: Sequence[str], season: int | None = None
) -> DataFrame:
    """Return deduplicated passes and runs with non-null EPA, selecting the play key, EPA and ``keep_cols``."""
    return (
        filter_scrimmage_plays(plays_df, season)
        .filter(F.col("epa").isNotNull())
        .select(*PLAY_KEY, "epa", *keep_cols)
        .distinct()
    )


def explode_roles(plays_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per play and populated role, with ``role``, ``player_id`` and ``keep_cols``."""
    renamed_df = plays_df.withColumnsRenamed(
        {column: role for role, column in ROLE_ID_COLUMNS.items()}
    )
    return renamed_df.unpivot(
        list(keep_cols), list(ROLE_ID_COLUMNS), "role", "player_id"
    ).filter(F.col("player_id").isNotNull())


def explode_players(
    plays_df: DataFrame, keep_cols: Sequence[str], season: int | None = None
) -> DataFrame:
    """Return one row per distinct scored play and player involved, even if the player had two roles."""
    player_id = F.explode(F.array_distinct(F.array(*ROLE_ID_COLUMNS.values()))).alias(
        "player_id"
    )
    scored_df = get_distinct_scored_plays(
        plays_df, [*keep_cols, *ROLE_ID_COLUMNS.values()], season
    )
    return scored_df.select(player_id, "epa", *keep_cols).filter(
        F.col("player_id").isNotNull()
    )


def aggregate_role_counters(
    plays_df: DataFrame, season: int | None = None
) -> DataFrame:
    """Aggregate ``COUNTER_COLUMNS`` per season, player and role. The counters are additive across batches of plays.

    Each role is credited with the play's full EPA. Only plays with non-null EPA count, and success means EPA above 0.
    """
    grouped = explode_roles(
        filter_scrimmage_plays(plays_df, season), ["season", "epa"]
    ).groupBy("season", "player_id", "role")
    return grouped.agg(
        *(
            counter.alias(name)
            for name, counter in _counter_aggregates(F.col("epa")).items()
        )
    )


def with_rates(counters_df: DataFrame) -> DataFrame:
    """Add ``epa_per_play`` and ``success_rate``, which are null when there are no plays."""
    return counters_df.withColumns(
        {
            "epa_per_play": F.try_divide("epa_total", "plays"),
            "success_rate": F.try_divide("success_count", "plays"),
        }
    )


def compute_role_epa(plays_df: DataFrame, season: int | None = None) -> DataFrame:
    """Compute counters and rates per season, player and role, optionally for one season only."""
    return with_rates(aggregate_role_counters(plays_df, season))


def select_primary_role(roles_df: DataFrame) -> DataFrame:
    """Select the role with the most plays for each season and player. Ties go to passer, then rusher."""
    precedence = F.array_position(F.lit(list(ROLE_ID_COLUMNS)), F.col("role"))
    return first_per_key(
        roles_df, ["season", "player_id"], [-F.col("plays"), precedence]
    )


def compute_primary_role_epa(plays_df: DataFrame, season: int) -> DataFrame:
    """Compute each player's season metrics for their role with the most plays. Ties go to passer, then rusher.

    All of a player's roles are computed in one row of a single aggregation, so this needs only one shuffle and
    supports streaming input.
    """

    def aggregate_role(role_index: int, role: str) -> Column:
        has_role = F.col("role") == role
        epa = F.when(has_role, F.col("epa"))
        play_count, *other_counters = (
            counter.alias(name) for name, counter in _counter_aggregates(epa).items()
        )
        role_stats = F.struct(
            play_count,
            F.lit(-role_index).alias("precedence"),
            F.lit(role).alias("role"),
            *other_counters,
        )
        return F.when(F.bool_or(has_role), role_stats)

    primary_role = F.greatest(
        *(
            aggregate_role(role_index, role)
            for role_index, role in enumerate(ROLE_ID_COLUMNS)
        )
    ).alias("busiest")
    players_df = (
        explode_roles(filter_scrimmage_plays(plays_df, season), ["epa"])
        .groupBy("player_id")
        .agg(primary_role)
    )
    return with_rates(
        players_df.select(
            "player_id", *(f"busiest.{name}" for name in ("role", *COUNTER_COLUMNS))
        )
    )


def compare_season_over_season(roles_df: DataFrame) -> DataFrame:
    """Compare each player's primary-role metrics per season with the same role exactly one season earlier."""
    previous_season_window = (
        Window.partitionBy("player_id", "role").orderBy("season").rangeBetween(-1, -1)
    )
    comparison_df = roles_df.select(
        "season",
        "player_id",
        "role",
        "plays",
        "epa_per_play",
        F.max("plays").over(previous_season_window).alias("previous_plays"),
        F.max("epa_per_play")
        .over(previous_season_window)
        .alias("previous_epa_per_play"),
    )
    return select_primary_role(comparison_df).withColumn(
        "epa_change", F.col("epa_per_play") - F.col("previous_epa_per_play")
    )


def _counter_aggregates(epa: Column) -> dict[str, Column]:
    return dict(
        zip(
            COUNTER_COLUMNS,
            (F.count(epa), F.count_if(epa > 0), sum_or_zero(epa)),
            strict=True,
        )
    )
