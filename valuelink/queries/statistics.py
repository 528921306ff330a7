"""Queries over weekly player stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.jobs.backfill import backfill_stats, backfill_weeks
from valuelink.jobs.extract import extract_stats
from valuelink.jobs.incremental import CurrentWeeks
from valuelink.operators.profiling import find_empty_columns
from valuelink.plans import careers, statistics
from valuelink.session import scratch_path
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.inputs import Inputs


def season_totals(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Sum weekly stats by player and team for the latest published season up to and including ``season``."""
    return statistics.season_totals(Inputs(spark, data_dir).weekly, season)


def player_stats(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Return season totals with each player's primary-role efficiency metrics and the name used for matching."""
    return extract_stats(Inputs(spark, data_dir), Settings(season=season))


def player_stats_fallback(
    spark: SparkSession, data_dir: str, season: int = 2023
) -> DataFrame:
    """Return stats for a season with no weekly rows, including which season was used as the fallback."""
    output_columns = [
        "season",
        "weekly_source_season",
        "fantasy_points",
        *statistics.EFFICIENCY_COLUMNS,
    ]
    stats = player_stats(spark, data_dir, season)
    return stats.select(*statistics.stats_order_columns(stats), *output_columns)


def players_without_stats(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Return players who have plays but no stats row, with the reason. Their contracts cannot be valued."""
    inputs = Inputs(spark, data_dir)
    return statistics.players_without_stats(inputs.weekly, inputs.plays, season)


def backfill_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stats table for all seasons and read back the main metrics."""
    table = backfill_stats(Inputs(spark, data_dir), scratch_path(spark, "history"))
    identity_columns = [
        "player_id",
        "player_name",
        "player_name_abbr",
        "position",
        "recent_team",
    ]
    metric_columns = [
        "passing_yards",
        "rushing_yards",
        "receiving_yards",
        "fantasy_points",
        *statistics.EFFICIENCY_COLUMNS,
    ]
    return table.read().select("season", *identity_columns, *metric_columns)


def merge_weekly_corrections(
    spark: SparkSession, data_dir: str, first_load_before: str = "2025-11-01"
) -> DataFrame:
    """Load rows published before the cutoff, upsert the rest, and return the latest version of each player-week."""
    weekly = Inputs(spark, data_dir).weekly
    current_weeks = CurrentWeeks(
        spark, scratch_path(spark, "current-weeks"), weekly.schema
    )
    is_initial_load = F.col("published_at") < F.lit(first_load_before).cast(
        "timestamp_ntz"
    )
    current_weeks.merge(weekly.filter(is_initial_load))
    current_weeks.merge(weekly.filter(~is_initial_load))
    return current_weeks.read().select(
        *careers.WEEK_KEY, "recent_team", "fantasy_points", "published_at"
    )


def fill_weekly_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return published player-weeks, backfilling missing ones from play-by-play data.

    Weeks present in both sources include the yardage difference between them.
    """
    return backfill_weeks(
        Inputs(spark, data_dir), output or scratch_path(spark, "history")
    ).read()


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's history of team stints, which is lost when the player dimension is overwritten."""
    return careers.build_team_stints(Inputs(spark, data_dir).weekly)


def traded_player_totals(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Compute full-season totals for players who changed teams, and the points that a single-team row omits."""
    return careers.compute_traded_totals(season_totals(spark, data_dir, season))


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly stats and play-by-play columns that are null for an entire season, indicating source data gaps."""
    inputs = Inputs(spark, data_dir)
    weekly, plays = (
        find_empty_columns(table, ["season"]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in (
            ("weekly_stats", inputs.weekly),
            ("play_by_play", inputs.plays),
        )
    )
    return weekly.union(plays)
