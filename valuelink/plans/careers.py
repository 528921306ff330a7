"""Career history derived from weekly stats: stat corrections, trades and team stints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelink.functions.numbers import sum_or_zero, field_to_column
from valuelink.functions.text import is_filled, strip
from valuelink.operators.ranking import last_per_key
from valuelink.plans.statistics import IDENTITY_COLUMNS
from valuelink.schemas import quoted

WEEK_KEY = ("player_id", "season", "week")

# When a week has several versions, the one that sorts last by these columns is the latest.
VERSION_ORDER = ("published_at", "fantasy_points", "recent_team")


def clean_weekly_stats(weekly_df: DataFrame) -> DataFrame:
    """Drop weekly rows without a player ID, trim the ID and replace NaN with null."""
    cleaned_df = weekly_df.select(
        *(field_to_column(field).alias(field.name) for field in weekly_df.schema)
    )
    return cleaned_df.filter(is_filled("player_id")).withColumn(
        "player_id", strip("player_id")
    )


def get_latest_versions(weekly_df: DataFrame) -> DataFrame:
    """Return the latest version for each player, season and week.

    All other columns act as tie-breakers, so the result does not depend on the order in which versions are merged.
    """
    order_by = dict.fromkeys(
        name
        for name in (*VERSION_ORDER, *weekly_df.columns)
        if name in weekly_df.columns
    )
    return last_per_key(
        weekly_df, WEEK_KEY, [quoted(name) for name in order_by if name not in WEEK_KEY]
    )


def compute_corrected_totals(latest_df: DataFrame) -> DataFrame:
    """Aggregate weeks and fantasy points per player and season. The input must hold only the latest versions."""
    return latest_df.groupBy("player_id", "season").agg(
        F.count("*").alias("week_count"),
        F.max("week").alias("last_week"),
        F.bround(sum_or_zero("fantasy_points"), 2).alias("fantasy_points"),
    )


def build_team_stints(weekly_df: DataFrame) -> DataFrame:
    """Group each player's successive weeks with the same team into chronologically numbered stints.

    Versions are deduplicated to one row per week first, which bounds the size of each player's window partition.
    """
    versions_df = clean_weekly_stats(
        weekly_df.select(*WEEK_KEY, "published_at", "recent_team").dropna(
            subset=["recent_team"]
        )
    )
    career_window = Window.partitionBy("player_id").orderBy("season", "week")
    team_changed = ~F.col("recent_team").eqNullSafe(
        F.lag("recent_team").over(career_window)
    )
    season_week = F.struct("season", "week")
    return (
        get_latest_versions(versions_df)
        .withColumns(
            {
                "moved": team_changed,
                "is_last": F.lead("week").over(career_window).isNull(),
            }
        )
        .withColumn("spell_no", F.count_if("moved").over(career_window).cast("int"))
        .groupBy("player_id", "spell_no", F.col("recent_team").alias("team"))
        .agg(
            F.min(season_week)["season"].alias("first_season"),
            F.min(season_week)["week"].alias("first_week"),
            F.max(season_week)["season"].alias("last_season"),
            F.max(season_week)["week"].alias("last_week"),
            F.count("*").alias("week_count"),
            F.bool_or("is_last").alias("is_current"),
        )
    )


def compute_traded_totals(totals_df: DataFrame) -> DataFrame:
    """Return full-season totals for players with multiple teams, and the points not in their first totals row."""
    sort_key = F.struct(
        *(name for name in IDENTITY_COLUMNS if name in totals_df.columns)
    )
    touchdowns = (
        F.col("passing_touchdowns")
        + F.col("rushing_touchdowns")
        + F.col("receiving_touchdowns")
    )
    teams = F.sort_array(F.collect_set("recent_team"))
    return (
        totals_df.filter(is_filled("player_id"))
        .groupBy("player_id")
        .agg(
            teams.alias("teams"),
            F.sum(touchdowns).alias("touchdowns"),
            F.bround(F.sum("fantasy_points"), 2).alias("fantasy_points"),
            F.bround(
                F.sum("fantasy_points") - F.min_by("fantasy_points", sort_key), 2
            ).alias("points_left_out"),
        )
        .filter(F.size("teams") > 1)
        .withColumn("teams", F.array_join("teams", ","))
    )
