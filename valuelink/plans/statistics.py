"""Season statistics: weekly rows aggregated by player and team, joined with player efficiency metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import sum_or_zero, field_to_column
from valuelink.operators.lookup import as_lookup
from valuelink.plans.efficiency import (
    select_primary_role,
    compute_primary_role_epa,
    compute_role_epa,
)
from valuelink.schemas import numeric_fields

log = logging.getLogger(__name__)

FIRST_SEASON = 1999

# Grouping key for season totals. It includes the team, so a traded player has one row per team.
IDENTITY_COLUMNS = (
    "player_id",
    "player_name",
    "player_display_name",
    "position",
    "recent_team",
    "season",
)

# Sort order used when selecting the first or last of several statistics rows.
STATS_ORDER = (
    "player_id",
    "player_name_abbr",
    "player_name",
    "position",
    "recent_team",
)

EFFICIENCY_COLUMNS = ("plays", "epa_total", "epa_per_play", "success_rate")


class NoSeasonError(LookupError):
    """Raised when neither the requested season nor an earlier one has weekly rows."""


def latest_published_season(weekly: DataFrame, season: int) -> int:
    """Return ``season`` if it has weekly rows (a single-row check), otherwise the latest earlier season that does."""
    published = weekly.select("season").filter(
        F.col("season").between(FIRST_SEASON, season)
    )
    if not published.filter(F.col("season") == season).isEmpty():
        return season
    fallback_season = published.agg(F.max("season")).first()[0]
    if fallback_season is None:
        raise NoSeasonError(
            f"there are no weekly statistics from {FIRST_SEASON} to {season}"
        )
    log.warning(
        "Weekly statistics for %d were never published; %d stands in",
        season,
        fallback_season,
    )
    return fallback_season


def latest_weekly_rows(weekly: DataFrame, season: int) -> DataFrame:
    """Return the weekly rows for ``season``, falling back to the latest earlier season with data."""
    return weekly.filter(F.col("season") == latest_published_season(weekly, season))


def season_totals(weekly: DataFrame, season: int) -> DataFrame:
    """Sum every numeric column by ``IDENTITY_COLUMNS``. Rows with a null in the grouping key are dropped."""
    return _aggregate_weekly_stats(
        latest_weekly_rows(weekly, season).dropna(subset=_identity_columns(weekly))
    )


def with_full_names(totals: DataFrame) -> DataFrame:
    """Use the display name as ``player_name`` to match the feed. Keep the short name if that column is missing."""
    if "player_display_name" not in totals.columns:
        return totals
    return totals.withColumnsRenamed(
        {"player_name": "player_name_abbr", "player_display_name": "player_name"}
    )


def player_stats(weekly: DataFrame, plays: DataFrame, season: int) -> DataFrame:
    """Join season totals with the efficiency metrics for each player's primary role.

    Only the weekly rows fall back to an earlier season, so a row can mix two seasons; see ``weekly_source_season``.
    """
    efficiency = compute_primary_role_epa(plays, season).select(
        "player_id", *EFFICIENCY_COLUMNS
    )
    return with_full_names(season_totals(weekly, season)).join(
        efficiency, "player_id", "left"
    )


def stats_by_season(weekly: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute ``player_stats`` for every season that has weekly rows, in one pass.

    A season whose display names are all null is treated as missing that column, and keeps its short names.
    """
    weekly = weekly.filter(F.col("season") >= FIRST_SEASON)
    if "player_display_name" not in weekly.columns:
        weekly = weekly.withColumn("player_display_name", F.lit(None).cast("string"))
    has_full_name = F.col("player_display_name").isNotNull()
    seasons = weekly.groupBy("season").agg(
        F.bool_or(has_full_name).alias("season_has_names")
    )
    required_columns = [
        name for name in _identity_columns(weekly) if name != "player_display_name"
    ]
    efficiency = select_primary_role(compute_role_epa(plays)).select(
        "season", "player_id", *EFFICIENCY_COLUMNS
    )
    return (
        _aggregate_weekly_stats(weekly.dropna(subset=required_columns))
        .join(as_lookup(seasons), "season")
        .filter(has_full_name | ~F.col("season_has_names"))
        .withColumns(
            {
                "player_name_abbr": F.when(has_full_name, F.col("player_name")),
                "player_name": F.coalesce("player_display_name", "player_name"),
            }
        )
        .drop("player_display_name", "season_has_names")
        .join(efficiency, ["season", "player_id"], "left")
    )


def players_without_stats(
    weekly: DataFrame, plays: DataFrame, season: int
) -> DataFrame:
    """Return the primary role of each player excluded from ``player_stats``, with the ``reason``.

    The reason is ``no_weekly_rows`` (no exact id match) or ``incomplete_rows`` (every row has a null key column).
    """
    is_complete = F.concat(
        *(F.col(name).cast("string") for name in _identity_columns(weekly))
    ).isNotNull()
    published = (
        latest_weekly_rows(weekly, season)
        .groupBy("player_id")
        .agg(F.bool_or(is_complete).alias("usable"))
    )
    reason = F.when(F.col("usable").isNull(), "no_weekly_rows").when(
        ~F.col("usable"), "incomplete_rows"
    )
    return (
        compute_primary_role_epa(plays, season)
        .join(published, "player_id", "left")
        .select("player_id", "role", "plays", "epa_total", reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def stats_order_columns(stats: DataFrame) -> list[str]:
    """Return the ``STATS_ORDER`` columns present in ``stats``."""
    return [name for name in STATS_ORDER if name in stats.columns]


def _identity_columns(weekly: DataFrame) -> list[str]:
    return [name for name in IDENTITY_COLUMNS if name in weekly.columns]


def _aggregate_weekly_stats(weekly: DataFrame) -> DataFrame:
    key_columns = _identity_columns(weekly)
    measures = [
        field for field in numeric_fields(weekly) if field.name not in key_columns
    ]
    sums = [sum_or_zero(field_to_column(field)).alias(field.name) for field in measures]
    return weekly.groupBy(*key_columns).agg(
        *sums, F.col("season").alias("weekly_source_season")
    )
