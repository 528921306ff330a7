"""Rebuild weekly player statistics from play-by-play data to fill gaps in the published rows and reconcile the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import sum_or_zero
from valuelink.functions.text import strip_to_null
from valuelink.plans.careers import WEEK_KEY
from valuelink.plans.efficiency import (
    PLAY_KEY,
    ROLE_ID_COLUMNS,
    explode_roles,
    filter_scrimmage_plays,
)

# Weekly statistics that can be derived from plays, in the order used to break ties between versions of a week.
STAT_COLUMNS = (
    "attempts",
    "passing_yards",
    "carries",
    "rushing_yards",
    "receiving_yards",
)
YARD_COLUMN_ROLES = {
    "passing_yards": "passer",
    "rushing_yards": "rusher",
    "receiving_yards": "receiver",
}
COUNT_COLUMN_ROLES = {"attempts": "passer", "carries": "rusher"}


def fill_missing_weeks(weekly: DataFrame, plays: DataFrame) -> DataFrame:
    """Return every player-week in either source, with its ``origin``: ``published`` if available, else ``rebuilt``.

    All ``STAT_COLUMNS`` come from that one source, so published nulls are preserved. For weeks in both sources,
    ``yards_gap`` is published yards minus rebuilt yards.
    """
    stats = F.coalesce("published", "rebuilt")
    return (
        latest_published_weeks(weekly)
        .join(rebuild_weeks_from_plays(plays), list(WEEK_KEY), "full")
        .select(
            *WEEK_KEY,
            F.when(F.col("published").isNull(), "rebuilt")
            .otherwise("published")
            .alias("origin"),
            *(stats[name].alias(name) for name in STAT_COLUMNS),
            (_total_yards("published") - _total_yards("rebuilt")).alias("yards_gap"),
        )
    )


def latest_published_weeks(weekly: DataFrame) -> DataFrame:
    """Return each player-week's latest statistics as a ``published`` struct; timestamp ties go to higher values."""
    stats = F.struct(*(F.col(name).cast("bigint").alias(name) for name in STAT_COLUMNS))
    latest = F.max(F.struct("published_at", stats.alias("figures")))["figures"]
    return _clean_player_ids(weekly).groupBy(*WEEK_KEY).agg(latest.alias("published"))


def rebuild_weeks_from_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate pass and run plays, then aggregate them into a ``rebuilt`` statistics struct per player-week."""
    columns = ["season", "week", "yards_gained"]
    role_plays = explode_roles(
        filter_scrimmage_plays(plays)
        .select(*PLAY_KEY, *columns, *ROLE_ID_COLUMNS.values())
        .distinct(),
        columns,
    )
    sums = {
        name: F.count_if(F.col("role") == role)
        for name, role in COUNT_COLUMN_ROLES.items()
    }
    sums |= {
        name: sum_or_zero(F.when(F.col("role") == role, F.col("yards_gained")))
        for name, role in YARD_COLUMN_ROLES.items()
    }
    stats = F.struct(*(sums[name].alias(name) for name in STAT_COLUMNS))
    return _clean_player_ids(role_plays).groupBy(*WEEK_KEY).agg(stats.alias("rebuilt"))


def season_coverage(filled_weeks: DataFrame) -> DataFrame:
    """Count published weeks, rebuilt weeks and weeks with a yardage mismatch between the sources, per season."""
    return filled_weeks.groupBy("season").agg(
        F.count_if(F.col("origin") == "published").alias("published_weeks"),
        F.count_if(F.col("origin") == "rebuilt").alias("rebuilt_weeks"),
        F.count_if(F.col("yards_gap") != 0).alias("disagreeing_weeks"),
    )


def _clean_player_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("player_id", strip_to_null("player_id")).filter(
        F.col("player_id").isNotNull()
    )


def _total_yards(source: str) -> Column:
    return F.when(
        F.col(source).isNotNull(),
        sum(F.coalesce(F.col(source)[name], F.lit(0)) for name in YARD_COLUMN_ROLES),
    )
