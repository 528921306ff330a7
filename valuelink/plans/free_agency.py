"""Free agency reports: released players who remain unsigned, and the time from release to signing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.text import non_empty_key
from valuelink.operators.range_join import join_within_days
from valuelink.operators.ranking import last_per_key
from valuelink.plans.contracts import FEED_ORDER, RELEASE_CODE, SIGNING_CODES
from valuelink.plans.matching import build_name_lookup, aggregate_by_name
from valuelink.plans.statistics import stats_order_columns
from valuelink.session import checkpoint

DAYS_ON_MARKET = 30


def filter_market_moves(transactions: DataFrame) -> DataFrame:
    """Filter to releases and signings with a non-empty name key, adding ``name_key`` and ``is_release``."""
    return (
        transactions.filter(
            F.col("transaction_code").isin(RELEASE_CODE, *SIGNING_CODES)
        )
        .withColumn("name_key", non_empty_key("player_name"))
        .withColumn("is_release", F.col("transaction_code") == RELEASE_CODE)
    )


def find_unsigned_players(
    transactions: DataFrame, stats: DataFrame, as_of_date: date
) -> DataFrame:
    """Return players whose latest move as of ``as_of_date`` is a release, with efficiency stats joined by name key."""
    moves = filter_market_moves(transactions.filter(F.col("feed_date") <= as_of_date))
    moves = moves.select(
        "name_key", "player_name", "old_team", "is_release", *FEED_ORDER
    )
    stats = checkpoint(
        stats.select(*stats_order_columns(stats), "plays", "epa_per_play")
    )
    stats_by_name = aggregate_by_name(stats).withColumnRenamed(
        "player_name", "stats_name"
    )
    return (
        last_per_key(moves, ["name_key"], FEED_ORDER)
        .filter("is_release")
        .join(
            build_name_lookup(stats).join(stats_by_name, "stats_name"),
            "name_key",
            "left",
        )
        .select(
            "name_key",
            "player_name",
            F.col("old_team").alias("released_by"),
            F.col("feed_date").alias("released_on"),
            "player_id",
            "plays",
            "epa_per_play",
        )
    )


def get_distinct_moves(transactions: DataFrame) -> DataFrame:
    """Return deduplicated releases and signings, with the releasing or signing ``team``."""
    team = F.when(F.col("is_release"), F.col("old_team")).otherwise(F.col("new_team"))
    return (
        filter_market_moves(transactions)
        .select("name_key", "is_release", "feed_date", team.alias("team"))
        .distinct()
    )


def join_releases_to_signings(
    releases: DataFrame, signings: DataFrame, max_days: int = DAYS_ON_MARKET
) -> DataFrame:
    """Range-join releases to signings up to ``max_days`` later. Both inputs are tables of distinct moves."""
    released = releases.filter("is_release").selectExpr(
        "name_key", "feed_date AS released_on", "team AS released_by"
    )
    signed = signings.filter("NOT is_release").selectExpr(
        "name_key", "feed_date AS signed_date", "team AS new_team"
    )
    pairs = join_within_days(
        released, signed, "name_key", "released_on", "signed_date", (0, max_days)
    )
    return pairs.withColumn("days_unsigned", F.datediff("signed_date", "released_on"))
