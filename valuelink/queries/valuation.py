"""Matching and valuation queries for the month's contracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.jobs.ranking import rank_signings, report_signings, value_signings
from valuelink.plans import star, valuation
from valuelink.plans.matching import match_counts
from valuelink.session import scratch_path
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.sheet import TERMS

_CONTRACT_COLUMNS = (
    "player_name",
    "position_x",
    "old_team",
    "new_team",
    "signed_date",
    "line_no",
    *TERMS,
)


def top_value_signings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten signings by production per dollar."""
    return rank_signings(
        Inputs(spark, data_dir), settings, scratch_path(spark, "ranking")
    )


def scored_value_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Value and rank every contract, including its best match score even when that is below the threshold."""
    return report_signings(
        Inputs(spark, data_dir), settings, output or scratch_path(spark, "report")
    )


def match_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every contract with player stats joined by exact or fuzzy name match."""
    valued = value_signings(
        Inputs(spark, data_dir), settings, figures=None
    ).valued.drop("candidate")
    match_columns = valued.drop(
        *_CONTRACT_COLUMNS, "feed_order", "matched_name", "value_metric", "value_tier"
    ).columns
    return valued.select(*_CONTRACT_COLUMNS, *match_columns)


def match_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count exact matches, fuzzy matches and unmatched contracts, and report whether the row count was preserved."""
    result = value_signings(Inputs(spark, data_dir), settings)
    return (
        result.valued.agg(
            *(count.alias(name) for name, count in match_counts().items())
        )
        .withColumn("contract_rows", F.lit(result.contract_rows).cast("bigint"))
        .withColumn("rows_preserved", F.col("total_rows") == F.col("contract_rows"))
    )


def value_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every contract with its value metric (EPA per play per million of AAV) and value tier."""
    output_columns = [
        *_CONTRACT_COLUMNS,
        "player_id",
        "plays",
        "epa_per_play",
        "value_metric",
        "value_tier",
    ]
    return (
        _valued_contracts(spark, data_dir, settings)
        .select(*output_columns)
        .withColumnRenamed("position_x", "position")
    )


def tier_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the month's contracts by tier, including empty tiers, unvalued contracts and the total."""
    return valuation.tier_histogram(_valued_contracts(spark, data_dir, settings))


def approx_tier_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles of the value metric by position, for tuning the fixed tier boundaries."""
    return valuation.metric_quartiles(value_contracts(spark, data_dir, settings))


def qualified_value_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all signed players with at least 100 regular-season plays by value."""
    regular_season_settings = replace(settings, season_type=valuation.REGULAR_SEASON)
    return valuation.qualified_ranking(
        _valued_contracts(spark, data_dir, regular_season_settings)
    )


def team_net_production(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the production each team gained and lost through the month's signings."""
    return valuation.net_production(_valued_contracts(spark, data_dir, settings))


def skipped_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contracts that a refresh skips because the player ID is missing, with the reason it is missing."""
    skipped = star.skipped_contracts(_valued_contracts(spark, data_dir, settings))
    return skipped.select(*_CONTRACT_COLUMNS, "reason").withColumnRenamed(
        "position_x", "position"
    )


def _valued_contracts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return value_signings(Inputs(spark, data_dir), settings).valued
