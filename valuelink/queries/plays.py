"""Queries over play-by-play data."""

from pyspark.sql import DataFrame, SparkSession

from valuelink.jobs.extract import extract_signings
from valuelink.plans import efficiency, form
from valuelink.settings import DEFAULTS
from valuelink.sources.inputs import Inputs


def role_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EPA metrics by player, role and season."""
    return efficiency.compute_role_epa(Inputs(spark, data_dir).plays)


def primary_role_epa(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Compute each player's EPA per play and success rate in their primary role (the one with the most plays)."""
    return efficiency.compute_primary_role_epa(Inputs(spark, data_dir).plays, season)


def season_over_season_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare efficiency with the previous season to distinguish sustained production from one-year outliers."""
    return efficiency.compare_season_over_season(role_epa(spark, data_dir))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's EPA and success rate over a rolling 100-play window ending at each play."""
    return form.compute_rolling_form(Inputs(spark, data_dir).plays)


def form_at_signing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's EPA over the year preceding each signing in the feed."""
    inputs = Inputs(spark, data_dir)
    return form.compute_form_at_signing(
        extract_signings(inputs), inputs.weekly, inputs.plays
    )


def adjusted_passing_epa(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Decompose passing EPA into passer, receiver and defence effects instead of crediting both players in full."""
    return form.fit_passing_effects(Inputs(spark, data_dir).plays, season)


def approx_epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EPA quantiles per player to distinguish consistent players from high-variance ones."""
    return form.compute_epa_quantiles(Inputs(spark, data_dir).plays)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts by team, by season and overall, as a cheap data volume check."""
    return form.estimate_distinct_players(Inputs(spark, data_dir).plays)


def epa_bootstrap_intervals(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season, seed: int = 0
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each qualifying player's EPA per play, to show ranking uncertainty."""
    return form.bootstrap_epa_intervals(
        Inputs(spark, data_dir).plays, season, seed=seed
    )
