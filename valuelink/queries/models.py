"""Model predictions. The ``learn_`` queries also save their model and log its holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from valuelink.models.archetypes import train_archetypes
from valuelink.models.market_price import train_market_price
from valuelink.models.name_matcher import train_name_matcher
from valuelink.models.next_season import forecast_next_season, train_next_season_epa
from valuelink.models.play_success import PlaySuccessModel, train_play_success
from valuelink.plans.efficiency import compute_role_epa
from valuelink.plans.valuation import projected_ranking
from valuelink.schemas import STAR_SCHEMAS
from valuelink.session import scratch_path
from valuelink.settings import DEFAULTS
from valuelink.sources.inputs import Inputs


def learn_name_matcher(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULTS.threshold,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each reviewed pair's match probability from name similarity, position and team."""
    path = model_path or scratch_path(spark, "name-matcher")
    predictions, _ = train_name_matcher(
        Inputs(spark, data_dir).reviews, path, threshold
    )
    return predictions


def learn_market_price(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each player's market price and the amount by which it exceeds their actual pay."""
    path = model_path or scratch_path(spark, "market-price")
    predictions, _ = train_market_price(
        *map(Inputs(spark, data_dir).stored, STAR_SCHEMAS), path
    )
    return predictions


def learn_next_season_epa(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULTS.season,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast the season's EPA per play from earlier seasons only, and return forecasts with actuals."""
    path = model_path or scratch_path(spark, "next-season-epa")
    forecasts, _ = train_next_season_epa(
        compute_role_epa(Inputs(spark, data_dir).plays), season, path
    )
    return forecasts


def learn_play_success(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULTS.season,
    model_path: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and predict the success probability of each play in the given season."""
    path = model_path or scratch_path(spark, "play-success")
    predictions, _ = train_play_success(Inputs(spark, data_dir).plays, season, path)
    return predictions


def projected_value_ranking(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Rank stored contracts by next season's forecast per million, so small-sample outliers do not dominate."""
    inputs = Inputs(spark, data_dir)
    return projected_ranking(
        forecast_next_season(compute_role_epa(inputs.plays), season),
        inputs.stored("fact_contracts"),
    )


def success_over_expected(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Compare each player's success rate with the rate predicted from earlier seasons for the same situations."""
    plays = Inputs(spark, data_dir).plays
    return PlaySuccessModel.from_plays(plays, before=season).over_expected(
        plays, season
    )


def player_archetypes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster players into six performance archetypes."""
    path = model_path or scratch_path(spark, "archetypes")
    return train_archetypes(Inputs(spark, data_dir).stored("fact_performance"), path)
