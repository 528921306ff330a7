"""Forecast next season's EPA per play, since contracts pay for future production."""

import logging
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelink.models.regression import RegressionModel, clip, feature_vector
from valuelink.plans.efficiency import ROLE_ID_COLUMNS, select_primary_role
from valuelink.session import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

MIN_PLAYS = 20

# Play counts at which a rate is treated as half signal and half noise; the regression blends the three estimates.
_SHRINKAGE_PLAYS = (20, 60, 180)


class NextSeasonEpaModel(RegressionModel):
    """Linear regression on last-season and career EPA, each shrunk toward zero according to its play count."""

    family = "gaussian"
    penalty = 0.02

    @staticmethod
    def with_features(df: DataFrame) -> DataFrame:
        """Add ``features``. Requires the columns returned by ``with_career_history``."""
        shrunk_epa = [
            clip(F.col(epa_col) / (F.col(plays_col) + prior_plays), -5, 5)
            for epa_col, plays_col in (
                ("epa_total", "plays"),
                ("career_epa", "career_plays"),
            )
            for prior_plays in _SHRINKAGE_PLAYS
        ]
        return df.withColumn(
            "features",
            feature_vector(
                [*shrunk_epa, *(F.col("role") == role for role in ROLE_ID_COLUMNS)]
            ),
        )

    @classmethod
    def from_histories(cls, seasons: DataFrame, last_known: int) -> Self:
        """Fit on consecutive season pairs through ``last_known``, weighted by the later season's play count."""
        label = F.col("next_epa_per_play")
        next_plays = F.col("next_plays")
        examples = seasons.filter(
            (F.col("season") < last_known) & (F.abs(label) < float("inf"))
        )
        return cls.fit(
            examples, label, weight=next_plays / (next_plays + _SHRINKAGE_PLAYS[1])
        )

    def score(self, seasons: DataFrame) -> DataFrame:
        """Add next season's ``predicted_epa_per_play`` to the output of ``with_career_history``."""
        return self._predict(seasons, "predicted_epa_per_play")


def with_career_history(roles: DataFrame) -> DataFrame:
    """Add cumulative career totals and next-season stats for each player, role and season."""
    career_window = Window.partitionBy("player_id", "role").orderBy("season")
    return roles.withColumns(
        {
            "career_epa": F.sum("epa_total").over(career_window),
            "career_plays": F.sum("plays").over(career_window),
            "next_plays": F.max("plays").over(career_window.rangeBetween(1, 1)),
            "next_epa_per_play": F.max("epa_per_play").over(
                career_window.rangeBetween(1, 1)
            ),
        }
    )


def train_next_season_epa(
    roles: DataFrame, season: int, path: str
) -> tuple[DataFrame, dict[str, float]]:
    """Train on the seasons before ``season``, save the model and forecast ``season``.

    Forecasts cover player roles with at least ``MIN_PLAYS`` plays in the previous season. Also returns the mean
    squared error of the model and two baselines: each player's previous-season value and the previous-season mean.
    """
    is_eligible = (F.col("season") == season - 1) & (F.col("plays") >= MIN_PLAYS)
    seasons, baseline = checkpoint_with_metrics(
        with_career_history(roles),
        mean=F.avg(F.when(is_eligible, F.col("epa_per_play"))),
    )
    model = NextSeasonEpaModel.from_histories(seasons, last_known=season - 1)
    model.save(path)

    actual = F.col("actual_epa_per_play")
    forecasts, metrics = checkpoint_with_metrics(
        model.score(seasons.filter(is_eligible)).select(
            "player_id",
            "role",
            F.col("epa_per_play").alias("last_epa_per_play"),
            "predicted_epa_per_play",
            F.when(F.col("next_plays") >= MIN_PLAYS, F.col("next_epa_per_play")).alias(
                "actual_epa_per_play"
            ),
        ),
        test_rows=F.count(actual),
        model_error=F.avg((F.col("predicted_epa_per_play") - actual) ** 2),
        baseline_error=F.avg((F.col("last_epa_per_play") - actual) ** 2),
        mean_error=F.avg((F.lit(baseline["mean"]) - actual) ** 2),
    )
    log.info("Forecast of %d against what happened: %s", season, metrics)
    return forecasts, metrics


def forecast_next_season(roles: DataFrame, season: int) -> DataFrame:
    """Forecast the following season's EPA per play for each player's primary role in ``season``."""
    seasons = checkpoint(with_career_history(roles.filter(F.col("season") <= season)))
    primary_roles = select_primary_role(
        seasons.filter((F.col("season") == season) & (F.col("plays") > 0))
    )
    forecasts = NextSeasonEpaModel.from_histories(seasons, last_known=season).score(
        primary_roles
    )
    return forecasts.select(
        "player_id", "role", "plays", "epa_per_play", "predicted_epa_per_play"
    )
