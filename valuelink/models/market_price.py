"""Predict a player's market price from position, age and performance."""

import logging

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.models.regression import RegressionModel, clip, feature_vector
from valuelink.plans.valuation import paid_players
from valuelink.session import checkpoint_with_metrics

log = logging.getLogger(__name__)

_TYPICAL_AGE = 27


class MarketPriceModel(RegressionModel):
    """Linear regression of log AAV on position, age and performance."""

    family = "gaussian"
    penalty = 0.01

    @staticmethod
    def with_features(df: DataFrame) -> DataFrame:
        """Add ``features``, shrinking rates by play count and transforming volumes to model diminishing returns."""
        plays = clip(F.col("plays"), 0, 1_000)
        points = clip(F.col("fantasy_pts"), 0, 500)
        shrinkage_factor = plays / (plays + 20)
        features = [
            plays.isNull(),
            points.isNull(),
            F.log1p(plays),
            F.log1p(points),
            F.sqrt(points),
            points,
            F.sqrt(clip(F.col("touchdowns"), 0, 60)),
            shrinkage_factor * clip(F.col("epa_per_play"), -3, 3),
            shrinkage_factor * (clip(F.col("success_rate"), 0, 1) - 0.5),
            clip(F.col("age"), 18, 45) - _TYPICAL_AGE,
        ]
        hasher = FeatureHasher(
            inputCols=["position"], outputCol="positions", numFeatures=512
        )
        assembler = VectorAssembler(
            inputCols=["positions", "figures"], outputCol="features"
        )
        numeric_vector = feature_vector(features).alias(
            "figures", metadata={"ml_attr": {"num_attrs": len(features)}}
        )
        return assembler.transform(hasher.transform(df.select("*", numeric_vector)))

    def score(self, players: DataFrame) -> DataFrame:
        """Add ``predicted_aav``. Requires the player dimension and performance fact columns."""
        predictions = self._predict(players, "predicted_aav")
        return predictions.withColumn(
            "predicted_aav", F.exp(clip(F.col("predicted_aav"), -700, 700))
        )


def train_market_price(
    players: DataFrame, performance: DataFrame, contracts: DataFrame, path: str
) -> tuple[DataFrame, dict[str, float]]:
    """Train on paid players whose id does not end in 0 or 5, save the model and score all players.

    Also returns the mean squared log error on the held-out players for the model and a constant-price baseline.
    """
    aav = F.col("aav")
    is_held_out = F.right("player_id", F.lit(1)).isin("0", "5")
    split = (
        F.when(aav.isNull(), "unpriced").when(is_held_out, "test").otherwise("train")
    )
    is_train = (F.col("split") == "train") & (aav < float("inf"))
    all_players, baseline = checkpoint_with_metrics(
        players.join(performance, "player_id", "left")
        .join(paid_players(contracts), "player_id", "left")
        .withColumn("split", split),
        log_price=F.avg(F.when(is_train, F.log(aav))),
    )
    model = MarketPriceModel.fit(all_players.filter(is_train), F.log(aav))
    model.save(path)

    actual = F.when(F.col("split") == "test", F.log(aav))
    predictions, metrics = checkpoint_with_metrics(
        model.score(all_players).select("player_id", "split", "aav", "predicted_aav"),
        test_rows=F.count(actual),
        model_error=F.avg((F.log("predicted_aav") - actual) ** 2),
        baseline_error=F.avg((F.lit(baseline["log_price"]) - actual) ** 2),
    )
    log.info("Market price on held-out players: %s", metrics)
    return predictions.withColumn("surplus", F.col("predicted_aav") - aav), metrics
