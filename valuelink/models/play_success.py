"""Model a play's success probability from its game situation, as a baseline for player success rates."""

import logging
from typing import Self

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.models.regression import RegressionModel, clip, feature_vector
from valuelink.plans.efficiency import (
    PLAY_KEY,
    ROLE_ID_COLUMNS,
    get_distinct_scored_plays,
    explode_roles,
)
from valuelink.session import checkpoint_with_metrics

log = logging.getLogger(__name__)

SITUATION_COLUMNS = ("play_type", "down", "ydstogo", "yardline_100")


class PlaySuccessModel(RegressionModel):
    """Logistic regression on play type, down, distance and field position."""

    family = "binomial"
    penalty = 1e-5

    @staticmethod
    def with_features(df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. The input must contain ``SITUATION_COLUMNS``."""
        is_pass = F.col("play_type") == "pass"
        yards_to_go = clip(F.col("ydstogo"), 0, 40)
        yards_to_goal = clip(F.col("yardline_100"), 0, 100)
        features = [
            is_pass,
            *(F.col("down") == down for down in (1, 2, 3, 4)),
            yards_to_go.isNull(),
            yards_to_go / 10,
            F.log1p(yards_to_go),
            F.when(is_pass, yards_to_go / 10),
            F.when(F.col("down") >= 3, yards_to_go / 10),
            yards_to_goal.isNull(),
            yards_to_goal / 100,
            *(yards_to_goal <= yard_line for yard_line in (5, 10, 20)),
        ]
        return df.withColumn("features", feature_vector(features))

    @classmethod
    def from_plays(cls, plays: DataFrame, before: int) -> Self:
        """Fit on seasons earlier than ``before``. Plays are aggregated by situation to keep the training set small."""
        situation_counts = (
            get_distinct_scored_plays(
                plays.filter(F.col("season") < before), SITUATION_COLUMNS
            )
            .groupBy(*SITUATION_COLUMNS)
            .agg(
                F.count("*").alias("plays"),
                F.count_if(F.col("epa") > 0).alias("successes"),
            )
        )
        return cls.fit(
            situation_counts, F.col("successes") / F.col("plays"), weight=F.col("plays")
        )

    def score(self, plays: DataFrame) -> DataFrame:
        """Add each play's ``probability`` of success."""
        return self._predict(plays, "probability")

    def over_expected(self, plays: DataFrame, season: int) -> DataFrame:
        """Return the actual and expected success rates, and their difference, per player and role."""
        scored = self.score(
            get_distinct_scored_plays(
                plays, [*SITUATION_COLUMNS, *ROLE_ID_COLUMNS.values()], season
            )
        )
        return (
            explode_roles(scored, ["epa", "probability"])
            .groupBy("player_id", "role")
            .agg(
                F.count("*").alias("plays"),
                F.avg((F.col("epa") > 0).cast("double")).alias("success_rate"),
                F.avg("probability").alias("expected_rate"),
            )
            .withColumn(
                "rate_over_expected", F.col("success_rate") - F.col("expected_rate")
            )
        )


def train_play_success(
    plays: DataFrame, season: int, path: str
) -> tuple[DataFrame, dict[str, float]]:
    """Train on the seasons before ``season``, save the model and score that season's distinct plays.

    Also returns evaluation metrics: ROC AUC (0.5 for random guessing) and the mean predicted and actual success rates.
    """
    model = PlaySuccessModel.from_plays(plays, before=season)
    model.save(path)

    label = F.col("success").cast("double").alias("label")
    scored, metrics = checkpoint_with_metrics(
        model.score(get_distinct_scored_plays(plays, SITUATION_COLUMNS, season)).select(
            *PLAY_KEY, (F.col("epa") > 0).alias("success"), "probability"
        ),
        test_rows=F.count("*"),
        mean_probability=F.avg("probability"),
        success_rate=F.avg(label),
    )
    if metrics["test_rows"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="count"
        )
        auc = evaluator.evaluate(scored.groupBy("probability", label).count())
        metrics |= {"model_auc": auc, "baseline_auc": 0.5}
    log.info("Play success on the plays of %d: %s", season, metrics)
    return scored, metrics
