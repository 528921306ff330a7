"""Classify whether two names refer to the same player, using manually reviewed pairs as training data."""

import logging
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.similarity import key_ratio, to_score
from valuelink.functions.text import name_key, strip_to_null
from valuelink.models.regression import RegressionModel, feature_vector
from valuelink.session import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)


class NameMatcher(RegressionModel):
    """Logistic regression on string similarity, word overlap, and position and team agreement."""

    family = "binomial"
    penalty = 1e-4

    @staticmethod
    def with_features(df: DataFrame) -> DataFrame:
        """Add ``features``. Requires the columns added by ``with_comparison_features``."""
        feed_words = F.col("feed_words")
        stats_words = F.col("stats_words")
        feed_last = F.element_at(feed_words, -1)
        stats_last = F.element_at(stats_words, -1)
        name_features = [
            F.col("ratio") / 100,
            F.col("ratio").isNull(),
            *(F.col("ratio") >= threshold for threshold in (75, 85, 92, 100)),
            F.array_join(feed_words, "") == F.array_join(stats_words, ""),
            _levenshtein_similarity(feed_words[0], stats_words[0]),
            _levenshtein_similarity(feed_last, stats_last),
            feed_last == stats_last,
            (feed_last == stats_last)
            & (
                stats_words[0].startswith(feed_words[0])
                | feed_words[0].startswith(stats_words[0])
            ),
            F.size(F.array_except(stats_words, feed_words)) == 0,
        ]
        same_position = F.col("same_position")
        same_team = F.col("same_team")
        context = [
            same_position.eqNullSafe(a) & same_team.eqNullSafe(b)
            for a, b in product((True, False, None), repeat=2)
        ]
        return df.withColumn("features", feature_vector([*name_features, *context]))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``probability`` and ``is_match``. Requires the name, position and team for both sides of each pair."""
        scored = self._predict(
            pairs if "ratio" in pairs.columns else with_comparison_features(pairs),
            "probability",
        )
        return scored.select(
            *pairs.columns,
            "probability",
            (F.col("probability") >= 0.5).alias("is_match")
        )


def with_comparison_features(pairs: DataFrame) -> DataFrame:
    """Add the words of both name keys, their ``ratio``, and position and team match flags (null if unknown)."""
    keyed_pairs = pairs.withColumns(
        {"feed_key": name_key("feed_name"), "stats_key": name_key("stats_name")}
    )
    return keyed_pairs.withColumns(
        {
            "feed_words": F.split("feed_key", " "),
            "stats_words": F.split("stats_key", " "),
            "ratio": key_ratio("feed_key", "stats_key"),
            "same_position": strip_to_null("feed_position")
            == strip_to_null("stats_position"),
            "same_team": strip_to_null("feed_team") == strip_to_null("stats_team"),
        }
    ).drop("feed_key", "stats_key")


def train_name_matcher(
    reviews: DataFrame, path: str, threshold: int
) -> tuple[DataFrame, dict[str, int]]:
    """Train on 80% of the labelled pairs, save the model and score all pairs.

    Also returns held-out error counts for the model and a baseline that accepts scores of at least ``threshold``.
    """
    label = F.col("same_player")
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("review_id") % 5 == 0, "test")
        .otherwise("train")
    )
    pairs = checkpoint(with_comparison_features(reviews).withColumn("split", split))
    model = NameMatcher.fit(pairs.filter(F.col("split") == "train"), label)
    model.save(path)

    is_held_out = F.col("split") == "test"
    baseline_match = F.coalesce(to_score("ratio") >= threshold, F.lit(False))
    scored, metrics = checkpoint_with_metrics(
        model.score(pairs),
        test_rows=F.count_if(is_held_out),
        model_errors=F.count_if(is_held_out & (F.col("is_match") != label)),
        baseline_errors=F.count_if(is_held_out & (baseline_match != label)),
    )
    log.info("Name matcher on held-out verdicts: %s", metrics)
    return scored.select("review_id", "split", "probability", "is_match"), metrics


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )
