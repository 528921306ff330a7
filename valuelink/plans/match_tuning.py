"""Evaluate name matching against manual verdicts and sample matches for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import sum_or_zero
from valuelink.functions.similarity import key_ratio, to_score
from valuelink.functions.text import name_key
from valuelink.operators.ranking import number_rows


def score_pairs(
    pairs: DataFrame, left_col: str = "feed_name", right_col: str = "stats_name"
) -> DataFrame:
    """Add the similarity ``ratio`` and ``score`` of two name columns."""
    ratio = key_ratio(name_key(left_col), name_key(right_col))
    return pairs.withColumn("ratio", ratio).withColumn("score", to_score("ratio"))


def threshold_sweep(reviews: DataFrame) -> DataFrame:
    """Compute precision and recall at every threshold from 0 to 100. Pairs are scored once and counted per score."""
    score_counts = (
        score_pairs(reviews.dropna(subset=["same_player"]))
        .groupBy("score", "same_player")
        .count()
    )
    # A zero-count placeholder row keeps all thresholds in the result when there are no verdicts.
    placeholder = reviews.sparkSession.range(1).toDF("count")
    is_accepted = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    outcomes = {
        "true_matches": is_accepted & F.col("same_player"),
        "false_matches": is_accepted & ~F.col("same_player"),
        "missed_matches": ~is_accepted & F.col("same_player"),
    }
    true_positives = F.col("true_matches")
    return (
        score_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("threshold")
        .agg(
            *(
                sum_or_zero(F.when(condition, F.col("count"))).alias(name)
                for name, condition in outcomes.items()
            )
        )
        .withColumns(
            {
                "match_precision": F.try_divide(
                    true_positives, true_positives + F.col("false_matches")
                ),
                "match_recall": F.try_divide(
                    true_positives, true_positives + F.col("missed_matches")
                ),
            }
        )
    )


def sample_matches_for_review(
    resolved: DataFrame, sample_one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of fuzzy matches, stratified by score, with each stratum's sample size rounded up.

    Names are ordered by a seeded hash, so the sample does not depend on the input's order or partitioning.
    """
    fuzzy_matches = resolved.filter(F.col("match_method") == "fuzzy")
    numbered = number_rows(
        fuzzy_matches,
        [F.xxhash64(F.lit(seed), "player_name"), "player_name"],
        ["match_score"],
    )
    sampled = numbered.filter(
        F.col("place") <= F.ceil(F.col("group_size") / sample_one_in)
    )
    return sampled.select("player_name", "matched_name", "match_score", "group_size")
