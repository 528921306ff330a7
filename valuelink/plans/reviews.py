"""Apply manual review verdicts to name matching, giving them precedence over similarity scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.similarity import key_ratio, to_score
from valuelink.functions.text import name_key
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import first_per_key
from valuelink.operators.similarity_join import find_similar_keys
from valuelink.plans.matching import BORDERLINE_SCORES
from valuelink.session import checkpoint, run_concurrently

STATUSES = ("unmatched", "exact", "confirmed", "fuzzy", "below_threshold")

_PAIR_KEY = ["left_key", "right_key"]


def aggregate_review_votes(reviews: DataFrame) -> DataFrame:
    """Compute net ``votes`` (confirmations minus rejections) per feed ``left_key`` and statistics ``right_key``."""
    return (
        reviews.dropna(subset=["feed_name", "stats_name", "same_player"])
        .groupBy(
            name_key("feed_name").alias("left_key"),
            name_key("stats_name").alias("right_key"),
        )
        .agg(F.sum(F.when(F.col("same_player"), 1).otherwise(-1)).alias("votes"))
    )


def match_with_reviews(
    df: DataFrame, lookup: DataFrame, reviews: DataFrame, threshold: int
) -> DataFrame:
    """Return ``candidate_name``, ``match_score``, ``status`` and ``needs_review`` for each distinct ``player_name``.

    Exact key matches take precedence, followed by keys confirmed by a majority of verdicts regardless of similarity,
    then keys that reach the lowest borderline score and are not rejected by a majority. Ties are broken by higher
    ratio, then smaller key. An unconfirmed borderline candidate needs review regardless of the threshold.
    """
    names, entries, verdicts = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(
            df.select("player_name")
            .distinct()
            .withColumn("name_key", name_key("player_name"))
        ),
        lambda: Lookup(lookup.select("name_key", "stats_name")),
        lambda: checkpoint(aggregate_review_votes(reviews)),
    )
    unmatched_keys = (
        names.select("name_key").distinct().join(entries.rows, "name_key", "left_anti")
    )
    confirmed_pairs = (
        verdicts.filter(F.col("votes") > 0)
        .join(unmatched_keys.toDF("left_key"), "left_key", "left_semi")
        .join(
            entries.rows.withColumnRenamed("name_key", "right_key"),
            "right_key",
            "left_semi",
        )
        .select(
            *_PAIR_KEY,
            key_ratio(*_PAIR_KEY).alias("ratio"),
            F.lit(True).alias("is_confirmed")
        )
    )
    fuzzy_pairs = (
        find_similar_keys(unmatched_keys, entries.stored, BORDERLINE_SCORES[0])
        .join(verdicts.filter(F.col("votes") < 0), _PAIR_KEY, "left_anti")
        .select(*_PAIR_KEY, "ratio", F.lit(False))
    )
    is_confirmed = F.col("is_confirmed")
    best_matches = first_per_key(
        confirmed_pairs.union(fuzzy_pairs),
        ["left_key"],
        [~is_confirmed, -F.col("ratio"), "right_key"],
    )
    with_candidates = Lookup(
        best_matches.withColumnRenamed("left_key", "name_key")
    ).attach(names, "name_key")

    candidate = F.col("stats_name")
    score = F.coalesce(to_score("ratio"), F.lit(100))
    status_conditions = (
        candidate.isNull(),
        F.col("right_key").isNull(),
        is_confirmed,
        score >= threshold,
        F.lit(True),
    )
    return entries.attach(
        with_candidates.withColumn("name_key", F.coalesce("right_key", "name_key")),
        "name_key",
    ).select(
        "player_name",
        candidate.alias("candidate_name"),
        F.when(candidate.isNotNull(), score).alias("match_score"),
        F.coalesce(*map(F.when, status_conditions, STATUSES)).alias("status"),
        (~is_confirmed & score.between(*BORDERLINE_SCORES)).alias("needs_review"),
    )
