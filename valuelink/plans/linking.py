"""Record linkage beyond the best match: clustering, one-to-one matching, disambiguation and contract term recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.text import is_filled, name_key, non_empty_key, strip
from valuelink.operators.graph import connected_components, greedy_matching
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import first_per_key
from valuelink.operators.similarity_join import (
    find_similar_keys,
    find_similar_keys_within,
)
from valuelink.plans.contracts import SIGNING_COLUMNS, attach_terms
from valuelink.session import checkpoint, run_concurrently


def distinct_spellings(weekly_stats: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return every distinct ``raw_name`` in the statistics and the sheet, with its ``name_key``."""
    names = weekly_stats.select(F.col("player_display_name").alias("raw_name")).union(
        sheet.select("player_name")
    )
    return names.dropna().distinct().withColumn("name_key", name_key("raw_name"))


def distinct_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Return the distinct non-empty keys of a name column, normalising each spelling only once."""
    return (
        df.select(name_col)
        .distinct()
        .select(non_empty_key(name_col).alias("name_key"))
        .distinct()
    )


def cluster_spellings(keys: DataFrame, threshold: int) -> DataFrame:
    """Label each distinct ``name_key`` with the smallest key and size of its connected component of similar keys."""
    keys = checkpoint(keys)
    components = connected_components(
        find_similar_keys_within(keys, threshold).select("left_key", "right_key")
    )
    return keys.join(
        components.withColumnRenamed("node", "name_key"), "name_key", "left"
    ).select(
        "name_key",
        F.coalesce("component", "name_key").alias("cluster_key"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def match_one_to_one(
    signing_keys: DataFrame, stats_keys: DataFrame, threshold: int
) -> DataFrame:
    """Match distinct signing keys to statistics keys, using each key at most once.

    Exact matches are assigned first. The remaining keys are matched greedily by descending similarity.
    """
    flagged_signings = signing_keys.withColumn("signed", F.lit(True))
    flagged_stats = stats_keys.withColumn("played", F.lit(True))
    all_keys = checkpoint(flagged_signings.join(flagged_stats, "name_key", "full"))
    pairs = find_similar_keys(
        all_keys.filter(F.col("played").isNull()),
        all_keys.filter(F.col("signed").isNull()),
        threshold,
    )
    matches = greedy_matching(
        pairs, "left_key", "right_key", [-F.col("ratio"), "left_key", "right_key"]
    )
    return (
        all_keys.filter("signed")
        .join(matches.withColumnRenamed("left_key", "name_key"), "name_key", "left")
        .select(
            F.col("name_key").alias("signing_key"),
            F.when(F.col("played"), F.col("name_key"))
            .otherwise(F.col("right_key"))
            .alias("stats_key"),
            F.when(F.col("played"), 100).otherwise(F.col("score")).alias("match_score"),
        )
    )


def recover_contract_terms(
    signings: DataFrame, sheet: DataFrame, threshold: int
) -> DataFrame:
    """Find the most similar sheet line for each signed name without one; break ties by exact key, then line number."""
    without_terms = attach_terms(
        signings.select("player_name").distinct(), sheet
    ).filter(F.col("line_no").isNull())
    keyed_sheet = _with_name_key(
        sheet.select("player_name", "line_no", "aav_m")
    ).withColumnRenamed("player_name", "sheet_name")
    names, sheet_rows = run_concurrently(
        sheet.sparkSession,
        lambda: checkpoint(_with_name_key(without_terms.select("player_name"))),
        lambda: checkpoint(first_per_key(keyed_sheet, ["name_key"], ["line_no"])),
    )
    candidates = find_similar_keys(names, sheet_rows, threshold).join(
        sheet_rows.withColumnRenamed("name_key", "right_key"), "right_key"
    )
    best_matches = first_per_key(
        candidates,
        ["left_key"],
        [-F.col("ratio"), F.col("left_key") != F.col("right_key"), "line_no"],
    )
    return names.join(
        best_matches.withColumnRenamed("left_key", "name_key"), "name_key"
    ).select(
        "player_name",
        "line_no",
        "sheet_name",
        F.col("score").alias("match_score"),
        "aav_m",
    )


def disambiguate_signings(signings: DataFrame, stats: DataFrame) -> DataFrame:
    """Resolve signings whose name key matches several player ids, preferring a match on former team, then position.

    To avoid joining each signing to every player with the same name, both sides are exploded into four join keys,
    one per combination of team and position agreement. Only the smallest player id is kept per join key.
    """
    stats_with_ids = stats.filter(is_filled("player_id")).withColumn(
        "player_id", strip("player_id")
    )
    candidates = checkpoint(
        _with_name_key(stats_with_ids).select(
            "name_key", "position", "recent_team", "player_id"
        )
    )
    ambiguous_keys = Lookup(
        candidates.groupBy("name_key")
        .agg(F.count_distinct("player_id").alias("candidate_count"))
        .filter(F.col("candidate_count") > 1)
    )
    ambiguous_candidates = checkpoint(
        ambiguous_keys.attach(candidates, "name_key", "left_semi")
    )
    min_id_lookup = Lookup(
        explode_join_keys(ambiguous_candidates, "recent_team")
        .groupBy("name_key", "agreement")
        .agg(F.min("player_id").alias("player_id"))
    )
    exploded_signings = explode_join_keys(
        ambiguous_keys.attach(_with_name_key(signings), "name_key", "inner"), "old_team"
    )
    matches = min_id_lookup.attach(
        exploded_signings, ["name_key", "agreement"], "inner"
    ).select(
        *SIGNING_COLUMNS,
        "candidate_count",
        "player_id",
        F.col("agreement.team").isNotNull().alias("team_agrees"),
        F.col("agreement.position").isNotNull().alias("position_agrees"),
    )
    return first_per_key(
        matches, SIGNING_COLUMNS, [~F.col("team_agrees"), ~F.col("position_agrees")]
    )


def explode_join_keys(df: DataFrame, team_col: str) -> DataFrame:
    """Four copies of each row, whose ``agreement`` holds its team and position, either of them, or neither."""
    wildcard = F.lit(None).cast("string")
    join_keys = (
        F.struct(team_value.alias("team"), position_value.alias("position"))
        for team_value in (F.col(team_col), wildcard)
        for position_value in (F.col("position"), wildcard)
    )
    return df.withColumn("agreement", F.explode(F.array(*join_keys)))


def _with_name_key(df: DataFrame) -> DataFrame:
    return df.withColumn("name_key", non_empty_key("player_name"))
