"""Match contracts to statistics by player name, since the feed has no player ids."""

import logging
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import field_to_column
from valuelink.functions.text import name_key
from valuelink.operators.lookup import Lookup
from valuelink.operators.nearest_key import best_per_left_key, find_nearest_keys
from valuelink.operators.similarity_join import sign_distinct, join_signature_indexes
from valuelink.plans.statistics import stats_order_columns
from valuelink.schemas import numeric_fields, quoted, require_columns
from valuelink.session import checkpoint, run_concurrently

log = logging.getLogger(__name__)

# Scores in this range are close enough to the usual threshold to need manual review, whichever threshold is used.
BORDERLINE_SCORES = (85, 92)

# Below this threshold, so many pairs qualify that a nearest-key search is cheaper than a full similarity join.
_LOWEST_JOIN_THRESHOLD = 78


class NameIndex:
    """Index of statistics names whose rows and signatures are materialised once and reused across contract batches.

    ``entries`` has one row per ``name_key``, with its ``stats_name`` and any statistics columns listed in ``figures``.
    """

    def __init__(self, entries: Lookup, figures: list[str] | None = None) -> None:
        self.entries = entries
        self.figures = figures or []
        self._signed = cache(partial(sign_distinct, entries.stored))

    def match(
        self, rows: DataFrame, threshold: int, score_misses: bool = False
    ) -> DataFrame:
        """Match each row on ``player_name`` and add the match details and statistics; all null if unmatched.

        An equal key is an ``exact`` match. Otherwise the most similar key is a ``fuzzy`` match if it scores at
        least ``threshold``. ``candidate`` holds the best key's name and score, even for an unmatched row, provided
        it reaches the lowest borderline score. With ``score_misses``, it is populated regardless of score.
        """
        keyed = rows.select(
            F.struct("*").alias("_row"), name_key("player_name").alias("name_key")
        )
        unmatched_keys = (
            keyed.select("name_key")
            .distinct()
            .join(self.entries.rows, "name_key", "left_anti")
        )
        if threshold >= _LOWEST_JOIN_THRESHOLD and not score_misses:
            min_score = min(threshold, BORDERLINE_SCORES[0])
            signature_tasks = (
                partial(sign_distinct, unmatched_keys, min_score),
                partial(self._signed, min_score),
            )
            best_matches = best_per_left_key(
                join_signature_indexes(
                    *run_concurrently(rows.sparkSession, *signature_tasks)
                )
            )
        else:
            best_matches = find_nearest_keys(
                unmatched_keys,
                self.entries.stored,
                threshold=0 if score_misses else threshold,
            )
        fuzzy_lookup = Lookup(
            best_matches.select(
                F.col("left_key").alias("name_key"),
                "right_key",
                F.col("score").alias("_score"),
            )
        )
        rekeyed = fuzzy_lookup.attach(keyed, "name_key").withColumn(
            "name_key", F.coalesce("right_key", "name_key")
        )

        name = F.col("stats_name")
        score = F.coalesce("_score", F.lit(100))
        is_match = name.isNotNull() & (score >= threshold)
        return self.entries.attach(rekeyed.drop("right_key"), "name_key").select(
            "_row.*",
            F.when(is_match, name).alias("matched_name"),
            F.when(is_match, score).alias("match_score"),
            F.when(
                is_match, F.when(F.col("_score").isNull(), "exact").otherwise("fuzzy")
            ).alias("match_method"),
            F.when(
                name.isNotNull(), F.struct(name.alias("name"), score.alias("score"))
            ).alias("candidate"),
            *(
                F.when(is_match, F.col(quoted(column))).alias(column)
                for column in self.figures
            ),
        )


def index_names(stats: DataFrame) -> NameIndex:
    """Build a name index with all statistics columns, logging a warning if rows that share a name are averaged."""
    require_columns(stats, ["player_name"], "the statistics table")
    stats_cols = [column for column in stats.columns if column != "player_name"]
    stats_by_name = aggregate_by_name(
        stats,
        F.count("*").alias("_rows"),
        F.max(F.struct(*stats_order_columns(stats))).alias("_last"),
    )
    entry = F.struct(F.col("player_name").alias("stats_name"), *map(quoted, stats_cols))
    duplicate_name = F.when(F.col("_rows") > 1, F.col("player_name"))
    entries = Lookup(
        stats_by_name.filter(F.col("player_name").isNotNull())
        .groupBy(name_key("player_name").alias("name_key"))
        .agg(
            F.max_by(entry, "_last").alias("entry"),
            F.count(duplicate_name).alias("_shared"),
            F.min(duplicate_name).alias("_example"),
        )
        .select("name_key", "entry.*", "_shared", "_example"),
        count=F.sum("_shared"),
        example=F.min("_example"),
    )
    if (duplicate_metrics := entries.measured)["count"]:
        log.warning(
            "%(count)d names, such as %(example)r, stand on several statistics rows and are averaged",
            duplicate_metrics,
        )
    return NameIndex(entries, stats_cols)


def build_name_lookup(stats: DataFrame) -> DataFrame:
    """Map each ``name_key`` to its ``stats_name`` and its number of ``spellings``.

    When several names share a key, the name from the last statistics row is used.
    """
    return (
        stats.filter(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(F.max(F.struct(*stats_order_columns(stats))).alias("last_row"))
        .groupBy(name_key("player_name").alias("name_key"))
        .agg(
            F.max_by("player_name", "last_row").alias("stats_name"),
            F.count("*").alias("spellings"),
        )
    )


def resolve_names(named: DataFrame, lookup: DataFrame, threshold: int) -> DataFrame:
    """Look up the ``matched_name``, ``match_score`` and ``match_method`` for each distinct ``player_name``."""
    names, index = _prepare_match_inputs(named.select("player_name").distinct(), lookup)
    return index.match(names, threshold).drop("candidate")


def best_candidates_for_unmatched(
    signings: DataFrame, lookup: DataFrame, threshold: int
) -> DataFrame:
    """Return the nearest statistics name, its score and the signing count for each unmatched name."""
    signing_counts = signings.groupBy("player_name").agg(
        F.count("*").alias("signing_count")
    )
    names, index = _prepare_match_inputs(signing_counts, lookup)
    unmatched = index.match(names, threshold, score_misses=True).filter(
        F.col("match_method").isNull()
    )
    candidate_cols = (
        F.col("candidate.name").alias("best_candidate"),
        F.col("candidate.score").alias("best_score"),
    )
    return unmatched.select("player_name", *candidate_cols, "signing_count")


def find_duplicate_names(stats: DataFrame) -> DataFrame:
    """Return names on multiple statistics rows. Multiple ids indicate different players; multiple teams, a trade."""
    return (
        stats.groupBy("player_name")
        .agg(
            F.count("*").alias("stats_rows"),
            F.count_distinct("player_id").alias("id_count"),
            F.count_distinct("recent_team").alias("team_count"),
        )
        .filter(F.col("stats_rows") > 1)
    )


def aggregate_by_name(stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate rows by name, taking the mean of numeric columns and the first non-null value of the others.

    ``extra_aggs`` are evaluated in the same pass.
    """
    sort_key = F.struct(*stats_order_columns(stats))
    numeric = numeric_fields(stats)

    def aggregate_column(column: Column, is_numeric: bool) -> Column:
        return (
            F.avg(column.cast("double"))
            if is_numeric
            else F.min_by(column, F.when(column.isNotNull(), sort_key))
        )

    value_fields = [field for field in stats.schema if field.name != "player_name"]
    aggs = [
        aggregate_column(field_to_column(field), field in numeric).alias(field.name)
        for field in value_fields
    ]
    return stats.groupBy("player_name").agg(*aggs, *extra_aggs)


def match_contracts(
    contracts: DataFrame, index: NameIndex, threshold: int, score_misses: bool = False
) -> DataFrame:
    """Return one row per contract with its match details and statistics, which are null if unmatched.

    Columns present on both sides are suffixed with ``_x`` for the contract and ``_y`` for the statistics.
    ``contracts`` is read twice, so checkpoint it first.
    """
    require_columns(contracts, ["player_name"], "the contracts table")
    shared_cols = set(contracts.columns) & set(index.figures)
    matched = index.match(
        contracts.withColumnsRenamed({column: f"{column}_x" for column in shared_cols}),
        threshold,
        score_misses,
    )
    return matched.withColumnsRenamed({column: f"{column}_y" for column in shared_cols})


def match_counts() -> dict[str, Column]:
    """Return aggregate expressions that count contracts by match method."""
    method = F.col("match_method")
    return {
        "exact_rows": F.count_if(method == "exact"),
        "fuzzy_rows": F.count_if(method == "fuzzy"),
        "unmatched_rows": F.count_if(method.isNull()),
        "total_rows": F.count("*"),
    }


def filter_borderline_matches(
    matched: DataFrame, scores: tuple[int, int] = BORDERLINE_SCORES
) -> DataFrame:
    """Return contracts whose best candidate needs manual review. ``match_method`` is null below the threshold."""
    name = F.col("candidate.name")
    score = F.col("candidate.score")
    return matched.filter(score.between(*scores)).select(
        "player_name",
        name.alias("matched_name"),
        score.alias("match_score"),
        "match_method",
        "new_team",
        "aav_m",
    )


def misses(matched: DataFrame, threshold: int) -> DataFrame:
    """Return each unmatched name with its contract count, best candidate and the ``threshold`` it failed to reach."""
    candidate_cols = (
        F.col("candidate.name").alias("candidate_name"),
        F.col("candidate.score").alias("match_score"),
    )
    by_name = matched.filter(F.col("match_method").isNull()).groupBy(
        "player_name", *candidate_cols
    )
    return by_name.agg(
        F.lit(threshold).alias("threshold"), F.count("*").alias("contract_count")
    )


def backfill_player_id(contracts: DataFrame, stats: DataFrame) -> DataFrame:
    """Fill each missing ``player_id`` with the smallest statistics id that has exactly the same ``player_name``."""
    id_lookup = Lookup(
        stats.groupBy("player_name").agg(F.min("player_id").alias("id_by_name"))
    )
    existing_id = (
        F.col("player_id") if "player_id" in contracts.columns else F.lit(None)
    )
    joined = id_lookup.attach(contracts, "player_name")
    return joined.withColumn("player_id", F.coalesce(existing_id, "id_by_name")).drop(
        "id_by_name"
    )


def _prepare_match_inputs(
    names: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, NameIndex]:
    names, entries = run_concurrently(
        names.sparkSession, partial(checkpoint, names), partial(Lookup, lookup)
    )
    return names, NameIndex(entries)
