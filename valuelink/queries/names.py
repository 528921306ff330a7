"""Name matching and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from valuelink.functions.dates import month_end
from valuelink.jobs.extract import (
    extract_contracts,
    extract_signings,
    extract_stats,
    extract_totals,
    extract_transactions,
)
from valuelink.jobs.registry import update_registry
from valuelink.jobs.reviews import apply_reviews
from valuelink.operators.lookup import Lookup
from valuelink.operators.similarity_join import find_similar_keys
from valuelink.plans import free_agency, linking, match_tuning, matching, statistics
from valuelink.plans.contracts import CONTRACT_COLUMNS, attach_terms
from valuelink.session import scratch_path
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.inputs import Inputs

# Manual reviews cover weaker matches, so only near-identical names need to match automatically.
REVIEW_SETTINGS = Settings(threshold=95)


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name in the stats and the financials sheet with its normalized join key."""
    inputs = Inputs(spark, data_dir)
    return linking.distinct_spellings(inputs.weekly, inputs.sheet)


def name_lookup(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Build the lookup table from name key to stats name."""
    return matching.build_name_lookup(
        extract_totals(Inputs(spark, data_dir), Settings(season))
    )


def duplicate_names(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Find duplicate names in the stats, with ID and team counts to distinguish name collisions from trades."""
    return matching.find_duplicate_names(
        extract_totals(Inputs(spark, data_dir), Settings(season))
    )


def collapse_duplicate_names(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Aggregate the stats to one row per name, so that joining on name cannot duplicate contracts."""
    inputs = Inputs(spark, data_dir)
    return matching.aggregate_by_name(
        statistics.player_stats(inputs.weekly, inputs.plays, season)
    )


def resolve_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each name in the month's signings to a stats name by exact key, falling back to the best fuzzy match."""
    inputs = Inputs(spark, data_dir)
    signings = extract_signings(inputs, settings.signing_month)
    return matching.resolve_names(
        signings, _build_lookup(inputs, settings), settings.threshold
    )


def unmatched_best_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest stats name and its score for each signed player's name below the match threshold."""
    inputs = Inputs(spark, data_dir)
    signings = extract_signings(inputs, settings.signing_month)
    return matching.best_candidates_for_unmatched(
        signings, _build_lookup(inputs, settings), settings.threshold
    )


def borderline_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contracts with a borderline match score for manual review."""
    inputs = Inputs(spark, data_dir)
    contracts, _ = extract_contracts(inputs, settings.signing_month)
    index = matching.NameIndex(Lookup(_build_lookup(inputs, settings)))
    return matching.filter_borderline_matches(
        index.match(contracts, settings.threshold)
    )


def apply_match_reviews(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = REVIEW_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Match signed players' names with manual reviews applied, and queue undecided matches under ``output``."""
    return apply_reviews(
        Inputs(spark, data_dir), settings, output or scratch_path(spark, "reviews")
    )


def match_review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 10% sample of fuzzy matches, stratified by score, for manual review."""
    return match_tuning.sample_matches_for_review(
        resolve_names(spark, data_dir, settings), seed=seed
    )


def backfill_player_id(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill player IDs on the month's contracts by exact match on the raw name."""
    inputs = Inputs(spark, data_dir)
    contracts = attach_terms(
        extract_signings(inputs, settings.signing_month), inputs.sheet
    ).select(*CONTRACT_COLUMNS)
    return matching.backfill_player_id(contracts, extract_totals(inputs, settings))


def resolve_namesakes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Where a signed name fits several players, the likeliest by former team and position."""
    inputs = Inputs(spark, data_dir)
    signings = extract_signings(inputs, settings.signing_month)
    return linking.disambiguate_signings(signings, extract_totals(inputs, settings))


def recover_financials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match financials sheet rows to signings that lack contract terms because of a spelling mismatch."""
    inputs = Inputs(spark, data_dir)
    return linking.recover_contract_terms(
        extract_signings(inputs, settings.signing_month),
        inputs.sheet,
        settings.threshold,
    )


def one_to_one_name_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match signed players' names to stats names one-to-one, so that no player is matched twice."""
    inputs = Inputs(spark, data_dir)
    signing_keys = linking.distinct_keys(
        extract_signings(inputs, settings.signing_month), "player_name"
    )
    stats_keys = linking.distinct_keys(extract_totals(inputs, settings), "player_name")
    return linking.match_one_to_one(signing_keys, stats_keys, settings.threshold)


def name_variant_clusters(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULTS.threshold
) -> DataFrame:
    """Cluster name variants from the stats and the financials sheet into connected components of fuzzy matches."""
    return linking.cluster_spellings(
        linking.distinct_keys(name_keys(spark, data_dir), "raw_name"), threshold
    )


def approx_name_matches(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULTS.threshold
) -> DataFrame:
    """Find similar but non-identical name key pairs between the feed and the stats.

    Callers tolerate a few false negatives, but the signature join is fast enough to find every pair.
    """
    inputs = Inputs(spark, data_dir)
    feed_keys = linking.distinct_keys(extract_transactions(inputs), "player_name")
    pairs = find_similar_keys(
        feed_keys,
        linking.distinct_keys(inputs.weekly, "player_display_name"),
        threshold,
    )
    return (
        pairs.filter("left_key != right_key")
        .drop("ratio")
        .toDF("feed_key", "stats_key", "score")
    )


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review pair's similarity from 0 to 100, ignoring token order, case, punctuation and suffixes."""
    return match_tuning.score_pairs(Inputs(spark, data_dir).reviews).select(
        "review_id", "ratio", "score"
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the manual review labels at each threshold, to tune the default."""
    return match_tuning.threshold_sweep(Inputs(spark, data_dir).reviews)


def unsigned_free_agents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return released players who are still unsigned at month end, with their efficiency metrics."""
    inputs = Inputs(spark, data_dir)
    stats = extract_stats(inputs, settings)
    return free_agency.find_unsigned_players(
        extract_transactions(inputs), stats, month_end(settings.signing_month)
    )


def player_identity_registry(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULTS.threshold,
    output: str | None = None,
) -> DataFrame:
    """Resolve each player mention in the stats, feed and financials sheet to an identity, with match evidence.

    Runs with the same ``output`` share one registry, so IDs are stable across them.
    """
    return update_registry(
        Inputs(spark, data_dir), output or scratch_path(spark, "registry"), threshold
    )


def _build_lookup(inputs: Inputs, settings: Settings) -> DataFrame:
    return matching.build_name_lookup(extract_totals(inputs, settings))
