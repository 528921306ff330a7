"""The ranking job: extract statistics and contracts, match them by name, and value every contract."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.text import is_filled
from valuelink.jobs.checks import DataQualityError, assert_no_violations
from valuelink.jobs.extract import extract_contracts, extract_stats
from valuelink.plans.matching import (
    NameIndex,
    filter_borderline_matches,
    index_names,
    match_contracts,
    match_counts,
    misses,
)
from valuelink.plans.star import select_load_columns
from valuelink.plans.statistics import stats_order_columns
from valuelink.plans.valuation import (
    top_contracts_by_value,
    is_metric_unexpectedly_null,
    ranked_report,
    tier_counts,
    with_value,
)
from valuelink.session import checkpoint, checkpoint_with_metrics, run_concurrently
from valuelink.settings import Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

# The statistics columns joined to valued contracts by default.
VALUE_METRICS = ("plays", "epa_total", "epa_per_play")


@dataclass(frozen=True)
class Valuation:
    """The results of one valuation run.

    Attributes:
        stats: The season's player statistics.
        valued: Every contract with its match, statistics, value metric and tier; checkpointed.
        contract_rows: The number of contracts before matching.
        rows_without_id: The number of contracts with no player id after matching.
    """

    stats: DataFrame
    valued: DataFrame
    contract_rows: int
    rows_without_id: int


def build_stats_index(
    stats: DataFrame, figures: Sequence[str] | None = VALUE_METRICS
) -> NameIndex:
    """Index statistics by name, keeping the player identity columns and ``figures`` (all columns if None)."""
    return index_names(
        stats
        if figures is None
        else stats.select(*stats_order_columns(stats), *figures)
    )


def value_signings(
    inputs: Inputs,
    settings: Settings,
    quarantine: Quarantine | None = None,
    figures: Sequence[str] | None = VALUE_METRICS,
    for_load: bool = False,
    score_misses: bool = False,
) -> Valuation:
    """Value the month's contracts, and log the counts per match method and tier.

    ``for_load`` checkpoints the statistics columns that a star schema load will reuse, and
    ``score_misses`` also finds the best candidate for unmatched names.

    Fails if matching drops or duplicates contracts, or if a contract with an EPA and a non-zero AAV has a null metric.
    """

    def prepare_stats() -> tuple[DataFrame, NameIndex]:
        stats = extract_stats(inputs, settings)
        if for_load:
            stats = checkpoint(select_load_columns(stats))
        return stats, build_stats_index(stats, figures)

    (stats, index), (contracts, contract_rows) = run_concurrently(
        inputs.spark,
        prepare_stats,
        lambda: extract_contracts(inputs, settings.signing_month, quarantine),
    )
    match_aggs = match_counts()
    tier_aggs = tier_counts()
    valued, counts = checkpoint_with_metrics(
        with_value(match_contracts(contracts, index, settings.threshold, score_misses)),
        lost=F.count_if(is_metric_unexpectedly_null()),
        without_id=F.count_if(~is_filled("player_id")),
        **match_aggs,
        **tier_aggs,
    )
    if counts["total_rows"] != contract_rows:
        raise DataQualityError(
            f"matching turned {contract_rows} contracts into {counts['total_rows']}"
        )
    if counts["lost"]:
        violations = valued.filter(is_metric_unexpectedly_null()).select(
            "player_name", "epa_per_play", "aav_m"
        )
        assert_no_violations(violations, "an EPA and a non-zero AAV gave no metric")
    for title, names in (("Matches", match_aggs), ("Tiers", tier_aggs)):
        log.info("%s: %s", title, ", ".join(f"{name} {counts[name]}" for name in names))
    return Valuation(stats, valued, contract_rows, counts["without_id"])


def rank_signings(
    inputs: Inputs, settings: Settings, output: str, count: int = 10
) -> DataFrame:
    """Return the month's best-value contracts, and write borderline matches under ``output`` for manual review."""
    valued = value_signings(
        inputs, settings, Quarantine(inputs.spark, f"{output}/quarantine")
    ).valued
    review_table = SnapshotTable(inputs.spark, f"{output}/borderline_matches")
    review_table.replace(filter_borderline_matches(valued))
    log.info("Borderline matches are listed in %s", review_table.path)
    return top_contracts_by_value(valued, count)


def report_signings(inputs: Inputs, settings: Settings, output: str) -> DataFrame:
    """Write and return the month's valued and ranked contracts, with the best match score even for unmatched ones.

    Alongside ``value_report``, writes ``missed_names``: each unmatched name with its best candidate and the threshold.
    """
    quarantine = Quarantine(inputs.spark, f"{output}/quarantine")
    valued = value_signings(inputs, settings, quarantine, score_misses=True).valued
    report, unmatched = (
        SnapshotTable(inputs.spark, f"{output}/{name}")
        for name in ("value_report", "missed_names")
    )
    run_concurrently(
        inputs.spark,
        lambda: report.replace(ranked_report(valued)),
        lambda: unmatched.replace(misses(valued, settings.threshold)),
    )
    log.info(
        "Names below the threshold of %d are listed in %s",
        settings.threshold,
        unmatched.path,
    )
    return report.read()
