"""Jobs that extract statistics and contracts from the raw inputs for name matching."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.plans.contracts import (
    SIGNING_CODES,
    aav_count_aggregates,
    attach_terms,
    get_distinct_signings,
)
from valuelink.plans.statistics import player_stats, season_totals, with_full_names
from valuelink.session import checkpoint_with_metrics
from valuelink.settings import Settings
from valuelink.sources.feed import flatten_pages, parse_pages
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine

log = logging.getLogger(__name__)


def filter_season_type(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter weekly rows or plays to the configured ``season_type``, if one is set."""
    return (
        df.filter(F.col("season_type") == settings.season_type)
        if settings.season_type
        else df
    )


def extract_totals(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return season totals with full player names, excluding the metrics derived from play-by-play data."""
    return with_full_names(
        season_totals(filter_season_type(inputs.weekly, settings), settings.season)
    )


def extract_stats(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return player statistics for the configured season."""
    weekly, plays = (
        filter_season_type(df, settings) for df in (inputs.weekly, inputs.plays)
    )
    return player_stats(weekly, plays, settings.season)


def extract_transactions(
    inputs: Inputs,
    month: date | None = None,
    quarantine: Quarantine | None = None,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the transactions for one month or the whole feed, optionally filtered to ``codes``.

    Malformed pages are skipped, and written to ``quarantine`` if one is given.
    """
    if quarantine:
        return quarantine.screen_pages(inputs.pages(month), codes)
    transactions = flatten_pages(parse_pages(inputs.pages(month)))
    return (
        transactions.filter(F.col("transaction_code").isin(*codes))
        if codes
        else transactions
    )


def extract_signings(
    inputs: Inputs, month: date | None = None, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the distinct signings for one month or the whole feed."""
    return get_distinct_signings(
        extract_transactions(inputs, month, quarantine, SIGNING_CODES)
    )


def extract_contracts(
    inputs: Inputs, month: date, quarantine: Quarantine | None = None
) -> tuple[DataFrame, int]:
    """Return the month's checkpointed contracts and their row count."""
    signings = extract_signings(inputs, month, quarantine)
    contracts, counts = checkpoint_with_metrics(
        attach_terms(signings, inputs.sheet), **aav_count_aggregates()
    )
    log.info(
        "%s has %d contracts, %d with an AAV",
        f"{month:%B %Y}",
        counts["contract_count"],
        counts["with_aav"],
    )
    return contracts, counts["contract_count"]
