"""Job that applies manual review decisions to a month's name matches and queues the unresolved ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.jobs.extract import extract_signings, extract_totals
from valuelink.plans.matching import build_name_lookup
from valuelink.plans.reviews import STATUSES, match_with_reviews
from valuelink.session import checkpoint_with_metrics
from valuelink.settings import Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def apply_reviews(inputs: Inputs, settings: Settings, output: str) -> DataFrame:
    """Return the reviewed match for each signed name and overwrite ``<output>/review_queue`` with the pending ones."""
    signings = extract_signings(inputs, settings.signing_month)
    lookup = build_name_lookup(extract_totals(inputs, settings))
    matches, status_counts = checkpoint_with_metrics(
        match_with_reviews(signings, lookup, inputs.reviews, settings.threshold),
        **{status: F.count_if(F.col("status") == status) for status in STATUSES},
    )
    review_queue = SnapshotTable(inputs.spark, f"{output}/review_queue")
    review_queue.replace(matches.filter("needs_review").drop("needs_review"))
    log.info(
        "Names: %s",
        ", ".join(f"{status} {status_counts[status]}" for status in STATUSES),
    )
    log.info("Those that need a verdict are in %s", review_queue.path)
    return matches
