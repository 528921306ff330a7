"""Quarantine invalid input so that it does not fail the job or get silently dropped."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.schemas import BIGINT, DATE, STRING, columns
from valuelink.session import checkpoint_with_metrics
from valuelink.sources.feed import (
    filter_transactions,
    parse_pages,
    flatten_pages_outer,
    unreadable_pages,
)
from valuelink.sources.tables import AppendTable

log = logging.getLogger(__name__)

UNREADABLE_PAGES = columns(doc_id=BIGINT, feed_date=DATE, body=STRING)
REJECTED_ROWS = columns(
    table_name=STRING, player_id=STRING, reason=STRING, row_json=STRING
)


class Quarantine:
    """Two tables under one folder: unreadable feed pages and rejected rows. A rerun adds nothing twice."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pages = AppendTable(spark, f"{path}/unreadable_pages", UNREADABLE_PAGES)
        self.rows = AppendTable(spark, f"{path}/rejected_rows", REJECTED_ROWS)

    def screen_pages(
        self, pages_df: DataFrame, codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse pages once, quarantine malformed ones, and return transactions, optionally filtered by ``codes``."""
        is_malformed = F.col("unreadable_body").isNotNull()
        is_selected = (
            F.col("transaction_code").isin(*codes)
            if codes
            else F.col("txn_pos").isNotNull()
        )
        df = flatten_pages_outer(parse_pages(pages_df)).filter(
            is_selected | is_malformed
        )
        error_date = F.when(is_malformed, F.col("feed_date"))
        df, metrics = checkpoint_with_metrics(
            df,
            count=F.count(error_date),
            first=F.min(error_date),
            last=F.max(error_date),
        )
        if metrics["count"]:
            existing_df = self.pages.read().filter(
                F.col("feed_date").between(metrics["first"], metrics["last"])
            )
            self.pages.append_new(
                unreadable_pages(df), ["feed_date", "doc_id"], existing_df
            )
            log.warning(
                "%d unreadable feed pages are in %s", metrics["count"], self.pages.path
            )
        return filter_transactions(df)

    def reject(self, rejected_df: DataFrame) -> None:
        """Store rejected rows with their reasons."""
        self.rows.append_new(rejected_df.distinct(), REJECTED_ROWS.names)
