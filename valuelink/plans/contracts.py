"""Build contracts by joining signings from the feed with terms from the financials sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.text import normalise_sheet_name
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import top_rows
from valuelink.session import checkpoint
from valuelink.sources.sheet import TERMS

# Transaction codes: signed, re-signed and released.
SIGNING_CODES = ("SGN", "RSGN")
RELEASE_CODE = "REL"

SIGNING_COLUMNS = ("player_name", "position", "old_team", "new_team", "signed_date")
CONTRACT_COLUMNS = (*SIGNING_COLUMNS, *TERMS)

FEED_ORDER = ("feed_date", "doc_id", "player_pos", "txn_pos")
CONTRACT_ORDER = ("feed_order", "line_no")

_LINES_PER_CHUNK = 20_000
_HOT_NAME_LINE_THRESHOLD = 100


def filter_signings(
    transactions_df: DataFrame, codes: Sequence[str] = SIGNING_CODES
) -> DataFrame:
    """Filter transactions to signings, using the feed date as ``signed_date``."""
    return transactions_df.filter(F.col("transaction_code").isin(*codes)).withColumn(
        "signed_date", F.col("feed_date")
    )


def get_distinct_signings(
    transactions_df: DataFrame, codes: Sequence[str] = SIGNING_CODES
) -> DataFrame:
    """Deduplicate signings, recording the first occurrence in ``feed_order``. Repeats on other dates are kept."""
    first_occurrence = F.min(F.struct(*FEED_ORDER)).alias("feed_order")
    return (
        filter_signings(transactions_df, codes)
        .groupBy(*SIGNING_COLUMNS)
        .agg(first_occurrence)
    )


class SheetIndex:
    """Lookup over the sheet's lines, materialised once and reused across batches of signings.

    A small sheet is broadcast. Otherwise both sides are shuffled, and a signing whose name is a hot key in the sheet
    is joined first to the chunks containing that name, then to the lines in each chunk. The joins are salted, so a
    hot name is spread over many tasks whether the skew is in the feed, the sheet or both.
    """

    def __init__(self, sheet: DataFrame) -> None:
        self._lines = Lookup(
            sheet.filter(F.col("join_key").isNotNull()).select(
                "join_key", "line_no", *TERMS
            )
        )
        self._stretches = None
        if self._lines.is_small:
            return
        counts_df = self._lines.stored.groupBy("join_key").count()
        hot_names = Lookup(
            counts_df.filter(F.col("count") >= _HOT_NAME_LINE_THRESHOLD),
            names=F.count("*"),
        )
        if hot_names.measured["names"]:
            chunk_id = F.when(F.col("count").isNull(), 0).otherwise(
                F.floor(F.col("line_no") / _LINES_PER_CHUNK)
            )
            chunked_df = hot_names.attach(self._lines.stored, "join_key").withColumn(
                "stretch", chunk_id
            )
            self._lines = Lookup(chunked_df.drop("count"))
            self._stretches = Lookup(
                chunked_df.dropna(subset="count")
                .select("join_key", "stretch")
                .distinct()
            )

    def attach_terms(self, signings_df: DataFrame) -> DataFrame:
        """Left join signings to the sheet by name, giving one contract per matching line or one with null terms."""
        keyed_df = signings_df.withColumn(
            "join_key", normalise_sheet_name("player_name")
        )
        join_keys = ["join_key"]
        if self._stretches is not None:
            keyed_df = self._stretches.attach(keyed_df, join_keys).fillna(
                {"stretch": 0}
            )
            join_keys = [*join_keys, "stretch"]
        return self._lines.attach(
            keyed_df if self._lines.is_small else checkpoint(keyed_df), join_keys
        ).drop(*join_keys)


def attach_terms(signings_df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Run ``SheetIndex.attach_terms`` for a single batch of signings."""
    return SheetIndex(sheet).attach_terms(signings_df)


def aav_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count contracts with and without an average annual value (AAV)."""
    return {
        "contract_count": F.count("*"),
        "with_aav": F.count("aav_m"),
        "without_aav": F.count_if(F.col("aav_m").isNull()),
    }


def compute_aav_coverage(contracts_df: DataFrame) -> DataFrame:
    """Return a single row with the counts from ``aav_count_aggregates``."""
    return contracts_df.agg(
        *(agg_expr.alias(name) for name, agg_expr in aav_count_aggregates().items())
    )


def get_first_contracts(contracts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` contracts in feed order, numbered by ``row_no``."""
    return top_rows(contracts_df, CONTRACT_ORDER, limit, "row_no").select(
        "row_no", *CONTRACT_COLUMNS
    )
