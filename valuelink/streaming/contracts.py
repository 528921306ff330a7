"""Incrementally update the contract fact table from feed pages instead of reprocessing the whole month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.dates import in_month
from valuelink.jobs.extract import extract_stats
from valuelink.jobs.ranking import build_stats_index
from valuelink.jobs.refresh import Warehouse, screen
from valuelink.plans.contracts import SheetIndex, get_distinct_signings
from valuelink.plans.matching import match_contracts
from valuelink.plans.star import (
    accepted_rows,
    build_contract_batch,
    build_player_id_lookup,
    select_load_columns,
)
from valuelink.plans.valuation import with_value
from valuelink.schemas import FACT_CONTRACTS
from valuelink.session import checkpoint, checkpoint_with_metrics, run_concurrently
from valuelink.settings import Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.tables import KeyedTable
from valuelink.streaming.feed import FeedStream


class ContractStream(FeedStream):
    """Matches, values and upserts the signing month's contracts into a copy of the warehouse's fact table.

    The warehouse at ``path`` rewrites whole tables, which is too expensive per batch, so the fact table is copied on
    the first run and batches append to the copy. Statistics and the sheet are read from ``inputs`` once, at
    initialization, when the player dimension is also refreshed. The job tracks each player's earliest contract so far
    and its feed order, so a late-arriving page can replace a contract written by this stream but a later signing cannot.
    """

    def __init__(self, inputs: Inputs, path: str, settings: Settings) -> None:
        super().__init__(inputs.spark, path)
        self.settings = settings
        self.warehouse = Warehouse(self.spark, path)
        self.warehouse.create_missing()
        month = settings.signing_month
        self.earliest = KeyedTable(
            self.spark, f"{path}/earliest_contracts/{month:%Y-%m}", ["player_id"]
        )
        self.fact = KeyedTable(
            self.spark,
            f"{path}/streamed_contracts/{month:%Y-%m}",
            ["player_id"],
            FACT_CONTRACTS,
        )
        if not self.fact.exists():
            self.fact.upsert(self.warehouse.read("fact_contracts"))
        stats_df = checkpoint(select_load_columns(extract_stats(inputs, settings)))
        self.sheet, self.index, _ = run_concurrently(
            self.spark,
            lambda: SheetIndex(inputs.sheet),
            lambda: build_stats_index(stats_df),
            lambda: self.warehouse.load_players(stats_df),
        )
        self.players = build_player_id_lookup(self.warehouse.read("dim_players"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to the signing month so that pages from other months are never parsed."""
        return stream_df.filter(in_month("feed_date", self.settings.signing_month))

    def apply_transactions(self, transactions_df: DataFrame) -> None:
        """Match only the names in this batch and upsert only the contracts that it changes."""
        contracts_df = checkpoint(
            self.sheet.attach_terms(get_distinct_signings(transactions_df))
        )
        if contracts_df.isEmpty():
            return
        valued_df = with_value(
            match_contracts(contracts_df, self.index, self.settings.threshold)
        )
        batch_df = build_contract_batch(valued_df, self.players)
        validated = screen({"fact_contracts": batch_df}, self.quarantine)[
            "fact_contracts"
        ]
        if not validated.measured["sound"]:
            return
        incoming_df = accepted_rows(validated.stored)
        if self.earliest.exists():
            existing_df = validated.attach(
                self.earliest.read(), "player_id", "left_semi"
            )
            existing_order_df = existing_df.select(
                F.col("player_id").alias("stored_id"),
                F.col("contract_order").alias("stored_order"),
            )
            # The comparison is strict so that a batch interrupted between the two upserts repeats both on replay.
            has_earlier = (F.col("stored_id") == F.col("player_id")) & (
                F.col("stored_order") < F.col("contract_order")
            )
            incoming_df = incoming_df.join(existing_order_df, has_earlier, "left_anti")
        changes_df, metrics = checkpoint_with_metrics(incoming_df, rows=F.count("*"))
        if metrics["rows"]:
            self.earliest.upsert(changes_df)
            self.fact.upsert(changes_df)

    def read(self) -> DataFrame:
        """Return this stream's copy of the contract fact table."""
        return self.fact.read()
