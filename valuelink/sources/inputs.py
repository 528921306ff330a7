"""Path resolution and lazy loading for the input tables."""

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from valuelink import schemas
from valuelink.sources.feed import read_feed
from valuelink.sources.parquet import read_parquet
from valuelink.sources.sheet import read_sheet

_REQUIRED_WEEKLY = ("player_id", "player_name", "season")
_REQUIRED_PLAYS = (
    "season",
    "play_type",
    "epa",
    "passer_player_id",
    "rusher_player_id",
    "receiver_player_id",
)


@dataclass
class Inputs:
    """Lazily reads each input from ``<folder>/<table>.parquet``, unless ``locations`` overrides the path."""

    spark: SparkSession
    folder: str
    locations: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return self.locations.get(table, f"{self.folder}/{table}.parquet")

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly player statistics, including every published version."""
        return read_parquet(
            self.spark,
            self.path("weekly_stats"),
            schemas.WEEKLY_STATS,
            _REQUIRED_WEEKLY,
        )

    @cached_property
    def plays(self) -> DataFrame:
        """Play-by-play records before deduplication."""
        return read_parquet(
            self.spark, self.path("play_by_play"), schemas.PLAYS, _REQUIRED_PLAYS
        )

    @cached_property
    def sheet(self) -> DataFrame:
        """The financials sheet, or an empty DataFrame if it is missing."""
        return read_sheet(self.spark, self.path("financials"))

    @cached_property
    def reviews(self) -> DataFrame:
        """Name pairs submitted for manual review."""
        return read_parquet(self.spark, self.path("name_reviews"), schemas.NAME_REVIEWS)

    def pages(self, month: date | None = None) -> DataFrame:
        """Read feed pages, optionally filtered to one month."""
        return read_feed(self.spark, self.path("transaction_feed"), month)

    def stored(self, table: str) -> DataFrame:
        """Read a star schema table written by a previous load."""
        return read_parquet(self.spark, self.path(table), schemas.STAR_SCHEMAS[table])
