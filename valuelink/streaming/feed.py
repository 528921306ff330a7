"""Streaming jobs that consume feed pages."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.functions.dates import month_start, months_spanned
from valuelink.plans.contracts import (
    RELEASE_CODE,
    SIGNING_COLUMNS,
    SIGNING_CODES,
    get_distinct_signings,
)
from valuelink.plans.free_agency import (
    DAYS_ON_MARKET,
    get_distinct_moves,
    join_releases_to_signings,
)
from valuelink.schemas import BIGINT, BOOLEAN, DATE, FEED_PAGES, INT, STRING, columns
from valuelink.session import checkpoint_with_metrics
from valuelink.sources.feed import DAY_FOLDERS, PAGE_READ_OPTIONS, files_as_pages
from valuelink.sources.folders import Folder
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.tables import AppendTable, SnapshotTable
from valuelink.streaming.base import StreamJob

_SIGNINGS = columns(
    player_name=STRING,
    position=STRING,
    old_team=STRING,
    new_team=STRING,
    signed_date=DATE,
    month=DATE,
)
_WINDOWS = columns(
    new_team=STRING, window_start=DATE, signing_count=BIGINT, kept_count=BIGINT
)
_MOVES = columns(
    name_key=STRING, is_release=BOOLEAN, feed_date=DATE, team=STRING, month=DATE
)
_PAIRS = columns(
    name_key=STRING,
    released_on=DATE,
    released_by=STRING,
    signed_date=DATE,
    new_team=STRING,
    days_unsigned=INT,
    month=DATE,
)


@dataclass(frozen=True)
class _Days:
    """The inclusive date range covered by a batch."""

    first: date
    last: date

    def widened(self, before: int = 0, after: int = 0) -> "_Days":
        return _Days(self.first - timedelta(before), self.last + timedelta(after))

    def hold(self, date_col: str) -> Column:
        return F.col(date_col).between(self.first, self.last)

    def stored_in(self, table: AppendTable, date_col: str) -> DataFrame:
        """Read the rows in this date range from a table partitioned by the month of ``date_col``."""
        return table.read(months_spanned(self.first, self.last)).filter(
            self.hold(date_col)
        )


class FeedStream(StreamJob):
    """Processes feed transactions matching ``codes``. Malformed pages are quarantined without failing the job."""

    input_schema = FEED_PAGES
    codes: tuple[str, ...] = SIGNING_CODES

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def landed_files(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream pages from JSON files if ``input_dir`` has daily subdirectories, and otherwise from Parquet files."""
        if Folder(self.spark, input_dir).contains(DAY_FOLDERS):
            return files_as_pages(
                self._reader(files_per_batch).text(
                    f"{input_dir}/{DAY_FOLDERS}", **PAGE_READ_OPTIONS
                )
            )
        return super().landed_files(input_dir, files_per_batch)

    def apply(self, batch_df: DataFrame) -> None:
        """Parse the pages once and pass their transactions to ``apply_transactions``."""
        self.apply_transactions(self.quarantine.screen_pages(batch_df, self.codes))

    @abstractmethod
    def apply_transactions(self, transactions_df: DataFrame) -> None:
        """Update the tables with one micro-batch of transactions."""


class SigningStream(FeedStream):
    """Appends each distinct signing exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.signings = AppendTable(
            spark, f"{path}/signings", _SIGNINGS, partition_by="month"
        )

    def apply_transactions(self, transactions_df: DataFrame) -> None:
        """Append new signings, deduplicating against existing rows in the same date range."""
        _append_by_month(
            self.signings,
            get_distinct_signings(transactions_df).select(*SIGNING_COLUMNS),
            "signed_date",
        )

    def read(self) -> DataFrame:
        """Return the distinct signings."""
        return self.signings.read().drop("month")


class TeamActivityStream(FeedStream):
    """Counts each team's distinct signings over sliding windows with a one-day slide."""

    def __init__(self, spark: SparkSession, path: str, period_days: int = 7) -> None:
        super().__init__(spark, path)
        self.period_days = period_days
        self.signings = AppendTable(
            spark, f"{path}/team_signings", _SIGNINGS, partition_by="month"
        )
        self.windows = SnapshotTable(spark, f"{path}/team_windows", _WINDOWS)

    def apply_transactions(self, transactions_df: DataFrame) -> None:
        """Recompute the windows that overlap the batch's date range, so late-arriving pages update past windows."""
        signings_df = get_distinct_signings(
            transactions_df.filter(F.col("new_team") != "")
        ).select(*SIGNING_COLUMNS)
        _, date_range = _append_by_month(self.signings, signings_df, "signed_date")
        if date_range is None:
            return
        overlap_days = self.period_days - 1
        is_affected = date_range.widened(before=overlap_days).hold("window_start")
        count_exprs = {
            "signing_count": F.count("*"),
            "kept_count": F.count_if(F.col("old_team") == F.col("new_team")),
        }
        recomputed_df = (
            date_range.widened(overlap_days, overlap_days)
            .stored_in(self.signings, "signed_date")
            .groupBy("new_team", "signed_date")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            .withColumn(
                "window_start",
                F.explode(
                    F.sequence(F.date_sub("signed_date", overlap_days), "signed_date")
                ),
            )
            .groupBy("new_team", "window_start")
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
        )
        self.windows.replace(
            self.windows.read()
            .filter(~is_affected)
            .unionByName(recomputed_df.filter(is_affected))
        )

    def read(self) -> DataFrame:
        """Return one row per team and window with at least one signing."""
        return self.windows.read()


class ReleaseToSigningStream(FeedStream):
    """Joins each release by name to signings within the following ``days``, regardless of arrival order."""

    codes = (*SIGNING_CODES, RELEASE_CODE)

    def __init__(
        self, spark: SparkSession, path: str, days: int = DAYS_ON_MARKET
    ) -> None:
        super().__init__(spark, path)
        self.days = days
        self.moves = AppendTable(spark, f"{path}/moves", _MOVES, partition_by="month")
        self.pairs = AppendTable(
            spark, f"{path}/release_to_signing", _PAIRS, partition_by="month"
        )

    def apply_transactions(self, transactions_df: DataFrame) -> None:
        """Join the batch's releases and signings to stored moves in the surrounding date range and append new pairs."""
        moves_df, date_range = _append_by_month(
            self.moves, get_distinct_moves(transactions_df), "feed_date"
        )
        if date_range is None:
            return
        candidates_df = date_range.widened(self.days, self.days).stored_in(
            self.moves, "feed_date"
        )
        pairs_df = join_releases_to_signings(moves_df, candidates_df, self.days).union(
            join_releases_to_signings(candidates_df, moves_df, self.days)
        )
        existing_df = date_range.widened(before=self.days).stored_in(
            self.pairs, "released_on"
        )
        self.pairs.append_new(
            pairs_df.distinct().withColumn("month", month_start("released_on")),
            pairs_df.columns,
            existing_df,
        )

    def read(self) -> DataFrame:
        """Return the distinct release-signing pairs with the number of days between the two events."""
        return self.pairs.read().drop("month")


def _append_by_month(
    table: AppendTable, df: DataFrame, date_col: str
) -> tuple[DataFrame, _Days | None]:
    """Append the new rows of a deduplicated ``df``. Return the full checkpointed input and its date range, if any."""
    df, bounds = checkpoint_with_metrics(
        df, first=F.min(date_col), last=F.max(date_col)
    )
    if bounds["first"] is None:
        return df, None
    date_range = _Days(**bounds)
    table.append_new(
        df.withColumn("month", month_start(date_col)),
        df.columns,
        date_range.stored_in(table, date_col),
    )
    return df, date_range
