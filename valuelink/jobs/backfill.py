"""Backfill jobs for historical tables, partitioned by season or month.

Each job rebuilds the given partitions (all by default) in a single pass and one atomic commit. Other partitions are
left untouched, and an interrupted run changes nothing, so it is safe to rerun.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.dates import month_start
from valuelink.plans.contracts import (
    CONTRACT_COLUMNS,
    SIGNING_CODES,
    attach_terms,
    get_distinct_signings,
)
from valuelink.plans.statistics import stats_by_season
from valuelink.plans.weeks import fill_missing_weeks, season_coverage
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def backfill_stats(
    inputs: Inputs, output: str, seasons: Sequence[int] = ()
) -> SnapshotTable:
    """Write player statistics to ``<output>/player_stats``, partitioned by ``season``."""
    table = SnapshotTable(inputs.spark, f"{output}/player_stats", partition_by="season")
    table.replace(stats_by_season(*_read_weekly_and_plays(inputs, seasons)), seasons)
    return table


def backfill_weeks(
    inputs: Inputs, output: str, seasons: Sequence[int] = ()
) -> SnapshotTable:
    """Write published and rebuilt weeks to ``<output>/completed_weeks`` and log coverage per ``season`` partition."""
    table = SnapshotTable(
        inputs.spark, f"{output}/completed_weeks", partition_by="season"
    )
    table.replace(fill_missing_weeks(*_read_weekly_and_plays(inputs, seasons)), seasons)
    for counts in sorted(season_coverage(table.read(seasons or None)).collect()):
        log.info(
            "Season %d: %d player weeks published, %d rebuilt, %d in disagreement with the plays",
            *counts,
        )
    return table


def backfill_transactions(
    inputs: Inputs, output: str, months: Sequence[date] = ()
) -> SnapshotTable:
    """Write the flattened feed to ``<output>/transactions``, partitioned by ``month_start``."""
    transactions = _read_transactions(inputs, output, months)
    return _write_by_month(transactions, "feed_date", f"{output}/transactions", months)


def backfill_contracts(
    inputs: Inputs, output: str, months: Sequence[date] = ()
) -> SnapshotTable:
    """Write contracts to ``<output>/contracts``, partitioned by ``month_start``.

    Rerun a month to pick up its late-arriving pages.
    """
    contracts = attach_terms(
        get_distinct_signings(
            _read_transactions(inputs, output, months, SIGNING_CODES)
        ),
        inputs.sheet,
    )
    return _write_by_month(
        contracts.select(*CONTRACT_COLUMNS),
        "signed_date",
        f"{output}/contracts",
        months,
    )


def _read_weekly_and_plays(inputs: Inputs, seasons: Sequence[int]) -> list[DataFrame]:
    return [
        df.filter(F.col("season").isin(*seasons)) if seasons else df
        for df in (inputs.weekly, inputs.plays)
    ]


def _read_transactions(
    inputs: Inputs,
    output: str,
    months: Sequence[date],
    codes: Sequence[str] | None = None,
) -> DataFrame:
    pages = (
        reduce(DataFrame.unionByName, map(inputs.pages, _month_starts(months)))
        if months
        else inputs.pages()
    )
    return Quarantine(inputs.spark, f"{output}/quarantine").screen_pages(pages, codes)


def _write_by_month(
    df: DataFrame, date_column: str, path: str, months: Sequence[date]
) -> SnapshotTable:
    table = SnapshotTable(df.sparkSession, path, partition_by="month_start")
    table.replace(
        df.withColumn("month_start", month_start(date_column)), _month_starts(months)
    )
    return table


def _month_starts(months: Sequence[date]) -> set[date]:
    return {month.replace(day=1) for month in months}
