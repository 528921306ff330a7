"""Roster job: replay the full transaction feed to rebuild each player's roster periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.jobs.extract import extract_transactions
from valuelink.plans.rosters import STATUSES, daily_counts, roster_periods
from valuelink.schemas import DATE, STRING, columns
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.tables import SnapshotTable

PERIODS_SCHEMA = columns(
    name_key=STRING, team=STRING, status=STRING, first_day=DATE, last_day=DATE
)


def get_periods_table(inputs: Inputs, output: str) -> SnapshotTable:
    """Return the roster periods table, which ``plans.rosters.roster_as_of`` uses for point-in-time queries."""
    return SnapshotTable(inputs.spark, f"{output}/roster_periods", PERIODS_SCHEMA)


def rebuild_rosters(inputs: Inputs, output: str) -> DataFrame:
    """Write all roster periods and return daily counts through the last feed date, even if it has no transactions.

    Unreadable pages are quarantined. A late-arriving page can affect every later date, so each run is a full refresh.
    """
    transactions = extract_transactions(
        inputs, None, Quarantine(inputs.spark, f"{output}/quarantine"), list(STATUSES)
    )
    periods_table = get_periods_table(inputs, output)
    periods_table.replace(roster_periods(transactions))
    return daily_counts(
        periods_table.read(), inputs.pages().agg(F.max("feed_date")).first()[0]
    )
