"""Daily team rosters, built by replaying all transaction types. Players are identified by name key."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelink.functions.text import non_empty_key
from valuelink.plans.contracts import FEED_ORDER, RELEASE_CODE

INJURY_CODE = "IR"
# Maps each transaction code to the player's resulting status.
STATUSES = {
    "SGN": "active",
    "RSGN": "active",
    "TRD": "active",
    "ACT": "active",
    INJURY_CODE: "injured",
    "PSQ": "practice_squad",
    RELEASE_CODE: "free_agent",
}


def roster_periods(transactions: DataFrame) -> DataFrame:
    """Return each player's ``team`` and ``status`` periods, from ``first_day`` to ``last_day`` (null if still open).

    Periods reflect end-of-day state. A release clears the team, an injury uses ``old_team``, and all other codes use
    ``new_team``. If that value is empty, the previous team is carried forward, defaulting to an empty string.

    Transactions are aggregated to one row per player and day before sorting, so a window partition never has more
    rows than the feed has days, even for skewed name keys.
    """
    code = F.col("transaction_code")
    order = F.struct(*FEED_ORDER)
    reported_team = F.nullif(
        F.when(code == INJURY_CODE, F.col("old_team")).otherwise(F.col("new_team")),
        F.lit(""),
    )
    events = transactions.filter(code.isin(*STATUSES)).select(
        *FEED_ORDER,
        non_empty_key("player_name").alias("name_key"),
        F.when(code == RELEASE_CODE, "").otherwise(reported_team).alias("team"),
        F.create_map(*(F.lit(part) for entry in STATUSES.items() for part in entry))[
            code
        ].alias("status"),
    )
    daily_states = events.groupBy(
        "name_key", F.col("feed_date").alias("first_day")
    ).agg(
        F.max_by("team", F.when(F.col("team").isNotNull(), order)).alias("team"),
        F.max_by("status", order).alias("status"),
    )
    window = Window.partitionBy("name_key").orderBy("first_day")
    state = F.struct("team", "status")
    return (
        daily_states.withColumn(
            "team", F.coalesce(F.last("team", ignorenulls=True).over(window), F.lit(""))
        )
        .withColumn("is_change", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("is_change")
        .select(
            "name_key",
            "team",
            "status",
            "first_day",
            (F.lead("first_day").over(window) - 1).alias("last_day"),
        )
    )


def roster_as_of(periods: DataFrame, day: date) -> DataFrame:
    """Return each player's roster period as of the end of ``day``."""
    return periods.filter(
        (F.col("first_day") <= day)
        & (F.col("last_day").isNull() | (F.col("last_day") >= day))
    )


def daily_counts(periods: DataFrame, end_date: date | None) -> DataFrame:
    """Count players and arrivals (``entered``) per day, team and status through ``end_date``, omitting empty groups.

    To avoid exploding every period into days, counts are a running total of arrivals minus departures per team and
    status. Only that total is forward-filled until its next change.
    """
    boundaries = periods.select(
        "team", "status", "first_day", (F.col("last_day") + 1).alias("day_after")
    )
    is_arrival = F.col("end") == "first_day"
    last_day = F.lit(end_date).cast("date")
    changes = (
        boundaries.unpivot(["team", "status"], ["first_day", "day_after"], "end", "day")
        .filter(F.col("day") <= last_day)
        .groupBy("team", "status", "day")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
        )
    )
    window = Window.partitionBy("team", "status").orderBy("day")
    interval_columns = {
        "player_count": F.sum(F.col("arrivals") - F.col("departures")).over(window),
        "until": F.coalesce(F.lead("day").over(window) - 1, last_day),
    }
    entered = F.when(F.col("roster_date") == F.col("day"), F.col("arrivals")).otherwise(
        0
    )
    return (
        changes.withColumns(interval_columns)
        .filter(F.col("player_count") > 0)
        .withColumn("roster_date", F.explode(F.sequence("day", "until")))
        .select(
            "roster_date", "team", "status", "player_count", entered.alias("entered")
        )
    )
