"""Incremental loads of new weeks and corrections. Only the affected season partitions are read and rewritten."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from valuelink.plans.careers import get_latest_versions, clean_weekly_stats
from valuelink.plans.efficiency import (
    COUNTER_COLUMNS,
    aggregate_role_counters,
    with_rates,
)
from valuelink.schemas import BIGINT, DOUBLE, INT, STRING, WEEKLY_STATS, columns
from valuelink.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

_ROLE_TOTALS_SCHEMA = columns(
    season=INT,
    player_id=STRING,
    role=STRING,
    plays=BIGINT,
    success_count=BIGINT,
    epa_total=DOUBLE,
    applied_weeks=ArrayType(INT),
)


class CurrentWeeks:
    """The latest version of each player's weekly statistics. Merges are idempotent and order-independent."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = WEEKLY_STATS
    ) -> None:
        self.table = SnapshotTable(spark, path, schema, partition_by="season")

    def merge(self, weekly: DataFrame) -> list[int]:
        """Upsert late-arriving and corrected rows, keeping the latest version, and return the affected seasons."""
        seasons = sorted(weekly.agg(F.collect_set("season")).first()[0])
        if seasons:
            batch = clean_weekly_stats(weekly.to(self.table.schema))
            self.table.replace(
                get_latest_versions(self.table.read(seasons).union(batch))
            )
        return seasons

    def read(self) -> DataFrame:
        """Return one row per player, season and week."""
        return self.table.read()


class RoleTotals:
    """Running EPA totals per player and role for one season.

    The applied weeks are stored as a column of the totals, so both are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str, season: int) -> None:
        self.table = SnapshotTable(
            spark, path, _ROLE_TOTALS_SCHEMA, partition_by="season"
        )
        self.season = season

    def applied_weeks(self) -> set[int]:
        """Return the weeks already included in the totals."""
        row = self._stored().select("applied_weeks").first()
        return set(row.applied_weeks) if row else set()

    def add_weeks(self, plays: DataFrame, weeks: Iterable[int]) -> list[int]:
        """Add the plays for ``weeks``, skipping weeks already applied, and return the newly applied weeks."""
        applied = self.applied_weeks()
        new_weeks = sorted(set(weeks) - applied)
        if not new_weeks:
            log.info("All weeks offered for %d are applied already", self.season)
            return new_weeks
        increments = aggregate_role_counters(
            plays.filter(F.col("week").isin(new_weeks)), self.season
        )
        self.table.replace(
            self._stored()
            .drop("applied_weeks")
            .unionByName(increments)
            .groupBy("season", "player_id", "role")
            .agg(*(F.sum(name).alias(name) for name in COUNTER_COLUMNS))
            .withColumn("applied_weeks", F.lit(sorted([*applied, *new_weeks])))
        )
        return new_weeks

    def catch_up(self, plays: DataFrame, bulk_through: int = 0) -> list[int]:
        """Apply all missing weeks in ``plays``: those up to ``bulk_through`` in one batch, later ones individually."""
        input_weeks = (
            plays.filter(F.col("season") == self.season)
            .agg(F.collect_set("week"))
            .first()[0]
        )
        applied = self.applied_weeks()
        if applied and applied <= set(input_weeks):
            self._warn_of_late_plays(plays.filter(F.col("week").isin(*applied)))
        elif skipped := applied & set(input_weeks):
            log.warning(
                "Plays of the weeks %s are left out, as those weeks are applied already",
                sorted(skipped),
            )
        missing_weeks = sorted(set(input_weeks) - applied)
        bulk_weeks = [week for week in missing_weeks if week <= bulk_through]
        for weeks in filter(
            None, [bulk_weeks, *([week] for week in missing_weeks[len(bulk_weeks) :])]
        ):
            self.add_weeks(plays, weeks)
        return missing_weeks

    def read(self) -> DataFrame:
        """Return the totals with their derived rates."""
        return with_rates(self._stored().drop("season", "applied_weeks"))

    def _warn_of_late_plays(self, applied_plays: DataFrame) -> None:
        totals = aggregate_role_counters(applied_plays, self.season), self._stored()
        current, stored = (df.agg(F.sum("plays")).first()[0] or 0 for df in totals)
        if current > stored:
            log.warning(
                "%d credits arrived after their week was applied; only a rebuild counts them",
                current - stored,
            )

    def _stored(self) -> DataFrame:
        return self.table.read([self.season])
