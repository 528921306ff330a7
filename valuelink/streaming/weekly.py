"""Streaming job that consumes weekly stats and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuelink.operators.lookup import as_lookup
from valuelink.plans.careers import (
    WEEK_KEY,
    compute_corrected_totals,
    get_latest_versions,
    clean_weekly_stats,
)
from valuelink.schemas import BIGINT, DOUBLE, INT, STRING, WEEKLY_STATS, columns
from valuelink.session import checkpoint_with_metrics
from valuelink.sources.tables import AppendTable, KeyedTable
from valuelink.streaming.base import StreamJob

_VERSIONS = StructType(
    [WEEKLY_STATS[name] for name in (*WEEK_KEY, "published_at", "fantasy_points")]
)
_SEASON_KEY = ["player_id", "season"]
_TOTALS = columns(
    player_id=STRING,
    season=INT,
    week_count=BIGINT,
    last_week=INT,
    fantasy_points=DOUBLE,
)


class CorrectedTotalsStream(StreamJob):
    """Maintains season totals, with each correction superseding the earlier version of its weekly record."""

    input_schema = WEEKLY_STATS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.versions = AppendTable(
            spark, f"{path}/week_versions", _VERSIONS, partition_by="season"
        )
        self.totals = KeyedTable(spark, f"{path}/season_totals", _SEASON_KEY, _TOTALS)

    def apply(self, batch_df: DataFrame) -> None:
        """Recompute the affected players' totals from their latest weekly records, so no retractions are needed.

        A replayed batch appends duplicate versions, which does not affect the totals.
        """
        weekly_df, metrics = checkpoint_with_metrics(
            get_latest_versions(clean_weekly_stats(batch_df.to(_VERSIONS))),
            seasons=F.collect_set("season"),
        )
        if not metrics["seasons"]:
            return
        self.versions.commit(self.versions.stage(weekly_df))
        affected_keys_df = as_lookup(weekly_df.select(*_SEASON_KEY).distinct())
        versions_df = self.versions.read(metrics["seasons"]).join(
            affected_keys_df, _SEASON_KEY, "left_semi"
        )
        self.totals.upsert(compute_corrected_totals(get_latest_versions(versions_df)))

    def read(self) -> DataFrame:
        """Return one row of totals per player and season."""
        return self.totals.read()
