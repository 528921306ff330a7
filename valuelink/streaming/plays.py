"""Streaming jobs that consume play-by-play data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.functions.numbers import nan_to_null, sum_or_zero
from valuelink.plans.efficiency import PLAY_KEY, compute_primary_role_epa
from valuelink.schemas import BIGINT, DOUBLE, PLAYS, STRING, columns
from valuelink.sources.tables import AppendTable, KeyedTable
from valuelink.streaming.base import StreamJob

_PRIMARY_ROLES = columns(
    player_id=STRING,
    role=STRING,
    plays=BIGINT,
    success_count=BIGINT,
    epa_total=DOUBLE,
    epa_per_play=DOUBLE,
    success_rate=DOUBLE,
)


class PlayIngest(StreamJob):
    """Ingests each play exactly once into a table partitioned by season, even with duplicate or late deliveries."""

    input_schema = PLAYS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.plays = AppendTable(spark, f"{path}/plays", PLAYS, partition_by="season")

    def apply(self, batch_df: DataFrame) -> None:
        """Append new plays. Duplicates are exact copies, so only the batch's seasons, weeks and games are checked."""
        bounds_df = batch_df.agg(
            F.collect_set("season"),
            F.collect_set("week"),
            F.min("game_id"),
            F.max("game_id"),
        )
        seasons, weeks, *game_id_range = bounds_df.first()
        if seasons:
            candidates_df = self.plays.read(seasons).filter(
                F.col("week").isin(weeks) & F.col("game_id").between(*game_id_range)
            )
            self.plays.append_distinct(
                batch_df.withColumn("epa", nan_to_null("epa")), PLAY_KEY, candidates_df
            )

    def read(self) -> DataFrame:
        """Return the distinct plays."""
        return self.plays.read()

    def weekly_summary(self) -> DataFrame:
        """Aggregate play counts, game counts and EPA by season and week."""
        return (
            self.read()
            .groupBy("season", "week")
            .agg(
                F.count("*").alias("play_count"),
                F.count_distinct("game_id").alias("game_count"),
                F.count("epa").alias("epa_count"),
                sum_or_zero("epa").alias("epa_total"),
            )
        )


class PrimaryRoleStream(StreamJob):
    """Maintains each player's most frequent role and its metrics. Streaming state is one row of counters per player."""

    input_schema = PLAYS
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, season: int) -> None:
        super().__init__(spark, path)
        self.season = season
        self.figures = KeyedTable(
            spark, f"{path}/primary_roles", ["player_id"], _PRIMARY_ROLES
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate plays for all roles, since any of them may become the primary role."""
        return compute_primary_role_epa(stream_df, self.season)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the batch. It contains the affected players' updated metrics, so existing rows need not be read."""
        self.figures.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return one row of primary-role metrics per player."""
        return self.figures.read()
