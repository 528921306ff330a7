"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from valuelink.operators.salting import (
    mean_rows_per_partition,
    find_hot_keys,
    salted_join,
    composite_key,
)
from valuelink.schemas import quoted
from valuelink.session import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20
BROADCAST_CONFIG_KEY = "spark.valuelink.maxBroadcastBytes"

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)
_BYTES_PER_VALUE = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES)))


class Lookup:
    """The lookup side of a join, checkpointed once along with an estimate of its size.

    The table is broadcast if it fits within ``max_bytes``, which defaults to ``get_broadcast_limit``. This avoids
    shuffling the other side, so its hot keys stay distributed across partitions.

    Attributes:
        stored: The checkpointed DataFrame.
        rows: ``stored``, restricted to the ``joined`` columns if given, with a broadcast hint if small enough.
        measured: The estimated ``bytes`` and the values of any aggregates passed as keyword arguments.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_bytes: int | None = None,
        joined: Sequence[str] | None = None,
        **metrics: Column
    ) -> None:
        fields = [
            field for field in rows.schema if joined is None or field.name in joined
        ]
        var_width_cols = (
            quoted(field.name)
            for field in fields
            if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        )
        concatenated = F.concat_ws(
            "", *(F.col(name).cast("string") for name in var_width_cols)
        )
        row_bytes = F.octet_length(concatenated) + _BYTES_PER_VALUE * len(fields)
        self.stored, self.measured = checkpoint_with_metrics(
            rows, bytes=F.sum(row_bytes), **metrics
        )
        limit = (
            get_broadcast_limit(rows.sparkSession) if max_bytes is None else max_bytes
        )
        self.is_small = (self.measured["bytes"] or 0) <= limit
        lookup_df = self.stored if joined is None else self.stored.select(*joined)
        self.rows = F.broadcast(lookup_df) if self.is_small else lookup_df

    def attach(
        self, df: DataFrame, key: str | Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to this table on the ``key`` column(s). ``how`` must be an inner join or any type of left join.

        If this table is too large to broadcast, ``df`` is counted by key to detect skew. Any key, including null,
        with more rows than the mean partition size is salted across as many partitions as it needs.
        """
        join_keys = [key] if isinstance(key, str) else list(key)
        if self.is_small:
            return df.join(self.rows, join_keys, how)
        counts, metrics = checkpoint_with_metrics(
            df.groupBy(composite_key(join_keys).alias("_hot")).count(),
            rows=F.sum("count"),
        )
        hot_keys = find_hot_keys(
            counts, mean_rows_per_partition(df.sparkSession, metrics["rows"] or 0)
        )
        return salted_join(df, self.rows, join_keys, hot_keys, how)


def as_lookup(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if small enough, for joins that ``Lookup.attach`` cannot express.

    Above the broadcast limit both sides are shuffled, and the checkpoint lets adaptive query execution (AQE) split
    skewed partitions. AQE cannot do so when a join's input comes directly from an aggregation on the join key.
    """
    return Lookup(rows, max_bytes).rows
