"""Pair each row with its successor in a global ordering, without a single-partition sort."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelink.session import shuffle_partitions

_MAX_LONG = 2**63 - 1
# Ranges are hash-partitioned, so use several per partition to avoid skew.
_RANGES_PER_PARTITION = 16


def with_next_row(
    df: DataFrame, key: str, derive: Callable[[Column], Column]
) -> DataFrame:
    """Return ``row`` and ``next_row`` structs by ascending integer ``key``, wrapping from the last row to the first.

    ``derive`` is evaluated once per row and returned as ``derived`` and ``next_derived``. Null keys sort last, ties
    are broken by the row's column values, and a single row is paired with itself.

    The table is split into ranges at key quantiles. Rows on a range's lower bound are also copied to the end of the
    previous range, so each range can resolve its successors locally after a single shuffle.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit(_MAX_LONG)).alias("key"),
    )
    num_ranges = shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_ranges}d' for i in range(num_ranges))})"
    )
    min_key, quantiles = keyed.agg(
        F.min("key"), F.percentile_approx("key", probabilities, 10 * num_ranges)
    ).first()
    bounds = sorted({min_key, *quantiles}) if quantiles else [_MAX_LONG]
    if max(map(abs, bounds)) > 2**53:
        # Quantiles are computed as doubles and may lose precision, so round each bound up to an existing key.
        min_keys = keyed.groupBy(_bisect_right(bounds, F.col("key"))).agg(
            F.min("key").alias("cut")
        )
        bounds = sorted(row["cut"] for row in min_keys.collect()) or bounds

    range_id = _bisect_right(bounds, F.col("key")) - 1
    is_range_start = F.col("key") == F.get(_long_array_literal(bounds), F.col("range"))
    copy_flag = F.explode(
        F.when(is_range_start, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    )
    routed = keyed.withColumn("range", range_id).withColumn("is_copy", copy_flag)
    routed = routed.withColumn(
        "range", F.pmod(F.col("range") - F.col("is_copy"), F.lit(len(bounds)))
    )

    # Deriving after the sort keeps the derived column out of the shuffle.
    sort_columns = ("is_copy", "key", "row")
    window = Window.partitionBy("range").orderBy(*sort_columns)
    return (
        routed.repartition("range")
        .sortWithinPartitions("range", *sort_columns)
        .withColumn("derived", derive(F.col("row")))
        .withColumns(
            {f"next_{name}": F.lead(name).over(window) for name in ("row", "derived")}
        )
        .filter(F.col("is_copy") == 0)
        .select("row", "next_row", "derived", "next_derived")
    )


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _bisect_right(bounds: list[int], key: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``key``, using binary search."""
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    bounds_array = _long_array_literal(bounds)

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
