"""Tiling to distribute the skewed keys of a many-to-many join across tasks.

A key with ``a`` rows on the left and ``b`` on the right costs ``a * b`` comparisons. Adaptive query execution splits
partitions by byte size and misses this cost, so such keys are split into a grid of bounded-size tiles. Every left
row is still paired with every right row of the same key, in exactly one tile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup

TILE_COLUMNS = ("left_tile", "right_tile")


def find_skewed_keys(
    left_df: DataFrame, right_df: DataFrame, join_key: str, rows_per_tile: float
) -> Lookup:
    """Return the keys that do not fit in one tile, with the number of tiles each side needs."""
    combined_df = left_df.select(join_key, F.lit(True).alias("is_left")).union(
        right_df.select(join_key, F.lit(False))
    )
    row_counts = {
        "left_tiles": F.count_if("is_left"),
        "right_tiles": F.count_if(~F.col("is_left")),
    }
    tile_counts = (
        F.greatest(F.ceil(count / rows_per_tile), F.lit(1)).alias(name)
        for name, count in row_counts.items()
    )
    return Lookup(
        combined_df.groupBy(join_key)
        .agg(*tile_counts)
        .filter(F.col("left_tiles") * F.col("right_tiles") > 1)
    )


def assign_tiles(
    left_df: DataFrame, right_df: DataFrame, join_key: str, skewed_keys: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides. Join or cogroup the results on ``join_key`` and those columns."""

    def with_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.coalesce(f"{side}_tiles", F.lit(1)).cast("int")
            for side in (this_side, other_side)
        )
        return skewed_keys.attach(df, join_key).select(
            *df.columns,
            F.when(num_tiles > 1, F.pmod(F.hash(*df.columns), num_tiles))
            .otherwise(0)
            .alias(f"{this_side}_tile"),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    return with_tiles(left_df, "left", "right"), with_tiles(right_df, "right", "left")
