"""Key salting for skewed many-to-few joins.

The rows of a hot key are distributed over several salt values, and the matching lookup rows are replicated once per
salt. All other keys use a single salt, so their rows are not replicated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.schemas import quoted
from valuelink.session import shuffle_partitions


def mean_rows_per_partition(spark: SparkSession, row_count: int) -> int:
    """Return the rows per shuffle partition if ``row_count`` rows were distributed evenly."""
    return max(1, math.ceil(row_count / shuffle_partitions(spark)))


def composite_key(key_cols: Sequence[str]) -> Column:
    """Combine one or more key columns into a single column expression."""
    return F.struct(*key_cols) if len(key_cols) > 1 else F.col(key_cols[0])


def find_hot_keys(counts_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the keys with more than ``rows_per_salt`` rows and the number of salts each needs.

    ``counts_df`` must have two columns: the ``composite_key`` and its row count. Fewer keys than there are partitions
    can exceed ``mean_rows_per_partition``, so that threshold bounds the result size at any scale.
    """
    hot_keys_df = counts_df.toDF("_hot", "_rows").filter(F.col("_rows") > rows_per_salt)
    return hot_keys_df.select(
        "_hot", F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys``, salting any hot keys of ``skewed_df`` (see ``find_hot_keys``).

    Supports inner joins and all left join types. The salt is a hash of the row's content and partition ID. This
    spreads even identical rows and, unlike a random or sequential salt, is deterministic when a retried task receives
    its rows in a different order.
    """
    if hot_keys_df is None:
        return skewed_df.join(lookup_df, list(join_keys), how)
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(quoted(name) for name, dtype in skewed_df.dtypes if "map<" not in dtype)
    )
    left_df, right_df = (
        df.join(
            F.broadcast(hot_keys_df),
            composite_key(join_keys).eqNullSafe(F.col("_hot")),
            "left",
        )
        .withColumn("_salt", salt)
        .drop("_hot", "_salts")
        for df, salt in (
            (skewed_df, F.pmod(row_hash, num_salts)),
            (lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    )
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")
