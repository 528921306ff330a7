"""Row selection and ranking operators that scale to large or skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from valuelink.schemas import quoted
from valuelink.session import checkpoint

SortOrder = Sequence[Column | str]

ROWS_PER_BLOCK = 10_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row for each key by ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task before the
    shuffle.
    """
    return _pick_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row for each key by ``order_by``, with nulls sorting first."""
    return _pick_per_key(df, key_cols, order_by, F.max_by)


def top_rows(df: DataFrame, order_by: SortOrder, limit: int, name: str) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1 in column ``name``.

    Each task emits only its local top rows, which avoids a global sort.
    """
    entry = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(name), "col.row.*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``name``.

    Spark applies the limit before the shuffle (``WindowGroupLimit``), so a task emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Number each group's rows from 1 in column ``name``, and add ``group_size``.

    ``row_number`` would sort a whole group in one task. Instead, range partitioning spreads the group over many
    partitions, and a row's number is its position in its partition plus the group's row count in earlier partitions.
    Those counts take one row per partition and group. ``order_by`` should leave no ties within a group.
    """
    sort_cols = [*group_cols, *order_by]
    partitioned_df = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_rising": F.monotonically_increasing_id(),
            }
        )
        .withColumn("_group", F.struct(*group_cols) if group_cols else F.lit(0))
    )
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_rising").alias("_last"))
        .select(
            "_group",
            "_slice",
            (F.sum("_rows").over(running_window) - F.col("_last")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    # Without groups there is one offset per shuffle partition, which bounds the broadcast size.
    return (
        partitioned_df.join(
            offsets_df if group_cols else F.broadcast(offsets_df), ["_group", "_slice"]
        )
        .withColumn(name, F.col("_rising") + F.col("_offset"))
        .drop("_group", "_slice", "_rising", "_offset")
    )


def count_lower(
    numbered_df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``lower``, the number of rows in the group with a strictly smaller value.

    ``numbered_df`` must come from ``number_rows`` ordered by ``value_col`` first. Tied rows share their minimum row
    number, which is joined back per block so that a very common value does not skew the join.
    """
    blocked_df = numbered_df.withColumn("_block", F.floor(F.col("place") / block))
    ties_df = blocked_df.groupBy(*group_cols, value_col).agg(
        (F.min("place") - 1).alias("lower"),
        F.sequence(F.min("_block"), F.max("_block")).alias("_block"),
    )
    return blocked_df.join(
        ties_df.withColumn("_block", F.explode("_block")),
        [*group_cols, value_col, "_block"],
    ).drop("_block")


def with_lookback(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    lookback: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Apply the window functions in ``add_columns``, which may look back at most ``lookback`` rows within a group.

    Rows are numbered globally and split into blocks. Each block also gets a copy of the previous block's trailing
    rows, so the window can be partitioned by block and a large group is spread over many tasks.
    """
    block = max(block, lookback)
    numbered_df = number_rows(df, [*group_cols, *order_by], name="_place").drop(
        "group_size"
    )
    primary_block = F.floor(F.col("_place") / block)
    blocked_df = numbered_df.withColumn(
        "_block",
        F.explode(
            F.sequence(primary_block, F.floor((F.col("_place") + lookback) / block))
        ),
    )
    windowed_df = add_columns(
        blocked_df, Window.partitionBy("_block", *group_cols).orderBy("_place")
    )
    return windowed_df.filter(F.col("_block") == primary_block).drop("_place", "_block")


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    selected_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected_df.select(*key_cols, "_row.*").select(*map(quoted, df.columns))
