"""Rollup aggregation with subtotals and a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_total(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``rollup`` over non-null columns, returning a grand total row even for empty input.

    Spark omits that row when the input is empty. An all-null placeholder row forces it, so the aggregates must
    ignore nulls.
    """
    placeholder_df = df.sparkSession.range(1).select()
    return (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(*aggregates, F.grouping(group_cols[0]).alias("_is_total"))
        .filter(F.col(group_cols[0]).isNotNull() | (F.col("_is_total") == 1))
        .drop("_is_total")
    )
