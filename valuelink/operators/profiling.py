"""Profile column completeness by counting non-null values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import field_to_column


def profile_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Profile ``df`` in a single pass, with one output row per column and group. NaN counts as missing.

    Returns ``column_name``, a 1-based ``ordinal``, ``data_type``, ``row_count`` and ``filled_count``.
    """
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(field_to_column(field)).alias("filled_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*column_stats).alias("_columns"))
        .select(*group_cols, F.inline("_columns"))
    )


def find_empty_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the columns that are entirely null or NaN. Without ``group_cols``, an empty input reports every column."""
    return (
        profile_columns(df, group_cols)
        .filter(F.col("filled_count") == 0)
        .select(*group_cols, "column_name", "row_count")
    )
