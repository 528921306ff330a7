"""Null handling, rounding and binning for numeric columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from valuelink.schemas import quoted


def nan_to_null(column: Column | str) -> Column:
    """Convert NaN to null. The inputs use NaN for missing values, but Spark sorts it last and propagates it in sums."""
    return F.nanvl(column, F.lit(None))


def field_to_column(field: StructField) -> Column:
    """Return the column for a schema field of any name and type, converting NaN to null."""
    column = F.col(quoted(field.name))
    return (
        nan_to_null(column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_total(columns: Sequence[Column]) -> Column:
    """Return the row-wise sum of ``columns``, ignoring nulls, or null if all are null."""
    if not columns:
        return F.lit(None)
    total = reduce(add, (F.coalesce(column, F.lit(0)) for column in columns))
    return F.when(F.coalesce(*columns).isNotNull(), total)


def right_closed_bin(
    column: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label each value with its right-closed bin. Values above all the ascending ``edges`` get the last label."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bins need ascending edges and one label more than edges")
    bins = [
        F.when(column <= edge, label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return F.coalesce(*bins, F.when(column.isNotNull(), labels[-1]))
