"""Read Parquet inputs with schema enforcement."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuelink.schemas import require_columns


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read a Parquet table, casting columns to their types in ``schema`` and keeping any extra columns.

    Passing ``schema`` to the reader would fill missing columns with nulls, so the schema is inferred from the files
    and checked for the ``required`` columns (by default, all columns in ``schema``).
    """
    df = spark.read.parquet(path)
    require_columns(df, schema.names if required is None else required, path)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
