"""Data quality checks that fail a job or log a warning."""

import logging
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.plans.audits import audit_metrics
from valuelink.plans.star import constraint_report

log = logging.getLogger(__name__)

Bounds = Mapping[str, tuple[int, int]]

# Expected row count ranges (inclusive) for one league season and one month of signings.
ROW_BOUNDS = {
    "dim_players": (1_500, 2_000),
    "fact_performance": (1_500, 2_000),
    "fact_contracts": (30, 60),
}

_COUNT_FIELDS = dict.fromkeys(("row_count", "min_rows", "max_rows"), pa.int64())
_BOUNDS_RESULT_TYPE = pa.struct(
    {"table_name": pa.string(), **_COUNT_FIELDS, "within_bounds": pa.bool_()}
)


class DataQualityError(RuntimeError):
    """Raised when data violates an invariant."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(5)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def check_constraints(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Fail on missing or duplicate keys in the star schema, and return each table's row count.

    Unknown players and over-length text only log a warning: loads reject them, so they can only come from seed data.
    """
    report = constraint_report(tables).collect()
    for row in report:
        if row.missing_keys or row.repeated_keys:
            raise DataQualityError(f"keys must be present and unique: {row.asDict()}")
        if row.unknown_players or row.texts_too_long:
            log.warning("Stored rows break constraints: %s", row.asDict())
    return {row.table_name: row.row_count for row in report}


def check_stored_metrics(
    contracts: DataFrame, performance: DataFrame, strict: bool = False
) -> DataFrame:
    """Return stored metrics that are inconsistent with stored performance. If ``strict``, fail on missing metrics."""
    problems = audit_metrics(contracts, performance)
    if strict:
        assert_no_violations(
            problems.filter(F.col("problem") == "missing"),
            "stored contracts lack their value metric",
        )
    return problems


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    row_count = F.count("*").alias("row_count")
    counts = (
        df.agg(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def check_row_bounds(
    spark: SparkSession, counts: Mapping[str, int], bounds: Bounds = ROW_BOUNDS
) -> DataFrame:
    """Report row counts for the tables in ``bounds``. Out-of-range counts log a warning but never fail the job."""
    results = []
    for table, (min_rows, max_rows) in bounds.items():
        within_bounds = min_rows <= counts[table] <= max_rows
        results.append((table, counts[table], min_rows, max_rows, within_bounds))
        level = logging.INFO if within_bounds else logging.WARNING
        log.log(
            level,
            "%s has %d rows; %d to %d are expected",
            table,
            counts[table],
            min_rows,
            max_rows,
        )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(results, _BOUNDS_RESULT_TYPE))
    )
