"""Helpers for comparing results, and single-node reference implementations of the distributed algorithms."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(folder) / scale)


@cache
def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB over the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key)
        for rows in (collect_rows(actual), map(tuple, expected))
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_equals_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, folder)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows_equal(actual_table, collect_rows(expected_table))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def plain_ratio(first: str, second: str) -> float:
    """Compute the token sort ratio of two name keys using the standard longest common subsequence algorithm."""
    first, second = (" ".join(sorted(key.split())) for key in (first, second))
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
    return 200 * row[-1] / (len(first) + len(second)) if first or second else 100.0


def reference_greedy_match(ordered_pairs: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Match one-to-one in order, accepting a pair only if both sides are still unmatched."""
    matches: dict[str, str] = {}
    for left, right in ordered_pairs:
        if left not in matches and right not in matches.values():
            matches[left] = right
    return matches


def reference_effects(
    rows: Sequence[tuple], factors: Sequence[str], shrinkage: float, sweeps: int
) -> list[tuple]:
    """Estimate factor effects by row-wise backfitting. Each row holds one level per factor, then the outcome."""
    mean = sum(row[-1] for row in rows) / len(rows)
    groups = defaultdict(list)
    for *levels, outcome in rows:
        keys = list(zip(factors, levels, strict=True))
        for key in keys:
            groups[key].append((keys, outcome))
    effects = dict.fromkeys(groups, 0.0)
    for factor in list(factors) * sweeps:
        for key, group in groups.items():
            if key[0] == factor:
                residuals = (
                    outcome - mean - sum(map(effects.get, keys))
                    for keys, outcome in group
                )
                effects[key] = sum(
                    residual + effects[key] for residual in residuals
                ) / (len(group) + shrinkage)
    return [(*key, len(group), effects[key]) for key, group in groups.items()]


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override config options on the shared Spark session."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles_written(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the block's shuffle write metrics, ``rows`` and ``bytes``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = {}
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
