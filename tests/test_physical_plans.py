"""Test the physical plan properties that jobs need in order to scale to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.league import table
from tests.support import (
    assert_equals_sql,
    data_dir,
    executed_plan,
    collect_rows,
    session_options,
)
from valuelink.operators.lookup import BROADCAST_CONFIG_KEY, as_lookup
from valuelink.plans.matching import index_names, match_contracts
from valuelink.queries import (
    feed,
    feed_sql,
    market,
    market_sql,
    names,
    names_sql,
    plays,
    plays_sql,
)
from valuelink.session import checkpoint


def test_plays_are_scanned_once_with_column_pruning_and_predicate_pushdown(spark):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(plays.primary_role_epa(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "EqualTo(season,2025)" in plan and "In(play_type, [pass,run])" in plan
    assert "yards_gained" not in plan


def test_parses_only_target_month_and_reparses_only_suspect_pages(spark):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(feed.preview_contracts(spark, data_dir("sf0.001")))
    assert (
        plan.count("from_json(StructField(bodies")
        == plan.count("from_json(StructField(players")
        == 1
    )
    assert re.search(
        r"CASE WHEN \(RLIKE\(body.*? THEN \(?exists\(from_json\(StructField\(players",
        plan,
    )
    assert (
        "GreaterThanOrEqual(feed_date,2026-03-01)" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_top_value_by_position_applies_partial_limit_before_shuffle(spark):
    assert "10, Partial" in executed_plan(
        market.top_value_by_position(spark, data_dir("sf0.01"))
    )


@pytest.mark.parametrize(
    "query",
    [names.resolve_names, names.unmatched_best_candidates, market.comparable_contracts],
)
def test_search_plans_avoid_nested_loop_joins_and_row_wise_python_udfs(
    spark, query, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    captured_dfs.append(query(spark, data_dir("sf0.01")))
    for plan in (
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    ):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(1_000_000, True), (50_000, False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, max_bytes, is_broadcast
):
    lookup_df = as_lookup(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1_000)), max_bytes
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "BroadcastHashJoin" in executed_plan(spark.range(10).join(lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (feed.audit_financials, feed_sql.AUDIT_FINANCIALS),
        (plays.form_at_signing, plays_sql.FORM_AT_SIGNING),
        (names.resolve_namesakes, names_sql.DISAMBIGUATED_SIGNINGS),
        (market.position_percentiles, market_sql.POSITION_PERCENTILES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_salting_instead_of_broadcasting_preserves_results(spark, query, sql):
    with session_options(spark, {BROADCAST_CONFIG_KEY: "-1"}):
        assert_equals_sql(query(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


def test_skewed_player_name_is_spread_across_partitions(spark):
    name_col = F.when(F.col("id") % 3 == 0, "Ann Lee").otherwise(
        F.concat(F.lit("Bo "), F.col("id") % 500)
    )
    ids_df = spark.range(0, 30_000, numPartitions=8)
    contracts_df = checkpoint(
        ids_df.select(name_col.alias("player_name"), F.uuid().alias("note"))
    )
    name_index = index_names(
        table([("Ann Lee", 1.0)], "player_name string, plays double")
    )
    large_input_options = {
        BROADCAST_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, large_input_options):
        row_counts = Counter(
            collect_rows(
                match_contracts(contracts_df, name_index, 85).select(
                    F.spark_partition_id(), "plays"
                )
            )
        )
    assert row_counts.total() == 30_000 and max(row_counts.values()) < 3_000
