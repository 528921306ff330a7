"""Tests for source mixing against a reference that sorts each source in memory."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    make_df,
    write_table,
)
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    session_options,
)
from valuelink.llm import queries, queries_sql
from valuelink.llm.mixing import (
    plan_mix,
    score_prose_quality,
    compute_source_targets,
    expand_mix_plan,
)

pytestmark = pytest.mark.usefixtures("spark")

COLUMNS = "doc_id long, source string, words long, merit double"


def make_mix_plan(rows, weights, **options):
    weights = make_df(list(weights.items()), "source string, weight double")
    return plan_mix(
        make_df(rows, COLUMNS), weights, F.col("words"), F.col("merit"), **options
    )


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_plan_matches_sorting_each_source_by_sampling_key(spark, options):
    rng = random.Random(0)
    sources = ["hot", "hot", "b", "c", None, "unlisted"]
    rows = [
        (n, rng.choice(sources), rng.choice([0, 1, 30, 500]), rng.uniform(0.1, 3))
        for n in range(3_000)
    ]
    with session_options(spark, options):
        plan_df = make_mix_plan(
            rows,
            {"hot": 1.0, "b": 9.0, "c": 2.0, None: 0.5},
            volume=1.0,
            max_epochs=2.5,
            seed=7,
        )
        plan_rows = collect_sorted_by_id(
            plan_df.withColumn("hash", F.xxhash64(F.lit(7), "doc_id"))
        )
    assert len(plan_rows) == len(rows)

    by_source = defaultdict(list)
    for row in sorted(
        plan_rows,
        key=lambda row: -math.log((row["hash"] % 2**64 // 2**12 + 0.5) / 2**52)
        / row["merit"],
    ):
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        epochs, remaining_words = divmod(
            source_rows[0]["target"], sum(row["words"] for row in source_rows)
        )
        for row in source_rows:
            assert row["copies"] == epochs + (row["words"] / 2 < remaining_words)
            remaining_words -= row["words"]
    assert by_source["b"][0]["target"] == 2.5 * by_source["b"][0]["source_size"]
    assert by_source["unlisted"][0]["target"] == 0


def test_higher_quality_documents_are_sampled_more_often():
    rows = [(doc_id, "a", 10, 4.0 if doc_id % 2 else 1.0) for doc_id in range(8_000)]
    quality_counts = Counter(
        row["merit"]
        for row in collect_sorted_by_id(
            expand_mix_plan(make_mix_plan(rows, {"a": 1.0}, volume=0.1))
        )
    )
    assert (
        quality_counts.total() == 800
        and 3.0 < quality_counts[4.0] / quality_counts[1.0] < 4.8
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sources_df = make_df(
        [("a", 10), ("b", 45), ("c", 145), ("d", 0)], "source string, source_size long"
    )
    weights_df = make_df(
        [("a", 5), ("b", 1), ("b", 1), ("c", 1), ("d", 5), ("c", None)],
        "source string, weight int",
    )
    targets_df = compute_source_targets(sources_df, weights_df, 1.5, 2).select(
        "source", "target"
    )
    assert_rows_equal(targets_df, [("a", 20.0), ("b", 90.0), ("c", 190.0), ("d", 0.0)])
    assert_rows_equal(
        compute_source_targets(sources_df, weights_df, 9, 2).select("target"),
        [(20.0,), (90.0,), (290.0,), (0.0,)],
    )


def test_plan_meets_target_with_duplicate_rows_and_nulls():
    edge_case_rows = [
        (None, "a", 10, None),
        (2, "a", None, math.nan),
        (3, "a", -5, math.inf),
        (4, "a", 10, 0.0),
    ]
    plan_rows = collect_sorted_by_id(
        make_mix_plan([(1, "a", 10, 1.0)] * 98 + edge_case_rows, {"a": 1.0}, volume=1.5)
    )
    assert sum(row["size"] * row["copies"] for row in plan_rows) == 1_500
    assert {row["copies"] for row in plan_rows} == {1, 2} and plan_rows[-2][
        "copies"
    ] == 1


@pytest.mark.parametrize("volume", [0.1, 0.3, 0.5, 0.9])
def test_rows_with_same_random_value_are_sampled_by_quality_up_to_target(volume):
    rows = [
        (None, "a", 10, quality) for quality in (1.0, 2.0, 3.0, 4.0) for _ in range(25)
    ]
    sampled_qualities = [
        quality
        for (quality,) in collect_rows(
            expand_mix_plan(make_mix_plan(rows, {"a": 1.0}, volume=volume)).select(
                "merit"
            )
        )
    ]
    assert sorted(sampled_qualities) == [
        quality for *_, quality in rows[-round(100 * volume) :]
    ]


def test_handles_column_name_collisions_and_empty_input():
    schema = "doc_id long, source string, size string, copies string, key int, row int, weight map<string, int>"
    df = make_df([(1, "a", "big", "many", 2, 3, [("k", 4)])], schema)
    weights_df = make_df([("a", 1)], "source string, weight int")
    mixed_df = expand_mix_plan(
        plan_mix(df, weights_df, F.col("key"), F.lit(1), volume=2)
    )
    assert_rows_equal(
        mixed_df, [(1, "a", 2, 2, 2, 3, [("k", 4)], 2, 4.0, epoch) for epoch in (0, 1)]
    )
    assert_rows_equal(expand_mix_plan(make_mix_plan([], {})), [])


def test_symbols_lower_quality_score():
    texts_df = make_df(
        [
            ("Plain prose.",),
            (None,),
            ("",),
            ("a | b | 12",),
            ("123456789|" + "x" * 90,),
        ],
        "t string",
    )
    assert_rows_equal(
        texts_df.select(score_prose_quality(F.col("t"))),
        [(1.0,), (1.0,), (1.0,), (0.1,), (0.5,)],
    )


def test_sample_document_mix_approximates_targets_and_is_deterministic(spark):
    mix_df = queries.source_mix(spark, data_dir("sf0.01"))
    assert_equals_sql(
        mix_df.drop("taken", "source", "copies"),
        queries_sql.SOURCE_TARGETS_SQL,
        data_dir("sf0.01"),
    )
    stats_df = mix_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 and max_copies <= 2
        for _, target, sampled_size, max_size, max_copies in collect_rows(stats_df)
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            queries.source_mix(spark, data_dir("sf0.01")), collect_rows(mix_df)
        )


def test_edge_case_and_long_texts_match_reference_sql(spark, tmp_path):
    sources = ["b", None, "B", "\U0001f600", "\uff5e", ""]
    rows = [
        (n, text, sources[n % 6])
        for n, text in enumerate([*EDGE_CASE_TEXTS * 3, "long " * 300_000])
    ]
    input_dir = write_table(
        tmp_path, "documents", rows * 2, "doc_id long, text string, source string"
    )
    mix_df = queries.source_mix(spark, input_dir).drop("taken", "source", "copies")
    assert_equals_sql(mix_df, queries_sql.SOURCE_TARGETS_SQL, input_dir)
