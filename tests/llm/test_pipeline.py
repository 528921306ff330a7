"""Tests for each stage of the corpus pipeline. The "toxic" words are made up for these tests."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, random_text, write_table
from tests.support import assert_rows_equal, data_dir, collect_rows
from valuelink.llm import queries

COLUMNS = "doc_id long, text string, source string, size string, copies string, toxicity string, row int, epoch int"
LABELS = "doc_id long, toxic int"


def test_each_stage_transforms_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 150) for _ in range(120)]
    toxic_texts = [
        f"{random_text(rng, 40)} quonk {random_text(rng, 5)} zorblax {random_text(rng, 40)}"
        for _ in range(40)
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        *clean_texts[:10],
        None,
        "",
        random_text(rng, 6_000),
    ]
    rows = [
        (n, text, ["a", "b", None][n % 3], "s", "c", "t", 1, 2)
        for n, text in enumerate(texts)
    ]
    rows += [rows[5], (None, random_text(rng, 150), *rows[0][2:])]
    write_table(
        tmp_path, "labels", [(n, int(n >= 120)) for n in range(160) if n % 4], LABELS
    )
    base_dir = write_table(tmp_path, "documents", rows, COLUMNS)

    docs_df = spark.read.parquet(f"{base_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, base_dir).write.parquet(f"{base_dir}/{name}")
        docs_df = spark.read.parquet(f"{base_dir}/{name}")
        results.append(collect_sorted_by_id(docs_df))
    non_toxic_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in result] for result in results
    )

    assert all(tuple(row.values()) in rows for result in results[:-1] for row in result)
    assert non_toxic_ids == [*sorted([5, *range(120)]), *range(160, 173), None]
    assert deduplicated_ids == [*range(120), 170, 172, None]
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in result)
        for result in results[1:3]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 3_200
        and max(Counter(mixed_ids).values()) == 2
    )
    assert encoded_ids == mixed_ids and all(
        row["n_tokens"] == len(row["ids"]) for row in results[-1]
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, base_dir),
        [tuple(row.values()) for row in results[-1]],
    )


def test_mix_stage_matches_plan_and_reads_input_files_directly(spark):
    input_dir = data_dir("sf0.01")
    docs_df = queries.read_table(spark, input_dir, "documents")
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, input_dir)
    plan_df = (
        queries.source_mix(spark, input_dir)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    assert_rows_equal(mixed_df.groupBy("doc_id").count(), collect_rows(plan_df))
    assert mixed_df.inputFiles() == docs_df.inputFiles()


def test_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABELS)
    assert_rows_equal(
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [], COLUMNS)), []
    )
