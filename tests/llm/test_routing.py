"""Tests for shard-routed lookups against lookups on a worker that memory-maps the whole table."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
)
from tests.support import assert_rows_equal, collect_rows
from valuelink.llm import kneser_ney, routing
from valuelink.llm.hash_arrays import HashArrays, MappedArrays

pytestmark = pytest.mark.usefixtures("spark")

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(random.Random(seed), 60) for seed in range(40)),
]


@pytest.fixture(scope="module")
def model(spark) -> kneser_ney.KneserNeyModel:
    return kneser_ney.train(
        make_documents(TRAINING_TEXTS), order=4, tokens_per_shard=200
    )


def test_routed_scores_exactly_match_memory_mapped_scores(model):
    unseen_texts = [
        *(random_text(random.Random(seed), 40) for seed in range(100, 120)),
        "never seen before",
        "ba ban " * 50_000,
    ]
    docs_df = make_documents(TRAINING_TEXTS + unseen_texts)
    assert collect_sorted_by_id(
        kneser_ney.score_routed(docs_df, model, parcel_bytes=2_000)
    ) == collect_sorted_by_id(kneser_ney.score(docs_df, model))


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(model):
    schema = "n_tokens string, `the.body` string, text int, id int, parcel int, row int"
    df = make_df([("x", "ba ban", 1, 2, 3, 4)] * 2 + [(None,) * 6], schema)
    routed_df, mapped_df = (
        score(df, model, "the.body")
        for score in (kneser_ney.score_routed, kneser_ney.score)
    )
    assert routed_df.dtypes == mapped_df.dtypes
    assert_rows_equal(routed_df, collect_rows(mapped_df))
    assert_rows_equal(kneser_ney.score_routed(make_documents([]), model), [])


def test_missing_shard_raises_error(model, tmp_path):
    broken_model = replace(
        model, vocabulary=replace(model.vocabulary, folder=str(tmp_path))
    )
    with pytest.raises(PythonException, match="is gone"):
        kneser_ney.score_routed(make_documents(["ba ban"]), broken_model).collect()


def test_each_shard_is_opened_once_when_every_batch_needs_all_shards(
    spark, tmp_path, monkeypatch
):
    table = HashArrays(str(tmp_path), shards=20, width=1)
    keys = np.arange(1_000, dtype=np.uint64)
    for shard in range(20):
        table.write(shard, keys[shard::20], keys[None, shard::20] % 7)
    open_count = spark.sparkContext.accumulator(0)

    class CountingMappedArrays(MappedArrays):
        def _shard(self, shard_id):
            open_count.add(int(shard_id not in self._open))
            return super()._shard(shard_id)

    def sum_lookup_values(texts, numbers):
        return [
            [
                numbers.find(np.array(text.split(), np.uint64))[1].sum()
                for text in texts.to_pylist()
            ]
        ]

    monkeypatch.setattr(routing, "MappedArrays", CountingMappedArrays)
    starts = range(0, 1_200, 40)
    texts = [" ".join(map(str, range(start, start + 60))) for start in starts]
    batches = routing.DocumentBatches(make_documents(texts), "text", max_bytes=300)
    batches.ask(sum_lookup_values, numbers=table)
    totals = Counter(
        total
        for (total,) in collect_rows(
            batches.with_computed(sum_lookup_values, "total long").select("total")
        )
    )
    assert totals == Counter(
        sum(key % 7 for key in range(start, min(start + 60, 1_000))) for start in starts
    )
    assert open_count.value == 20
