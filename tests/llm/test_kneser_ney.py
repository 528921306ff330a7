"""Test the Kneser-Ney language model against a dict-based reference implementation of the textbook formulas."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    write_table,
)
from tests.support import assert_equals_sql, assert_rows_equal, data_dir
from valuelink.llm import hash_arrays, kneser_ney, queries, queries_sql
from valuelink.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    sum_parts_by_key,
    from_blocks,
    to_blocks,
)

pytestmark = pytest.mark.usefixtures("spark")

START, END = "start", "end"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n1, n2, n3, n4 = (
                list(ngram_counts.values()).count(k) for k in (1, 2, 3, 4)
            )
            self.discounts[n] = (0, 0.5, 1, 1.5)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimates = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                if min(estimates) > 0:
                    self.discounts[n] = (0, *estimates)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return [
            tuple(tokens[end - self.order : end])
            for end in range(self.order, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        follower_counts = self.followers.get(ngram[:-1])
        if not follower_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(follower_count, 3)]
            for follower_count in follower_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(follower_counts.values())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(2, 400), (3, 400), (3, 1_000_000), (5, 150)]
)
def test_scores_match_reference_regardless_of_sharding(order, tokens_per_shard):
    rng = random.Random(order)
    skewed_texts = [
        " the ".join(random_text(rng, 2) for _ in range(20)) for _ in range(20)
    ]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *skewed_texts,
        *skewed_texts[:3],
        *(random_text(rng, rng.randint(1, 80)) for _ in range(80)),
    ]
    held_out_texts = [
        *(random_text(rng, 40) for _ in range(20)),
        "never seen before",
        "the never the",
    ]
    model = kneser_ney.train(
        make_documents(train_texts), order=order, tokens_per_shard=tokens_per_shard
    )
    reference = ReferenceModel(train_texts, order)
    assert (len(model.spread_words) > 1) == (tokens_per_shard < 1_000)
    for row in collect_sorted_by_id(
        kneser_ney.score(make_documents(train_texts + held_out_texts), model)
    ):
        assert row["log10_probability"] == pytest.approx(
            reference.score(row["text"]), rel=1e-12
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-reference.score(row["text"]) / len(reference.ngrams(row["text"])))
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(
        [random_text(random.Random(seed), 60) for seed in range(40)], 3
    )
    for context in [
        (START, START),
        (START, b"ba"),
        (b"ba", b"ban"),
        (b"unseen", b"ba"),
        (b"ba", b"unseen"),
    ]:
        words = [*reference.followers[()], b"unseen"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_long_text_is_counted_without_truncation():
    docs_df = make_documents(["ab cd " * 1_200_000 + "last"])
    model = kneser_ney.train(docs_df)
    assert (model.tokens, model.distinct_tokens) == (2_400_002, 4)
    assert_rows_equal(
        kneser_ney.score(docs_df, model).select("n_tokens", "n_known"),
        [(2_400_002, 2_400_002)],
    )


def test_handles_empty_corpus_and_conflicting_columns():
    model = kneser_ney.train(make_documents([]))
    scored_df = kneser_ney.score(
        make_df([("x", "a b", 1)] * 2, "n_tokens string, body string, text int"),
        model,
        "body",
    )
    assert_rows_equal(scored_df, [(3, "a b", 1, 0, 0.0, 0.0, 1.0)] * 2)
    assert_rows_equal(kneser_ney.score(make_documents([]), model), [])


def test_train_raises_if_model_directory_exists(tmp_path):
    with pytest.raises(FileExistsError):
        kneser_ney.train(make_documents(["a"]), folder=str(tmp_path))


def test_reloaded_model_copy_produces_identical_scores(spark, tmp_path):
    docs_df = make_documents(
        [random_text(random.Random(seed), 50) for seed in range(20)]
    )
    trained_model = kneser_ney.train(
        docs_df, folder=str(tmp_path / "model"), tokens_per_shard=200
    )
    assert kneser_ney.load(spark, str(tmp_path / "model")) == trained_model
    copied_model = kneser_ney.load(
        spark, str(shutil.copytree(tmp_path / "model", tmp_path / "copy"))
    )
    assert copied_model.ngrams.folder == str(tmp_path / "copy" / "ngrams")
    assert collect_sorted_by_id(
        kneser_ney.score(docs_df, copied_model)
    ) == collect_sorted_by_id(kneser_ney.score(docs_df, trained_model))
    with pytest.raises(FileNotFoundError, match="no finished"):
        kneser_ney.load(spark, str(tmp_path))


def test_shard_count_scales_with_vocabulary_and_missing_shard_raises(spark, tmp_path):
    docs_df = make_documents(
        [" ".join(f"w{row}x{word}" for word in range(200)) for row in range(30)]
    )
    model = kneser_ney.train(
        docs_df, folder=str(tmp_path / "model"), tokens_per_shard=100
    )
    assert model.vocabulary.shards >= 0.85 * model.distinct_tokens / 100

    def copy_model_without_shard(table: str) -> str:
        def ignore_shard(directory: str, filenames: list[str]) -> list[str]:
            return ["3.arrow"] if directory.endswith(table) else []

        return str(
            shutil.copytree(tmp_path / "model", tmp_path / table, ignore=ignore_shard)
        )

    for table in ("vocabulary", "ngrams", "totals"):
        with pytest.raises(PythonException, match=f"shard 3 of .*{table} is gone"):
            kneser_ney.score(
                docs_df, kneser_ney.load(spark, copy_model_without_shard(table))
            ).collect()


def test_model_outperforms_baseline_on_held_out_sample_documents(spark):
    scored_df = queries.language_model_scores(spark, data_dir("sf0.01"))
    assert_equals_sql(
        scored_df.drop("score", "perplexity"),
        queries_sql.UNIGRAM_SCORES_SQL,
        data_dir("sf0.01"),
    )
    baseline_score, model_score = (
        scored_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert model_score > baseline_score


def test_unigram_scores_match_sql_on_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS * 3), (None, "no id"), (3, "one")]
    input_dir = write_table(tmp_path, "documents", rows, "doc_id long, text string")
    scored_df = queries.language_model_scores(spark, input_dir).drop(
        "score", "perplexity"
    )
    assert_equals_sql(scored_df, queries_sql.UNIGRAM_SCORES_SQL, input_dir)


def test_blocks_partition_by_shard_and_preserve_uint64_values():
    columns = np.array([[2**64 - 1, 5, 2**64 - 1, 0], [1, 2, 2**40, 4]], np.uint64)
    blocks = to_blocks(np.array([300, 0, 300, 300], np.uint64), columns)
    assert blocks["shard"].to_pylist() == [0, 300]
    sums_by_key = sum_parts_by_key(
        from_blocks([blocks[1:]], 2), lambda part: part[0], counts=1
    )
    assert sums_by_key.tolist() == [[0, 2**64 - 1], [4, 2**40 + 1]]


@pytest.mark.parametrize("is_remote", [False, True])
def test_lookup_distinguishes_hashes_with_same_prefix(tmp_path, monkeypatch, is_remote):
    if is_remote:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_locate", lambda folder: (remote_fs, tmp_path.name)
        )
    table = HashArrays(str(tmp_path / "table"), shards=2, width=1, empty_shards=(1,))
    table.write(0, np.array([2**63, 6, 2, 4], np.uint64), np.array([[9, 60, 20, 40]]))
    indices, counts = MappedArrays(table).find(
        np.array([6, 3, 8, 2, 2**63, 2**64 - 2], np.uint64)
    )
    assert (indices.tolist(), counts[:, 0].tolist()) == (
        [2, -1, -1, 0, 3, -1],
        [60, 0, 0, 20, 9, 0],
    )


def test_worker_cache_of_remote_shards_respects_size_limit(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "_locate", lambda folder: (remote_fs, "table"))
    monkeypatch.setattr(hash_arrays, "MAX_FETCHED_BYTES", 30_000)
    table = HashArrays("remote://table", shards=20, width=1)
    keys = np.arange(10_000, dtype=np.uint64)
    for shard in range(20):
        table.write(shard, keys[shard::20], keys[None, shard::20] % 7)
    mapped_table = MappedArrays(table)
    for _ in range(2):
        assert mapped_table.find(keys)[1][:, 0].tolist() == (keys % 7).tolist()
        assert 15_000 < mapped_table.fetched_bytes <= 30_000


def test_lookup_raises_if_model_is_inaccessible_to_worker(tmp_path):
    with pytest.raises(FileNotFoundError, match="not shared"):
        MappedArrays(HashArrays(str(tmp_path / "gone"), 1, 1)).find(
            np.array([1], np.uint64)
        )
