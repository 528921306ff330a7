"""Test byte-pair encoding against the ``tokenizers`` library and a naive merge implementation."""

import json
import random
from hashlib import sha256
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
)
from tests.support import assert_rows_equal, data_dir
from valuelink.llm import bpe, queries
from valuelink.llm.batches import MemoCache

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SYMBOLS = st.integers(0, 3)


@given(
    st.lists(SYMBOLS, max_size=40),
    st.dictionaries(st.tuples(SYMBOLS, SYMBOLS), SYMBOLS),
)
def test_merges_leftmost_lowest_rank_pair_first(symbols, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    merged_ids = list(merges.values())
    expected = list(symbols)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        expected[index : index + 2] = [merged_ids[rank]]
    assert bpe.merge_pairs(symbols, ranks, merged_ids) == expected


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, name):
    special_texts = [
        "<|endoftext|>",
        "a<|startoftext|><|endoftext|>B <|ENDOFTEXT|> <|endoftext",
        "'S 'ſ !'s ''ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_texts,
        "ab" * 30_000,
        random_text(random.Random(0), 250_000),
    ]
    path = queries.get_tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    for row in collect_sorted_by_id(
        bpe.decode(bpe.encode(make_documents(texts), path), path)
    ):
        assert (
            row["ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)
        assert name.startswith("word") or row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_matches_reference_tokenizer_across_unicode_range(name):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 13),
        *range(0xE000, 0x20000, 7),
        *range(0x20000, 0x110000, 997),
    ]
    texts = [
        f"A{character}\u0323\u03011{character}! {character}"
        for character in map(chr, code_points)
    ]
    path = queries.get_tokenizer_path(name)
    codec = bpe.BytePairCodec(Path(path).read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(path)
    for batch in batched(texts, 5_000):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert codec.encode(pa.array(batch)).to_pylist() == expected


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    id_lists = [None, [], [64, None, -1, 2**40, 65], [127], [64]]
    decoded = collect_sorted_by_id(
        bpe.decode(
            make_df(list(enumerate(id_lists)), "doc_id long, ids array<long>").coalesce(
                1
            ),
            path,
        )
    )
    assert [row["decoded"] for row in decoded] == ["", "", "ab", "\ufffd", "a"]


def test_encode_overwrites_conflicting_columns_and_handles_empty_input(spark):
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    schema_ddl = "`the.text` string, IDS string, input0 int"
    assert_rows_equal(
        bpe.encode(make_df([("a", "x", 7)] * 2, schema_ddl), path, "the.text", True),
        [("a", [64], 7, "a")] * 2,
    )
    assert_rows_equal(bpe.encode(make_df([], schema_ddl), path, "the.text"), [])


def test_encode_reads_invalid_utf8_as_replacement_characters(spark):
    # The input is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    encoded_df = bpe.encode(
        invalid_utf8_df,
        queries.get_tokenizer_path("byte_bpe_50k.json"),
        with_decoded=True,
    )
    assert_rows_equal(encoded_df.select("decoded"), [("a\ufffdb",)])


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(queries.get_tokenizer_path(VOCABULARIES[0])).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.BytePairCodec(json.dumps(spec | {"normalizer": {"type": "StripAccents"}}))


def test_memo_cache_evicts_at_capacity_and_returns_correct_values():
    cache = MemoCache(str.upper, capacity=10)
    assert all(cache[f"w{i}"] == f"W{i}" for i in range(100)) and len(cache) <= 10


def test_token_digests_match_reference_on_sample_documents(spark):
    reference = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    expected = []
    for row in read_rows(data_dir("sf0.001"), "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows_equal(queries.token_digests(spark, data_dir("sf0.001")), expected)
