"""Tests that incremental token counts match a full re-encode of the edited text."""

import base64
import random
from functools import cache
from pathlib import Path

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
)
from tests.support import assert_rows_equal
from valuelink.llm import queries, token_trees
from valuelink.llm.bpe import BYTE_LEVEL_PATTERN
from valuelink.llm.token_trees import (
    EDITS_SCHEMA,
    TokenCounter,
    TokenTree,
    apply_edits,
    count_tokens,
)

# Fragments whose tokenization depends on the adjacent text.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"'srelv1!é漢 \n\t", "  ", "'re", "the", "\x85"]), max_size=90
).map("".join)


def ranks_file() -> str:
    return queries.get_tokenizer_path(queries.COUNTING_VOCABULARY)


@cache
def counter() -> TokenCounter:
    return TokenCounter(Path(ranks_file()).read_bytes())


@cache
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_file()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokens(text: str | None) -> int:
    return len(library().encode_ordinary(text or ""))


@settings(max_examples=400, deadline=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 30), EDGE_CASE_TEXT_STRATEGY),
        max_size=8,
    ),
)
def test_token_count_is_exact_after_any_edit_sequence(text, edits):
    tree = TokenTree(counter(), text)
    for start, length, replacement in edits:
        tree.replace(start, length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.total) == (text, tokens(text))


def test_handles_small_edits_at_leaf_boundaries(monkeypatch):
    monkeypatch.setattr(token_trees, "PRE_TOKENS_PER_LEAF", 1)
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choices("'rels  \n1!", k=30))
        tree = TokenTree(counter(), text)
        for _ in range(30):
            start = rng.randint(0, len(text))
            length = rng.randint(0, 2)
            replacement = "".join(rng.choices("'rels  \n1!", k=rng.randint(0, 2)))
            tree.replace(start, length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (tree.text, tree.total) == (text, tokens(text))


def test_edit_in_long_text_reencodes_only_a_few_leaves():
    text = random_text(random.Random(1), 200_000)
    tree = TokenTree(counter(), text)
    assert tree.replace(500_000, 10, "something else") < 300
    tree.replace(1_000, 0, text[:50_000])
    assert tree.replace(20_000, 1, "") < 300
    assert tree.total == tokens(tree.text)


def test_counts_tokens_in_edge_case_texts(spark):
    results = collect_sorted_by_id(
        count_tokens(
            make_documents([*EDGE_CASE_TEXTS, "<|endoftext|>", "x " * 600_000]),
            ranks_file(),
        )
    )
    assert [row["n_tokens"] for row in results] == [
        tokens(row["text"]) for row in results
    ]


def test_null_and_out_of_range_edits(spark):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x")], "one two"),
        ("one two", [(3, None, "s"), (0, 1, None)], "nes two"),
        ("one two", [(-5, 7, ""), (99, 99, "!"), (1, -4, "?")], "e? two!"),
        ("one two", [(0, 99, ""), (0, 0, "new")], "new"),
        (None, [(4, 4, "it's")], "it's"),
    ]
    df = make_df(cases * 2, f"text string, edits {EDITS_SCHEMA}, n_tokens string")
    edited_df = apply_edits(df, ranks_file()).select(
        "edited_text", "n_tokens_before", "n_tokens"
    )
    assert_rows_equal(
        edited_df,
        [(after, tokens(before), tokens(after)) for before, _, after in cases * 2],
    )
    assert_rows_equal(apply_edits(df.limit(0), ranks_file()), [])


def test_reuses_stored_tree_unless_text_changed(spark, tmp_path):
    text = random_text(random.Random(2), 300)
    count_tokens(make_documents([text, text]), ranks_file()).write.parquet(
        str(tmp_path / "trees")
    )
    # Corrupt the stored counts so that the result shows whether they were reused.
    corrupted_counts = F.transform(
        "token_tree.tokens",
        lambda count, leaf_index: count + (leaf_index == 10).cast("int") * 1000,
    )
    stored_df = spark.read.parquet(str(tmp_path / "trees")).withColumns(
        {
            "text": F.when(F.col("doc_id") == 1, "changed").otherwise(F.col("text")),
            "token_tree": F.col("token_tree").withField("tokens", corrupted_counts),
            "edits": F.expr("array((0, 0, 'Look: '))"),
        }
    )
    counts = [
        row["n_tokens"]
        for row in collect_sorted_by_id(
            apply_edits(stored_df, ranks_file(), tree="token_tree")
        )
    ]
    assert counts == [tokens(f"Look: {text}") + 1000, tokens("Look: changed")]


def test_recount_reads_stored_trees(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(9), 3_000)]
    edit = {"start": 2, "length": 3, "replacement": " it's"}
    df = make_df(
        [(*row, [edit]) for row in enumerate(texts)],
        f"doc_id long, text string, edits {EDITS_SCHEMA}",
    )
    result_df = queries.recount_after_edits(df)
    edited = [f"{(text or '')[:2]} it's{(text or '')[5:]}" for text in texts]
    assert_rows_equal(
        result_df.drop("reencoded_chars"),
        [(n, tokens(text), tokens(edited[n])) for n, text in enumerate(texts)],
    )
    assert "token_tree" in spark.read.parquet(*result_df.inputFiles()).columns
