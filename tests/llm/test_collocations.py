"""Test phrase counts, graph paths and collocations against brute-force n-gram counts."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, NO_BROADCAST_CONF, make_df, random_text
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    data_dir,
    session_options,
)
from valuelink.llm import collocations, de_bruijn, queries, queries_sql

COLUMNS = "lang string, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = " ".join(f"p{i}" for i in range(23))


def reference_counts(rows: list[tuple], order: int, min_count: int) -> dict[tuple, int]:
    """Count n-grams by (language, phrase). The empty phrase holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + order, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(
    counts: dict[tuple, int], containment_percent: int = 100
) -> list[tuple]:
    max_superphrase_counts = defaultdict(int)
    scored_by_lang = defaultdict(list)
    for (lang, words), count in counts.items():
        for subphrase in {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in counts.items():
        if (
            len(words) > 1
            and 100 * max_superphrase_counts[lang, words] < containment_percent * count
        ):
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            scores = [
                1000 * count * counts[lang, ()] // (left * right)
                for left, right in split_counts
            ]
            min_score_split = split_counts[scores.index(min(scores))]
            scored_by_lang[lang].append(
                (
                    " ".join(words),
                    count,
                    *min_score_split,
                    counts[lang, ()],
                    min(scores),
                )
            )
    ranked_by_lang = {
        lang: sorted(phrases, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, phrases in scored_by_lang.items()
    }
    return [
        (lang, rank, *row)
        for lang, phrases in ranked_by_lang.items()
        for rank, row in enumerate(phrases, 1)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate rows with small-vocabulary texts, cycles, full and partial copies of a passage, and edge cases."""
    rng = random.Random(3)
    tokens = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\U0001f600",
        "￮",
        "c\xa0d",
        ".",
        "\t",
        ",",
        "\r\n",
        "?!",
    ]
    texts = [
        " ".join(rng.choices(tokens, [9, 3, 9, 4, 1, 2, 2, 1, 1, 1, 1, 1, 1], k=60))
        for _ in range(200)
    ]
    texts += [
        f"{random_text(rng, 3)} {PASSAGE} {random_text(rng, 3)}" for _ in range(30)
    ] + [PASSAGE[15:53]] * 9
    texts += ["x y z " * 40, "q r s t u v " * 7, "o " * 50, *EDGE_CASE_TEXTS] * 3
    return [(rng.choice(["en", "en", None, "und", ""]), text) for text in texts]


@pytest.fixture(scope="module")
def graph(spark, rows) -> de_bruijn.PhraseGraph:
    return de_bruijn.build_graph(
        make_df(rows, COLUMNS), order=5, min_count=3, bytes_per_shard=700
    )


def test_graph_phrase_counts_match_reference(graph, rows):
    phrases = graph.nodes.union(graph.edges()).union(graph.inner_nodes()).collect()
    actual = sorted(((lang, tuple(words)), count) for lang, words, count in phrases)
    assert actual == sorted(reference_counts(rows, 5, 3).items())


def test_paths_end_exactly_at_branching_nodes(graph, rows):
    counts = reference_counts(rows, 5, 3)
    edges = [
        (lang, words, count)
        for (lang, words), count in counts.items()
        if len(words) == 5
    ]
    sources, targets = (
        {(lang, words[span], count) for lang, words, count in edges}
        for span in (slice(4), slice(1, 5))
    )
    unary_nodes = {node for node in sources & targets if counts[node[:2]] == node[2]}
    assert sorted(
        (lang, tuple(words), count)
        for lang, words, count in graph.inner_nodes().collect()
    ) == sorted(unary_nodes)
    assert (
        graph.paths.count() == len(edges) - len(unary_nodes) and len(unary_nodes) > 20
    )


def test_shared_passage_is_compacted_into_single_path(spark):
    graph = de_bruijn.build_graph(
        make_df([("en", f"w{n} {PASSAGE}") for n in range(4)], COLUMNS),
        order=3,
        min_count=2,
    )
    assert_rows_equal(graph.paths, [("en", PASSAGE.split(), 4)])


@pytest.mark.parametrize("percent, options", [(100, {}), (60, NO_BROADCAST_CONF)])
def test_scores_and_subphrase_filtering_match_reference(
    spark, graph, rows, percent, options
):
    expected = reference_collocations(reference_counts(rows, 5, 3), percent)
    with session_options(spark, options):
        assert_rows_equal(
            collocations.score_phrases(graph, percent),
            [(lang, *rest) for lang, _, *rest in expected],
        )


def test_ranking_breaks_ties_by_byte_order_and_ignores_conflicting_columns(spark, rows):
    input_df = make_df(rows, "`the lang` string, words string").withColumns(
        {"count": F.lit(1), "text": F.lit("no")}
    )
    actual_df = collocations.mine_collocations(
        input_df,
        max_words=2,
        min_count=2,
        per_language=30,
        text="words",
        lang="the lang",
    )
    assert_rows_equal(
        actual_df,
        [
            row
            for row in reference_collocations(reference_counts(rows, 2, 2))
            if row[1] <= 30
        ],
    )


def test_skewed_bigram_prefix_is_balanced_across_shards(spark):
    input_df = make_df(
        [
            ("en", " ".join(f"of the w{row}x{n}" for n in range(300)))
            for row in range(60)
        ],
        COLUMNS,
    )
    num_shards, hot_keys = de_bruijn._plan_shards(input_df, 5, bytes_per_shard=12_000)
    shard_sizes = Counter()
    for batch in de_bruijn._iter_ngram_batches(input_df.toArrow().to_batches(), 5):
        for block in de_bruijn._build_shard_blocks(
            batch, num_shards, hot_keys
        ).to_pylist():
            shard_sizes[block["shard"]] += len(block["weights"])
    assert (
        len(shard_sizes) == num_shards > 15
        and max(shard_sizes.values()) < 1.3 * shard_sizes.total() / num_shards
    )


def test_long_text_is_counted_without_truncation(spark):
    graph = de_bruijn.build_graph(
        make_df([(None, "to be or not " * 300_000 + "to be")], COLUMNS),
        order=2,
        min_count=1,
    )
    expected = {
        "to be": 300_001,
        "be or": 300_000,
        "or not": 300_000,
        "not to": 300_000,
    }
    assert_rows_equal(
        graph.edges(),
        [("und", phrase.split(), count) for phrase, count in expected.items()],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    split_counts = [
        (10**13, 10**14, 10**13, 10**14),
        (10**13, 10**14 - 1, 10**13, 10**14),
        (101, 2**55 + 1, 103, 107),
    ]
    counts_df = make_df(
        split_counts, "count long, words long, left_count long, right_count long"
    )
    assert_rows_equal(
        counts_df.select(collocations.association_score()),
        [(1000 * a * n // (b * c),) for a, n, b, c in split_counts],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .\n")]])
def test_input_without_words_yields_no_collocations(spark, rows):
    assert collocations.mine_collocations(make_df(rows, COLUMNS)).count() == 0


def test_top_collocations_match_sql_on_sample_documents(spark):
    input_dir = data_dir("sf0.01")
    assert_equals_sql(
        queries.top_collocations(spark, input_dir),
        queries_sql.TOP_COLLOCATIONS_SQL,
        input_dir,
    )
