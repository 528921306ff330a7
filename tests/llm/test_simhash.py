"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_rows, session_options
from valuelink.llm import bk_tree, queries, simhash

pytestmark = pytest.mark.usefixtures("spark")


def reference_simhash(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + size] for start in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain of single-bit changes, and isolated fingerprints."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(63), 17) + [63]
    chain_start = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
        for _ in range(600)
    }
    fingerprints |= {chain_start ^ (1 << n_bits) - 1 for n_bits in range(65)} | {
        rng.getrandbits(64) for _ in range(200)
    }
    return sorted(value - 2**64 * (value >> 63) for value in fingerprints)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_simhash(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of four",
        *(
            random_text(random.Random(0), n_words)
            for n_words in (256, 257, 258, 70_000)
        ),
    ]
    rows = collect_sorted_by_id(
        simhash.with_fingerprints(make_documents(texts), shingle_words=size)
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_forest_search_returns_exactly_same_tree_pairs_within_radius(radius):
    fingerprints = np.array(clustered_fingerprints())
    forest = bk_tree.build_forest(fingerprints % 3, fingerprints)
    actual = [
        pair
        for batch in bk_tree.search_forest(
            forest, fingerprints % 3, fingerprints, radius
        )
        for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, b in pairs_within_radius(fingerprints.tolist(), radius)
        if a % 3 == b % 3
    ]
    assert sorted((a, b) for a, b in actual if a < b) == expected


def test_bk_tree_search_prunes_most_comparisons(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    forest = bk_tree.build_forest(fingerprints * 0, fingerprints)
    comparison_counts = []
    hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    list(bk_tree.search_forest(forest, fingerprints * 0, fingerprints, 2))
    assert sum(comparison_counts) < 0.1 * len(fingerprints) ** 2


@pytest.mark.parametrize(
    ("radius", "max_shard_size"), [(2, 2_048), (2, 8), (3, 40), (0, 8)]
)
def test_splitting_oversized_shards_preserves_connected_components(
    radius, max_shard_size
):
    fingerprints = clustered_fingerprints()
    edges_df = simhash.find_near_duplicate_edges(
        make_df([(value,) for value in fingerprints], "fingerprint long"),
        radius,
        max_shard_size,
    )
    assert reference_components(
        fingerprints, collect_rows(edges_df)
    ) == reference_components(fingerprints, pairs_within_radius(fingerprints, radius))


def test_sample_document_groups_match_pairwise_comparison(spark):
    groups_df = queries.near_duplicates(spark, data_dir("sf0.1"))
    fingerprint_by_id = {
        doc_id: int(hex_digits, 16)
        for doc_id, hex_digits in collect_rows(
            groups_df.select("doc_id", "fingerprint")
        )
    }
    for row in read_rows(data_dir("sf0.1"), "documents")[::50]:
        assert fingerprint_by_id[row["doc_id"]] == reference_simhash(row["text"])
    ids = np.array(list(fingerprint_by_id))
    fingerprints = np.array(list(fingerprint_by_id.values()), np.uint64)
    edges = [
        (a, b)
        for a in fingerprint_by_id
        for b in ids[
            np.bitwise_count(fingerprints ^ fingerprint_by_id[a]) <= 2
        ].tolist()
    ]
    assert any(fingerprint_by_id[a] != fingerprint_by_id[b] for a, b in edges)
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        reference_components(fingerprint_by_id, edges).items(),
    )
    assert groups_df.filter("fingerprint not rlike '^[0-9a-f]{16}$'").isEmpty()


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, options):
    text_a, text_b, text_c, text_d = (
        random_text(random.Random(seed), 3_000) for seed in range(4)
    )
    expected = [
        (1, text_a, "x"),
        (3, text_b, "x"),
        (3, text_c, "x"),
        (4, None, "x"),
        (None, text_d, "x"),
    ]
    near_duplicates = [
        (2, f"{text_a.upper().replace('É', 'é').replace('Ü', 'ü')} more", "x"),
        (None, text_a, "y"),
        (5, " ", None),
    ]
    exact_duplicates = [(doc_id, text_b, "y") for doc_id in range(10, 60)]
    df = make_df(
        expected + near_duplicates + exact_duplicates + expected[1:2] * 3,
        "doc_id long, text string, fingerprint string",
    )
    with session_options(spark, options):
        assert_rows_equal(simhash.drop_near_duplicates(df), expected)


def test_handles_null_ids_duplicate_rows_and_empty_input():
    df = make_df(
        [(None, "a b"), (7, "A  B"), (7, "A  B"), (None, "alone")],
        "doc_id long, text string",
    )
    groups_df = simhash.near_duplicate_groups(df).drop("fingerprint")
    assert_rows_equal(groups_df, [(None, 7, 3), (7, 7, 3), (7, 7, 3), (None, None, 1)])
    assert_rows_equal(simhash.near_duplicate_groups(df.limit(0)), [])
