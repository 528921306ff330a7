"""Test the signature-based similarity join and nearest-key search against brute-force comparison."""

import math
import random
import string
from functools import cache
from itertools import combinations, permutations, product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.league import table
from tests.support import (
    assert_rows_equal,
    data_dir,
    executed_plan,
    plain_ratio,
    collect_rows,
    session_options,
    shuffles_written,
)
from valuelink.functions import key_blocks
from valuelink.functions.key_tree import KeyTree
from valuelink.functions.similarity import (
    lcs_lengths,
    encode,
    group_by_bitmask_width,
    position_masks,
)
from valuelink.functions.text import name_key
from valuelink.operators.lookup import BROADCAST_CONFIG_KEY
from valuelink.operators.nearest_key import Effort, find_nearest_keys
from valuelink.operators.similarity_join import (
    KEYS_PER_TILE,
    meetings,
    sign_keys,
    find_similar_keys,
    find_similar_keys_within,
)
from valuelink.operators.tiling import TILE_COLUMNS
from valuelink.queries.names import name_keys, name_lookup, resolve_names
from valuelink.session import shared_folder

pytestmark = pytest.mark.usefixtures("spark")

LETTERS = string.ascii_lowercase + "0189"
cached_ratio = cache(plain_ratio)


def mutate_key(rng: random.Random, key: str, num_edits: int) -> str:
    characters = list(key)
    for _ in range(num_edits):
        if characters and rng.random() < 0.5:
            del characters[rng.randrange(len(characters))]
        else:
            characters.insert(rng.randint(0, len(characters)), rng.choice(LETTERS))
    return " ".join("".join(characters).split())


@cache
def two_sides() -> tuple[list[str], list[str]]:
    """Return left and right join keys: random keys of varying length on the right, 0-50% edited copies on the left."""
    rng = random.Random(1)
    lengths = [*range(1, 48), 63, 64, 65, 110]
    right = {
        "",
        *(
            " ".join("".join(rng.choices(LETTERS + " ", k=length)).split())
            for length in lengths
        ),
    }
    left = {
        mutate_key(rng, key, round(len(key) * edit_rate))
        for key in sorted(right)
        for edit_rate in (0, 0.15, 0.3, 0.35, 0.5)
    }
    return sorted(left), sorted(right)


def keys(values):
    return table([(value,) for value in values], "name_key string")


def count_candidate_pairs(keys_df) -> int:
    signatures = sign_keys(keys_df, 85)
    return meetings(signatures, signatures).filter("left_key < right_key").count()


@pytest.mark.parametrize(
    ("threshold", "keys_per_tile", "options"),
    [
        *((threshold, KEYS_PER_TILE, {}) for threshold in (1, 40, 70, 78, 85, 92, 100)),
        (80, 4, {}),
        (85, 2, {BROADCAST_CONFIG_KEY: "0"}),
    ],
)
def test_join_returns_exactly_the_pairs_at_or_above_threshold(
    spark, threshold, keys_per_tile, options
):
    left, right = two_sides()
    scored_pairs = [
        (a, b, cached_ratio(a, b), round(cached_ratio(a, b)))
        for a, b in product(left, right)
    ]
    with session_options(spark, options):
        result_df = find_similar_keys(
            keys([*left, *left, None]), keys(right), threshold, keys_per_tile
        )
    assert_rows_equal(
        result_df, [pair for pair in scored_pairs if pair[3] >= threshold]
    )


def test_join_finds_pairs_with_maximum_evenly_spaced_edits():
    rng = random.Random(2)
    pairs = set()
    for length in [*range(3, 80)] * 12:
        common_chars = rng.choices(LETTERS, k=length)
        max_edits = max(
            count
            for count in range(length)
            if round(200 * length / (2 * length + count)) >= 85
        )
        sides = [list(common_chars), list(common_chars)]
        right_edit_prob = rng.choice([0, 0.5, 1])
        for i, letter in enumerate(rng.sample(LETTERS, max_edits), start=1):
            sides[rng.random() < right_edit_prob][
                i * length // (max_edits + 1) - 1
            ] += letter
        pairs.add(("".join(sides[0]), "".join(sides[1])))
    result_df = find_similar_keys(
        keys(a for a, _ in pairs), keys(b for _, b in pairs), 85
    )
    assert pairs <= set(collect_rows(result_df.select("left_key", "right_key")))


def test_candidate_pairs_grow_at_most_26x_for_10x_names(spark):
    small_df, large_df = (
        name_keys(spark, data_dir(scale)).select("name_key").distinct()
        for scale in ("sf0.01", "sf0.1")
    )
    key_count = large_df.count()
    pair_count = count_candidate_pairs(large_df)
    assert pair_count / count_candidate_pairs(small_df) <= 26 ** math.log10(
        key_count / small_df.count()
    )
    assert pair_count <= 0.004 * math.comb(key_count, 2)


@pytest.mark.parametrize("length", [35, 120])
def test_unrelated_long_names_produce_few_candidate_pairs(length):
    rng = random.Random(length)
    names = [
        "".join(rng.choices("eeeaaarrnniillooosttmhdcuybkg", k=length))
        for _ in range(300)
    ]
    assert count_candidate_pairs(keys(names)) <= 0.15 * math.comb(len(names), 2)


def test_skewed_signatures_are_tiled_for_shuffle_join(spark):
    signatures = sign_keys(
        keys(f"drolathe{a}{b}" for a, b in product("bcfgijkmnp", repeat=2)), 85
    )
    with session_options(spark, {BROADCAST_CONFIG_KEY: "0"}):
        tiled_counts_df = (
            meetings(signatures, signatures, keys_per_tile=5)
            .groupBy("signature", *TILE_COLUMNS)
            .count()
        )
    untiled_counts_df = meetings(signatures, signatures).groupBy("signature").count()
    assert (
        8 * tiled_counts_df.groupBy().max("count").first()[0]
        <= untiled_counts_df.groupBy().max("count").first()[0]
    )


def test_join_broadcasts_small_side_to_avoid_shuffling_large_side():
    large_side = two_sides()[0]
    small_side = two_sides()[1][::5]
    result_df = find_similar_keys(keys(small_side), keys(large_side), 85).select(
        "left_key", "right_key"
    )
    assert_rows_equal(
        result_df,
        [
            (a, b)
            for b, a in product(large_side, small_side)
            if round(cached_ratio(b, a)) >= 85
        ],
    )
    assert "BroadcastHashJoin [signature" in executed_plan(result_df)


def test_self_join_emits_each_pair_once():
    values = [key for key in two_sides()[0] if len(key) < 30] + [
        "drol athe",
        "athe drol",
    ]
    actual = collect_rows(
        find_similar_keys_within(keys(values * 2), 85).select("left_key", "right_key")
    )
    expected = [
        pair
        for pair in combinations(sorted(values), 2)
        if round(cached_ratio(*pair)) >= 85
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


@pytest.mark.parametrize("threshold", [40, 85, 100])
def test_buckets_emit_each_pair_once_regardless_of_block_size(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(key_blocks, "SIGNATURES_PER_BLOCK", 20_000)
    monkeypatch.setattr(key_blocks, "MEETINGS_PER_STEP", 2_000)
    left, right = two_sides()
    scored_pairs = [
        (a, b, cached_ratio(a, b), round(cached_ratio(a, b)))
        for a, b in product(left, right)
    ]
    with session_options(spark, {BROADCAST_CONFIG_KEY: "0"}):
        result_df = find_similar_keys(keys(left), keys(right), threshold)
    assert_rows_equal(
        result_df, [pair for pair in scored_pairs if pair[3] >= threshold]
    )


def test_tiled_self_join_emits_each_pair_once(spark):
    values = sorted(
        [key for key in two_sides()[0] if len(key) < 45]
        + ["drol athe", "athe drol", "dorl athe"]
    )
    with session_options(spark, {BROADCAST_CONFIG_KEY: "0"}):
        result_df = find_similar_keys_within(keys(values), 85, keys_per_tile=16).select(
            "left_key", "right_key"
        )
    assert_rows_equal(
        result_df,
        [pair for pair in combinations(values, 2) if round(cached_ratio(*pair)) >= 85],
    )


def test_large_join_shuffles_keys_per_route_not_per_signature(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("eeeaaarrnniillooosttmhdcuybkg", k=21))
        for _ in range(2_000)
    ]
    with shuffles_written(spark) as shuffle_metrics:
        result_df = find_similar_keys_within(
            keys([*names, *(name + "s" for name in names)]), 85
        )
        assert_rows_equal(
            result_df.select("left_key", "right_key"),
            [(name, name + "s") for name in names],
        )
    assert 0 < shuffle_metrics["rows"] < 50 * 2 * len(names)


def test_keys_in_same_bucket_are_batched_for_shuffle(spark):
    rng = random.Random(7)
    names = [
        "".join(rng.choices("eeeaaarrnniillooosttmhdcuybkg", k=21))
        for _ in range(2_000)
    ]
    with shuffles_written(spark) as shuffle_metrics:
        result_df = find_similar_keys_within(
            keys([*names, *(name + "s" for name in names)]), 85
        )
        assert_rows_equal(
            result_df.select("left_key", "right_key"),
            [(name, name + "s") for name in names],
        )
    assert 0 < shuffle_metrics["rows"] < 5 * 2 * len(names)
    assert shuffle_metrics["bytes"] < 25 * 2 * sum(map(len, names))


def test_prepared_keys_use_less_than_twice_their_raw_size_on_disk(spark):
    rng = random.Random(6)
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    names = [
        "".join(rng.choices("eeeaaarrnniillooosttmhdcuybkg", k=21))
        for _ in range(4_000)
    ]
    existing_paths = set(shared_dir.iterdir())
    signatures = sign_keys(keys(names), 85)
    stored_bytes = sum(
        file.stat().st_size
        for new_dir in set(shared_dir.iterdir()) - existing_paths
        for file in new_dir.iterdir()
    )
    assert signatures.keys == len(names) and 0 < stored_bytes < 2 * sum(map(len, names))


@pytest.mark.parametrize("options", [{}, {BROADCAST_CONFIG_KEY: "0"}])
def test_tagged_keys_are_paired_only_if_they_share_a_tag(spark, options):
    left = [
        ("ann drolathe", 1),
        ("ann drolathe", -(2**63)),
        ("anne drolathe", 2),
        ("an drolathe", None),
    ]
    right = [
        ("ann drolathes", 1),
        ("anna drolathe", -(2**63)),
        ("ann drolath", 6),
        ("ann drolathe", 4),
    ]
    with session_options(spark, options):
        result_df = find_similar_keys(
            *(table(side, "name_key string, bits bigint") for side in (left, right)),
            85,
            tags="bits",
        )
    expected = {
        (a, b)
        for (a, x), (b, y) in product(left, right)
        if (x or 0) & y and round(cached_ratio(a, b)) >= 85
    }
    assert len(expected) == 3
    assert_rows_equal(result_df.select("left_key", "right_key"), expected)


def test_long_repetitive_keys_are_scored_without_truncation():
    result_df = find_similar_keys_within(
        keys(["ab" * 15_000, "ab" * 14_000, "ab" * 9_000 + "z" * 12_000]), 85
    )
    assert_rows_equal(result_df.select("ratio"), [(200 * 28_000 / 58_000,)])


def test_join_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        find_similar_keys(keys(["a"]), keys(["b"]), 0)


@pytest.mark.parametrize(
    ("keys_per_tile", "threshold", "options"),
    [
        (8_192, 0, {}),
        (40, 0, {}),
        (8_192, 76, {}),
        (25, 50, {BROADCAST_CONFIG_KEY: "0"}),
    ],
)
def test_nearest_key_matches_brute_force_and_breaks_ties_by_smallest_key(
    spark, keys_per_tile, threshold, options
):
    left, right = two_sides()
    left = [*left[::3], "", "777", "cab", "b a"]
    right = [*right[1:], *map("".join, product("abc", repeat=4)), "a b"]
    nearest = {a: min(right, key=lambda b, a=a: (-cached_ratio(a, b), b)) for a in left}
    expected = [
        (a, b, cached_ratio(a, b), round(cached_ratio(a, b)))
        for a, b in nearest.items()
    ]
    with session_options(spark, options):
        result_df = find_nearest_keys(
            keys([*left, None]), keys(right * 2), keys_per_tile, threshold
        )
    assert_rows_equal(result_df, [pair for pair in expected if pair[3] >= threshold])


@settings(deadline=None)
@given(
    st.lists(
        st.text("abc", min_size=5, max_size=5), min_size=1, max_size=70, unique=True
    ),
    st.lists(st.text("abcd", max_size=8), min_size=1, max_size=5),
    st.sampled_from([0, 40, 60, 200 * 4 / 11, 100]),
)
def test_key_tree_matches_brute_force_for_any_key_order(candidates, queries, min_ratio):
    actual, ratios = KeyTree(pa.array(candidates), pa.array(candidates)).nearest(
        pa.array(queries), np.full(len(queries), min_ratio)
    )
    nearest = {
        a: min(candidates, key=lambda b, a=a: (-cached_ratio(a, b), b)) for a in queries
    }
    assert actual.to_pylist() == [
        nearest[a] if cached_ratio(a, nearest[a]) >= min_ratio else None
        for a in queries
    ]
    assert ratios.tolist() == [
        max(cached_ratio(a, nearest[a]), min_ratio) for a in queries
    ]


def test_search_prunes_branches_with_disjoint_alphabets(spark):
    rng = random.Random(3)
    alphabets = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]
    right = [
        key
        for letters in alphabets
        for key in rng.sample(sorted(map("".join, permutations(letters))), 64)
    ]
    left = sorted(
        {
            "777",
            *(
                "".join(rng.sample(letters, 5))
                for letters in alphabets
                for _ in range(10)
            ),
        }
    )
    metrics = Effort.start(spark)
    result_df = find_nearest_keys(keys(left), keys(right), effort=metrics).select(
        "left_key", "right_key"
    )
    assert_rows_equal(
        result_df,
        [(a, min(right, key=lambda b, a=a: (-cached_ratio(a, b), b))) for a in left],
    )
    assert metrics.bounded.value <= len(left) * (1 + len(alphabets) + 4 + 16)


@pytest.fixture(scope="module")
def sample_names(spark) -> tuple[list[str], list[str]]:
    """Return the name keys of unmatched signings and the candidate name keys from the statistics."""
    unmatched_df = (
        resolve_names(spark, data_dir("sf0.1"))
        .filter("match_method IS NULL")
        .select(name_key("player_name"))
    )
    candidates_df = name_lookup(spark, data_dir("sf0.1")).select("name_key")
    return tuple(
        sorted({key for (key,) in collect_rows(df)})
        for df in (unmatched_df, candidates_df)
    )


def test_finds_nearest_keys_for_unmatched_sample_names_by_scoring_few_pairs(
    spark, sample_names
):
    left, right = sample_names
    metrics = Effort.start(spark)
    actual = dict(
        collect_rows(
            find_nearest_keys(keys(left), keys(right), effort=metrics).select(
                "left_key", "right_key"
            )
        )
    )
    assert metrics.scored.value < 0.07 * len(left) * len(right)
    assert metrics.bounded.value < 0.3 * len(left) * len(right)

    token_sorted = pa.array([" ".join(sorted(key.split())) for key in right])
    lengths = np.array(list(map(len, right)))
    common_lengths = np.zeros(len(right))
    groups = [
        (indices, position_masks(encode(token_sorted.take(indices))))
        for indices in group_by_bitmask_width(lengths)
    ]
    for key in left:
        for indices, masks in groups:
            encoded_key = encode(pa.array([" ".join(sorted(key.split()))])).T
            common_lengths[indices] = lcs_lengths(
                masks, np.arange(len(indices)), encoded_key
            )
        assert actual[key] == right[(common_lengths / (lengths + len(key))).argmax()]


def test_search_cost_grows_less_than_6x_for_16x_candidates(spark, sample_names):
    """Candidates are generated by randomly recombining the sample's first and last names."""
    left, right = sample_names
    rng = random.Random(4)
    name_tokens = [key.split() for key in right if key]
    costs = []
    for count in (len(right), 16 * len(right)):
        metrics = Effort.start(spark)
        candidates = (
            f"{rng.choice(name_tokens)[0]} {rng.choice(name_tokens)[-1]}"
            for _ in range(count)
        )
        assert len(
            find_nearest_keys(
                keys(left[::4]), keys(candidates), effort=metrics
            ).collect()
        ) == len(left[::4])
        costs.append(metrics.bounded.value + metrics.scored.value)
    assert costs[1] < 6 * costs[0]


def test_nearest_key_handles_empty_keys_and_empty_inputs():
    assert_rows_equal(
        find_nearest_keys(keys(["", "x"]), keys(["", "a"])),
        [("", "", 100.0, 100), ("x", "", 0.0, 0)],
    )
    assert_rows_equal(find_nearest_keys(keys(["x"]), keys([])), [])
    assert_rows_equal(find_nearest_keys(keys([]), keys(["x"])), [])
