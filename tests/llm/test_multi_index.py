"""Tests for the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import make_df
from tests.support import assert_rows_equal, data_dir, collect_rows, run_sql
from valuelink.llm import queries, queries_sql
from valuelink.llm.multi_index import (
    build_index,
    calibrate_candidate_count,
    nearest,
    iter_nearest_cells,
    search,
)

pytestmark = pytest.mark.usefixtures("spark")

COLUMNS = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rankings = {
        query: np.argsort(
            -(unit_vectors * unit_vectors[query]).sum(axis=1), kind="stable"
        )
        for query in query_ids
    }
    return {
        (query, int(neighbour))
        for query, ranking in rankings.items()
        for neighbour in ranking[ranking != query][:k]
    }


def test_iter_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    first_distances, second_distances = (
        np.random.default_rng(0).integers(0, 9, (2, 12)).astype(float)
    )
    cells = list(iter_nearest_cells(first_distances, second_distances))
    cell_distances = np.add.outer(first_distances, second_distances).ravel()
    assert sorted(cells) == list(range(144)) and cell_distances[
        cells
    ].tolist() == sorted(cell_distances)


def test_clustered_vectors_need_few_candidates_and_duplicates_are_split_across_shards():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(60, 15))[rng.integers(0, 60, 6_000)]
        + rng.normal(size=(6_000, 15)) / 5
    )
    vectors[::3] = vectors[0]
    df = make_df(list(enumerate(vectors.tolist())), COLUMNS)
    index = build_index(df, shard_size=200)
    assert (
        max(size for _, size in collect_rows(index.entries.groupBy("shard").count()))
        < 300
    )
    assert (
        calibrate_candidate_count(
            index, index.entries.filter("id % 3 > 0 and id < 150").toArrow(), 5, 0.95
        )[0]
        < 300
    )

    results = collect_rows(
        search(index, df.filter("vec_id % 10 = 0"), 5, visitors_per_task=100)
    )
    actual = {(query, neighbour) for query, _, neighbour, _ in results}
    expected = brute_force_knn(vectors, range(0, 6_000, 10), 5)
    assert len(results) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert [neighbour for query, _, neighbour, _ in sorted(results) if query == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id():
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e200, 1e200]),
        (2, [2.0**-700, 0.0]),
        (1, [4.0, 0.0]),
        (1, [4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    df = make_df(
        [(*row, "x", "y") for row in rows], f"{COLUMNS}, id string, vector string"
    )
    neighbours_df = nearest(df, df.filter("vec_id not in (1, 2, 3)"), 5)
    assert_rows_equal(
        neighbours_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, math.sqrt(0.5))]
    )


def test_mixed_dimension_vectors_match_within_their_dimension():
    rows_2d = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(3)]
    df = make_df(
        [*rows_2d, (50, [1.0, 0.0, 0.0]), (51, [2.0, 0.0, 0.0]), (100, [1.0])], COLUMNS
    )
    assert_rows_equal(
        nearest(df, df.filter("vec_id % 50 = 0"), 1),
        [(0, 1, 1, math.sqrt(0.5)), (50, 1, 51, 1.0)],
    )
    assert_rows_equal(nearest(df.limit(0), df, 1), [])
    with pytest.raises(ValueError, match=r"lengths \[1, 2, 3\]"):
        build_index(df)
    with pytest.raises(ValueError, match=r"queries have \[1, 3\]"):
        search(build_index(make_df(rows_2d, COLUMNS)), df, 1)


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_returns_no_rows_without_candidates(rows):
    assert_rows_equal(
        search(build_index(make_df(rows, COLUMNS)), make_df([(0, [2.0])], COLUMNS), 5),
        [],
    )


def test_recall_and_exact_scores_on_sample_embeddings(spark):
    ground_truth = collect_rows(
        run_sql(queries_sql.EXACT_NEIGHBOURS_SQL, data_dir("sf0.1"))
    )
    exact_scores = {
        (query, neighbour): score for query, _, neighbour, score in ground_truth
    }
    results = collect_rows(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    hits = [
        (score, exact_scores[query, neighbour])
        for query, _, neighbour, score in results
        if (query, neighbour) in exact_scores
    ]
    assert len(results) == len(exact_scores) and len(hits) >= 0.9 * len(exact_scores)
    assert all(score == pytest.approx(expected, abs=1e-14) for score, expected in hits)
