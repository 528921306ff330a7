"""Approximate cosine nearest-neighbour search using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a unit vector are quantised independently, and the resulting centroid pair identifies its cell. A
query probes cells in ascending order of summed distance until it has enough candidates, which are then reranked by
exact cosine similarity.

Cells are packed into shards of bounded size, and a large cell may span several. Each query is routed only to the shards
that contain its cells, and hot shards are replicated across several tasks. The required candidate count depends on the
data, so it is calibrated against brute-force search.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink import schemas
from valuelink.llm.batches import concat_ranges, run_starts, run_slices, with_computed
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import top_per_group
from valuelink.schemas import BIGINT, DOUBLE, INT, quoted
from valuelink.session import checkpoint
from valuelink.sources.parquet import empty_table

log = logging.getLogger(__name__)

# Training vectors sampled per centroid to fit the codebooks (at most 51,200 in total).
SAMPLES_PER_CENTROID = 100
MAX_CENTROIDS = 512
ENTRIES_PER_CELL = 8
ENTRIES_PER_SHARD = 8192
QUERIES_PER_TASK = 16_384
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.96

_KMEANS_ITERATIONS = 15
_SCORES_PER_BATCH = 2**21
# Rounding in matrix products varies by position, so candidates within this tolerance of the k-th score are rescored.
_ROUNDING_TOLERANCE = 1e-9
_CANDIDATES_SCHEMA = "query_id long, id long, cell int, score double"
_NEIGHBOURS_SCHEMA = schemas.columns(
    query_id=BIGINT, rank=INT, vec_id=BIGINT, score=DOUBLE
)


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a unit vector."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector's two halves to their respective centroids."""
        first_half, second_half = np.hsplit(
            _l2_normalise(vectors), [self.first.shape[1]]
        )
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, which encodes its pair of nearest centroids."""
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class MultiIndex:
    """A sharded inverted multi-index.

    ``entries`` has the columns ``id``, ``vector``, ``cell`` and ``shard``. The size of the other fields is bounded
    by ``MAX_CENTROIDS``.
    """

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_size: int


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find neighbours as in ``search``, allowing vectors of mixed dimensions, such as those from different models.

    Cosine similarity requires equal dimensions, so a separate index is built for each dimension in the queries.
    """
    valid_rows, valid_queries = (
        checkpoint(_select_valid_vectors(df, vec_id, vector)) for df in (rows, queries)
    )
    counts = _count_by_dimension(valid_rows)
    neighbours = empty_table(rows.sparkSession, _NEIGHBOURS_SCHEMA)
    for dimensions in sorted(counts.keys() & _count_by_dimension(valid_queries).keys()):
        matching_rows, matching_queries = (
            df.filter(F.size("vector") == dimensions)
            for df in (valid_rows, valid_queries)
        )
        index = _build(matching_rows, dimensions, counts[dimensions], ENTRIES_PER_SHARD)
        neighbours = neighbours.union(
            _search(index, matching_queries, k, recall, QUERIES_PER_TASK)
        )
    return neighbours


def build_index(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_size: int = ENTRIES_PER_SHARD,
) -> MultiIndex:
    """Index all valid rows in balanced shards of up to about ``shard_size`` entries, with at least one shard per core.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or contains a null or non-finite
    component. Mixed dimensions raise ``ValueError``; use ``nearest`` for those. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored. Empty input gives an index with no matches.
    """
    valid_rows = checkpoint(_select_valid_vectors(rows, vec_id, vector))
    if len(counts := _count_by_dimension(valid_rows)) > 1:
        raise ValueError(
            f"one index cannot hold vectors of the lengths {sorted(counts)}"
        )
    return _build(valid_rows, *next(iter(counts.items()), (1, 0)), shard_size)


def _build(
    valid_rows: DataFrame, dimensions: int, num_rows: int, shard_size: int
) -> MultiIndex:
    num_centroids = min(MAX_CENTROIDS, math.isqrt(num_rows // ENTRIES_PER_CELL) + 1)
    sample = _l2_normalise(
        _to_scaled_matrix(
            _sample_by_hash(valid_rows, num_centroids * SAMPLES_PER_CENTROID)["vector"],
            dimensions,
        )
    )
    codebooks = Codebooks(
        *(
            _fit_kmeans(half, num_centroids)
            for half in np.hsplit(sample, [dimensions // 2])
        )
    )

    def quantise(vectors: pa.Array) -> list[np.ndarray]:
        return [codebooks.cells(_to_scaled_matrix(vectors, dimensions))]

    entries = checkpoint(
        with_computed(valid_rows, quantise, "cell int", F.col("vector"))
    )
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_centroids**2, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    num_shards = max(
        math.ceil(num_rows / shard_size),
        valid_rows.sparkSession.sparkContext.defaultParallelism,
    )
    shard_size = max(math.ceil(num_rows / num_shards), 1)
    layout = pa.table(
        {
            "cell": np.arange(len(sizes), dtype=np.int32),
            "start": np.cumsum(sizes) - sizes,
            "size": sizes,
        }
    )
    shard = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))) / shard_size
    )
    entries = entries.join(
        F.broadcast(valid_rows.sparkSession.createDataFrame(layout)), "cell"
    ).withColumn("shard", shard)
    return MultiIndex(
        entries.drop("start", "size"), dimensions, codebooks, sizes, shard_size
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    visitors_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

    The score is the cosine similarity of the original vectors in double precision. Ranks start at 1, ties are broken
    by ascending id, and a query never matches its own id. Queries are filtered and deduplicated as in
    ``build_index``. All queries use the same candidate count, calibrated on a sample to reach the target ``recall``.
    """
    valid_queries = checkpoint(_select_valid_vectors(queries, vec_id, vector))
    if not index.cell_sizes.any():
        return empty_table(queries.sparkSession, _NEIGHBOURS_SCHEMA)
    if mismatched_dims := _count_by_dimension(valid_queries).keys() - {
        index.dimensions
    }:
        raise ValueError(
            f"the index holds vectors of length {index.dimensions}, but queries have {sorted(mismatched_dims)}"
        )
    return _search(index, valid_queries, k, recall, visitors_per_task)


def _search(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, visitors_per_task: int
) -> DataFrame:
    num_candidates, measured_recall = calibrate_candidate_count(
        index, _sample_by_hash(queries, CALIBRATION_QUERIES), k, recall
    )
    log.info(
        "%d of %d entries per query give a recall of %.3f",
        num_candidates,
        index.cell_sizes.sum(),
        measured_recall,
    )

    routed_queries = checkpoint(_route_queries(index, queries, num_candidates))
    task_counts = Lookup(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / visitors_per_task).alias("tasks")
        )
    )
    salted_queries = task_counts.attach(routed_queries, "shard").withColumn(
        "task", F.pmod(F.xxhash64("id"), F.col("tasks"))
    )
    task_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))
    entries = task_counts.attach(index.entries, "shard", "inner").withColumn(
        "task", task_ids
    )
    salted_queries, entries = (
        df.drop("tasks").groupBy("shard", "task") for df in (salted_queries, entries)
    )
    dimensions = index.dimensions
    candidates = salted_queries.cogroup(entries).applyInArrow(
        lambda left, right: _rerank(left, right, dimensions, k), _CANDIDATES_SCHEMA
    )
    top_k = top_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def calibrate_candidate_count(
    index: MultiIndex, sample_queries: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the minimum candidate count that reaches ``recall`` against brute force, and the measured recall."""
    dimensions = index.dimensions
    query_ids = sample_queries["id"].to_numpy()
    vectors = _to_scaled_matrix(sample_queries["vector"], dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _EntryBatch(pa.Table.from_batches([batch]), dimensions)
            yield from entries.best(
                query_ids, vectors, _l2_normalise(vectors) @ entries.unit.T, k
            ).to_batches()

    ground_truth = top_per_group(
        index.entries.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA),
        ["query_id"],
        [F.desc("score"), "id"],
        k,
        "rank",
    )
    distances = dict(
        zip(
            query_ids.tolist(),
            zip(*index.codebooks.distances(vectors), strict=True),
            strict=True,
        )
    )
    required_counts = []
    for query_id, cell in ground_truth.select("query_id", "cell").collect():
        cell_dists = np.add.outer(*distances[query_id]).ravel()
        required_counts.append(
            index.cell_sizes[cell_dists <= cell_dists[cell]].sum()
            - index.cell_sizes[cell]
            + 1
        )
    required_counts = np.array(required_counts or [0])
    num_candidates = max(
        k + 1, int(np.quantile(required_counts, recall, method="higher"))
    )
    return num_candidates, float(np.mean(required_counts <= num_candidates))


def iter_nearest_cells(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells in ascending order of one query's summed distance to their two centroids.

    With both distance lists sorted, a pair of ranks is never nearer than its predecessor, so the heap only needs to
    hold the frontier of the pairs visited so far.
    """
    rows, columns = (
        np.argsort(dists, kind="stable").tolist()
        for dists in (first_dists, second_dists)
    )
    first_dists, second_dists = (
        first_dists[rows].tolist(),
        second_dists[columns].tolist(),
    )
    heap = [(first_dists[0] + second_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first_dists[i] + second_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first_dists[i + 1] + second_dists[0], i + 1, 0))


def _route_queries(
    index: MultiIndex, queries: DataFrame, num_candidates: int
) -> DataFrame:
    """Return one row per query and target shard, with the ``cells`` to probe in that shard."""
    codebooks = index.codebooks
    dimensions = index.dimensions
    sizes = index.cell_sizes
    first_shard = (np.cumsum(sizes) - sizes) // index.shard_size
    shard_counts = np.where(
        sizes > 0, (np.cumsum(sizes) - 1) // index.shard_size - first_shard + 1, 0
    )
    size_by_cell = sizes.tolist()

    def iter_probe_cells(
        first_dists: np.ndarray, second_dists: np.ndarray
    ) -> Iterator[int]:
        remaining = num_candidates
        for cell in iter_nearest_cells(first_dists, second_dists):
            yield cell
            remaining -= size_by_cell[cell]
            if remaining <= 0:
                return

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = codebooks.distances(
                _to_scaled_matrix(batch["vector"], dimensions)
            )
            for row_index, probe_cells in enumerate(map(iter_probe_cells, *distances)):
                cells = np.sort(np.fromiter(probe_cells, np.int32))
                shards = concat_ranges(first_shard[cells], shard_counts[cells])
                starts = run_starts(shards)
                cell_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(shards)), cells.repeat(shard_counts[cells])
                )
                query = batch.take(np.full(len(starts), row_index))
                yield query.append_column(
                    "shard", pa.array(shards[starts])
                ).append_column("cells", cell_lists)

    # Cell traversal costs far more than the input size suggests, so repartition the queries across all cores.
    repartitioned_df = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return repartitioned_df.mapInArrow(
        route_batches, "id long, vector array<double>, shard long, cells array<int>"
    )


def _rerank(queries: pa.Table, shard: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each cell of a shard against the queries that probe it, and return the top ``k`` entries per query."""
    entries = _EntryBatch(shard.sort_by("cell"), dimensions)
    cell_slices = {
        int(entries.cells[run.start]): run for run in run_slices(entries.cells)
    }
    batch_size = max(1, _SCORES_PER_BATCH // max(len(shard), 1))
    results = []
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        vectors = _to_scaled_matrix(batch["vector"], dimensions)
        cell_lists = batch["cells"].combine_chunks()
        cells = cell_lists.flatten().to_numpy()
        query_indices = cell_lists.value_parent_indices().to_numpy()
        order = np.argsort(cells)
        unit_vectors = _l2_normalise(vectors)
        scores = np.full((len(batch), len(shard)), -np.inf)
        for run in run_slices(cells[order]):
            if cell_slice := cell_slices.get(int(cells[order[run.start]])):
                rows = query_indices[order[run]]
                scores[rows, cell_slice] = (
                    unit_vectors[rows] @ entries.unit[cell_slice].T
                )
        results.append(entries.best(batch["id"].to_numpy(), vectors, scores, k))
    return pa.concat_tables(results)


class _EntryBatch:
    """A batch of index entries stored as NumPy arrays."""

    def __init__(self, rows: pa.Table, dimensions: int) -> None:
        self.ids = rows["id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["vector"], dimensions)
        self.unit = _l2_normalise(self.vectors)

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        approx_scores: np.ndarray,
        k: int,
    ) -> pa.Table:
        """Return each query's top ``k`` entries by exact cosine, among those with a finite approximate score."""
        result_query_ids = []
        entry_indices = []
        scores = []
        for query_id, query, query_scores in zip(
            query_ids, queries, approx_scores, strict=True
        ):
            candidates = np.flatnonzero(
                (query_scores > -np.inf) & (self.ids != query_id)
            )
            if len(candidates) > k:
                candidates = candidates[
                    query_scores[candidates]
                    >= np.partition(query_scores[candidates], -k)[-k]
                    - _ROUNDING_TOLERANCE
                ]
            candidate_vectors = self.vectors[candidates]
            exact_scores = (candidate_vectors * query).sum(axis=1) / (
                _lengths(candidate_vectors) * _lengths(query)
            )
            top_k = np.lexsort((self.ids[candidates], -exact_scores))[:k]
            result_query_ids += [query_id] * len(top_k)
            entry_indices += candidates[top_k].tolist()
            scores += exact_scores[top_k].tolist()
        columns = [
            np.array(result_query_ids, np.int64),
            self.ids[entry_indices],
            self.cells[entry_indices],
            np.array(scores, float),
        ]
        return pa.table(columns, names=["query_id", "id", "cell", "score"])


def _select_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = rows.select(
        F.col(quoted(vec_id)).cast("long"), F.col(quoted(vector)).cast("array<double>")
    )
    # Spark sorts NaN above infinity, and ``array_contains`` returns null if there is no match and the array has a null.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.array_contains("vector", math.inf).isNotNull()
    is_valid = (
        F.col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return (
        typed_df.toDF("id", "vector")
        .filter(is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _count_by_dimension(valid_rows: DataFrame) -> dict[int, int]:
    """Count vectors by dimension. The size of the collected result is bounded by the largest dimension."""
    return dict(valid_rows.groupBy(F.size("vector")).count().collect())


def _sample_by_hash(rows: DataFrame, sample_size: int) -> pa.Table:
    return (
        rows.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow().sort_by("id")
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that a heavily duplicated vector takes only one centroid."""
    if not points.size:
        return np.zeros((num_centroids, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = points[
        np.resize(np.random.default_rng(0).permutation(len(points)), num_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(
            points, len(points) * num_centroids // _SCORES_PER_BATCH + 1
        )
        labels = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sizes = np.bincount(labels, minlength=num_centroids)
        sums = np.column_stack(
            [np.bincount(labels, column, num_centroids) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two to keep squares finite without changing cosines."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows = combined.flatten().to_numpy().reshape(-1, dimensions)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
