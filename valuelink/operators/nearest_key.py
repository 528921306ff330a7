"""Nearest-neighbour search over name keys, with no minimum similarity required.

Signature-based blocking does not help here: at low scores nearly every pair shares a signature. The search instead
uses branch and bound on the trees from ``functions.key_tree``, in two passes:

1. Candidates and queries are sorted together, by length and then by reversed text, and split into blocks. Each query
   searches its local block, whose keys have similar suffixes, to get a lower bound on its best score.
2. Queries are hashed into buckets and sent to every other block whose key length allows that score. Each search
   starts at the root of the block's tree and prunes the branches that cannot reach the lower bound.

With more candidates, the keys within a branch are more similar and the lower bounds are higher, so the nodes visited
per query grow far more slowly than the candidate count. Only the root checks scale with queries times blocks. A task
holds one query bucket and one block, and returns at most one row per query instead of every candidate pair.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.functions.key_tree import KeyTree
from valuelink.functions.similarity import to_score
from valuelink.functions.text import sort_words
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import first_per_key
from valuelink.session import checkpoint_with_metrics, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS_PER_TILE = 32_768

_QUERY_COLUMNS = ("left_key", "text", "right_key", "ratio")
_MATCHES_SCHEMA = "left_key string, right_key string, ratio double"
_BLOCKS_SCHEMA = """block_length int, block string, keys array<string>, texts array<string>,
    seekers array<struct<left_key: string, text: string, right_key: string, ratio: double>>"""


@dataclass(frozen=True)
class Effort:
    """Accumulators that track the cost of a search.

    Attributes:
        entered: Number of query-candidate pairs in the searched blocks.
        bounded: Number of tree nodes for which a bound was computed.
        scored: Number of pairs whose similarity was computed.
    """

    entered: Accumulator
    bounded: Accumulator
    scored: Accumulator

    @classmethod
    def start(cls, spark: SparkSession) -> "Effort":
        """Create the accumulators, initialised to zero."""
        return cls(*(spark.sparkContext.accumulator(0) for _ in range(3)))


def find_nearest_keys(
    left: DataFrame,
    right: DataFrame,
    keys_per_tile: int = KEYS_PER_TILE,
    threshold: int = 0,
    effort: Effort | None = None,
) -> DataFrame:
    """Match each ``name_key`` in ``left`` to the one in ``right`` with the highest ratio; ties go to the smallest key.

    Returns the same columns as ``find_similar_keys``. A key is omitted if ``right`` is empty or its best score is
    below ``threshold``, which is also used to prune the search.
    """
    blocks, metrics = checkpoint_with_metrics(
        _search_local_block(
            left, right, keys_per_tile, max(threshold - 0.5, 0.0), effort
        ),
        seekers=F.sum(F.size("seekers")),
    )
    queries = blocks.select(F.inline("seekers"), F.col("block").alias("home"))
    candidate_blocks = blocks.filter(F.col("block").isNotNull()).drop("seekers")
    cross_block_matches = _search_other_blocks(
        queries,
        candidate_blocks,
        math.ceil((metrics["seekers"] or 1) / keys_per_tile),
        effort,
    )
    matches = (
        queries.select(*cross_block_matches.columns).dropna().union(cross_block_matches)
    )
    return (
        best_per_left_key(matches)
        .withColumn("score", to_score("ratio"))
        .filter(F.col("score") >= threshold)
    )


def best_per_left_key(pairs: DataFrame) -> DataFrame:
    """Return the pair with the highest ratio for each left key; ties go to the smallest right key."""
    return first_per_key(pairs, ["left_key"], [-F.col("ratio"), "right_key"])


def _search_local_block(
    left: DataFrame,
    right: DataFrame,
    size: int,
    min_ratio: float,
    effort: Effort | None,
) -> DataFrame:
    """Split the keys into blocks and find each query's best match within its own block.

    Returns one row per block, identified by its smallest candidate key, with its queries and matches in ``seekers``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _stretches(batches, size):
            queries = block.filter(block["seeks"])
            candidates = block.filter(pc.invert(block["seeks"]))
            best_keys, ratios = _find_best_matches(
                candidates["key"],
                candidates["text"],
                queries["text"],
                np.full(len(queries), min_ratio),
                effort,
            )
            matches = pc.make_struct(
                queries["key"],
                queries["text"],
                best_keys,
                ratios,
                field_names=_QUERY_COLUMNS,
            )
            arrays = {
                "keys": candidates["key"],
                "texts": candidates["text"],
                "seekers": matches,
            }
            lists = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {
                    "block_length": block["length"][:1],
                    "block": [pc.min(candidates["key"])],
                    **lists,
                }
            )

    key = F.col("name_key").alias("key")
    all_keys = (
        left.select(key, F.lit(True).alias("seeks"))
        .union(right.select(key, F.lit(False)))
        .dropna()
        .distinct()
    )
    prepared = all_keys.withColumns(
        {"text": sort_words("key"), "length": F.length("key")}
    )
    order = ("length", F.reverse("text"), "key", "seeks")
    return (
        prepared.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(search_partition, _BLOCKS_SCHEMA)
    )


def _search_other_blocks(
    queries: DataFrame, blocks: DataFrame, num_buckets: int, effort: Effort | None
) -> DataFrame:
    """Return each query's best match in every block other than its own, if it scores at least the query's ``ratio``."""

    def search_block(query_bucket: pa.Table, block: pa.Table) -> pa.Table:
        query_batch = pa.RecordBatch.from_struct_array(
            query_bucket["visitors"].combine_chunks().flatten()
        )
        query_batch = query_batch.filter(
            pc.not_equal(query_batch["home"], block["block"][0]).fill_null(True)
        )
        keys = block["keys"][0].values
        texts = block["texts"][0].values
        best_keys, ratios = _find_best_matches(
            keys, texts, query_batch["text"], query_batch["ratio"].to_numpy(), effort
        )
        return pa.table(
            {
                "left_key": query_batch["left_key"],
                "right_key": best_keys,
                "ratio": ratios,
            }
        ).drop_null()

    def is_feasible(block_length: Column) -> Column:
        length = F.length("text")
        return F.coalesce(
            F.try_divide(200.0 * F.least(length, block_length), length + block_length),
            F.lit(100.0),
        ) >= F.col("ratio")

    # The number of distinct lengths collected to the driver is bounded by the length of the longest key.
    block_index = Lookup(
        blocks.select("block_length", "block"), lengths=F.collect_set("block_length")
    )
    feasible_lengths = F.filter(
        F.lit(np.array(block_index.measured["lengths"], np.int32)), is_feasible
    )
    query_buckets = (
        queries.withColumn("block_length", F.explode(feasible_lengths))
        .groupBy(
            "block_length",
            F.pmod(F.hash("left_key"), F.lit(num_buckets)).alias("party"),
        )
        .agg(
            F.collect_list(F.struct("left_key", "text", "ratio", "home")).alias(
                "visitors"
            )
        )
    )
    replicated_blocks = blocks.withColumn(
        "party", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    # Both sides share the blocks' lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    query_df, block_df = (
        df.toDF(*df.columns).repartition(
            shuffle_partitions(df.sparkSession), "block", "party"
        )
        for df in (
            block_index.attach(query_buckets, "block_length", "inner"),
            replicated_blocks,
        )
    )
    return (
        query_df.groupBy("block", "party")
        .cogroup(block_df.groupBy("block", "party"))
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )


def _find_best_matches(
    keys: pa.Array,
    texts: pa.Array,
    query_texts: pa.Array,
    min_ratios: np.ndarray,
    effort: Effort | None,
) -> tuple[pa.Array, np.ndarray]:
    if not len(keys) or not len(query_texts):
        return pa.nulls(len(query_texts), pa.string()), min_ratios
    tree = KeyTree(keys, texts)
    matches = tree.nearest(query_texts, min_ratios)
    if effort:
        effort.entered.add(len(keys) * len(query_texts))
        effort.bounded.add(tree.bounded)
        effort.scored.add(tree.scored)
    return matches


def _stretches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into blocks of at most ``size`` rows that share the same ``length``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        lengths, start = rows["length"].to_numpy(), 0
        while (
            end := min(start + size, lengths.searchsorted(lengths[start], "right"))
        ) < len(rows):
            yield rows[start:end]
            start = end
        buffer = [rows[start:]]
    yield from buffer
