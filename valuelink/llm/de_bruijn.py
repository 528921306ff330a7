"""Exact counts of all frequent phrases, computed from the weighted de Bruijn graph of a corpus.

Only the highest-order n-grams are counted directly. Each is an *edge* from its prefix node to its overlapping suffix
node. A shorter phrase's count is its node's *flow* (total outgoing edge weight) plus the number of text segments that
end with it. All lower-order counts can therefore be derived from edges and segment suffixes.

Tasks pre-aggregate their edges and segment suffixes and shard them by first word, so flows of every length can be
computed without another shuffle. To mitigate skew, a hot first word is further partitioned by the second word, a hot
pair by the third, and so on. Only the flows of these few hot prefixes are summed across shards.

Among the frequent edges, a node is redundant if all of its flow enters through one edge and leaves through another.
Chains of such nodes are compacted into paths, so a passage shared by many documents is stored as one row.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from valuelink.llm.batches import (
    concat_ranges,
    run_starts,
    run_slices,
    slice_by_bytes,
    sanitised_text,
)
from valuelink.llm.words import hash_texts, splitmix64, split_words
from valuelink.schemas import quoted
from valuelink.session import (
    shuffle_partitions,
    store_and_count,
    materialize_with_metrics,
)

# Characters that split text into segments. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
TEXT_BYTES_PER_SHARD = 4 * 2**20
# Caps the list of hot prefixes sent to tasks. Any prefix past the cap starts fewer than four in a million phrases.
MAX_HOT_PREFIXES = 2**20

_TO_LINE_BREAKS = bytes.maketrans(SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS))
_SLICE_BYTES = 3 * 2**20
_BYTES_PER_WORD = 6
# Sample size for skew detection, which only affects partitioning. A prefix is hot at one eighth of this count.
_SAMPLE_WORDS_PER_SHARD = 128
_BLOCKS_SCHEMA = (
    "lang string, shard long, phrases string, weights array<int>, spreads array<byte>"
)
_FLOWS_SCHEMA = "lang string, phrase string, length int, count long"


@dataclass(frozen=True)
class PhraseGraph:
    """Compacted de Bruijn graph of the frequent phrases in each ``lang``. The ``words`` columns are arrays.

    Attributes:
        order: The number of words in an edge.
        paths: ``words`` and ``count`` of every maximal non-branching path. Each window of ``order`` words is an
            edge, and the path's inner nodes have the same count.
        nodes: ``words`` and ``count`` of all other frequent phrases shorter than ``order``. The count of the empty
            phrase is the language's total word count.
    """

    order: int
    paths: DataFrame
    nodes: DataFrame

    def edges(self) -> DataFrame:
        """Return the frequent phrases of ``order`` words."""
        return self._along_paths(self.order, margin=0)

    def inner_nodes(self) -> DataFrame:
        """Return the phrases of ``order - 1`` words that were compacted into paths."""
        return self._along_paths(self.order - 1, margin=1)

    def _along_paths(self, length: int, margin: int) -> DataFrame:
        last_start = F.size("words") - length + 1 - margin
        windows = self.paths.filter(last_start > margin).withColumn(
            "place", F.explode(F.sequence(F.lit(1 + margin), last_start))
        )
        return windows.select(
            "lang", F.slice("words", "place", length).alias("words"), "count"
        )


def build_graph(
    documents: DataFrame,
    order: int,
    min_count: int,
    text: str = "text",
    lang: str = "lang",
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> PhraseGraph:
    """Build the graph of phrases of up to ``order`` words that occur at least ``min_count`` times in a language.

    Text is ASCII-lowercased, split into segments at ``SEGMENT_DELIMITERS``, then into words at spaces and tabs.
    Overlapping occurrences and duplicate rows all count. Null text has no words, and a null language becomes ``und``.
    """
    if order < 2 or min_count < 1:
        raise ValueError(
            "an edge needs at least two words, and a frequent phrase at least one occurrence"
        )
    spark = documents.sparkSession
    language = F.when(F.col(quoted(lang)).isNull(), UNKNOWN_LANGUAGE).otherwise(
        sanitised_text(lang)
    )
    texts = documents.select(language.alias("lang"), sanitised_text(text).alias("text"))
    shard_count, hot_prefixes = _plan_shards(texts, order, bytes_per_shard)

    def map_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_blocks(ngrams, shard_count, hot_prefixes)
            for ngrams in _iter_ngram_batches(batches, order)
        )

    def reduce_shard(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for length, level_counts in _compute_flows(_aggregate_blocks(blocks), order):
            is_partial = pc.greater_equal(level_counts["spread"], length)
            candidates = level_counts.filter(
                pc.or_(is_partial, pc.greater_equal(level_counts["count"], min_count))
            )
            constants = {
                "lang": pa.repeat(key[0], len(candidates)),
                "length": np.full(len(candidates), length, np.int32),
            }
            yield from pa.table(
                {
                    **constants,
                    "phrase": candidates["phrase"],
                    "count": candidates["count"],
                }
            ).to_batches()

    blocks = texts.mapInArrow(map_to_shards, _BLOCKS_SCHEMA).repartition(
        shuffle_partitions(spark), "lang", "shard"
    )
    flows = blocks.groupBy("lang", "shard").applyInArrow(reduce_shard, _FLOWS_SCHEMA)
    counts = flows.groupBy("lang", "phrase", "length").agg(
        F.sum("count").alias("count")
    )
    words = F.slice(F.split("phrase", " "), 1, "length").alias("words")
    frequent_phrases, _ = store_and_count(
        counts.filter(F.col("count") >= min_count).select("lang", words, "count")
    )
    return _compact_graph(frequent_phrases, order)


class _NgramBatch:
    """The n-grams starting at each word in a single-language batch of texts, truncated at segment boundaries."""

    def __init__(self, lang: pa.Scalar, texts: pa.Array, order: int) -> None:
        delimited = [
            value.translate(_TO_LINE_BREAKS)
            for value in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.lang, self._order = lang, order
        self._words = split_words(
            pc.split_pattern(
                pa.array(delimited, pa.binary()).view(pa.string()), "\n"
            ).flatten()
        )
        segment_ids = self._words.rows
        self.lengths = np.minimum(
            np.cumsum(np.bincount(segment_ids))[segment_ids]
            - np.arange(len(segment_ids)),
            order,
        )

    def phrases(self) -> pa.Array:
        """Return each n-gram as a space-separated string."""
        words = self._words.distinct.take(
            self._words.codes[concat_ranges(np.arange(len(self.lengths)), self.lengths)]
        )
        offsets = np.append(0, np.cumsum(self.lengths)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    def openings(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length from 1, yield a validity mask and prefix hashes for the n-grams at ``positions``."""
        word_hashes = hash_texts(self._words.distinct)[self._words.codes]
        prefix_hashes = hash_texts(pa.array([self.lang]))
        for offset in range(self._order):
            prefix_hashes = splitmix64(
                prefix_hashes + word_hashes.take(positions + offset, mode="clip")
            )
            yield self.lengths[positions] > offset, prefix_hashes


def _iter_ngram_batches(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[_NgramBatch]:
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        lang_order = np.argsort(lang_ids, kind="stable")
        for rows in (lang_order[run] for run in run_slices(lang_ids[lang_order])):
            texts = batch["text"].take(rows)
            yield from (
                _NgramBatch(batch["lang"][rows[0]], texts[chunk], order)
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            )


def _plan_shards(
    texts: DataFrame, order: int, bytes_per_shard: int
) -> tuple[int, np.ndarray]:
    """Return the required shard count and the sorted hashes of the hot prefixes detected by sampling."""
    sample_interval = max(
        1, math.isqrt(bytes_per_shard // (_BYTES_PER_WORD * _SAMPLE_WORDS_PER_SHARD))
    )

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for ngrams in _iter_ngram_batches(batches, order - 1):
            for has_prefix, hashes in ngrams.openings(
                np.flatnonzero(rng.random(len(ngrams.lengths)) * sample_interval < 1)
            ):
                yield pa.record_batch({"opening": hashes[has_prefix].view(np.int64)})

    size_metric = Observation()
    sampled = texts.observe(
        size_metric, F.sum(F.octet_length("text")).alias("bytes")
    ).sample(1 / sample_interval, seed=0)
    prefixes, _ = store_and_count(sampled.mapInArrow(sample_prefixes, "opening long"))
    hot_prefixes = (
        prefixes.groupBy("opening")
        .count()
        .filter(F.col("count") >= _SAMPLE_WORDS_PER_SHARD // 8)
    )
    hashes = (
        hot_prefixes.orderBy(F.desc("count"), "opening")
        .limit(MAX_HOT_PREFIXES)
        .toArrow()["opening"]
        .to_numpy()
    )
    return (size_metric.get["bytes"] or 0) // bytes_per_shard + 1, np.sort(
        hashes.view(np.uint64)
    )


def _build_shard_blocks(
    ngrams: _NgramBatch, shard_count: int, hot_prefixes: np.ndarray
) -> pa.RecordBatch:
    """Count a batch's distinct phrases and pack them into one row per shard.

    A phrase's *spread* is the length of its hot prefix in words. Its shard key is that prefix plus the next word.
    """
    encoded = ngrams.phrases().dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    positions = np.zeros(len(encoded.dictionary), np.int64)
    positions[phrase_ids] = np.arange(len(phrase_ids))
    shard_keys = np.zeros(len(positions), np.uint64)
    spread = np.zeros(len(positions), np.int8)
    for length, (has_prefix, hashes) in enumerate(ngrams.openings(positions)):
        pending = np.flatnonzero(has_prefix & (spread == length))
        shard_keys[pending] = hashes[pending]
        if len(hot_prefixes):
            spread[pending] += (
                hot_prefixes.take(
                    hot_prefixes.searchsorted(shard_keys[pending]), mode="clip"
                )
                == shard_keys[pending]
            )

    shard_ids = (shard_keys % shard_count).astype(np.min_scalar_type(shard_count))
    shard_order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[shard_order])
    phrases, weights, spreads = (
        pa.ListArray.from_arrays(
            np.append(starts, len(shard_ids)).astype(np.int32), values.take(shard_order)
        )
        for values in (
            encoded.dictionary,
            np.bincount(phrase_ids).astype(np.int32),
            spread,
        )
    )
    keys = {
        "lang": pa.repeat(ngrams.lang, len(starts)),
        "shard": shard_ids[shard_order[starts]].astype(np.int64),
    }
    return pa.record_batch(
        {
            **keys,
            "phrases": pc.binary_join(phrases, "\n"),
            "weights": weights,
            "spreads": spreads,
        }
    )


def _aggregate_blocks(blocks: Iterable[pa.RecordBatch]) -> pa.Table:
    """Collect a shard's n-gram counts, aggregating periodically so memory scales with the distinct n-grams."""
    buffered, remaining_capacity = [], 2**20
    for batch in blocks:
        phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
        counts = batch["weights"].flatten().cast("int64")
        buffered.append(
            pa.table(
                {
                    "phrase": phrases,
                    "count": counts,
                    "spread": batch["spreads"].flatten(),
                }
            )
        )
        remaining_capacity -= len(phrases)
        if remaining_capacity < 0:
            buffered = [_sum_by_phrase(buffered)]
            remaining_capacity = max(2**20, len(buffered[0]))
    return pa.concat_tables(buffered)


def _sum_by_phrase(tables: list[pa.Table]) -> pa.Table:
    by_phrase = pa.concat_tables(tables).group_by("phrase", use_threads=False)
    sums = by_phrase.aggregate([("count", "sum"), ("spread", "max")])
    return pa.table(
        {
            "phrase": sums["phrase"],
            "count": sums["count_sum"],
            "spread": sums["spread_max"],
        }
    )


def _compute_flows(
    ngram_counts: pa.Table, order: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield counts per length from ``order`` to 0: edge weights, then each node's flow plus its segment-end count."""
    lengths = pc.add(pc.count_substring(ngram_counts["phrase"], " "), 1)
    prefix_counts = []
    for length in range(order, -1, -1):
        level_counts = _sum_by_phrase(
            [*prefix_counts, ngram_counts.filter(pc.equal(lengths, length))]
        )
        yield length, level_counts
        if length > 1:
            prefixes = pc.list_element(
                pc.split_pattern(
                    level_counts["phrase"], " ", max_splits=1, reverse=True
                ),
                0,
            )
        else:
            prefixes = pa.repeat("", len(level_counts))
        prefix_counts = [level_counts.set_column(0, "phrase", prefixes)]


def _compact_graph(frequent_phrases: DataFrame, order: int) -> PhraseGraph:
    """Merge edges at non-branching nodes by pointer jumping, which doubles each path's resolved length per iteration.

    Every occurrence of a path's first edge continues through the entire path, so paths are acyclic and never longer
    than a text segment.
    """
    is_edge = F.size("words") == order
    source, target = (
        F.struct("lang", F.slice("words", start, order - 1).alias("words"), "count")
        for start in (1, 2)
    )
    edges = frequent_phrases.filter(is_edge).withColumns(
        {"source": source, "target": target}
    )
    # These joins are one-to-one: with the count in the join key, a node only matches an edge carrying all its flow.
    nodes = frequent_phrases.filter(~is_edge).select(
        F.struct("lang", "words", "count").alias("source")
    )
    target_nodes = nodes.join(
        edges.select(F.col("target").alias("source")), "source", "left_semi"
    )
    has_pointer = F.col("behind").isNotNull()
    linked = edges.join(
        target_nodes.withColumn("behind", F.col("source")), "source", "left"
    ).select(
        "target",
        "behind",
        F.when(~has_pointer, F.col("words")).alias("first"),
        has_pointer.cast("int").alias("place"),
    )

    ranked, pending = materialize_with_metrics(linked, edges=F.count("behind"))
    uncompacted_nodes = nodes.join(
        ranked.select(F.col("behind").alias("source")), "source", "left_anti"
    ).select("source.*")
    while pending["edges"]:
        predecessors = ranked.toDF("behind", "further", "first", "distance")
        jumped = ranked.filter(has_pointer).drop("first").join(predecessors, "behind")
        jumped = jumped.select(
            "target", "further", "first", F.col("place") + F.col("distance")
        )
        ranked, pending = materialize_with_metrics(
            ranked.filter(~has_pointer).union(jumped), edges=F.count("behind")
        )

    steps = F.sort_array(
        F.collect_list(
            F.struct("place", F.element_at("target.words", -1).alias("word"))
        )
    )
    words = F.concat(F.slice("first", 1, order - 1), steps["word"]).alias("words")
    paths = (
        ranked.groupBy("target.lang", "first", "target.count")
        .agg(words)
        .select("lang", "words", "count")
    )
    compacted, _ = store_and_count(paths.union(uncompacted_nodes))
    return PhraseGraph(
        order,
        compacted.filter(F.size("words") >= order),
        compacted.filter(F.size("words") < order),
    )
