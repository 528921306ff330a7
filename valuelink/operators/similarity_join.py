"""Similarity join that finds all pairs of name keys reaching a score threshold, without a cross join.

1. Each distinct key is assigned to one bucket per signature route (see ``functions.signatures``) and packed with
   other keys for that bucket. Skewed buckets are split into tiles.
2. Signatures are generated within each bucket, and the two sides are equi-joined on the signature.
3. During the join, character and bigram sketches prune nearly all false positives.
4. The remaining candidates are scored exactly. Each comes from only one bucket, so pairs are never shuffled.

If the left side's signatures are small enough, they are broadcast instead and the right keys are not shuffled.
Neither signatures nor addresses are stored or shuffled, and no step can drop a pair that reaches the threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.key_blocks import KeyBlock, block_pairs
from valuelink.functions.key_parcels import PACKED_KEYS_SCHEMA, pack, unpack_keys
from valuelink.functions.signatures import (
    KEY_ADDRESSES_SCHEMA,
    ROUTE_SLOTS,
    KEY_SIGNATURES_SCHEMA,
    STRETCH_ROUTE,
    KEY_COSTS_SCHEMA,
    SignatureScheme,
)
from valuelink.functions.similarity import key_ratio, to_score
from valuelink.functions.text import sort_words
from valuelink.operators.lookup import get_broadcast_limit
from valuelink.operators.tiling import TILE_COLUMNS, find_skewed_keys, assign_tiles
from valuelink.session import (
    checkpoint_with_metrics,
    run_concurrently,
    shuffle_partitions,
    repartition_by_hash,
)

KEYS_PER_TILE = 524_288
ALL_TAGS = -1

# Keys sampled per full tile to estimate skew. This sizes the tiles to within about 10%.
_SAMPLE_KEYS_PER_TILE = 128
_BYTES_PER_SIGNATURE = 56
_BUCKETS_PER_TILE = 16
_ADDRESSES_PER_TASK = 1_000_000
# A key has roughly this many times more signatures on STRETCH_ROUTE, so its tiles are smaller by the same factor.
_STRETCH_WEIGHT = 256

_scheme = cache(SignatureScheme)


@dataclass(frozen=True)
class SignatureIndex:
    """Distinct keys and their size statistics for joins at a given ``threshold``.

    Attributes:
        bytes: Estimated size when exploded to one row per signature.
        keys: Number of distinct keys.
        addresses: Total number of addresses across all keys.
    """

    rows: DataFrame
    threshold: int
    bytes: int
    keys: int
    addresses: int


def sign_keys(
    keys: DataFrame, threshold: int, tags: str | None = None
) -> SignatureIndex:
    """Build a checkpointed index of the distinct ``name_key`` values that can be reused across joins."""
    distinct_df = (
        keys.groupBy("name_key").agg(F.bit_or(tags).alias(tags))
        if tags
        else keys.select("name_key").distinct()
    )
    return sign_distinct(distinct_df, threshold, tags)


def sign_distinct(
    keys: DataFrame, threshold: int, tags: str | None = None
) -> SignatureIndex:
    """Like ``sign_keys``, but for already deduplicated keys, which saves a shuffle."""
    if not 1 <= threshold <= 100:
        raise ValueError(f"threshold must be from 1 to 100, not {threshold}")
    tag_mask = F.coalesce(tags, F.lit(0)) if tags else F.lit(ALL_TAGS)
    distinct_df = repartition_by_hash(
        keys.select("name_key", tag_mask.cast("bigint").alias("tags")).dropna(),
        "name_key",
    )
    # Adjacent keys share prefixes in this order, so their copies compress well in every later shuffle.
    sorted_df = distinct_df.sortWithinPartitions(F.octet_length("name_key"), "name_key")
    index_df, metrics = checkpoint_with_metrics(
        _with_sorted_words(sorted_df).mapInArrow(
            _scheme(threshold).weigh, KEY_COSTS_SCHEMA
        ),
        bytes=F.sum(
            F.col("signature_count")
            * (_BYTES_PER_SIGNATURE + F.octet_length("name_key"))
        ),
        keys=F.count("*"),
        addresses=F.sum("address_count"),
    )
    return SignatureIndex(
        index_df, threshold, **{name: value or 0 for name, value in metrics.items()}
    )


def find_similar_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    threshold: int,
    keys_per_tile: int = KEYS_PER_TILE,
    tags: str | None = None,
) -> DataFrame:
    """Find all distinct pairs of a left and a right ``name_key`` that score at least ``threshold``.

    Returns ``left_key``, ``right_key``, the unrounded ``ratio`` and the rounded ``score``. Pass the smaller side
    as ``left_df``.

    ``tags`` optionally names a 64-bit bitmask column on both sides. A key's mask is the bitwise OR over its rows, and
    keys match only if their masks overlap. Other pairs are dropped during the join, before scoring or shuffling.
    """
    indexes = run_concurrently(
        left_df.sparkSession,
        *(partial(sign_keys, df, threshold, tags) for df in (left_df, right_df)),
    )
    return join_signature_indexes(*indexes, keys_per_tile)


def join_signature_indexes(
    left: SignatureIndex, right: SignatureIndex, keys_per_tile: int = KEYS_PER_TILE
) -> DataFrame:
    """Like ``find_similar_keys``, but for prebuilt indexes. Both must use the same threshold."""
    if _can_broadcast(left):
        return _score_candidates(meetings(left, right), right.threshold)
    return _find_similar_in_buckets(left, right, keys_per_tile)


def find_similar_keys_within(
    keys: DataFrame,
    threshold: int,
    keys_per_tile: int = KEYS_PER_TILE,
    tags: str | None = None,
) -> DataFrame:
    """Like ``find_similar_keys``, but as a self-join that returns each pair of different keys once."""
    index = sign_keys(keys, threshold, tags)
    if _can_broadcast(index):
        return _score_candidates(
            meetings(index, index).filter(F.col("left_key") < F.col("right_key")),
            threshold,
        )
    return _find_similar_in_buckets(index, index, keys_per_tile, ascending=True)


def meetings(
    left: SignatureIndex, right: SignatureIndex, keys_per_tile: int = KEYS_PER_TILE
) -> DataFrame:
    """Return candidate pairs, one row per signature a left and a right key share. The row count is the join's cost."""
    # The right keys stay evenly partitioned, so a common signature cannot cause skew.
    if _can_broadcast(left):
        return F.broadcast(_explode_signatures(left, "left")).join(
            _explode_signatures(right, "right"), "signature"
        )
    return _join_in_buckets(
        left, right, keys_per_tile, KeyBlock.meetings, "signature bigint"
    )


def _can_broadcast(keys: SignatureIndex) -> bool:
    """Check the measured size against the broadcast limit, since Spark's estimate ignores the signature fan-out."""
    return keys.bytes <= get_broadcast_limit(keys.rows.sparkSession)


def _find_similar_in_buckets(
    left: SignatureIndex,
    right: SignatureIndex,
    keys_per_tile: int,
    ascending: bool = False,
) -> DataFrame:
    pairs_df = _join_in_buckets(
        left,
        right,
        keys_per_tile,
        partial(KeyBlock.similar, ascending=ascending),
        "ratio double",
    )
    return (
        pairs_df.drop(*TILE_COLUMNS)
        .withColumn("score", to_score("ratio"))
        .filter(F.col("score") >= right.threshold)
    )


def _join_in_buckets(
    left: SignatureIndex,
    right: SignatureIndex,
    keys_per_tile: int,
    join_func: Callable[..., Iterator[dict]],
    column_ddl: str,
) -> DataFrame:
    """Apply ``join_func`` to each tile's blocks, returning key pairs with the ``column_ddl`` and tile columns."""
    scheme = _scheme(right.threshold)
    is_self_join = left is right

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = pa.concat_batches(list(batches))
        tile_ids = {name: packed[name][0] for name in TILE_COLUMNS}
        left_keys, right_keys = (
            unpack_keys(packed.filter(mask))
            for mask in (packed["is_left"], pc.invert(packed["is_left"]))
        )
        if is_self_join and tile_ids["left_tile"] == tile_ids["right_tile"]:
            right_keys = left_keys
        for blocks in block_pairs(
            left_keys, right_keys, scheme, packed["bucket"][0].as_py() % ROUTE_SLOTS
        ):
            for matches in join_func(*blocks):
                if count := len(matches["left_key"]):
                    yield pa.record_batch(
                        matches
                        | {
                            name: pa.repeat(value, count)
                            for name, value in tile_ids.items()
                        }
                    )

    left_df, right_df = _assign_bucket_tiles(left, right, keys_per_tile)
    if is_self_join:
        # Diagonal tiles have the same keys on both sides, so shuffle them only once.
        right_df = right_df.filter(F.col("left_tile") != F.col("right_tile"))
    num_partitions = max(
        shuffle_partitions(left_df.sparkSession),
        (left.addresses + right.addresses) // _ADDRESSES_PER_TASK,
    )
    return (
        left_df.withColumn("is_left", F.lit(True))
        .unionByName(right_df.withColumn("is_left", F.lit(False)))
        .repartition(num_partitions, "bucket", *TILE_COLUMNS)
        .groupBy("bucket", *TILE_COLUMNS)
        .applyInArrow(
            join_tile,
            f"left_key string, right_key string, {column_ddl}, left_tile int, right_tile int",
        )
    )


def _assign_bucket_tiles(
    left: SignatureIndex, right: SignatureIndex, keys_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Pack each side's keys and assign buckets and tiles. A bucket groups addresses of one route to fill a batch."""
    num_buckets = ROUTE_SLOTS * max(
        1, math.ceil((left.keys + right.keys) * _BUCKETS_PER_TILE / keys_per_tile)
    )
    scheme = _scheme(right.threshold)
    sample_interval = max(1, keys_per_tile // _SAMPLE_KEYS_PER_TILE)
    stretch_sample_interval = max(1, sample_interval // _STRETCH_WEIGHT)
    in_sample, in_stretch_sample = (
        F.xxhash64("name_key") % n == 0
        for n in (sample_interval, stretch_sample_interval)
    )
    is_stretch_route = F.col("bucket") % ROUTE_SLOTS == STRETCH_ROUTE

    def pack_keys(keys: DataFrame) -> DataFrame:
        # Packed rows are assigned to tiles whole, so cap their size at the number of keys one sampled key represents.
        packer = partial(
            pack,
            scheme=scheme,
            buckets=num_buckets,
            size=sample_interval,
            stretch_size=stretch_sample_interval,
        )
        return _with_sorted_words(keys).mapInArrow(packer, PACKED_KEYS_SCHEMA)

    def sample_buckets(keys: DataFrame) -> DataFrame:
        addresses_df = _with_sorted_words(
            keys.filter(in_sample | in_stretch_sample)
        ).mapInArrow(scheme.address, KEY_ADDRESSES_SCHEMA)
        bucket = (F.col("address") % num_buckets).alias("bucket")
        sample_df = addresses_df.withColumn("address", F.explode("addresses")).select(
            "name_key", bucket
        )
        return sample_df.filter(
            F.when(is_stretch_route, in_stretch_sample).otherwise(in_sample)
        )

    skewed_buckets = find_skewed_keys(
        sample_buckets(left.rows),
        sample_buckets(right.rows),
        "bucket",
        keys_per_tile / sample_interval,
    )
    return assign_tiles(
        pack_keys(left.rows), pack_keys(right.rows), "bucket", skewed_buckets
    )


def _with_sorted_words(keys: DataFrame) -> DataFrame:
    return keys.select("name_key", "tags", sort_words("name_key").alias("text"))


def _explode_signatures(keys: SignatureIndex, side: str) -> DataFrame:
    signatures_df = _with_sorted_words(keys.rows).mapInArrow(
        _scheme(keys.threshold).sign, KEY_SIGNATURES_SCHEMA
    )
    return signatures_df.select(
        F.explode("signatures").alias("signature"),
        F.col("name_key").alias(f"{side}_key"),
        *(
            F.col(mask_col).alias(f"{side}_{mask_col}")
            for mask_col in ("tags", "letters", "pairs_low", "pairs_high")
        ),
    )


def _score_candidates(candidates_df: DataFrame, threshold: int) -> DataFrame:
    return (
        candidates_df.filter(
            _can_reach_threshold(threshold)
            & (F.col("left_tags").bitwiseAND(F.col("right_tags")) != 0)
        )
        .select("left_key", "right_key")
        .distinct()
        .withColumn("ratio", key_ratio("left_key", "right_key"))
        .withColumn("score", to_score("ratio"))
        .filter(F.col("score") >= threshold)
    )


def _can_reach_threshold(threshold: int) -> Column:
    """Check from lengths and sketches whether a pair could reach the threshold, with the cheapest test first."""

    def hamming_distance(sketch: str) -> Column:
        return F.bit_count(F.col(f"left_{sketch}").bitwiseXOR(F.col(f"right_{sketch}")))

    left_len, right_len = (
        F.octet_length(key_col).cast("long") for key_col in ("left_key", "right_key")
    )
    max_edits = (
        left_len
        + right_len
        - 2 * F.ceil((left_len + right_len) * (2 * threshold - 1) / 400)
    )
    return (
        (
            hamming_distance("letters") * 200
            <= (left_len + right_len) * (201 - 2 * threshold)
        )
        & (F.abs(left_len - right_len) <= max_edits)
        & (
            hamming_distance("pairs_low") + hamming_distance("pairs_high")
            <= 3 * max_edits
        )
    )
