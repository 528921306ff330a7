"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-tree search.

Identical fingerprints are aggregated first, so any number of exact duplicates becomes one row. Distinct fingerprints
are assigned to shards of bounded size such that any two within the Hamming distance threshold share a shard. Each
shard is indexed by a BK-tree, which is queried with the shard's members. Finding the groups never shuffles the text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from valuelink.llm.batches import sanitised_text, with_computed
from valuelink.llm.bk_tree import Forest, build_forest, search_forest
from valuelink.operators.graph import connected_components
from valuelink.operators.lookup import Lookup, as_lookup
from valuelink.schemas import quoted
from valuelink.session import checkpoint, store_and_count

HASH_SEED = 42
MAX_SHARD_SIZE = 2048
FINGERPRINTS_PER_FOREST = 20_000

_ALL_BITS = 2**64 - 1


def with_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add or replace ``fingerprint``, the SimHash of each full text as a signed 64-bit integer.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words is hashed, including duplicates. A bit
    is 1 if it is set in more than half of the hashes. A text with fewer words forms a single shingle. Null text and
    text without words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_simhash(value, shingle_words) for value in texts.to_pylist()),
                np.int64,
            )
        ]

    return with_computed(
        documents, hash_batch, "fingerprint long", sanitised_text(text).cast("binary")
    )


def near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    smallest non-null document id. Texts without words are linked like any others. Duplicate rows are preserved and
    count towards the component size. Other columns are ignored. Empty input gives empty output.
    """
    rows = documents.select(
        F.col(quoted(doc_id)).alias("doc_id"), sanitised_text(text).alias("text")
    )
    grouped = _with_components(
        with_fingerprints(rows, "text", shingle_words).drop("text"),
        "doc_id",
        max_distance,
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id"), "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the row with the smallest id, nulls last. Ties on id are broken by a hash of the row's content, and
    identical rows are reduced to one. Empty input gives empty output.
    """
    id_col = F.col(quoted(doc_id))
    content_hash = F.xxhash64(
        *(F.col(quoted(name)).cast("string") for name in documents.columns)
    )
    row_key = F.struct(
        id_col.isNull().alias("lacks_id"),
        id_col.alias("id"),
        content_hash.alias("content"),
    )
    rows = documents.select(
        row_key.alias("identity"),
        sanitised_text(text).alias("text"),
        F.struct("*").alias("row"),
    )
    fingerprints = with_fingerprints(rows, "text", shingle_words).select(
        "identity", "fingerprint"
    )
    members = _with_components(fingerprints, "identity", max_distance).filter(
        F.col("component_size") > 1
    )

    # The lookup holds only rows to drop and retained rows with exact duplicates. Only the latter need a shuffle.
    keep_flags = members.groupBy(
        "identity", (F.col("identity") == F.col("first")).alias("stays")
    ).count()
    keep_flags = Lookup(
        keep_flags.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    flagged = keep_flags.attach(rows.drop("text"), "identity")
    deduplicated = flagged.filter(F.col("stays").isNull())
    if not keep_flags.rows.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each near-duplicate component of the distinct ``fingerprint`` values.

    BK-trees are built on the executors, with one forest of shards per row. Forests are broadcast to their queries if
    their measured size is small, and shuffle-joined otherwise. Each task reduces its matches to one edge per fingerprint.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")

    def build_forest_row(members: pa.Table) -> pa.Table:
        forest = build_forest(
            members["shard"].to_numpy(), members["fingerprint"].to_numpy()
        )
        arrays = {name: [values.tobytes()] for name, values in forest._asdict().items()}
        return pa.table({"forest": members["forest"][:1], **arrays})

    def query_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                forest = Forest(
                    *(
                        np.frombuffer(batch[name][row].as_py(), np.int64)
                        for name in Forest._fields
                    )
                )
                shards, queries = (
                    field.to_numpy() for field in batch["probes"][row].values.flatten()
                )
                matches = search_forest(forest, shards, queries, max_distance)
                yield pa.record_batch(
                    _build_spanning_edges(np.unique(queries), matches), names=["a", "b"]
                )

    members, count = store_and_count(
        _assign_shards(fingerprints, max_distance, max(max_shard_size, 2**max_distance))
    )
    forest_id = F.pmod("shard", F.lit(math.ceil((count + 1) / FINGERPRINTS_PER_FOREST)))
    by_forest = members.withColumn("forest", forest_id).groupBy("forest")
    trees = as_lookup(
        by_forest.applyInArrow(
            build_forest_row,
            "forest long, trees binary, edges binary, fingerprints binary",
        )
    )
    queries = by_forest.agg(
        F.collect_list(F.struct("shard", "fingerprint")).alias("probes")
    )
    return queries.join(trees, "forest").mapInArrow(query_forests, "a long, b long")


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _with_components(df: DataFrame, id_col: str, max_distance: int) -> DataFrame:
    """Add ``first``, the minimum ``id_col`` value in each row's component, and ``component_size``."""
    df = checkpoint(df)
    fingerprint_stats = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprint_stats.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint(
        fingerprint_stats.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            "rows",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("component_size")
    )
    groups = (
        Lookup(component_stats)
        .attach(duplicates.select("fingerprint", "component"), "component")
        .drop("component")
    )
    singleton_defaults = {
        "first": F.coalesce("first", id_col),
        "component_size": F.coalesce("component_size", F.lit(1)),
    }
    return Lookup(groups).attach(df, "fingerprint").withColumns(singleton_defaults)


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Return (``shard``, ``fingerprint``) rows where every near-duplicate pair shares a shard of size 2 to ``max_size``.

    A shard holds the fingerprints that are equal under a bit mask. If the remaining bits are split into
    ``max_distance + 1`` bands, two near duplicates must also match on at least one full band. Starting from the empty
    mask, oversized shards are split by extending their mask with each band until none exceeds ``max_size``.
    """
    oversized, masks, final_shards = fingerprints.withColumn("mask", F.lit(0)), [0], []
    while masks:
        extended_masks = {mask: _extend_masks(mask, max_distance + 1) for mask in masks}
        mask_map = F.create_map(
            *(F.lit(part) for entry in extended_masks.items() for part in entry)
        )
        shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        members = oversized.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        members = members.withColumn("shard", shard)
        sizes = Lookup(members.groupBy("shard").count().filter(F.col("count") > 1))
        members = checkpoint(sizes.attach(members, "shard", "inner"))
        final_shards.append(members.filter(F.col("count") <= max_size))
        oversized = members.filter(F.col("count") > max_size)
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
    return reduce(DataFrame.unionByName, final_shards).select("shard", "fingerprint")


def _extend_masks(mask: int, num_bands: int) -> list[int]:
    free_bits = [1 << position for position in range(64) if not mask >> position & 1]
    unsigned = [
        mask & _ALL_BITS | sum(free_bits[band::num_bands]) for band in range(num_bands)
    ]
    return np.array(unsigned, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_spanning_edges(
    nodes: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Run union-find on ``pairs`` and link each of the sorted ``nodes`` to its component's minimum, omitting self-loops."""
    roots = np.arange(len(nodes))
    for pair in pairs:
        a, b = (np.searchsorted(nodes, endpoints) for endpoints in pair)
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[roots[non_roots]], nodes[non_roots]]
