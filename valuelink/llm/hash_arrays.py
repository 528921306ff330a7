"""Sharded hash-to-counts lookup tables, stored as sorted arrays that workers memory-map.

Rows are shuffled to the task that builds their shard as compressed blocks of unsigned integer columns. This takes
about six shuffle bytes per row, a third of the equivalent Spark row.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import AccumulatorParam
from pyspark.sql import SparkSession

from valuelink.llm.batches import run_starts, run_slices

BLOCKS_SCHEMA = "shard int, block binary"

# Shard cache limits per worker and table: stay well below Linux's per-process memory mapping limit, and bound the
# memory used by copies of remote shards, which cannot be memory-mapped.
MAX_OPEN_SHARDS = 8192
MAX_FETCHED_BYTES = 256 * 2**20

_ENTRIES_PER_BUCKET = 16
_RARE_CODE = 255


def to_blocks(shards: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Compress ``columns``, shaped (columns, rows), into one ``BLOCKS_SCHEMA`` row per shard present, keeping order."""
    order = _order_by_shard(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ids, blocks = [], []
    for run in run_slices(shards[order]):
        # Grouping bytes by significance turns the high bytes of small values into compressible runs of zeros.
        byte_planes = (
            columns.take(order[run], axis=1)
            .view(np.uint8)
            .reshape(len(columns), -1, 8)
            .transpose(2, 0, 1)
        )
        shard_ids.append(int(shards[order[run.start]]))
        blocks.append(compressor.compress(np.ascontiguousarray(byte_planes)))
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def from_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Decompress each block and yield its ``width`` columns."""
    for batch in batches:
        for block in batch["block"]:
            byte_planes = np.frombuffer(
                zstandard.decompress(block.as_buffer()), np.uint8
            ).reshape(8, width, -1)
            yield np.ascontiguousarray(byte_planes.transpose(1, 2, 0)).view(np.uint64)[
                ..., 0
            ]


def sum_by_key(keys: np.ndarray, columns: np.ndarray, counts: int) -> np.ndarray:
    """Sum the last ``counts`` columns by key, in ascending key order. Other columns must be constant per key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sums = np.add.reduceat(columns[-counts:].take(order, axis=1), starts, axis=1)
    return np.vstack([columns[:-counts].take(order[starts], axis=1), sums])


def sum_parts_by_key(
    parts: Iterable[np.ndarray], key: Callable[[np.ndarray], np.ndarray], counts: int
) -> np.ndarray:
    """Apply ``sum_by_key`` incrementally, so memory scales with distinct keys rather than input rows."""

    def merge_buffer() -> np.ndarray:
        columns = np.hstack(buffer)
        buffer.clear()
        return sum_by_key(key(columns), columns, counts)

    buffer: list[np.ndarray] = []
    remaining_capacity = 2**21
    for part in parts:
        buffer.append(part)
        remaining_capacity -= part.shape[1]
        if remaining_capacity < 0:
            buffer.append(merge_buffer())
            remaining_capacity = max(2**20, buffer[0].shape[1])
    return merge_buffer()


class _Shard(NamedTuple):
    """Hashes in ascending order, with dictionary-encoded counts.

    The leading bits of a hash select its bucket, at offset ``starts[bucket]``, so ``remainders`` stores only the
    bits that follow. ``codes`` index the most frequent rows of ``counts``. Entries whose indices are listed in
    ``rare`` have their own rows, stored after the dictionary.
    """

    starts: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rare: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A table of ``width`` counts per hash, with one file per non-empty shard.

    With ``remainder_bits`` of 32, an entry takes just over five bytes and the false positive rate is at most one in
    250 million lookups, regardless of table size. With 64, the full hash is compared. Every shard not listed in
    ``empty_shards`` must have a file.
    """

    folder: str
    shards: int
    width: int
    remainder_bits: int = 64
    empty_shards: tuple[int, ...] = ()

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard atomically. A retried task writes identical bytes."""
        order = np.argsort(keys)
        buckets = 2 << (len(keys) // (2 * _ENTRIES_PER_BUCKET)).bit_length()
        bucket_ids, remainders = _split_hashes(
            keys[order], buckets, np.dtype(f"uint{self.remainder_bits}")
        )
        starts = np.searchsorted(bucket_ids, np.arange(buckets + 1)).astype(np.uint32)
        arrays = _Shard(
            starts,
            remainders,
            *_encode_counts(np.ascontiguousarray(counts.T[order], np.int64)),
        )._asdict()
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        filesystem, folder = _locate(self.folder)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{shard}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")


class ShardWriter:
    """Writes a table's shards from Spark tasks and tracks the non-empty ones in an accumulator."""

    def __init__(self, spark: SparkSession, table: HashArrays) -> None:
        self._table = table
        self._written = spark.sparkContext.accumulator(set(), _SetAccumulatorParam())

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from within a task. Idempotent across task retries."""
        self._table.write(shard, keys, counts)
        self._written.add({shard})

    def finished(self) -> HashArrays:
        """Return the table with ``empty_shards`` populated. Call only after the write job has completed."""
        return replace(
            self._table,
            empty_shards=tuple(
                sorted(set(range(self._table.shards)) - self._written.value)
            ),
        )


class _SetAccumulatorParam(AccumulatorParam):
    def zero(self, value: set) -> set:
        return set()

    def addInPlace(self, first: set, second: set) -> set:
        first |= second
        return first


class LookupView(Protocol):
    """Table lookup interface with the same semantics as ``MappedArrays``."""

    def find(
        self, keys: np.ndarray, shards: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]: ...


class MappedArrays:
    """A worker's view of a table. Shards are lazily memory-mapped, so workers on one host share memory pages.

    Every batch scans the shards in the same order, so LRU eviction would never produce a cache hit. Instead, the
    first shards are cached until the cache is full, and the rest are reopened for each batch.
    """

    def __init__(self, table: HashArrays) -> None:
        self._table = table
        self._files, self._folder = _locate(table.folder)
        self._open: dict[int, _Shard] = {}
        self._empty = frozenset(table.empty_shards)
        self.fetched_bytes = 0

    def find(
        self, keys: np.ndarray, shards: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index within its shard and its counts, or -1 and zeros if the key is missing.

        ``shards`` defaults to each key modulo the number of shards.
        """
        shards = keys % self._table.shards if shards is None else shards
        order = _order_by_shard(shards)
        shards, keys = shards[order], keys[order]
        indices = np.full(len(keys), -1)
        counts = np.zeros((len(keys), self._table.width), np.int64)
        for run in run_slices(shards):
            if (shard := self._shard(int(shards[run.start]))) is not None:
                matches, offsets = _search_shard(shard, keys[run])
                codes = shard.codes[offsets].astype(np.int64)
                codes[codes == _RARE_CODE] += np.searchsorted(
                    shard.rare, offsets[codes == _RARE_CODE]
                )
                rows = order[run][matches]
                indices[rows], counts[rows] = offsets, shard.counts.reshape(
                    -1, self._table.width
                ).take(codes, axis=0)
        return indices, counts

    def _shard(self, shard_id: int) -> _Shard | None:
        if shard_id in self._empty or shard_id in self._open:
            return self._open.get(shard_id)
        path = f"{self._folder}/{shard_id}.arrow"
        if not (file_info := self._files.get_file_info(path)).is_file:
            raise FileNotFoundError(
                f"shard {shard_id} of {self._table.folder} is gone, or not shared with this executor"
            )
        is_local = isinstance(self._files, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else self._files.open_input_file(path)
        ) as source:
            shard = _Shard(
                *(
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(source).get_batch(0).columns
                )
            )
        fetched_bytes = self.fetched_bytes + (0 if is_local else file_info.size)
        if len(self._open) < MAX_OPEN_SHARDS and fetched_bytes <= MAX_FETCHED_BYTES:
            self._open[shard_id], self.fetched_bytes = shard, fetched_bytes
        return shard


def _order_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the shard ids. NumPy sorts 8- and 16-bit integers in linear time."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def _split_hashes(
    keys: np.ndarray, buckets: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bits = buckets.bit_length() - 1
    return (keys >> 64 - bits).astype(np.int64), (
        keys << bits >> 64 - 8 * remainder_dtype.itemsize
    ).astype(remainder_dtype)


def _encode_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode rows of counts into a shard's ``codes``, ``rare`` and ``counts`` arrays."""
    binary_rows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    dictionary_indices = binary_rows.dictionary_encode().indices.to_numpy()
    ranks = np.argsort(np.argsort(-np.bincount(dictionary_indices), kind="stable"))
    codes = np.minimum(ranks, _RARE_CODE).astype(np.uint8)[dictionary_indices]
    common_rows = np.zeros((_RARE_CODE + 1, rows.shape[1]), np.int64)
    rare_indices = np.flatnonzero(codes == _RARE_CODE)
    common_rows[codes] = rows
    return codes, rare_indices, np.append(common_rows[:_RARE_CODE], rows[rare_indices])


def _search_shard(shard: _Shard, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys and their shard offsets, using a vectorized binary search within buckets."""
    bucket_ids, targets = _split_hashes(
        keys, len(shard.starts) - 1, shard.remainders.dtype
    )
    offsets = shard.starts[bucket_ids].astype(np.int64)
    ends = shard.starts[bucket_ids + 1].astype(np.int64)
    for power in reversed(range(int((ends - offsets).max()).bit_length())):
        next_offsets = np.minimum(offsets + (1 << power), ends)
        np.copyto(
            offsets,
            next_offsets,
            where=shard.remainders.take(next_offsets - 1) < targets,
        )
    matches = np.flatnonzero(
        (offsets < ends) & (shard.remainders.take(offsets, mode="clip") == targets)
    )
    return matches, offsets[matches]


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    uri = urlparse(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.path
    return fs.FileSystem.from_uri(folder)
