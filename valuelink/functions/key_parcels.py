"""Pack similarity join keys into compressed rows to reduce shuffle size.

Each key is replicated to about thirty buckets, and a shuffled row is several times larger than the key it contains.
Keys from the same batch that map to the same bucket are therefore packed into one row and compressed together.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from valuelink.functions.signatures import ROUTE_SLOTS, STRETCH_ROUTE, SignatureScheme

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_KEYS_SCHEMA = "bucket int, keys binary, key_bytes int, tags array<bigint>"

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def pack(
    batches: Iterator[pa.RecordBatch],
    scheme: SignatureScheme,
    buckets: int,
    size: int,
    stretch_size: int,
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``name_key``, ``tags`` and token-sorted ``text`` into ``PACKED_KEYS_SCHEMA`` rows.

    Each key is emitted once per address. A row holds at most ``size`` keys, or ``stretch_size`` for ``STRETCH_ROUTE``.
    """
    codec = pa.Codec("zstd")
    for batch in filter(len, batches):
        keys = pa.concat_batches(list(scheme.address([batch])))
        bucket_ids = keys["addresses"].flatten().to_numpy() % buckets
        order = bucket_ids.argsort(kind="stable")
        row_indices = pc.list_parent_indices(keys["addresses"]).take(order)
        bucket_ids = bucket_ids[order]
        max_sizes = np.where(
            bucket_ids % ROUTE_SLOTS == STRETCH_ROUTE, stretch_size, size
        )
        starts = np.flatnonzero(
            (np.arange(len(bucket_ids)) - bucket_ids.searchsorted(bucket_ids))
            % max_sizes
            == 0
        )
        offsets = np.append(starts, len(bucket_ids)).astype(np.int32)
        key_lists = pa.ListArray.from_arrays(
            offsets, keys["name_key"].cast(pa.binary()).take(row_indices)
        )
        payloads = pc.binary_join(key_lists, _SEPARATOR)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "keys": [
                    codec.compress(payload, asbytes=True)
                    for payload in payloads.to_pylist()
                ],
                "key_bytes": pc.binary_length(payloads),
                "tags": pa.ListArray.from_arrays(
                    offsets, keys["tags"].take(row_indices)
                ),
            }
        )


def unpack_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Decompress packed keys into rows of ``name_key``, ``tags`` and token-sorted ``text``."""
    codec = pa.Codec("zstd")
    packed = zip(batch["keys"].to_pylist(), batch["key_bytes"].to_pylist(), strict=True)
    keys = [
        key
        for payload, size in packed
        for key in codec.decompress(payload, size, asbytes=True).split(_SEPARATOR)
    ]
    return pa.record_batch(
        {
            "name_key": pa.array(keys, pa.string()),
            "tags": batch["tags"].flatten(),
            "text": pa.array(
                [b" ".join(sorted(key.split(b" "))) for key in keys], pa.string()
            ),
        }
    )
