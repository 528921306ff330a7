"""Distributed word lookups against sharded hash arrays that are too large for a single machine.

Texts are grouped into batches, identified by the ``parcel`` column. A dry run on each batch records the keys it needs.
These requests are shuffled to the tasks that memory-map their shards, and the responses are shuffled back for the real
run, so each task opens only its own shards of a table. Keys are deduplicated within a batch, which limits skew: even
the hottest key is requested at most once per batch.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuelink.llm.batches import (
    run_slices,
    slice_by_bytes,
    sanitised_text,
    with_computed,
)
from valuelink.llm.hash_arrays import (
    BLOCKS_SCHEMA,
    HashArrays,
    MappedArrays,
    from_blocks,
    to_blocks,
)
from valuelink.session import checkpoint, shuffle_partitions

_REQUEST_SCHEMA = f"{BLOCKS_SCHEMA}, parcel long, name string"
_RESPONSE_SCHEMA = "parcel long, name string, block binary"
_REQUEST_BYTES_PER_BATCH = 8 * 2**20


class DocumentBatches:
    """Documents grouped into batches of about ``max_bytes`` of text, with the lookup results fetched so far.

    The methods take ``func``, which receives an array of texts and a view of each table as a keyword argument.
    Its result for one text must not depend on the other texts in the array.
    """

    def __init__(self, documents: DataFrame, text: str, max_bytes: int) -> None:
        def assign_batch_id(texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
            return [pa.repeat(ids[0], len(texts))]

        indexed = documents.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("id"),
            sanitised_text(text).alias("text"),
        )
        batched = with_computed(
            indexed,
            assign_batch_id,
            "parcel long",
            F.col("text"),
            F.col("id"),
            max_bytes=max_bytes,
        )
        self._rows = checkpoint(batched.drop("text"))
        texts = self._rows.select("parcel", "id", F.col("row")[text].alias("text"))
        self._texts = texts.withColumn("text", sanitised_text("text"))
        self._answered: dict[str, HashArrays] = {}
        self._answers: DataFrame | None = None

    def ask(self, func: Callable[..., object], **tables: HashArrays) -> None:
        """Prefetch the entries ``func`` looks up in ``tables``. Its keys may depend on previously fetched tables."""
        num_partitions = shuffle_partitions(self._rows.sparkSession)

        def build_requests(
            batch: pa.RecordBatch, lookups: dict[str, _LookupResults]
        ) -> Iterator[pa.RecordBatch]:
            recorders = {name: _KeyRecorder(table) for name, table in tables.items()}
            func(batch["text"], **lookups, **recorders)
            for name, recorder in recorders.items():
                blocks = recorder.blocks(num_partitions)
                tagged_blocks = blocks.append_column(
                    "parcel", pa.repeat(batch["parcel"][0], len(blocks))
                )
                yield tagged_blocks.append_column("name", pa.repeat(name, len(blocks)))

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            views = {name: MappedArrays(table) for name, table in tables.items()}
            for batch in batches:
                for name, view in views.items():
                    blocks = _filter_by_table(batch, name)
                    yield from (
                        _serve_lookups(blocks[chunk], view)
                        for chunk in slice_by_bytes(
                            blocks["block"], _REQUEST_BYTES_PER_BATCH
                        )
                    )

        requests = self._per_parcel(build_requests, _REQUEST_SCHEMA).repartitionById(
            num_partitions, "shard"
        )
        responses = checkpoint(requests.mapInArrow(serve_requests, _RESPONSE_SCHEMA))
        self._answers = (
            responses if self._answers is None else self._answers.union(responses)
        )
        self._answered |= tables

    def with_computed(
        self, func: Callable[..., Sequence], columns_ddl: str
    ) -> DataFrame:
        """Add the columns declared in ``columns_ddl`` to the documents. ``func`` returns one array per column."""
        schema = StructType.fromDDL(f"id long, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def compute_batch(
            batch: pa.RecordBatch, lookups: dict[str, _LookupResults]
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                [batch["id"], *func(batch["text"], **lookups)], schema=arrow_schema
            )

        row = F.col("row")
        for name in schema.names[1:]:
            row = row.withField(name, F.col(name))
        return (
            self._rows.join(self._per_parcel(compute_batch, schema), "id")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _per_parcel(
        self,
        batch_func: Callable[..., Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``batch_func`` to each batch and its lookup results, skipping the shuffle if none were fetched yet."""
        widths = {name: table.width for name, table in self._answered.items()}

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run in run_slices(batch["parcel"].to_numpy()):
                    yield from batch_func(batch[run], {})

        def map_cogroup(texts: pa.Table, responses: pa.Table) -> pa.Table:
            lookups = {
                name: _LookupResults(_filter_by_table(responses, name), width)
                for name, width in widths.items()
            }
            return pa.Table.from_batches(
                list(batch_func(pa.concat_batches(texts.to_batches()), lookups))
            )

        if self._answers is None:
            return self._texts.mapInArrow(map_partition, schema)
        return (
            self._texts.groupBy("parcel")
            .cogroup(self._answers.groupBy("parcel"))
            .applyInArrow(map_cogroup, schema)
        )


class _KeyRecorder:
    """Table stub that records requested keys. Every key is reported as a hit so dependent lookups are recorded too."""

    def __init__(self, table: HashArrays) -> None:
        self._table = table
        self._asked = [np.zeros((2, 0), np.uint64)]

    def find(
        self, keys: np.ndarray, shards: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        self._asked.append(
            np.vstack([keys, keys % self._table.shards if shards is None else shards])
        )
        return np.zeros(len(keys), np.int64), np.ones(
            (len(keys), self._table.width), np.int64
        )

    def blocks(self, num_partitions: int) -> pa.RecordBatch:
        """Return the deduplicated keys and their shards, as one block per target partition."""
        requests = np.hstack(self._asked)
        unique_requests = requests.take(
            np.unique(requests[0], return_index=True)[1], axis=1
        )
        return to_blocks(unique_requests[1] % num_partitions, unique_requests)


class _LookupResults:
    """Table entries fetched for one document batch. Keys missing from the table have no entry."""

    def __init__(self, blocks: pa.Table, width: int) -> None:
        entries = np.hstack(
            [
                np.zeros((2 + width, 0), np.uint64),
                *from_blocks(blocks.to_batches(), 2 + width),
            ]
        )
        self._keys = pa.array(entries[0])
        self._figures = np.vstack([entries[1:].T.astype(np.int64), [-1, *[0] * width]])

    def find(
        self, keys: np.ndarray, shards: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        values = self._figures[
            pc.index_in(keys, value_set=self._keys)
            .fill_null(len(self._keys))
            .to_numpy()
        ]
        return values[:, 0], values[:, 1:]


def _serve_lookups(requests: pa.RecordBatch, view: MappedArrays) -> pa.RecordBatch:
    """For each request block, return a response block of the matched keys with their positions and counts."""
    request_blocks = list(from_blocks([requests], 2))
    request_ids = np.repeat(
        np.arange(len(request_blocks)), [block.shape[1] for block in request_blocks]
    )
    keys, shards = np.hstack(request_blocks)
    positions, counts = view.find(keys, shards)
    hits = np.flatnonzero(positions >= 0)
    values = np.vstack([positions[hits], counts[hits].T]).astype(np.uint64)
    matched_request_ids, blocks = to_blocks(
        request_ids[hits], np.vstack([keys[hits], values])
    ).columns
    return (
        requests.select(["parcel", "name"])
        .take(matched_request_ids)
        .append_column("block", blocks)
    )


def _filter_by_table(
    blocks: pa.RecordBatch | pa.Table, name: str
) -> pa.RecordBatch | pa.Table:
    return blocks.filter(pc.equal(blocks["name"], name))
