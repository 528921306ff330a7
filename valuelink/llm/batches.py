"""Helpers for running Python over text in Arrow batches, limiting how much text is processed at once."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuelink.schemas import quoted
from valuelink.session import scratch_path

SLICE_BYTES = 2**20

_BYTES_PER_ROW = 16


def sanitised_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column_name)).cast("string")), F.lit("")
    )


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``max_bytes``. Oversized rows are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(sizes.fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64)
        // max_bytes
    )
    return run_slices(chunk_ids)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.r_[len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1]]
    )


def run_slices(sorted_values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(start, end)
        for start, end in pairwise(
            [*run_starts(sorted_values).tolist(), len(sorted_values)]
        )
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def with_computed(
    df: DataFrame,
    compute: Callable[..., Sequence],
    output_ddl: str,
    *inputs: Column,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``output_ddl`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``compute`` receives one Arrow array per input, in chunks of about ``max_bytes`` of the first input, and returns
    one array or list per output column.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.field(0), max_bytes):
                outputs = zip(compute(*batch[chunk].flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in outputs],
                    fields=fields,
                )

    result = compute_udf(
        F.struct(
            *(column.alias(f"input{index}") for index, column in enumerate(inputs))
        )
    )
    return df.withColumns({name: result[name] for name in schema.names})


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage. Unlike a checkpoint, this is compressed and columnar."""
    path = scratch_path(df.sparkSession, "texts")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], data: Any
) -> Callable[[], Any]:
    """Broadcast plain, fixed-size ``data`` and return a getter that lazily builds ``factory(data)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


class MemoCache(dict):
    """Bounded memoisation cache for a function of short strings.

    When full, it evicts the newest half of its entries: frequent words appear early, so older entries get more hits.
    """

    MAX_KEY_LENGTH = 100

    def __init__(self, compute: Callable[[str], Any], capacity: int = 600_000) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str) -> Any:
        if len(self) >= self._capacity:
            for evicted_key in list(islice(self, self._capacity // 2, None)):
                del self[evicted_key]
        value = self._compute(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            self[key] = value
        return value
