"""Bootstrap confidence intervals for the means of arbitrarily large groups."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from valuelink.operators.lookup import Lookup
from valuelink.schemas import DOUBLE, columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES_PER_CHUNK = 5_000

# Inverse CDF table of 65,536 equally likely Poisson(1) outcomes. A lookup is ten times as fast as sampling directly.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def bootstrap_mean_intervals(
    df: DataFrame,
    group_sizes: DataFrame,
    key: str,
    value_col: str,
    confidence_level: float,
    num_resamples: int,
    seed: int,
    values_per_chunk: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Return the ``low`` and ``high`` confidence bounds of the mean for each key in ``group_sizes``.

    ``group_sizes`` must provide each key's row count in its ``rows`` column.

    Uses the Poisson bootstrap: each row gets an independent Poisson(1) weight in each resample, so a group can be
    split into chunks whose partial sums are added. A chunk's random weights depend only on ``seed`` and its
    contents, so they are deterministic across repartitioning and task retries.
    """

    @F.arrow_udf(ArrayType(columns(total=DOUBLE, weight=DOUBLE)))
    def resample(chunks: pa.Array, chunk_seeds: pa.Array) -> pa.Array:
        values, counts = (field.to_numpy() for field in chunks.flatten().flatten())
        end_offsets = np.cumsum(chunks.value_lengths().to_numpy())
        sums = np.zeros((2, len(chunks), num_resamples))
        for chunk_idx, chunk_seed in enumerate(chunk_seeds.to_numpy().view(np.uint64)):
            chunk_slice = slice(
                end_offsets[chunk_idx - 1] if chunk_idx else 0, end_offsets[chunk_idx]
            )
            weights = _sample_poisson_weights(
                np.random.default_rng(chunk_seed), counts[chunk_slice], num_resamples
            )
            sums[:, chunk_idx] = weights @ values[chunk_slice], weights.sum(axis=1)
        entries = pa.StructArray.from_arrays(
            list(sums.reshape(2, -1)), ["total", "weight"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(chunks) + 1, dtype=np.int32) * num_resamples, entries
        )

    chunk_id = F.pmod(
        F.xxhash64(value_col), F.ceil(F.col("rows") / values_per_chunk)
    ).alias("chunk")
    chunks = (
        Lookup(group_sizes.select(key, "rows"))
        .attach(df, key, "inner")
        .groupBy(key, chunk_id, value_col)
        .agg(F.count("*").alias("copies"))
        .groupBy(key, "chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct(value_col, "copies"))).alias("values")
        )
    )
    resample_means = (
        chunks.select(
            key,
            F.array_min(f"values.{value_col}").alias("least"),
            F.array_max(f"values.{value_col}").alias("greatest"),
            F.posexplode(
                resample("values", F.xxhash64(F.lit(seed), key, "chunk"))
            ).alias("resample", "sums"),
        )
        .groupBy(key, "resample")
        .agg(
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.try_divide(F.sum("sums.total"), F.sum("sums.weight")).alias("mean"),
        )
        .filter(F.col("mean").isNotNull())
    )
    # Clip to the observed range: floating-point error can push the mean of identical values just outside it.
    clipped_mean = F.least(F.greatest("mean", "least"), "greatest")
    bounds = F.percentile(
        clipped_mean, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    )
    return resample_means.groupBy(key).agg(
        bounds[0].alias("low"), bounds[1].alias("high")
    )


def _sample_poisson_weights(
    rng: np.random.Generator, counts: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Draw a Poisson weight for each resample and distinct value, using the value's count as the rate."""
    weights = _POISSON_LOOKUP_TABLE.take(
        rng.integers(2**16, size=(num_resamples, len(counts)), dtype=np.uint16)
    ).astype(float)
    repeated_idx = np.flatnonzero(counts > 1)
    weights[:, repeated_idx] = rng.poisson(
        counts[repeated_idx], (num_resamples, len(repeated_idx))
    )
    return weights
