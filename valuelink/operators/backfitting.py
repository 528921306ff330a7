"""Decompose an outcome into additive factor effects by backfitting."""

import math
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup
from valuelink.session import checkpoint, checkpoint_with_metrics, store_and_count

EDGES_PER_SHARD = 100_000
_MAX_PARTITIONS = 20_000


def fit_additive_effects(
    df: DataFrame,
    factors: dict[str, str],
    outcome_col: str,
    shrinkage: float,
    sweeps: int,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Fit ``outcome = mean + one effect per factor`` by backfitting, with all effects initialised to 0.

    ``factors`` maps each factor name to its string column; neither these nor ``outcome_col`` may contain nulls. Each
    sweep updates the factors in that order. An update sets a level's effect to the sum of its partial residuals,
    divided by its row count plus ``shrinkage``.

    Updates only need co-occurrence counts between levels, so the input is aggregated once into weighted edges.
    These are partitioned once, with the edges of high-frequency levels sharded, or broadcast if they fit in one shard.
    Each update is then one join and one aggregation, in which only the effects are shuffled.

    Returns ``factor``, ``level``, ``rows`` and ``effect``.
    """
    cells, metrics = checkpoint_with_metrics(
        df.groupBy(*factors.values()).agg(
            F.count("*").alias("rows"), F.sum(outcome_col).alias("total")
        ),
        mean=F.try_divide(F.sum("total"), F.sum("rows")),
    )
    level_keys = [
        F.struct(F.lit(name).alias("factor"), F.col(col).alias("level"))
        for name, col in factors.items()
    ]
    levels = Lookup(
        cells.select(F.explode(F.array(*level_keys)).alias("member"), "rows", "total")
        .groupBy("member")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "shards": F.ceil(F.col("rows") / links_per_shard).cast("int"),
                "alone": (F.col("total") - F.col("rows") * F.lit(metrics["mean"]))
                / (F.col("rows") + shrinkage),
            }
        )
    )
    all_edges = _build_edges(cells, levels, level_keys, shrinkage).unionByName(
        _build_self_loops(levels.stored, list(factors))
    )
    stored_edges, edge_count = store_and_count(all_edges)
    factor_edges = [
        stored_edges.filter(F.col("update") == factor).drop("update")
        for factor in factors
    ]
    if edge_count <= links_per_shard:
        factor_edges = [F.broadcast(edges) for edges in factor_edges]
    else:
        num_partitions = min(math.ceil(edge_count / links_per_shard), _MAX_PARTITIONS)
        factor_edges = [
            edges.repartition(num_partitions, "source_id", "shard").persist()
            for edges in factor_edges
        ]

    effects = levels.stored.select("id", "shards", F.lit(0.0).alias("effect"))
    try:
        for _ in range(sweeps):
            effects = checkpoint(reduce(_update_effects, factor_edges, effects))
    finally:
        for edges in factor_edges:
            edges.unpersist()
    return levels.rows.join(effects, "id").select("member.*", "rows", "effect")


def _build_edges(
    cells: DataFrame, levels: Lookup, level_keys: list[Column], shrinkage: float
) -> DataFrame:
    """Build weighted edges between co-occurring levels.

    Each edge adds its negative ``weight`` times the source's effect to the target's unadjusted effect, ``alone``.
    """
    pairs = F.array(
        *(
            F.struct(a.alias("member"), b.alias("other"))
            for a, b in permutations(level_keys, 2)
        )
    )
    pair_counts = (
        cells.select(F.inline(pairs), "rows")
        .groupBy("member", "other")
        .agg(F.sum("rows").alias("together"))
    )
    with_sources = levels.attach(pair_counts, "member", "inner").selectExpr(
        "other AS member", "together", "id AS source_id", "shards AS split"
    )
    return levels.attach(with_sources, "member", "inner").select(
        F.col("member.factor").alias("update"),
        "source_id",
        F.pmod(F.hash("id"), "split").alias("shard"),
        "id",
        "shards",
        "alone",
        (-F.col("together") / (F.col("rows") + shrinkage)).alias("weight"),
    )


def _build_self_loops(levels: DataFrame, factors: list[str]) -> DataFrame:
    """Build self-loops that preserve each level's effect while the other factors are updated."""
    return levels.select(
        F.explode(F.array_remove(F.lit(factors), F.col("member.factor"))).alias(
            "update"
        ),
        F.col("id").alias("source_id"),
        F.lit(0).alias("shard"),
        "id",
        "shards",
        F.lit(0.0).alias("alone"),
        F.lit(1.0).alias("weight"),
    )


def _update_effects(effects: DataFrame, links: DataFrame) -> DataFrame:
    shard_effects = effects.selectExpr(
        "id AS source_id", "explode(sequence(0, shards - 1)) AS shard", "effect"
    )
    return (
        links.join(shard_effects.hint("shuffle_hash"), ["source_id", "shard"])
        .groupBy("id", "shards")
        .agg(F.expr("max(alone) + sum(weight * effect) AS effect"))
    )
