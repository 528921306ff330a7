"""Connected components and greedy one-to-one matching over edge lists."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import SortOrder
from valuelink.operators.salting import (
    mean_rows_per_partition,
    find_hot_keys,
    salted_join,
)
from valuelink.session import (
    shuffle_partitions,
    store_and_count,
    materialize_with_metrics,
)

# Up to this many edges, joining in a single task is faster than distributing the work.
EDGES_PER_TASK = 100_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` and component ``size`` for each ``node`` in a two-column undirected edge list.

    A component's ID is its smallest node. Each iteration contracts every node into whichever of itself and its
    neighbours has the lowest hash under a new seed (Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    fraction, so even a long chain takes a logarithmic number of iterations, and finished components drop out. No task
    has to hold all neighbours of a high-degree node: any node whose degree exceeds both ``links_per_task`` and the mean
    partition size is salted. This includes the hot nodes created by contracting a giant component.
    """
    edges, edge_count = store_and_count(
        links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    )
    contractions: list[tuple[DataFrame, DataFrame | None]] = []
    while edge_count:
        skew_threshold = max(
            mean_rows_per_partition(links.sparkSession, edge_count), links_per_task
        )
        merge_map, hot_nodes = _find_merges_and_hubs(
            edges, len(contractions), skew_threshold
        )
        contractions.append((merge_map, hot_nodes))
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges,
                merge_map.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                hot_nodes,
            )
        edges, edge_count = store_and_count(
            edges.filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    # Only neighbours can merge into a node, so an iteration's hot labels are a subset of its hot nodes.
    labels = edges.toDF("node", "label")
    for merge_map, hot_nodes in reversed(contractions):
        resolved = salted_join(
            merge_map, labels.toDF("label", "final"), ["label"], hot_nodes, "left"
        )
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    labels, _ = store_and_count(labels)
    components = Lookup(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return components.attach(labels, "label", "inner").drop("label")


def _find_merges_and_hubs(
    edges: DataFrame, seed: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``node`` to ``label`` merge map, and the nodes with degree above ``skew_threshold`` (or None)."""
    endpoint = F.explode(F.array("a", "b"))
    nodes, metrics = materialize_with_metrics(
        edges.withColumn("node", endpoint)
        .withColumn("label", endpoint)
        .groupBy("node")
        .agg(
            F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"),
            F.count_if(F.col("label") != F.col("node")).alias("links"),
        ),
        links=F.max("links"),
    )
    hot_nodes = (
        find_hot_keys(nodes.select("node", "links"), skew_threshold)
        if metrics["links"] > skew_threshold
        else None
    )
    return nodes.select("node", "label"), hot_nodes


def greedy_matching(
    pairs: DataFrame, left: str, right: str, order: SortOrder, ranges: int | None = None
) -> DataFrame:
    """Return a greedy matching: scan ``pairs`` in ``order`` and accept each pair whose endpoints are both unmatched.

    ``order`` must have no ties. Pairs are range-partitioned into ``ranges`` partitions (by default, the number of
    shuffle partitions), each scanned by one task. A pair is deferred to the next iteration if either endpoint has a
    pending pair in an earlier range. Each iteration accepts every pair that ranks first for both endpoints
    (Preis, 1999) and fully resolves the first pending range, so even a chain of conflicting pairs takes at most
    ``ranges`` iterations.
    """
    ranges = ranges or shuffle_partitions(pairs.sparkSession)
    ranked = pairs.withColumn("_rank", F.struct(*order)).repartitionByRange(
        ranges, "_rank"
    )
    pending, pending_count = store_and_count(
        ranked.withColumn("_range", F.spark_partition_id())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched, deferred = set(), set()
        for batch in batches:
            is_accepted = []
            for a, b, is_blocked in zip(
                *(batch[name].to_pylist() for name in (left, right, "_waits")),
                strict=True,
            ):
                endpoints = {(left, a), (right, b)}
                is_unmatched = matched.isdisjoint(endpoints)
                is_accepted.append(
                    is_unmatched and not is_blocked and deferred.isdisjoint(endpoints)
                )
                if is_unmatched:
                    (matched if is_accepted[-1] else deferred).update(endpoints)
            yield batch.filter(is_accepted)

    matching = pending.select(*pairs.columns).limit(0)
    while pending_count:
        flagged = pending
        for side in (left, right):
            flagged = Lookup(
                pending.groupBy(side).agg(F.min("_range").alias(f"_from_{side}"))
            ).attach(flagged, side)
        flagged = flagged.withColumn(
            "_waits", F.least(f"_from_{left}", f"_from_{right}") < F.col("_range")
        )
        sorted_pairs = flagged.repartitionById(ranges, "_range").sortWithinPartitions(
            "_rank"
        )
        accepted, _ = store_and_count(
            sorted_pairs.mapInArrow(match_partition, flagged.schema).select(
                *pairs.columns
            )
        )
        matching = matching.unionByName(accepted)
        pending, pending_count = store_and_count(
            pending.join(accepted, left, "left_anti").join(accepted, right, "left_anti")
        )
    return matching
