"""Exact k-nearest-neighbour search in low dimensions, within arbitrarily large groups.

Each group's candidates are sorted along a Z-order curve and packed into a tree of bounding boxes (an R-tree). All
query points traverse the tree together, one equi-join per level, and prune a box as soon as another is guaranteed to
contain enough closer candidates (Roussopoulos, Kelley and Vincent, 1995). Boxes are sized by candidate count rather
than volume, so dense clusters and distant outliers cost no more than other points.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import number_rows, top_per_group
from valuelink.session import checkpoint, run_concurrently

FAN_OUT = 12


def find_nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    group: str,
    key: str,
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each point's ``k`` nearest candidates in the same ``group``, excluding the point itself.

    Both inputs must have the ``group``, ``key`` and ``axes`` columns. Returns ``key``, a 1-based ``neighbour_rank``,
    the candidate's key as ``neighbour``, and the Euclidean ``distance``. Ties go to the smallest key.
    """
    # Search for k + 1, since a point may match itself. At most that many candidates at one location can qualify.
    search_k = k + 1
    eligible = top_per_group(
        candidates.select(group, key, *axes), [group, *axes], [key], search_k, "_tie"
    ).drop("_tie")
    z_ordered = number_rows(
        _with_z_order(eligible, group, axes), ["_z", *axes, key], [group]
    ).select(
        group,
        (F.col("place") - 1).alias("place"),
        F.col(key).alias("neighbour"),
        *(F.col(axis).alias(f"{axis}_at") for axis in axes),
    )
    leaves = Lookup(
        z_ordered.withColumn("box", F.floor(F.col("place") / FAN_OUT)),
        place=F.max("place"),
    )

    root_state = {"box": F.lit(0).cast("bigint"), "reach": F.lit(float("inf"))}
    frontier = points.select(group, key, *axes).withColumns(root_state)
    level_builders = (
        partial(_build_bounding_boxes, leaves.stored, group, axes, size)
        for size in _compute_box_sizes(leaves.measured["place"] or 0)
    )
    for boxes in run_concurrently(points.sparkSession, *level_builders):
        frontier = _descend(frontier, boxes, group, key, axes, search_k)

    neighbours = (
        _expand_frontier(frontier, leaves, group)
        .withColumn(
            "distance", _length(F.col(axis) - F.col(f"{axis}_at") for axis in axes)
        )
        .filter(
            (F.col("distance") <= F.col("reach")) & (F.col("neighbour") != F.col(key))
        )
        .select(key, "neighbour", "distance")
    )
    return top_per_group(
        neighbours, [key], ["distance", "neighbour"], k, "neighbour_rank"
    )


def _with_z_order(df: DataFrame, group: str, axes: Sequence[str]) -> DataFrame:
    """Add the Z-order value ``_z`` by scaling coordinates to the group's bounding cube and interleaving their bits."""
    bits = min(62 // len(axes), 30)
    df = checkpoint(df)
    group_bounds = df.groupBy(group).agg(
        F.min(F.array_min(F.array(*axes))).alias("_low"),
        F.max(F.array_max(F.array(*axes))).alias("_high"),
    )
    scaled = (
        F.try_divide(F.col(axis) - F.col("_low"), F.col("_high") - F.col("_low"))
        for axis in axes
    )
    cells = F.array(
        *(
            F.coalesce((coord * (2**bits - 1)).try_cast("bigint"), F.lit(0))
            for coord in scaled
        )
    )
    interleaved = " + ".join(
        f"shiftleft(shiftright(_cells[{axis}], {bit}) & 1, {bit * len(axes) + axis})"
        for bit in range(bits)
        for axis in range(len(axes))
    )
    quantised = (
        Lookup(group_bounds).attach(df, group, "inner").withColumn("_cells", cells)
    )
    return quantised.select(*df.columns, F.expr(interleaved).alias("_z"))


def _compute_box_sizes(max_index: int) -> list[int]:
    """Return the number of candidates per box for each level below the root, from the top down."""
    sizes = []
    size = FAN_OUT
    while size <= max_index:
        sizes.insert(0, size)
        size *= FAN_OUT
    return sizes


def _build_bounding_boxes(
    leaves: DataFrame, group: str, axes: Sequence[str], box_size: int
) -> Lookup:
    """Build one level of the tree: each ``child`` with its bounds and its parent ``box``."""
    return Lookup(
        leaves.groupBy(group, F.floor(F.col("place") / box_size).alias("child"))
        .agg(
            F.count("*").alias("members"),
            *(F.min(f"{axis}_at").alias(f"{axis}_low") for axis in axes),
            *(F.max(f"{axis}_at").alias(f"{axis}_high") for axis in axes),
        )
        .withColumn("box", F.floor(F.col("child") / FAN_OUT))
    )


def _expand_frontier(frontier: DataFrame, children: Lookup, group: str) -> DataFrame:
    """Join each point to the ``children`` of its boxes, handling skew when many points share a box.

    Above the broadcast limit the frontier is read twice, for counting and for salting, so it is checkpointed first.
    """
    return children.attach(
        frontier if children.is_small else checkpoint(frontier), [group, "box"], "inner"
    )


def _descend(
    frontier: DataFrame,
    boxes: Lookup,
    group: str,
    key: str,
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Replace each point's boxes with their children within ``reach``, a radius known to contain ``k`` candidates."""
    gaps = [
        (F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high"))
        for axis in axes
    ]
    min_dist = _length(F.greatest(below, above, F.lit(0.0)) for below, above in gaps)
    max_dist = _length(F.least(below, above) for below, above in gaps)
    radius = F.least("reach", F.when(F.col("members") >= k, max_dist))
    return (
        _expand_frontier(frontier, boxes, group)
        .filter(min_dist <= F.col("reach"))
        .select(
            group,
            key,
            *axes,
            F.col("child").alias("box"),
            min_dist.alias("nearest"),
            radius.alias("reach"),
        )
        .withColumn("reach", F.min("reach").over(Window.partitionBy(key)))
        .filter(F.col("nearest") <= F.col("reach"))
        .drop("nearest")
    )


def _length(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))
