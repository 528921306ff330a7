"""Multiple-choice knapsack: maximise total value with at most one item per group, for each of several budgets.

Costs may be any positive numbers. A selection can only be optimal if its value exceeds that of every cheaper one
(Nemhauser and Ullmann, 1969). Each group is first reduced to this Pareto frontier, which keeps about fourteen of a
million items when cost and value are independent. Groups are then merged pairwise, pruning to the frontier each time,
until one remains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import number_rows
from valuelink.session import checkpoint, shuffle_partitions, store_and_count

# Total cost may exceed a budget by this much, to allow for floating-point error.
TOLERANCE = 1e-6


def solve_knapsack(
    items: DataFrame,
    group: str,
    cost_col: str,
    value_col: str,
    budgets: Sequence[float],
) -> DataFrame:
    """Return one row per ``budget`` and group, with the selected item (or nulls) and the selection's ``total_worth``.

    Ties in value are broken by lowest cost, then by the sort order of the selected items.
    """
    max_cost = max(budgets, default=0) + TOLERANCE
    groups = number_rows(items.select(group).distinct(), [group], name="part")
    groups = Lookup(
        groups.select(group, (F.col("part") - 1).alias("part")), count=F.count("*")
    )
    item = F.struct(*items.columns)
    singletons = groups.attach(
        items.filter((F.col(value_col) > 0) & (F.col(cost_col) <= max_cost)), group
    ).select(
        "part",
        F.col(cost_col).alias("cost"),
        F.col(value_col).alias("worth"),
        F.array(item).alias("chosen"),
    )

    # Allow an empty selection for every group, and pad the group count to a power of two for pairwise merging.
    num_rounds = max(groups.measured["count"] - 1, 0).bit_length()
    empty_selections = items.sparkSession.range(2**num_rounds).select(
        "id", F.lit(0.0), F.lit(0.0), F.array()
    )
    selections, _ = store_and_count(
        _compute_pareto_frontiers(singletons.union(empty_selections))
    )
    for _ in range(num_rounds):
        paired = selections.select(
            F.shiftright("part", 1).alias("pair"), F.struct("*").alias("half")
        )
        left, right = (
            paired.filter(f"half.part % 2 = {parity}").toDF("part", name)
            for parity, name in enumerate("ab")
        )
        sums = (
            (F.col("a")[name] + F.col("b")[name]).alias(name)
            for name in ("cost", "worth")
        )
        combined = left.join(right, "part").select(
            "part", *sums, F.concat("a.chosen", "b.chosen").alias("chosen")
        )
        selections, _ = store_and_count(
            _compute_pareto_frontiers(combined.filter(F.col("cost") <= max_cost))
        )

    candidates = selections.withColumn(
        "budget", F.explode(F.array(*map(F.lit, sorted(set(budgets)))))
    )
    feasible = candidates.filter(
        (F.col("cost") <= F.col("budget") + TOLERANCE) | (F.size("chosen") == 0)
    )
    best = checkpoint(
        feasible.groupBy("budget").agg(F.max(F.struct("worth", "chosen")).alias("best"))
    )
    totals = [
        F.struct(*map(F.lit, row))
        for row in best.select("budget", "best.worth").collect()
    ]
    budget_groups = groups.stored.select(
        F.inline(F.array(*totals)).alias("budget", "total_worth"), group
    )
    return budget_groups.join(
        best.select("budget", F.inline("best.chosen")), ["budget", group], "left"
    )


def _compute_pareto_frontiers(selections: DataFrame) -> DataFrame:
    """Return the Pareto frontier per ``part``, pruning within hash buckets first so no task sorts a whole large part."""

    def drop_dominated(df: DataFrame, *keys: Column | str) -> DataFrame:
        cost_window = Window.partitionBy(*keys).orderBy(
            "cost", F.desc("worth"), "chosen"
        )
        prior_max = F.max("worth").over(
            cost_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("is_beaten", F.col("worth") <= prior_max)
            .filter("is_beaten is not true")
            .drop("is_beaten")
        )

    num_buckets = 4 * shuffle_partitions(selections.sparkSession)
    return drop_dominated(
        drop_dominated(
            selections, "part", F.pmod(F.xxhash64("chosen"), F.lit(num_buckets))
        ),
        "part",
    )
