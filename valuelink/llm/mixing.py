"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. To fill the remainder, each document gets a
sampling key (an exponential variate divided by its quality), and documents are selected in ascending key order while
their cumulative size stays within the budget.

The cumulative sum is computed in two stages so that no task sorts an entire source: a source of n documents is split
into about sqrt(n) key ranges, sizes are aggregated per range, and only the range that exhausts the budget is sorted.
This runs on a checkpointed table of sizes and keys and yields one cutoff key per source. Documents are then compared
with the cutoff in their existing partitions. None are copied, and only those that may tie with it are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelink.operators.lookup import Lookup
from valuelink.schemas import quoted
from valuelink.session import checkpoint, checkpoint_with_metrics

# Quality scores are clamped to this range so that every sampling key is finite.
MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9

# Java's regex engine matches a character class without ranges in a single step.
_DIGIT_OR_SYMBOL = r"[0123456789#$%&*+/<=>@\[\\\]^_`{|}~]"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weights`` has the columns ``source`` and ``weight``; see ``compute_source_targets``. Documents are never split,
    and the last one is included if more than half of it fits, so a source misses its target by at most half a
    document. The result is deterministic for a given ``seed`` and input, regardless of row order.

    A null source is treated as its own group. Null or negative sizes count as 0. Null or NaN quality defaults to 1,
    and documents with a quality of 0 or less are sampled last. Duplicate rows are counted separately. Rows with the
    same id, or a null id, share a random number, and ties on the key are broken by row content. Existing columns
    with the four output names are overwritten. Empty input returns an empty DataFrame.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), quoted(doc_id)), 12) + 0.5
    ) / 2**52
    quality = F.nanvl(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col(quoted(source)).alias("name")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.least(F.greatest(quality, F.lit(MIN_QUALITY)), F.lit(MAX_QUALITY)).alias(
            "quality"
        ),
        (-F.log(uniform)).alias("exponential"),
    )
    # The key is never null. Without the coalesce, the optimizer adds a null filter that recomputes every quality.
    keyed_df = keyed_df.withColumn(
        "key", F.coalesce(F.col("exponential") / F.col("quality"), F.lit(0.0))
    )

    keys = checkpoint(keyed_df.drop("row"))
    source_stats = keys.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.avg("quality").alias("mean_quality"),
        F.ceil(F.sqrt(F.count("*"))).alias("ranges"),
    )
    source_weights = weights.select(
        F.struct(F.col("source").alias("name")).alias("source"), "weight"
    )
    joined_df = Lookup(
        _find_cutoff_keys(
            keys,
            compute_source_targets(source_stats, source_weights, volume, max_epochs),
        )
    ).attach(keyed_df, "source")

    # Detect potential ties by the random variate, which unlike the key does not require reading the document text.
    may_tie = F.col("exponential").between(F.col("lowest_tied"), F.col("highest_tied"))
    tie_window = Window.partitionBy("source", "key").orderBy(
        "size", F.xxhash64(F.col("row").cast("string"))
    )
    cumulative_size = F.sum("size").over(
        tie_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_below_cutoff = F.col("key") < F.col("last_key")
    tie_fits_budget = (F.col("key") == F.col("last_key")) & (
        cumulative_size - F.col("size") / 2 < F.col("budget")
    )
    untied_df = joined_df.filter(~may_tie).withColumn("is_drawn", is_below_cutoff)
    resolved_ties_df = joined_df.filter(may_tie).withColumn(
        "is_drawn", is_below_cutoff | tie_fits_budget
    )

    row = F.col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, F.col(name))
    row = row.withField("copies", F.col("epochs") + F.col("is_drawn").cast("long"))
    return (
        untied_df.unionByName(resolved_ties_df).select(row.alias("row")).select("row.*")
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode each row of a mix plan into ``copies`` rows, numbered from 0 in the ``epoch`` column."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to ``sources``, which has one row per ``source`` with its ``source_size``.

    A budget of ``volume`` times the total size is allocated in proportion to weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed until no source exceeds its cap. Duplicate
    weight entries are summed, and a source without a positive weight gets a target of 0.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    weight = F.col("weight")
    size_cap = F.col("source_size") * float(max_epochs)
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources, totals = checkpoint_with_metrics(
        sources.join(source_weights, "source", "left").fillna({"weight": 0.0}),
        size=F.sum("source_size"),
        weight=F.sum(weight),
    )

    # Each iteration raises the allocation per unit of weight, so capped sources stay capped and the loop terminates.
    budget = volume * (totals["size"] or 0)
    prev_capped_count = 0
    size_per_weight = budget / totals["weight"] if totals["weight"] else 0.0
    while True:
        is_capped = (weight > 0) & (size_cap <= weight * size_per_weight)
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(size_cap, weight * size_per_weight)
            ).drop("weight")
        prev_capped_count = capped_count
        size_per_weight = (budget - capped_size) / uncapped_weight


def score_prose_quality(text: Column) -> Column:
    """Score text from 1 for plain prose down to 0.1 as digits and symbols approach 20% of its characters."""
    digit_symbol_count = F.regexp_count(text, F.lit(_DIGIT_OR_SYMBOL))
    return F.greatest(
        1
        - 5 * F.coalesce(F.try_divide(digit_symbol_count, F.length(text)), F.lit(0.0)),
        F.lit(0.1),
    )


def _find_cutoff_keys(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs``, its cutoff key ``last_key``, and the ``budget`` remaining at that key.

    Documents with the cutoff key have random variates between ``lowest_tied`` and ``highest_tied``.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.least(
        F.col("target") - epochs * F.col("source_size"), F.col("source_size")
    )
    budgets = Lookup(targets.withColumns({"epochs": epochs, "budget": remainder}))

    key_range = F.floor(
        -F.expm1(-F.col("key") * F.col("mean_quality")) * F.col("ranges")
    )
    step_size = F.sum("size").alias("step_size")
    range_sizes = (
        budgets.attach(keys, "source")
        .groupBy("source", key_range.alias("last_range"))
        .agg(step_size)
    )
    cutoff_ranges = Lookup(
        _find_budget_cutoff(budgets.attach(range_sizes, "source"), "last_range")
    )

    distinct_keys = (
        cutoff_ranges.attach(keys, "source")
        .filter(key_range == F.col("last_range"))
        .groupBy(
            "source",
            "source_size",
            "target",
            "epochs",
            "budget",
            F.col("key").alias("last_key"),
        )
        .agg(
            step_size,
            F.min("exponential").alias("lowest_tied"),
            F.max("exponential").alias("highest_tied"),
        )
    )
    return _find_budget_cutoff(distinct_keys, "last_key")


def _find_budget_cutoff(steps: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row where cumulative ``step_size`` reaches ``budget``, with the budget left for it."""
    source_window = Window.partitionBy("source").orderBy(order_col)
    return (
        steps.withColumn("through", F.sum("step_size").over(source_window))
        .filter(F.col("through") >= F.col("budget"))
        .withColumn("place", F.row_number().over(source_window))
        .filter(F.col("place") == 1)
        .withColumn("budget", F.col("budget") - (F.col("through") - F.col("step_size")))
        .drop("through", "place", "step_size")
    )
