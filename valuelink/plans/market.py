"""Reports comparing player pay and production, built on the stored star schema."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import nan_to_null, sum_or_zero
from valuelink.operators.knapsack import solve_knapsack
from valuelink.operators.lookup import Lookup
from valuelink.operators.neighbours import find_nearest_neighbours
from valuelink.operators.ranking import count_lower, number_rows, top_per_group
from valuelink.operators.rollup import rollup_with_total
from valuelink.plans.efficiency import explode_players
from valuelink.plans.valuation import paid_players
from valuelink.session import checkpoint

COMPARISON_METRICS = ("plays", "epa_per_play", "success_rate")


def top_contracts_by_position(
    players: DataFrame, contracts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` contracts per position, ranked by the stored value metric."""
    valued_contracts = (
        contracts.withColumns(
            {"aav": nan_to_null("aav"), "value_metric": nan_to_null("value_metric")}
        )
        .join(players, "player_id")
        .dropna(subset=["position", "value_metric"])
    )
    top_contracts = top_per_group(
        valued_contracts,
        ["position"],
        [F.desc("value_metric"), "player_id"],
        top_n,
        "value_rank",
    )
    return top_contracts.select(
        "position",
        "value_rank",
        "player_id",
        "full_name",
        "new_team",
        "aav",
        "value_metric",
    )


def spending(
    players: DataFrame, performance: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Contracts, pay and EPA per million by team and position, with subtotals per team and a league total."""
    aav = nan_to_null("aav")
    epa = nan_to_null("epa_total")
    has_pay_and_epa = (aav > 0) & epa.isNotNull()
    by_team_position = (
        contracts.join(players, "player_id", "left")
        .join(performance, "player_id", "left")
        .groupBy(
            F.coalesce("new_team", F.lit("")).alias("team"),
            F.coalesce("position", F.lit("")).alias("position"),
        )
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(F.col("value_tier") == "elite").alias("elite"),
            F.sum(aav).alias("aav"),
            F.sum(F.when(has_pay_and_epa, epa)).alias("priced_epa"),
            F.sum(F.when(has_pay_and_epa, aav)).alias("priced_aav"),
        )
    )
    totals = rollup_with_total(
        by_team_position,
        ["team", "position"],
        sum_or_zero("contracts").alias("contract_count"),
        sum_or_zero("elite").alias("elite_count"),
        sum_or_zero("aav").alias("aav_sum"),
        F.try_divide(F.sum("priced_epa"), F.sum("priced_aav")).alias("epa_per_million"),
    )
    grain = (
        F.when(F.col("team").isNull(), "league")
        .when(F.col("position").isNull(), "team")
        .otherwise("position")
    )
    return totals.select(grain.alias("grain"), "*").fillna("ALL", ["team", "position"])


def production_per_million(
    plays: DataFrame, contracts: DataFrame, season: int
) -> DataFrame:
    """Compute each contract's total EPA across roles per million of AAV, which rewards volume as well as efficiency."""
    production = (
        explode_players(plays, [], season)
        .groupBy("player_id")
        .agg(F.count("*").alias("plays"), F.sum("epa").alias("epa_total"))
    )
    return (
        contracts.join(production, "player_id", "left")
        .select("player_id", "plays", "epa_total", nan_to_null("aav").alias("aav"))
        .fillna(0, ["plays", "epa_total"])
        .withColumn("epa_per_million", F.try_divide("epa_total", "aav"))
    )


def position_percentiles(
    players: DataFrame, performance: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute each paid player's efficiency and pay percentile ranks within their position, plus its median pay."""
    metrics = (
        players.join(performance, "player_id")
        .join(paid_players(contracts), "player_id")
        .dropna(subset=["position", "epa_per_play"])
        .unpivot(["player_id", "position"], ["epa_per_play", "aav"], "figure", "value")
    )
    group_cols = ["position", "figure"]
    numbered = number_rows(metrics, ["value", "player_id"], group_cols)
    is_pay = F.col("figure") == "aav"
    is_median_row = F.abs(2 * F.col("place") - 1 - F.col("group_size")) <= 1
    medians = (
        numbered.filter(is_pay & is_median_row)
        .groupBy("position")
        .agg(F.avg("value").alias("median_aav"))
    )
    percent_rank = F.col("lower") / F.greatest(F.col("group_size") - 1, F.lit(1))
    ranked = (
        count_lower(numbered, "value", group_cols)
        .groupBy("player_id", "position")
        .agg(
            F.max(F.when(~is_pay, percent_rank)).alias("epa_percentile"),
            F.max(F.when(is_pay, percent_rank)).alias("pay_percentile"),
        )
    )
    return (
        Lookup(medians)
        .attach(ranked, "position", "inner")
        .select(*ranked.columns, "median_aav")
    )


def optimize_contracts_for_budgets(
    players: DataFrame,
    performance: DataFrame,
    contracts: DataFrame,
    budgets: Sequence[int],
) -> DataFrame:
    """Select at most one contract per position to maximise EPA within each budget; null for unfilled positions."""
    aav, epa = F.col("aav"), F.col("epa_total")
    candidates = checkpoint(
        contracts.filter((aav > 0) & (aav < math.inf))
        .join(players.dropna(subset=["position"]), "player_id")
        .join(performance.filter(F.abs(epa) < math.inf), "player_id")
        .select("position", "player_id", "aav", "epa_total")
    )
    selected = solve_knapsack(candidates, "position", "aav", "epa_total", budgets)
    return selected.select(
        "budget", *candidates.columns, F.col("total_worth").alias("selection_epa")
    )


def find_comparable_players(
    players: DataFrame,
    performance: DataFrame,
    contracts: DataFrame,
    num_neighbours: int = 5,
) -> DataFrame:
    """Return each player's nearest neighbours by performance among paid players at the same position, with their pay.

    Each metric is scaled by its standard deviation within the position. Metrics with zero variance are ignored.
    """
    pay = paid_players(contracts)
    metrics = players.join(performance, "player_id").select(
        "player_id", "position", *COMPARISON_METRICS
    )
    metrics = checkpoint(metrics.dropna())
    stddevs = metrics.groupBy("position").agg(
        *(
            F.when(F.min(metric) < F.max(metric), F.stddev_pop(metric)).alias(
                f"{metric}_spread"
            )
            for metric in COMPARISON_METRICS
        )
    )
    features = checkpoint(
        Lookup(stddevs)
        .attach(metrics, "position", "inner")
        .join(pay, "player_id", "left")
        .select(
            "player_id",
            "position",
            "aav",
            *(
                F.zeroifnull(F.try_divide(metric, f"{metric}_spread")).alias(metric)
                for metric in COMPARISON_METRICS
            ),
        )
    )
    paid_features = features.dropna(subset=["aav"])
    neighbours = find_nearest_neighbours(
        features,
        paid_features,
        "position",
        "player_id",
        COMPARISON_METRICS,
        num_neighbours,
    )
    return neighbours.join(pay.toDF("neighbour", "comparable_aav"), "neighbour").select(
        "player_id",
        "neighbour_rank",
        F.col("neighbour").alias("comparable_id"),
        "distance",
        "comparable_aav",
    )
