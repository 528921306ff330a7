"""Contract valuation, measured as EPA per play per million of average annual value (AAV)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import nan_to_null, right_closed_bin, sum_or_zero
from valuelink.functions.text import is_filled
from valuelink.operators.ranking import first_per_key, number_rows, top_rows
from valuelink.plans.contracts import CONTRACT_ORDER
from valuelink.plans.matching import BORDERLINE_SCORES
from valuelink.schemas import require_columns

# Value tiers from worst to best, and the inclusive upper bound of each tier except the last.
TIERS = ("overpaid", "fair", "solid", "elite")
TIER_EDGES = (0.0, 0.05, 0.15)

# Minimum play count and season type required for the qualified ranking.
QUALIFYING_PLAYS = 100
REGULAR_SEASON = "REG"


def with_value(matched: DataFrame, edges: Sequence[float] = TIER_EDGES) -> DataFrame:
    """Add ``value_metric`` and ``value_tier``; both are null if EPA is missing or AAV is missing or zero."""
    require_columns(matched, ["epa_per_play", "aav_m"], "the matched contracts table")
    metric = nan_to_null(F.try_divide("epa_per_play", "aav_m"))
    tier = right_closed_bin(F.col("value_metric"), edges, TIERS)
    return matched.withColumn("value_metric", metric).withColumn("value_tier", tier)


def is_metric_unexpectedly_null() -> Column:
    """Flag contracts that have an EPA and a non-zero AAV but a null metric, which must never happen."""
    return (
        nan_to_null("epa_per_play").isNotNull()
        & (nan_to_null("aav_m") != 0)
        & F.col("value_metric").isNull()
    )


def tier_counts() -> dict[str, Column]:
    """Return aggregate expressions that count contracts per tier, with a null metric, and in total."""
    per_tier = {tier: F.count_if(F.col("value_tier") == tier) for tier in TIERS}
    return {
        **per_tier,
        "null": F.count_if(F.col("value_metric").isNull()),
        "total": F.count("*"),
    }


def tier_histogram(valuations: DataFrame) -> DataFrame:
    """Return ``tier_counts`` as rows, including empty tiers."""
    rows = (
        F.struct(
            F.lit(tier).alias("tier"),
            F.lit(sort_order).alias("sort_order"),
            count.alias("contract_count"),
        )
        for sort_order, (tier, count) in enumerate(tier_counts().items(), start=1)
    )
    return valuations.agg(F.array(*rows).alias("tiers")).select(F.inline("tiers"))


def top_contracts_by_value(valuations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the contracts with the highest value metric; ties go to the earlier contract."""
    metric = F.col("value_metric")
    top_contracts = top_rows(
        valuations, [metric.isNull(), -metric, *CONTRACT_ORDER], limit, "value_rank"
    )
    return top_contracts.select(
        "value_rank",
        "player_name",
        "aav_m",
        "epa_per_play",
        "value_metric",
        "value_tier",
    )


def ranked_report(valuations: DataFrame) -> DataFrame:
    """Rank all contracts by value metric (descending, nulls last), each with its best match candidate.

    Ties go to the earlier contract. Unmatched contracts include the candidate's name and score, but no match method
    or candidate statistics.
    """
    score = F.col("candidate.score")
    report = valuations.withColumnRenamed("position_x", "position").select(
        *(
            "player_name",
            "position",
            "old_team",
            "new_team",
            "signed_date",
            "line_no",
            "aav_m",
        ),
        *("player_id", "epa_per_play", "value_metric", "value_tier"),
        F.col("candidate.name").alias("candidate_name"),
        score.alias("match_score"),
        "match_method",
        score.between(*BORDERLINE_SCORES).eqNullSafe(True).alias("needs_review"),
        "feed_order",
    )
    ranked = number_rows(
        report, [F.desc_nulls_last("value_metric"), *CONTRACT_ORDER], name="value_rank"
    )
    return ranked.drop("feed_order", "group_size")


def qualified_ranking(
    valuations: DataFrame, min_plays: int = QUALIFYING_PLAYS
) -> DataFrame:
    """Rank players with at least ``min_plays`` plays by their first contract that has a value metric."""
    qualified = valuations.filter(
        (F.col("plays") >= min_plays) & F.col("value_metric").isNotNull()
    )
    output_columns = [
        "player_name",
        "new_team",
        "plays",
        "aav_m",
        "value_metric",
        "value_tier",
    ]
    players = _first_contract_per_player(qualified, output_columns)
    ranked = number_rows(
        players, [F.desc("value_metric"), "player_id"], name="value_rank"
    )
    return ranked.select("player_id", "value_rank", *output_columns)


def net_production(valuations: DataFrame) -> DataFrame:
    """Aggregate players and EPA gained and lost per team, using each player's first contract if it changed teams."""
    first_contracts = _first_contract_per_player(
        valuations, ["old_team", "new_team", "epa_total"]
    )
    team_changes = first_contracts.filter(F.col("old_team") != F.col("new_team"))
    unpivoted = team_changes.unpivot(
        "epa_total", ["new_team", "old_team"], "side", "team"
    )
    is_arrival = F.col("side") == "new_team"
    return (
        unpivoted.filter(F.col("team") != "")
        .groupBy("team")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
            sum_or_zero(F.when(is_arrival, F.col("epa_total"))).alias("epa_gained"),
            sum_or_zero(F.when(~is_arrival, F.col("epa_total"))).alias("epa_lost"),
        )
        .withColumn("net_epa", F.col("epa_gained") - F.col("epa_lost"))
    )


def metric_quartiles(valuations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the metric's quartiles per position, using mergeable sketches with rank error ``1 / accuracy``."""
    return (
        valuations.filter(F.col("value_metric").isNotNull())
        .groupBy("position")
        .agg(
            F.count("*").alias("contract_count"),
            F.percentile_approx("value_metric", [0.25, 0.5, 0.75], accuracy).alias(
                "edges"
            ),
        )
        .select(
            "position", "contract_count", F.posexplode("edges").alias("place", "edge")
        )
        .select(
            "position", (F.col("place") + 1).alias("quarter"), "contract_count", "edge"
        )
    )


def tier_confidence_intervals(intervals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Assign paid players a tier at their EPA per play and at both interval bounds; ``is_firm`` if the bounds agree."""
    epa_columns = {
        "value_tier": "epa_per_play",
        "lowest_tier": "epa_low",
        "highest_tier": "epa_high",
    }
    tiers = {
        name: right_closed_bin(F.col(epa) / F.col("aav"), TIER_EDGES, TIERS)
        for name, epa in epa_columns.items()
    }
    return (
        intervals.join(paid_players(contracts), "player_id")
        .withColumns(tiers)
        .withColumn("is_firm", F.col("lowest_tier") == F.col("highest_tier"))
    )


def projected_ranking(forecasts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rank paid players by their forecast EPA per play per million of AAV."""
    projections = (
        forecasts.join(paid_players(contracts), "player_id")
        .withColumn("projected_metric", F.col("predicted_epa_per_play") / F.col("aav"))
        .withColumn(
            "projected_tier",
            right_closed_bin(F.col("projected_metric"), TIER_EDGES, TIERS),
        )
    )
    ranked = number_rows(
        projections, [F.desc("projected_metric"), "player_id"], name="value_rank"
    )
    return ranked.select("value_rank", *projections.columns)


def paid_players(contracts: DataFrame) -> DataFrame:
    """Return the ``player_id`` and ``aav`` of stored contracts with a positive AAV."""
    return contracts.filter(nan_to_null("aav") > 0).select("player_id", "aav")


def _first_contract_per_player(
    valuations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    contracts_with_id = valuations.filter(is_filled("player_id")).select(
        "player_id", *columns, *CONTRACT_ORDER
    )
    return first_per_key(contracts_with_id, ["player_id"], CONTRACT_ORDER).drop(
        *CONTRACT_ORDER
    )
