"""Play-level analytics beyond season averages: rolling form, quantiles, confidence intervals and EPA attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from valuelink.functions.numbers import sum_or_zero
from valuelink.functions.text import is_filled, name_key, non_empty_key
from valuelink.operators.backfitting import fit_additive_effects
from valuelink.operators.bootstrap import bootstrap_mean_intervals
from valuelink.operators.lookup import Lookup
from valuelink.operators.range_join import join_within_days
from valuelink.operators.ranking import with_lookback
from valuelink.operators.rollup import rollup_with_total
from valuelink.plans.contracts import SIGNING_COLUMNS
from valuelink.plans.efficiency import (
    PLAY_KEY,
    ROLE_ID_COLUMNS,
    get_distinct_scored_plays,
    explode_players,
    compute_primary_role_epa,
    explode_roles,
    filter_scrimmage_plays,
)
from valuelink.plans.valuation import QUALIFYING_PLAYS
from valuelink.session import checkpoint, checkpoint_with_metrics


def compute_rolling_form(plays_df: DataFrame, window_size: int = 100) -> DataFrame:
    """Compute the rolling mean EPA and success rate over the last ``window_size`` plays per player and role."""

    def add_rolling_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Rolling counts are differences of running counts. EPA is summed per frame, as subtracting doubles loses precision.
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_df = df.withColumns(
            {
                "recent_plays": F.least(
                    F.row_number().over(window), F.lit(window_size)
                ),
                "recent_total": F.sum("epa").over(
                    window.rowsBetween(1 - window_size, Window.currentRow)
                ),
                "successes": F.count_if(F.col("epa") > 0).over(running_window),
            }
        )
        return running_df.withColumn(
            "successes",
            F.col("successes") - F.lag("successes", window_size, 0).over(window),
        )

    order_by = ["game_date", *PLAY_KEY]
    role_plays_df = explode_roles(
        get_distinct_scored_plays(plays_df, ["game_date", *ROLE_ID_COLUMNS.values()]),
        [*order_by, "epa"],
    )
    return with_lookback(
        role_plays_df, ["player_id", "role"], order_by, window_size, add_rolling_metrics
    ).select(
        *PLAY_KEY,
        "role",
        "player_id",
        "recent_plays",
        (F.col("recent_total") / F.col("recent_plays")).alias("recent_epa"),
        (F.col("successes") / F.col("recent_plays")).alias("recent_success_rate"),
    )


def compute_form_at_signing(
    signings_df: DataFrame,
    weekly_df: DataFrame,
    plays_df: DataFrame,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute the player's play count and mean EPA, across all roles, in the ``lookback_days`` before each signing.

    Plays are pre-aggregated, so even a high-volume player contributes only one row per day to the range join.
    """
    player_ids_df = (
        weekly_df.filter(is_filled("player_id"))
        .select("player_display_name", "player_id")
        .distinct()
        .withColumn("name_key", non_empty_key("player_display_name"))
        .groupBy("name_key")
        .agg(F.min("player_id").alias("player_id"))
    )
    resolved_df, date_range = checkpoint_with_metrics(
        Lookup(player_ids_df).attach(
            signings_df.select(
                *SIGNING_COLUMNS, name_key("player_name").alias("name_key")
            ),
            "name_key",
        ),
        first=F.min("signed_date"),
        last=F.max("signed_date"),
    )
    if date_range["first"]:
        plays_df = plays_df.filter(
            F.col("game_date").between(
                date_range["first"] - timedelta(lookback_days), date_range["last"]
            )
        )
    daily_df = (
        explode_players(plays_df, ["game_date"])
        .groupBy("player_id", "game_date")
        .agg(F.count("*").alias("plays"), F.sum("epa").alias("epa_total"))
    )
    signing_dates_df = resolved_df.select("player_id", "signed_date").distinct()
    form_lookup = Lookup(
        join_within_days(
            daily_df,
            signing_dates_df,
            "player_id",
            "game_date",
            "signed_date",
            (1, lookback_days),
        )
        .groupBy("player_id", "signed_date")
        .agg(
            F.sum("plays").alias("plays"),
            (F.sum("epa_total") / F.sum("plays")).alias("epa_per_play"),
        )
    )
    return form_lookup.attach(resolved_df, ["player_id", "signed_date"]).select(
        *SIGNING_COLUMNS,
        "player_id",
        F.coalesce("plays", F.lit(0)).alias("plays"),
        "epa_per_play",
    )


def compute_epa_quantiles(
    plays_df: DataFrame, min_plays: int = QUALIFYING_PLAYS, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th EPA percentiles per player and role, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx("epa", [0.1, 0.5, 0.9], accuracy)
    return (
        explode_roles(
            filter_scrimmage_plays(plays_df).filter(F.col("epa").isNotNull()), ["epa"]
        )
        .groupBy("player_id", "role")
        .agg(
            F.count("*").alias("plays"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["epa_p10", "epa_p50", "epa_p90"])
            ),
        )
        .filter(F.col("plays") >= min_plays)
    )


def bootstrap_epa_intervals(
    plays_df: DataFrame,
    season: int,
    min_plays: int = QUALIFYING_PLAYS,
    num_resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each qualifying player's EPA per play in their primary role."""
    players_df = checkpoint(
        compute_primary_role_epa(plays_df, season).filter(F.col("plays") >= min_plays)
    )
    group_key = F.struct("player_id", "role").alias("who")
    epa_df = explode_roles(
        filter_scrimmage_plays(plays_df, season).filter(F.col("epa").isNotNull()),
        ["epa"],
    ).select(group_key, "epa")
    group_sizes_df = players_df.select(group_key, F.col("plays").alias("rows"))
    intervals_df = bootstrap_mean_intervals(
        epa_df, group_sizes_df, "who", "epa", 0.9, num_resamples, seed
    )
    return players_df.select("player_id", "role", "plays", "epa_per_play").join(
        intervals_df.select(
            "who.player_id",
            F.col("low").alias("epa_low"),
            F.col("high").alias("epa_high"),
        ),
        "player_id",
    )


def fit_passing_effects(
    plays_df: DataFrame, season: int, shrinkage: float = 20, num_iterations: int = 10
) -> DataFrame:
    """Fit additive passer, receiver and defence effects to passing EPA. Effects from few plays shrink towards 0."""
    factors = {
        "passer": ROLE_ID_COLUMNS["passer"],
        "receiver": ROLE_ID_COLUMNS["receiver"],
        "defence": "defteam",
    }
    passes_df = get_distinct_scored_plays(
        plays_df.filter(F.col("play_type") == "pass"), list(factors.values()), season
    ).dropna()
    return fit_additive_effects(
        passes_df, factors, "epa", shrinkage, num_iterations
    ).toDF("role", "entity_id", "plays", "effect")


def estimate_distinct_players(plays_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct player counts per team and season, per season, and overall.

    One HyperLogLog sketch is built per team and season, then rolled up. The standard error is under 1% at the
    default precision.
    """
    team_sketches_df = (
        explode_roles(
            plays_df.filter(F.col("posteam").isNotNull()), ["season", "posteam"]
        ).groupBy("season", "posteam")
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg(F.xxhash64("player_id"), precision).alias("sketch"),
        )
    )
    grain = (
        F.when(F.col("season").isNull(), "history")
        .when(F.col("posteam").isNull(), "season")
        .otherwise("team")
    )
    totals_df = rollup_with_total(
        team_sketches_df,
        ["season", "posteam"],
        sum_or_zero("mentions").alias("mention_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("player_estimate"),
    )
    labelled_df = totals_df.select(grain.alias("grain"), "*").withColumnRenamed(
        "posteam", "team"
    )
    return labelled_df.fillna({"season": 0, "team": "ALL"})
