"""Data quality checks on the feed, the sheet and the stored fact tables. Each returns its findings as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.functions.numbers import nan_to_null, sum_or_zero
from valuelink.functions.text import normalise_sheet_name, matching_labels
from valuelink.operators.lookup import Lookup
from valuelink.session import checkpoint

# Maximum difference between a line's AAV and its total value divided by contract years, in millions.
AAV_TOLERANCE = 0.01

# Maximum difference between a stored and a recomputed metric, since stored values are rounded.
METRIC_TOLERANCE = 0.00001


def audit_feed_coverage(parsed_df: DataFrame) -> DataFrame:
    """Return daily page and transaction counts over the feed's date range, including days with no pages."""
    transaction_count = F.aggregate(
        "players",
        F.lit(0),
        lambda acc, player: acc
        + F.coalesce(F.array_size(player["transactions"]), F.lit(0)),
    )
    daily_df = checkpoint(
        parsed_df.groupBy("feed_date").agg(
            F.count("*").alias("page_count"),
            F.count_if("unpublished").alias("unpublished_pages"),
            F.count("unreadable_body").alias("unreadable_pages"),
            F.count_if(F.datediff("fetched_at", "feed_date") > 1).alias("late_pages"),
            sum_or_zero(transaction_count).alias("transaction_count"),
        )
    )
    calendar_df = daily_df.agg(
        F.sequence(F.min("feed_date"), F.max("feed_date")).alias("days")
    )
    return (
        calendar_df.select(F.explode("days").alias("feed_date"))
        .join(daily_df, "feed_date", "left")
        .fillna(0)
    )


def audit_sheet(sheet_df: DataFrame, signings_df: DataFrame) -> DataFrame:
    """Return one row per sheet line and problem that would cause a missing, duplicated or incorrect contract."""
    signed_names_df = signings_df.select(
        normalise_sheet_name("player_name").alias("join_key"),
        F.lit(True).alias("signed"),
    ).distinct()
    name_lookup = Lookup(
        sheet_df.groupBy("join_key")
        .agg(F.count("*").alias("lines"))
        .join(signed_names_df, "join_key", "left")
    )
    has_name = F.coalesce(F.col("join_key") != "", F.lit(False))
    aav = F.col("aav_m")
    years = F.col("contract_years")
    problem_conditions = {
        "no_name": ~has_name,
        "repeated_name": has_name & (F.col("lines") > 1),
        "no_signing": has_name & F.col("signed").isNull(),
        "no_aav": aav.isNull(),
        "aav_not_positive": aav <= 0,
        "aav_mismatch": (years > 0)
        & (F.abs(aav - F.try_divide("total_value_m", years)) > AAV_TOLERANCE),
    }
    problem = F.explode(matching_labels(problem_conditions)).alias("problem")
    return name_lookup.attach(sheet_df, "join_key").select("line_no", problem)


def audit_metrics(contracts_df: DataFrame, performance_df: DataFrame) -> DataFrame:
    """Return contracts whose stored metric is ``missing``, ``unfounded`` or ``stale`` given the stored performance."""
    stored = F.col("stored_metric")
    expected = F.col("expected_metric")
    problem = (
        F.when(stored.isNull() & expected.isNotNull(), "missing")
        .when(stored.isNotNull() & expected.isNull(), "unfounded")
        .when(
            (stored != expected) & (F.abs(stored - expected) > METRIC_TOLERANCE),
            "stale",
        )
    )
    return (
        contracts_df.join(performance_df, "player_id", "left")
        .withColumns(
            {
                "stored_metric": nan_to_null("value_metric"),
                "expected_metric": nan_to_null(F.try_divide("epa_per_play", "aav")),
            }
        )
        .select("player_id", problem.alias("problem"), stored, expected)
        .filter(F.col("problem").isNotNull())
    )
