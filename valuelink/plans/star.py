"""Build and validate the load batches for a star schema refresh, and report the changes they would make.

A batch has its target table's columns plus ``reasons``, an array of rejection reasons that is empty for valid rows.
Valid rows are unique by ``player_id``.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuelink.functions.dates import month_number
from valuelink.functions.numbers import (
    nan_to_null,
    row_total,
    sum_or_zero,
    field_to_column,
)
from valuelink.functions.text import normalise_sheet_name, is_filled, matching_labels
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import first_per_key
from valuelink.operators.upsert import STORED_DECIMALS, conform
from valuelink.plans.contracts import CONTRACT_ORDER
from valuelink.plans.statistics import stats_order_columns
from valuelink.plans.valuation import with_value
from valuelink.schemas import (
    DIM_PLAYERS,
    FACT_CONTRACTS,
    FACT_PERFORMANCE,
    STAR_SCHEMAS,
    numeric_fields,
    quoted,
    require_columns,
)
from valuelink.sources.sheet import TERMS

# String length limits per table, as column -> (maximum length, rejection reason).
LENGTH_LIMITS = {
    "dim_players": {
        "position": (10, "position_too_long"),
        "team_2025": (10, "team_too_long"),
    },
    "fact_performance": {},
    "fact_contracts": {
        "new_team": (10, "team_too_long"),
        "value_tier": (20, "tier_too_long"),
    },
}

# Substrings that identify the touchdown and fantasy point columns in the statistics table.
TOUCHDOWN_PATTERN = "touchdown"
POINTS_PATTERN = "fantasy_points"

_SOURCE_COLUMN = f"{TOUCHDOWN_PATTERN}|{POINTS_PATTERN}"


def select_load_columns(stats: DataFrame) -> DataFrame:
    """Select only the statistics columns that the load batches need."""
    load_columns = {
        *stats_order_columns(stats),
        *DIM_PLAYERS.names,
        *FACT_PERFORMANCE.names,
    }
    selected = (
        name
        for name in stats.columns
        if name in load_columns or re.search(_SOURCE_COLUMN, name.lower())
    )
    return stats.select(*map(quoted, selected))


def build_player_id_lookup(dimension: DataFrame) -> Lookup:
    """Build a reusable lookup of the dimension's player ids for foreign key checks on fact batches."""
    return Lookup(dimension.select("player_id", F.lit(True).alias("known")).distinct())


def build_load_batches(
    dimension: DataFrame, stats: DataFrame, valuations: DataFrame
) -> dict[str, DataFrame]:
    """Build the three batches in load order, validating facts against the post-upsert state of ``dimension``.

    A player's dimension and performance rows come from the same statistics row, so a single shuffle on ``player_id``
    both selects that row and checks whether the player already exists.
    """
    schema = StructType([*DIM_PLAYERS, *FACT_PERFORMANCE[1:]])
    incoming = _conform_with_row_priority(
        _with_totals(_with_player_columns(stats), TOUCHDOWN_PATTERN), schema
    )
    rows = incoming.unionByName(dimension.select("player_id"), allowMissingColumns=True)
    deduplicated = rows.groupBy("player_id").agg(
        F.min_by(F.struct(*schema.names[1:]), "order").alias("row"),
        F.bool_or(F.isnull("order")).alias("stored"),
    )
    is_valid = F.col("offered") & (
        F.size(matching_labels(_length_violations("dim_players"))) == 0
    )
    flagged = deduplicated.select(
        "player_id", "row.*", "stored", F.isnotnull("row").alias("offered")
    )
    is_known = F.when(F.col("stored") | is_valid, True)
    player_lookup = Lookup(
        flagged.withColumn("known", is_known), joined=["player_id", "known"]
    )
    staged = player_lookup.stored.filter("offered")
    performance = staged.select(*FACT_PERFORMANCE.names, "known")
    return {
        "dim_players": _with_rejection_reasons(
            staged.select(*DIM_PLAYERS.names), "dim_players"
        ),
        "fact_performance": _with_rejection_reasons(
            performance, "fact_performance", unknown_player=F.isnull("known")
        ),
        "fact_contracts": build_contract_batch(valuations, player_lookup),
    }


def player_batch(stats: DataFrame) -> DataFrame:
    """Build one dimension row per player. If the selected row is invalid, there is no fallback to another row."""
    return _with_rejection_reasons(
        deduplicate_by_most_plays(_with_player_columns(stats), DIM_PLAYERS),
        "dim_players",
    )


def build_performance_batch(
    stats: DataFrame,
    dimension: DataFrame | Lookup,
    touchdown_pattern: str = TOUCHDOWN_PATTERN,
) -> DataFrame:
    """Build one performance row per player.

    ``touchdowns`` sums the columns whose name contains ``touchdown_pattern``, and ``fantasy_pts`` is the first
    column whose name contains ``fantasy_points``.
    """
    totals = _with_totals(stats, touchdown_pattern)
    return _with_rejection_reasons(
        deduplicate_by_most_plays(totals, FACT_PERFORMANCE),
        "fact_performance",
        dimension,
    )


def build_contract_batch(
    valuations: DataFrame, dimension: DataFrame | Lookup
) -> DataFrame:
    """Return each player's earliest valid contract (terms optional) and all invalid ones, with ``contract_order``."""
    require_columns(valuations, ["player_id"], "the valued contracts table")
    renames = {"total_value_m": "total_value", "aav_m": "aav"}
    contracts = valuations.filter(is_filled("player_id")).withColumnsRenamed(renames)
    if "signed_date" in valuations.columns:
        contracts = contracts.withColumn("signing_month", month_number("signed_date"))
    # Contracts from outside the feed have no feed_order, so order them by their column values.
    order = (
        CONTRACT_ORDER
        if "feed_order" in valuations.columns
        else ("signed_date", *FACT_CONTRACTS.names)
    )
    keyed = contracts.withColumn(
        "contract_order",
        F.struct(*(name for name in order if name in contracts.columns)),
    )
    validated = _with_rejection_reasons(
        conform(keyed, FACT_CONTRACTS, keep=["contract_order"]),
        "fact_contracts",
        dimension,
    )
    # Give each invalid row its own deduplication key, so it is still reported and never replaces a valid row.
    grouped = validated.withColumn(
        "fault", F.when(F.size("reasons") > 0, F.col("contract_order"))
    )
    return first_per_key(grouped, ["player_id", "fault"], ["contract_order"]).drop(
        "fault"
    )


def build_batch_from_stored(
    stored: DataFrame, table: str, dimension: Lookup | None = None
) -> DataFrame:
    """Convert a stored table to a batch for another store. NaN becomes null; all other values are unchanged."""
    rows = stored.select(
        *(field_to_column(field).alias(field.name) for field in STAR_SCHEMAS[table])
    )
    duplicates = Lookup(
        rows.groupBy("player_id")
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    violations = {
        "missing_key": F.col("player_id").isNull(),
        "repeated_key": F.col("repeated"),
    }
    return _with_rejection_reasons(
        duplicates.attach(rows, "player_id"), table, dimension, **violations
    ).drop("repeated")


def reprice_contracts(tables: dict[str, DataFrame], sheet: DataFrame) -> DataFrame:
    """Revalue the stored contracts that match the sheet on full name, using the first matching line's terms."""
    terms = sheet.filter(F.col("join_key") != "").select("join_key", "line_no", *TERMS)
    players = tables["dim_players"].select(
        "player_id", normalise_sheet_name("full_name").alias("join_key")
    )
    epa_rates = tables["fact_performance"].select(
        "player_id", nan_to_null("epa_per_play").alias("epa_per_play")
    )
    valuations = with_value(
        Lookup(first_per_key(terms, ["join_key"], ["line_no"]))
        .attach(players, "join_key", "inner")
        .join(
            tables["fact_contracts"].select("player_id", "new_team", "signing_month"),
            "player_id",
        )
        .join(epa_rates, "player_id", "left")
    )
    source_columns = {
        "total_value": "total_value_m",
        "aav": "aav_m",
        "value_metric": "value_metric",
    }
    scale = 10**STORED_DECIMALS
    rounded = {
        name: F.rint(F.col(source) * scale) / scale
        for name, source in source_columns.items()
    }
    return valuations.withColumns(rounded).to(FACT_CONTRACTS)


def skipped_contracts(valuations: DataFrame) -> DataFrame:
    """Return the contracts excluded from the batches, with a ``reason`` of ``unmatched`` or ``blank_id``."""
    reason = F.when(F.col("player_id").isNull(), "unmatched").otherwise("blank_id")
    return valuations.filter(~is_filled("player_id")).withColumn("reason", reason)


def deduplicate_by_most_plays(stats: DataFrame, schema: StructType) -> DataFrame:
    """Keep the first row with the most plays per trimmed id, conformed to ``schema``. Blank ids are dropped."""
    return first_per_key(
        _conform_with_row_priority(stats, schema), ["player_id"], ["order"]
    ).drop("order")


def accepted_rows(batch: DataFrame) -> DataFrame:
    """Return the rows of a batch that passed validation."""
    return batch.filter(F.size("reasons") == 0).drop("reasons")


def rejected_rows(batch: DataFrame, table: str) -> DataFrame:
    """Return one record per rejected row and reason, with the original row as JSON."""
    return batch.select(
        F.lit(table).alias("table_name"),
        "player_id",
        F.explode("reasons").alias("reason"),
        F.to_json(F.struct(*STAR_SCHEMAS[table].names)).alias("row_json"),
    )


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Count each stored table's rows with null keys, duplicate keys, unknown players and length violations.

    All tables are aggregated by player id in a single shuffle.
    """

    def flag_rows(table: str) -> DataFrame:
        too_long = reduce(or_, _length_violations(table).values(), F.lit(False))
        return tables[table].select(
            "player_id", F.lit(table).alias("table"), too_long.alias("too_long")
        )

    has_key = F.col("player_id").isNotNull()
    counts, summaries = [], []
    for table in tables:
        in_table = F.col("table") == table
        row_count = F.col(table)
        counts += [
            F.count_if(in_table).alias(table),
            F.count_if(in_table & F.col("too_long")).alias(f"{table}_too_long"),
        ]
        metrics = {
            "row_count": row_count,
            "missing_keys": F.when(~has_key, row_count),
            "repeated_keys": F.when(has_key & (row_count > 1), row_count),
            "unknown_players": F.when(has_key & (F.col("dim_players") == 0), row_count),
            "texts_too_long": F.col(f"{table}_too_long"),
        }
        totals = (sum_or_zero(metric).alias(name) for name, metric in metrics.items())
        summaries.append(F.struct(F.lit(table).alias("table_name"), *totals))
    per_player = (
        reduce(DataFrame.union, map(flag_rows, tables))
        .groupBy("player_id")
        .agg(*counts)
    )
    return per_player.agg(F.array(*summaries).alias("tables")).select(
        F.inline("tables")
    )


def join_star_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Left join both fact tables to the dimension, returning one row per player."""
    return reduce(
        lambda players, fact: players.join(fact, "player_id", "left"),
        (tables[table] for table in STAR_SCHEMAS),
    )


def dimension_changes(stored: DataFrame, players: DataFrame) -> DataFrame:
    """Classify each id as ``inserted``, ``updated``, ``unchanged`` or ``retained`` by an upsert of ``players``."""
    attributes = DIM_PLAYERS.names[1:]
    old = stored.select("player_id", F.struct(*attributes).alias("old"))
    new = players.select("player_id", F.struct(*attributes).alias("new"))
    changed_columns = matching_labels(
        {
            name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
            for name in attributes
        }
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "retained")
        .when(F.size(changed_columns) > 0, "updated")
        .otherwise("unchanged")
    )
    return old.join(new, "player_id", "full").select(
        "player_id",
        change_type.alias("change_type"),
        F.when(change_type == "updated", F.array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    )


def tier_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the players in the refreshed contract fact table by old and new tier."""
    tier = F.coalesce("value_tier", F.lit("unvalued"))
    return (
        after.select("player_id", tier.alias("new_tier"))
        .join(before.select("player_id", tier.alias("old_tier")), "player_id", "left")
        .groupBy(F.coalesce("old_tier", F.lit("absent")).alias("old_tier"), "new_tier")
        .agg(F.count("*").alias("player_count"))
    )


def _with_player_columns(stats: DataFrame) -> DataFrame:
    require_columns(stats, ["player_id", "player_name"], "the statistics table")
    sources = {"full_name": "player_name", "team_2025": "recent_team"}
    return stats.withColumns(
        {
            name: F.col(source)
            for name, source in sources.items()
            if source in stats.columns
        }
    )


def _with_totals(stats: DataFrame, touchdown_pattern: str) -> DataFrame:
    require_columns(stats, ["player_id"], "the statistics table")

    def find_numeric_columns(pattern: str) -> list[Column]:
        return [
            field_to_column(field)
            for field in numeric_fields(stats)
            if pattern in field.name.lower()
        ]

    points = next(iter(find_numeric_columns(POINTS_PATTERN)), F.lit(None)).cast(
        "double"
    )
    touchdowns = row_total(find_numeric_columns(touchdown_pattern))
    return stats.withColumns(
        {"touchdowns": touchdowns, "fantasy_pts": F.bround(points, 2)}
    )


def _conform_with_row_priority(stats: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to ``schema``, add the ``order`` sort key for deduplication, and drop rows without an id."""
    plays_desc = (
        [F.col("plays").isNull(), -F.col("plays")] if "plays" in stats.columns else []
    )
    rows = conform(
        stats.withColumn("order", F.struct(*plays_desc, *stats_order_columns(stats))),
        schema,
        keep=["order"],
    )
    return rows.dropna(subset=["player_id"])


def _length_violations(table: str) -> dict[str, Column]:
    return {
        reason: F.length(name) > limit
        for name, (limit, reason) in LENGTH_LIMITS[table].items()
    }


def _with_rejection_reasons(
    rows: DataFrame,
    table: str,
    dimension: DataFrame | Lookup | None = None,
    **violations: Column,
) -> DataFrame:
    violations |= _length_violations(table)
    if dimension is not None:
        player_lookup = (
            dimension
            if isinstance(dimension, Lookup)
            else build_player_id_lookup(dimension)
        )
        rows = player_lookup.attach(rows, "player_id")
        violations["unknown_player"] = F.col("known").isNull()
    return rows.withColumn("reasons", matching_labels(violations)).drop("known")
