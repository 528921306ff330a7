"""Reports on the stored star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from valuelink.jobs.checks import check_stored_metrics, row_counts
from valuelink.plans import market
from valuelink.plans.form import bootstrap_epa_intervals
from valuelink.plans.star import constraint_report
from valuelink.plans.valuation import tier_confidence_intervals
from valuelink.schemas import STAR_SCHEMAS
from valuelink.settings import DEFAULTS
from valuelink.sources.inputs import Inputs


def top_value_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-value contracts at each position."""
    inputs = Inputs(spark, data_dir)
    return market.top_contracts_by_position(
        inputs.stored("dim_players"), inputs.stored("fact_contracts")
    )


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and the EPA it bought, by team and position, with team subtotals and a league total."""
    return market.spending(*map(Inputs(spark, data_dir).stored, STAR_SCHEMAS))


def production_per_dollar(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season
) -> DataFrame:
    """Value contracts by total EPA across all roles per million dollars."""
    inputs = Inputs(spark, data_dir)
    return market.production_per_million(
        inputs.plays, inputs.stored("fact_contracts"), season
    )


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid player's efficiency and pay percentiles within their position to find underpaid players."""
    return market.position_percentiles(
        *map(Inputs(spark, data_dir).stored, STAR_SCHEMAS)
    )


def comparable_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's five nearest paid players by performance at the same position, with their pay."""
    return market.find_comparable_players(
        *map(Inputs(spark, data_dir).stored, STAR_SCHEMAS)
    )


def best_signings_within_budget(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Select the contracts that maximise total EPA for each budget (in millions), with at most one per position."""
    return market.optimize_contracts_for_budgets(
        *map(Inputs(spark, data_dir).stored, STAR_SCHEMAS), budgets
    )


def tier_confidence(
    spark: SparkSession, data_dir: str, season: int = DEFAULTS.season, seed: int = 0
) -> DataFrame:
    """Report whether each qualifying player's tier is stable across the 90% confidence interval of EPA per play."""
    inputs = Inputs(spark, data_dir)
    return tier_confidence_intervals(
        bootstrap_epa_intervals(inputs.plays, season, seed=seed),
        inputs.stored("fact_contracts"),
    )


def check_metric_invariant(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report contracts whose stored metric is missing, lacks inputs or is stale. If ``strict``, a missing one fails."""
    inputs = Inputs(spark, data_dir)
    return check_stored_metrics(
        inputs.stored("fact_contracts"), inputs.stored("fact_performance"), strict
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that violate primary key, foreign key or length constraints."""
    inputs = Inputs(spark, data_dir)
    return constraint_report({table: inputs.stored(table) for table in STAR_SCHEMAS})


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table."""
    inputs = Inputs(spark, data_dir)
    return row_counts({table: inputs.stored(table) for table in STAR_SCHEMAS})
