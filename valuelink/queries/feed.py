"""Queries over the transaction feed and the financials sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.jobs.backfill import backfill_contracts, backfill_transactions
from valuelink.jobs.extract import extract_contracts, extract_signings
from valuelink.jobs.rosters import rebuild_rosters
from valuelink.plans import audits, contracts
from valuelink.session import checkpoint, scratch_path
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.feed import parse_pages
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.sheet import read_sheet


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole feed to a flat table partitioned by month, and read it back."""
    return (
        backfill_transactions(Inputs(spark, data_dir), scratch_path(spark, "history"))
        .read()
        .drop("month_start")
    )


def monthly_signings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct signings for the configured month."""
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    return extract_signings(
        Inputs(spark, data_dir), settings.signing_month, quarantine
    ).select(*contracts.SIGNING_COLUMNS)


def monthly_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the configured month's signings joined with contract terms from the sheet."""
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    contracts_df, _ = extract_contracts(
        Inputs(spark, data_dir), settings.signing_month, quarantine
    )
    return contracts_df.select(*contracts.CONTRACT_COLUMNS)


def preview_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the configured month's first ten contracts in feed order."""
    inputs = Inputs(spark, data_dir)
    signings = extract_signings(inputs, settings.signing_month)
    return contracts.get_first_contracts(contracts.attach_terms(signings, inputs.sheet))


def financial_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count contracts with and without an AAV, once with the sheet and once as if it were missing."""
    inputs = Inputs(spark, data_dir)
    signings = checkpoint(extract_signings(inputs, settings.signing_month))
    with_sheet, without_sheet = (
        contracts.compute_aav_coverage(contracts.attach_terms(signings, sheet)).select(
            F.lit(has_sheet).alias("has_sheet"), "*"
        )
        for has_sheet, sheet in ((True, inputs.sheet), (False, read_sheet(spark, None)))
    )
    return with_sheet.union(without_sheet)


def backfill_monthly_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill contracts for every month in the feed, and summarise the written rows by month."""
    table = backfill_contracts(Inputs(spark, data_dir), scratch_path(spark, "history"))
    return (
        table.read()
        .groupBy("month_start")
        .agg(
            F.count_distinct(*contracts.SIGNING_COLUMNS).alias("signing_count"),
            F.count("*").alias("contract_count"),
            F.count("aav_m").alias("with_aav"),
            F.sum("aav_m").alias("aav_sum"),
        )
    )


def replay_rosters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily player and arrival counts by team and status, including free agents."""
    return rebuild_rosters(
        Inputs(spark, data_dir), output or scratch_path(spark, "rosters")
    )


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unpublished, unreadable and late feed pages by day."""
    return audits.audit_feed_coverage(parse_pages(Inputs(spark, data_dir).pages()))


def audit_financials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report sheet lines that would cause missing, duplicate or incorrect contracts."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_sheet(
        inputs.sheet, extract_signings(inputs, settings.signing_month)
    )
