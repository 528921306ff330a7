"""The job that maintains the identity registry."""

from pyspark.sql import DataFrame

from valuelink.jobs.extract import extract_transactions
from valuelink.plans.identities import REGISTRY_SCHEMA, build_registry
from valuelink.sources.inputs import Inputs
from valuelink.sources.tables import SnapshotTable


def update_registry(inputs: Inputs, output: str, threshold: int) -> DataFrame:
    """Update the registry in ``<output>/identities`` from all sources and review decisions, and return it."""
    table = SnapshotTable(inputs.spark, f"{output}/identities", REGISTRY_SCHEMA)
    transactions = extract_transactions(inputs)
    table.replace(
        build_registry(
            inputs.weekly,
            transactions,
            inputs.sheet,
            inputs.reviews,
            table.read(),
            threshold,
        )
    )
    return table.read()
