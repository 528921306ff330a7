"""Spark session setup and checkpoint helpers that let intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("valuelink").config(
        map=SESSION_OPTIONS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", "")
    current_dir = sc.getCheckpointDir()
    is_local = sc.master == "local" or sc.master.startswith("local[")
    if (
        not configured_dir
        and not is_local
        and urlparse(current_dir or "").scheme in ("", "file")
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if current_dir and current_dir.rpartition("/")[0].endswith(
        urlparse(configured_dir).path.rstrip("/")
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="valuelink-"))
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(rows: DataFrame, key: str) -> DataFrame:
    """Distribute compute-heavy rows across all shuffle partitions, regardless of data size.

    The key is hashed explicitly because Spark optimizes away a repartition on the preceding aggregation's key.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), F.xxhash64(key))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` as Parquet in the checkpoint directory; return the reloaded DataFrame and aggregate metrics.

    Use this instead of ``checkpoint`` for iterative self-joins. A checkpoint preserves Spark's size estimate,
    which each self-join squares until query planning stalls. Reading from files resets it to the actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = scratch_path(spark, "step")
    rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def store_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write ``rows`` with ``materialize_with_metrics`` and return the reloaded DataFrame and its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
