"""Shared pytest fixtures."""

import tempfile
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.league import make_edge_case_league, write_tables
from valuelink.session import build_session
from valuelink.sources.inputs import Inputs

# Force ASCII to verify that results do not depend on a UTF-8 locale, which clusters often lack.
JVM_OPTIONS = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def make_inputs(spark, tmp_path) -> Callable[..., Inputs]:
    """Return a factory that writes the given rows as input tables. Omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tempfile.mkdtemp(dir=tmp_path), **tables)
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_league())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
