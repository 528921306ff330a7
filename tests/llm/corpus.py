"""Synthetic texts and table helpers for the corpus operator tests."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiouéü", ["", "n", "ra", "lo", "sch"])
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Two WORDS",
    "  ÉCOLE İstanbul ΟΔΟΣ straße\xa0nbsp\x1cfs\x85nel \0 nul ",
    "it's they'RE 12345 \U0001f600\U0001f3fd 漢字かな é </s> <s>",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
]

# Disable broadcast joins to match the join strategy used at full scale.
NO_BROADCAST_CONF = {
    "spark.valuelink.maxBroadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text by sampling ``VOCABULARY`` with Zipf-like weights, so earlier words are more frequent."""
    return " ".join(
        rng.choices(
            VOCABULARY,
            [1 / rank for rank in range(3, len(VOCABULARY) + 3)],
            k=num_words,
        )
    )


def make_df(rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with multiple partitions from the given rows."""
    return (
        SparkSession.active()
        .createDataFrame(_to_arrow_table(rows, schema_ddl))
        .repartition(3)
    )


def make_documents(texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``id_col`` ascending with nulls last."""
    return df.toArrow().sort_by(id_col).to_pylist()


def write_table(
    input_dir: Path, table_name: str, rows: list[tuple], schema_ddl: str
) -> str:
    """Write rows as a Parquet input table and return its directory."""
    pq.write_table(
        _to_arrow_table(rows, schema_ddl), input_dir / f"{table_name}.parquet"
    )
    return str(input_dir)


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet input table as a list of dicts."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def _to_arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
