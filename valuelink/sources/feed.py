"""Read and parse the transaction feed: one JSON object per page, stored in Parquet or date-partitioned files."""

import uuid
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from valuelink.functions.dates import in_month
from valuelink.schemas import FEED_PAGES, STRING, columns
from valuelink.sources.folders import Folder
from valuelink.sources.parquet import empty_table, read_parquet

DAY_FOLDERS = "league"
PAGE_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Detect possible non-string leaf fields: an unquoted, non-null value, or a Unicode escape that could hide the key.
_NON_STRING_LEAF_PATTERN = r'"(?:name|position|transaction_code|alias)"\s*+:\s*+[^"n]'
_ESCAPED_LETTER_PATTERN = r"\\u00[5-7]"


def page_schema(leaf_type: DataType = STRING) -> StructType:
    """Return the schema of a page body. Any field may be missing or null, and extra fields are ignored."""
    team = columns(alias=leaf_type)
    transaction = columns(transaction_code=leaf_type, from_team=team, to_team=team)
    return columns(
        players=ArrayType(
            columns(
                name=leaf_type, position=leaf_type, transactions=ArrayType(transaction)
            )
        )
    )


def read_feed(spark: SparkSession, path: str, month: date | None = None) -> DataFrame:
    """Read feed pages, optionally filtered to one month.

    ``path`` is either a Parquet table of pages or a directory containing ``league/YYYY/MM/DD/*.json``.
    """
    if Folder(spark, path).contains(DAY_FOLDERS):
        return read_day_folders(spark, path, month)
    pages_df = read_parquet(spark, path, FEED_PAGES)
    return pages_df.filter(in_month("feed_date", month)) if month else pages_df


def read_day_folders(
    spark: SparkSession, path: str, month: date | None = None
) -> DataFrame:
    """Read date-partitioned page files, listing only ``month`` if given. Missing partitions are treated as empty."""
    subdir = f"{DAY_FOLDERS}/{month:%Y/%m}" if month else DAY_FOLDERS
    if not Folder(spark, path).contains(subdir):
        return empty_table(spark, FEED_PAGES)
    return files_as_pages(spark.read.text(f"{path}/{subdir}", **PAGE_READ_OPTIONS))


def files_as_pages(files_df: DataFrame) -> DataFrame:
    """Convert batch or streaming text read with ``PAGE_READ_OPTIONS`` to pages, taking ``feed_date`` from the path.

    The numeric suffix of the file name becomes ``doc_id`` and orders pages within a day. Files without one, such as
    ``transactions.json``, use a hash of the date and file name. Files outside date partitions are ignored.
    """
    date_path = F.regexp_extract(
        "_metadata.file_path", r"/(\d{4}/\d{2}/\d{2})/[^/]+$", 1
    )
    file_number = F.regexp_extract("_metadata.file_name", r"(\d+)\.json$", 1).try_cast(
        "bigint"
    )
    return files_df.select(
        F.coalesce(file_number, F.xxhash64(date_path, "_metadata.file_name")).alias(
            "doc_id"
        ),
        F.try_to_date(F.replace(date_path, F.lit("/"), F.lit("-"))).alias("feed_date"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("fetched_at"),
        F.col("value").alias("body"),
    ).filter(F.col("feed_date").isNotNull())


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page, replacing ``body`` with ``unpublished``, ``unreadable_body`` and ``players``.

    A null body is marked unpublished. A body that is not a single complete JSON object matching the schema is kept
    as ``unreadable_body`` and yields no players; partially parsed results are discarded.
    """
    # Spark stops parsing after the first JSON value. Wrapping the body in an envelope makes trailing text an error.
    # Random sentinels on both sides detect a body that closes the envelope or injects another one.
    sentinel = uuid.uuid4().hex
    schema = columns(bodies=ArrayType(page_schema().add("seal", STRING)), damage=STRING)
    sentinel_json = f'{{"seal": "{sentinel}"}}'
    envelope = F.concat(
        F.lit(f'{{"bodies": [{sentinel_json}, '),
        F.col("body"),
        F.lit(f", {sentinel_json}]}}"),
    )
    start_sentinel, payload, end_sentinel = (
        F.get("envelope.bodies", index) for index in range(3)
    )
    is_readable = (
        F.col("envelope.damage").isNull()
        & (start_sentinel["seal"] == sentinel)
        & (end_sentinel["seal"] == sentinel)
        & payload.isNotNull()
        & ~_has_leaf_of_wrong_type(F.col("body"))
    )
    return (
        pages_df.withColumn(
            "envelope", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("readable", F.coalesce(is_readable, F.lit(False)))
        .select(
            *(name for name in pages_df.columns if name != "body"),
            F.col("body").isNull().alias("unpublished"),
            F.when(~F.col("readable"), F.col("body")).alias("unreadable_body"),
            F.when(F.col("readable"), payload["players"]).alias("players"),
        )
    )


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that ``parse_pages`` could not parse, with their raw bodies."""
    return parsed_df.filter(F.col("unreadable_body").isNotNull()).select(
        "doc_id", "feed_date", F.col("unreadable_body").alias("body")
    )


def flatten_pages(parsed_df: DataFrame) -> DataFrame:
    """Return one row per transaction, with its position in the page. Missing and null strings become ``''``."""
    return filter_transactions(flatten_pages_outer(parsed_df))


def filter_transactions(flattened_df: DataFrame) -> DataFrame:
    """Filter the output of ``flatten_pages_outer`` to transaction rows."""
    return flattened_df.filter(F.col("txn_pos").isNotNull()).drop("unreadable_body")


def flatten_pages_outer(parsed_df: DataFrame) -> DataFrame:
    """Like ``flatten_pages``, but keep ``unreadable_body`` and a row for each page or player without transactions."""
    page_columns = ("doc_id", "feed_date", "unreadable_body")
    players_df = parsed_df.select(
        *page_columns, F.posexplode_outer("players").alias("player_pos", "player")
    )
    transactions_df = players_df.select(
        *page_columns,
        "player_pos",
        _text("player.name").alias("player_name"),
        _text("player.position").alias("position"),
        F.posexplode_outer("player.transactions").alias("txn_pos", "transaction"),
    )
    return transactions_df.select(
        "doc_id",
        "player_pos",
        "txn_pos",
        "feed_date",
        "player_name",
        "position",
        _text("transaction.transaction_code").alias("transaction_code"),
        _text("transaction.from_team.alias").alias("old_team"),
        _text("transaction.to_team.alias").alias("new_team"),
        "unreadable_body",
    )


def _text(field_path: str) -> Column:
    return F.coalesce(field_path, F.lit(""))


def _has_leaf_of_wrong_type(body: Column) -> Column:
    """Check for non-string leaf fields. Spark coerces these to strings, so suspect bodies are reparsed with variants.

    Only the variant types are used, because Spark decodes variant text with the JVM's default charset, not UTF-8.
    """

    def any_non_string(*fields: Column) -> Column:
        return reduce(
            or_,
            (~F.schema_of_variant(field).isin("STRING", "VOID") for field in fields),
        )

    def is_invalid_txn(txn: Column) -> Column:
        return any_non_string(
            txn["transaction_code"], txn["from_team"]["alias"], txn["to_team"]["alias"]
        )

    def is_invalid_player(player: Column) -> Column:
        return any_non_string(player["name"], player["position"]) | F.exists(
            player["transactions"], is_invalid_txn
        )

    needs_type_check = body.rlike(_NON_STRING_LEAF_PATTERN) | body.rlike(
        _ESCAPED_LETTER_PATTERN
    )
    players = F.from_json(body, page_schema(VariantType()))["players"]
    return F.when(needs_type_check, F.exists(players, is_invalid_player)).eqNullSafe(
        True
    )
