"""Read the manually maintained sheet of contract terms from CSV files or a Parquet table."""

import csv
import logging
import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from valuelink.functions.numbers import nan_to_null
from valuelink.functions.text import normalise_sheet_name, strip_to_null
from valuelink.operators.ranking import number_rows
from valuelink.schemas import FINANCIALS, STRING, require_columns
from valuelink.session import checkpoint_with_metrics
from valuelink.sources.folders import Folder
from valuelink.sources.parquet import empty_table, read_parquet

log = logging.getLogger(__name__)

TERMS = ("contract_years", "total_value_m", "aav_m")
REQUIRED_COLUMNS = ("player_name", *TERMS)

# Missing-value placeholders from manual entry and spreadsheet exports, matched case-insensitively.
NULL_MARKERS = ("n/a", "na", "#n/a", "#na", "<na>", "null", "none", "nan", "-nan")

# Stricter than Java's number parser, which also accepts "12d" and "0x1p3".
_NUMBER_PATTERN = r"(?i)\A[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\z"

# Spreadsheet-style quoting: quotes are escaped by doubling, and a quoted field may span lines.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}


class SheetError(ValueError):
    """Raised when a contract term in the sheet is neither numeric nor missing."""


def read_sheet(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the optional financials sheet and add ``join_key``. Return an empty DataFrame if there is no sheet.

    A path ending in ``.parquet`` is read as Parquet; any other is read as a CSV file or a directory of CSV files.
    """
    if path is not None and Folder(spark, path).exists():
        if path.rstrip("/").endswith(".parquet"):
            return prepare_sheet(
                read_parquet(
                    spark, path, FINANCIALS, required=("line_no", *REQUIRED_COLUMNS)
                )
            )
        dfs = [
            _read_cells(spark, header, files)
            for header, files in _group_files_by_header(spark, path).items()
        ]
        if dfs:
            return prepare_sheet(_union_and_cast(dfs))
    log.warning(
        "There is no financials sheet%s; contracts will have no terms",
        f" at {path}" if path else "",
    )
    return prepare_sheet(empty_table(spark, FINANCIALS))


def prepare_sheet(df: DataFrame) -> DataFrame:
    """Convert NaN contract terms to null and add ``join_key``, which is null for rows without a player name."""
    require_columns(df, ("line_no", *REQUIRED_COLUMNS), "the financials sheet")
    defaults = {
        name: F.lit(None).cast("string")
        for name in ("position", "new_team")
        if name not in df.columns
    }
    return df.withColumns(
        {
            **defaults,
            "total_value_m": nan_to_null("total_value_m"),
            "aav_m": nan_to_null("aav_m"),
            "join_key": F.when(
                F.col("player_name") != "", normalise_sheet_name("player_name")
            ),
        }
    ).select(*FINANCIALS.names, "join_key")


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Spark would otherwise apply one file's header to all files."""
    lines_df = _with_file_position(spark.read.text(path)).filter(F.trim("value") != "")
    headers_df = lines_df.groupBy("file").agg(
        F.min_by("value", "rising").alias("header")
    )
    return dict(headers_df.groupBy("header").agg(F.collect_list("file")).collect())


def _read_cells(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    header_names = [name.strip() for name in next(csv.reader([header]))]
    column_names = [
        name if name in FINANCIALS.names else f"unused_{index}"
        for index, name in enumerate(header_names)
    ]
    schema = StructType([StructField(name, STRING) for name in column_names])
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
    ]
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(escaped_paths)
    require_columns(df, REQUIRED_COLUMNS, unquote(files[0]))
    return _with_file_position(df).select(
        "file", "rising", *(name for name in FINANCIALS.names if name in df.columns)
    )


def _union_and_cast(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs``, then validate and cast the terms. Number rows in file order unless all inputs have ``line_no``."""
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    df, metrics = checkpoint_with_metrics(
        df, fault=F.min(F.coalesce(*map(_term_parse_error, TERMS)))
    )
    if metrics["fault"]:
        file, row_id, name, value = metrics["fault"]
        prior_rows = df.filter(
            (F.col("file") == file) & (F.col("rising.place") < row_id)
        ).count()
        raise SheetError(
            f"{unquote(file)}, line {prior_rows + 2}: {name} is {value!r}, neither a number nor missing"
        )
    if not all("line_no" in input_df.columns for input_df in dfs):
        df = number_rows(df, ["file", "rising"], name="line_no")
    # Cast contract years via double because spreadsheets export integers as "3.0".
    term_casts = {
        name: _clean_term(name).cast("double").cast(FINANCIALS[name].dataType)
        for name in TERMS
    }
    return df.withColumns({"line_no": F.col("line_no").cast("bigint"), **term_casts})


def _clean_term(name: str) -> Column:
    """Trim a contract term column, converting blanks and ``NULL_MARKERS`` to null."""
    trimmed = strip_to_null(name)
    return F.when(~F.lower(trimmed).isin(*NULL_MARKERS), trimmed)


def _term_parse_error(name: str) -> Column:
    error_details = F.struct(
        "file", "rising.place", F.lit(name).alias("term"), F.col(name).alias("cell")
    )
    return F.when(~_clean_term(name).rlike(_NUMBER_PATTERN), error_details)


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add the source ``file`` and a within-file sort key, ``rising``. Relies on tasks reading blocks sequentially."""
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")
    )
    return df.withColumns({"file": F.col("_metadata.file_path"), "rising": sort_key})
