"""Tests for source readers, versioned tables and the shared checkpoint directory."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.league import move, page, table
from tests.support import assert_rows_equal
from valuelink.queries.feed import feed_day_coverage
from valuelink.schemas import FEED_PAGES, MissingColumnsError
from valuelink.session import shared_folder
from valuelink.sources.feed import (
    flatten_pages,
    parse_pages,
    read_feed,
    unreadable_pages,
)
from valuelink.sources.parquet import read_parquet
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.sheet import TERMS, SheetError, read_sheet
from valuelink.sources.tables import AppendTable, KeyedTable, SnapshotTable

pytestmark = pytest.mark.usefixtures("spark")

VALID_BODY = page(0, 1, move("Ann Lee"))["body"]

# Deliberately malformed page bodies.
MALFORMED_BODIES = [
    VALID_BODY[:-1],
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    VALID_BODY + '], "x": [1',
    VALID_BODY + '], "closed": true}<html>',
    VALID_BODY + ', {"seal": "guessed"}]}',
    '{}], "bodies": [{}, ' + VALID_BODY,
    f"{VALID_BODY}, {VALID_BODY}",
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace('"Ann Lee"', "7"),
    VALID_BODY.replace('{"alias": "KRU"}', '"KRU"'),
    VALID_BODY.replace('"ZOL"', '["ZOL"]'),
    VALID_BODY.replace('"name": "Ann Lee"', '"n\\u0061me"\n : true'),
    '{"players": {}}',
    "<html>busy</html>",
    "null",
    "",
]


def parse_bodies(bodies):
    return parse_pages(
        table(
            [page(doc_id, 1, body=body) for doc_id, body in enumerate(bodies)],
            FEED_PAGES,
        )
    )


def write_csv(path: Path, rows, line_terminator="\n") -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def test_malformed_pages_are_flagged_and_produce_no_rows():
    pages = parse_bodies(MALFORMED_BODIES)
    assert_rows_equal(
        unreadable_pages(pages).select("body"), [(body,) for body in MALFORMED_BODIES]
    )
    assert flatten_pages(pages).isEmpty()


def test_malformed_pages_are_quarantined_and_counted(spark, make_inputs, tmp_path):
    inputs = make_inputs(
        transaction_feed=[
            page(doc_id, 1, body=body) for doc_id, body in enumerate(MALFORMED_BODIES)
        ]
    )
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    assert quarantine.screen_pages(inputs.pages()).isEmpty()
    assert_rows_equal(
        quarantine.pages.read().select("body"), [(body,) for body in MALFORMED_BODIES]
    )
    assert_rows_equal(
        feed_day_coverage(spark, inputs.folder).agg(F.sum("unreadable_pages")),
        [(len(MALFORMED_BODIES),)],
    )


def test_missing_and_null_fields_parse_and_preserve_array_positions():
    player = r'{"name": "A\"b", "Name": 3, "transactions": [null, {"to_team": {"alias": "Z"}}]}'
    sparse_body = '{"players": [null, {}, ' + player + "]}"
    pages = parse_bodies(
        [
            None,
            "{}",
            '{"players": null}',
            ' {"Players": [1], "seal": {}}\n',
            sparse_body,
        ]
    )
    assert unreadable_pages(pages).isEmpty()
    day = date(2026, 3, 1)
    assert_rows_equal(
        flatten_pages(pages),
        [(4, 2, 0, day, 'A"b', "", "", "", ""), (4, 2, 1, day, 'A"b', "", "", "", "Z")],
    )


def test_unicode_is_decoded_and_extra_fields_accept_any_type():
    escaped = page(0, 1, move("José 😀"))["body"]
    numeric_team = VALID_BODY.replace('"alias"', '"name": 49, "alias"')
    df = flatten_pages(
        parse_bodies([escaped, VALID_BODY.replace("Ann Lee", "José 😀"), numeric_team])
    )
    assert_rows_equal(
        df.select("player_name"), [("José 😀",), ("José 😀",), ("Ann Lee",)]
    )


def test_unreadable_pages_are_quarantined_once(spark, tmp_path, caplog):
    quarantine = Quarantine(spark, str(tmp_path))
    pages = table(
        [page(1, 1), page(2, 5, body="<html>"), page(3, 5, body=None)], FEED_PAGES
    )
    for _ in range(2):
        quarantine.screen_pages(pages)
    assert_rows_equal(quarantine.pages.read(), [(2, date(2026, 3, 5), "<html>")])
    assert "1 unreadable feed pages" in caplog.text


def test_read_feed_derives_dates_from_paths_and_allows_missing_directories(
    spark, tmp_path
):
    for name in (
        "03/02/page_10.json",
        "03/02/page_9.json",
        "03/31/transactions.json",
        "04/01/1.json",
        "03/notes.json",
    ):
        file = tmp_path / "league" / "2026" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(VALID_BODY.replace(",", ",\n"))
    march_df = flatten_pages(
        parse_pages(read_feed(spark, str(tmp_path), date(2026, 3, 1)))
    )
    assert_rows_equal(
        march_df.select(F.day("feed_date"), "player_name"),
        [(2, "Ann Lee"), (2, "Ann Lee"), (31, "Ann Lee")],
    )
    assert_rows_equal(
        march_df.filter("day(feed_date) = 2").select("doc_id"), [(9,), (10,)]
    )
    assert read_feed(spark, str(tmp_path)).count() == 4
    missing_month_df = read_feed(spark, str(tmp_path), date(2026, 5, 1))
    assert (
        missing_month_df.isEmpty()
        and missing_month_df.dtypes == read_feed(spark, str(tmp_path)).dtypes
    )


def test_sheet_maps_columns_by_header_and_preserves_special_characters(spark, tmp_path):
    names = [
        'Lee, "Al"',
        "two\nlines",
        "two\r\nlines",
        "\t José\xa0",
        "back\\slash\\",
        "#1",
        "NaN",
    ]
    rows = [
        ("aav_m", "note", "player_name", "line_no", "total_value_m", "contract_years")
    ]
    rows += [
        (-1.5, "x", name, line_no, 0, "3.0") for line_no, name in enumerate(names)
    ] + [("NaN", "", "", 99, " ", "")]
    sheet = read_sheet(spark, write_csv(tmp_path / "sheet.csv", rows))
    expected = [
        (line_no, name, name.strip().lower(), 3, 0.0, -1.5)
        for line_no, name in enumerate(names)
    ]
    assert_rows_equal(
        sheet.select("line_no", "player_name", "join_key", *TERMS),
        [*expected, (99, *[None] * 5)],
    )


def test_sheet_unions_files_by_column_name_and_numbers_rows_in_order(spark, tmp_path):
    write_csv(
        tmp_path / "sheet" / "a.csv",
        [("player_name", *TERMS), ("Z", 1, 2, 3), ("Y", 1, 2, 3)],
        "\r\n",
    )
    write_csv(
        tmp_path / "sheet" / "b [2].csv",
        [(*reversed(TERMS), "player_name"), (3, 2, 1, "X")],
    )
    sheet = read_sheet(spark, str(tmp_path / "sheet"))
    expected = [
        (line_no, name, 1, 2.0, 3.0) for line_no, name in enumerate("ZYX", start=1)
    ]
    assert_rows_equal(sheet.select("line_no", "player_name", *TERMS), expected)


def test_null_placeholders_become_null_in_terms_but_not_in_names(spark, tmp_path):
    tokens = ["N/A", "n/a", "NA", "null", "NULL", "None", "#N/A", " nan "]
    path = write_csv(
        tmp_path / "sheet.csv",
        [(*TERMS, "player_name"), *([token] * 4 for token in tokens)],
    )
    assert_rows_equal(
        read_sheet(spark, path).select("player_name", *TERMS),
        [(token, None, None, None) for token in tokens],
    )


@pytest.mark.parametrize("cell", ["tbd", "12d", "1,5", "$4"])
def test_non_numeric_term_raises_with_file_and_line(spark, tmp_path, cell):
    write_csv(tmp_path / "sheet" / "a.csv", [("player_name", *TERMS), ("Z", 1, 2, 3)])
    write_csv(
        tmp_path / "sheet" / "b.csv",
        [("player_name", *TERMS), ("Y", 1, "2e1", ".5"), ("X", 1, 2, cell)],
    )
    with pytest.raises(SheetError) as exc_info:
        read_sheet(spark, str(tmp_path / "sheet"))
    assert f"b.csv, line 3: aav_m is {cell!r}" in str(exc_info.value)


def test_sheet_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="contract_years, aav_m"):
        read_sheet(
            spark,
            write_csv(
                tmp_path / "sheet.csv", [("player_name", "total_value_m"), ("A", 1)]
            ),
        )


@pytest.mark.parametrize("name", ["absent.csv", "."])
def test_missing_sheet_is_logged_and_returns_empty_dataframe(
    spark, tmp_path, caplog, name
):
    sheet = read_sheet(spark, str(tmp_path / name))
    assert sheet.isEmpty() and {"line_no", "join_key", *TERMS} <= set(sheet.columns)
    assert "no financials sheet" in caplog.text


def test_read_parquet_casts_to_schema_and_validates_required_columns(spark, tmp_path):
    path = str(tmp_path / "rows")
    table([(1, "x")], "a smallint, extra string").write.parquet(path)
    schema = StructType.fromDDL("a bigint, b int")
    assert read_parquet(spark, path, schema, required=["a"]).dtypes == [
        ("a", "bigint"),
        ("extra", "string"),
    ]
    with pytest.raises(MissingColumnsError, match="columns: b"):
        read_parquet(spark, path, schema)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path, partition_by):
    def open_table():
        return SnapshotTable(spark, str(tmp_path), partition_by=partition_by)

    df = spark.range(0, 40, numPartitions=8).selectExpr("id", "1 AS part")
    open_table().replace(df.limit(3))
    before_df = open_table().read()
    with pytest.raises(PySparkException):
        open_table().replace(df.filter(F.assert_true(F.col("id") < 39).isNull()))
    open_table().stage(df)
    assert open_table().read().count() == 3
    open_table().replace(df.limit(5))
    assert (before_df.count(), open_table().read().count()) == (3, 5)
    assert (
        {"1", "3"}
        <= {folder.rpartition("=")[2] for folder in open_table().unused_folders()}
        <= {"1", "2", "3"}
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_direct_parquet_read_fails_instead_of_mixing_versions(
    spark, tmp_path, partition_by
):
    target = SnapshotTable(spark, str(tmp_path), partition_by=partition_by)
    df = table([(1, 1)], "id int, part int")
    for write in (target.replace, target.replace, target.stage):
        write(df)
    for reader in (
        spark.read,
        spark.read.schema(df.schema),
        spark.read.option("recursiveFileLookup", True),
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match="READ_WITH"):
            reader.parquet(str(tmp_path)).count()
    assert_rows_equal(target.read(), [(1, 1)])


def test_upsert_writes_only_incoming_rows_and_read_returns_latest_per_key(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"])

    def make_df(*rows):
        return table(rows, "id int, x string")

    open_table().upsert(make_df((1, "a"), (2, "b"), (3, "c")))
    open_table().upsert(make_df((2, None), (4, "d")))
    open_table().stage(make_df((1, "never committed")))
    open_table().upsert(make_df((4, "e")))
    assert_rows_equal(open_table().read(), [(1, "a"), (2, None), (3, "c"), (4, "e")])
    open_table().commit(open_table().stage(make_df((5, "f"))))
    assert_rows_equal(
        open_table().read(), [(1, "a"), (2, None), (3, "c"), (4, "e"), (5, "f")]
    )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/_data/version={version}").count()
        for version in range(1, 6)
    ]
    assert row_counts == [3, 2, 1, 1, 1] and open_table().unused_folders() == [
        f"{tmp_path}/_data/version=3"
    ]
    assert {marker.suffix for marker in tmp_path.glob("_versions/[0-9]*")} == {
        ".started",
        ".committed",
    }


def test_each_write_increments_version(spark, tmp_path):
    versions = [
        SnapshotTable(spark, str(tmp_path)).stage(spark.range(1)) for _ in range(10)
    ]
    assert versions == list(range(1, 11))
    assert not SnapshotTable(spark, str(tmp_path)).exists()


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path), partition_by="part")
    target.replace(table([(1, "a"), (2, "b"), (3, "c")], "part int, x string"))
    target.replace(table([(2, "new")], "part int, x string"), partitions=[2, 3])
    assert_rows_equal(target.read(), [(1, "a"), (2, "new")])
    assert (tmp_path / "_data" / "part=2").is_dir()


def test_append_skips_existing_keys(spark, tmp_path):
    target = AppendTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("x string, id int, part int"),
        partition_by="part",
    )
    target.append_new(table([("a", 1, 1)], target.schema), ["id"])
    target.stage(table([("lost", 2, 2)], target.schema))
    for _ in range(2):
        target.append_new(table([("again", 1, 1), ("b", 2, 2)], target.schema), ["id"])
    assert_rows_equal(target.read(), [("a", 1, 1), ("b", 2, 2)])


@pytest.mark.parametrize("current", [None, "file:/tmp/local/app"])
def test_cluster_requires_configured_checkpoint_dir(current):
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": current,
        }
    )
    mock_spark.conf.get.return_value = ""
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    ("current", "changes"),
    [("hdfs://name:8020/shared/app", 0), ("file:/tmp/local/app", 1)],
)
def test_configured_checkpoint_dir_takes_precedence(current, changes):
    mock_spark = Mock(**{"sparkContext.getCheckpointDir.return_value": current})
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    shared_folder(mock_spark)
    assert mock_spark.sparkContext.setCheckpointDir.call_count == changes
