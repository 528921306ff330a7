"""Test the column expression helpers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.league import table
from tests.support import assert_rows_equal, plain_ratio
from valuelink.functions.dates import month_number
from valuelink.functions.numbers import right_closed_bin, row_total
from valuelink.functions.similarity import key_ratio, to_score
from valuelink.functions.text import name_key, strip_to_null

pytestmark = pytest.mark.usefixtures("spark")

KEYS = st.lists(st.text("abz9", min_size=1, max_size=40), max_size=5).map(" ".join)


def test_name_key_normalizes_names():
    cases = {
        "Robert Beal Jr.": "robert beal",
        "Starling Thomas V": "starling thomas",
        "V.K. Dröl-Athe Jr.": "k drlathe",
        "Lil'Jordan Humphrey": "liljordan humphrey",
        " ANN   LEE ": "ann lee",
        "José Véron": "jos vron",
        "Ann\tLee": "annlee",
        "jr ii iii iv": "",
        "Ivy v2 a_v": "ivy v2 av",
        "\N{CJK UNIFIED IDEOGRAPH-20000}v x": "v x",
        "Иван": "",
        None: None,
    }
    names = table([(name,) for name in cases], "name string")
    assert_rows_equal(names.select("name", name_key("name")), cases.items())


def test_strip_to_null_trims_only_unicode_whitespace():
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        "\t a b\xa0\n": "a b",
        "\N{IDEOGRAPHIC SPACE}\N{EM SPACE}": None,
        "": None,
        zero_width: zero_width,
    }
    texts = table([(text,) for text in cases], "text string")
    assert_rows_equal(texts.select("text", strip_to_null("text")), cases.items())


def test_similarity_scores():
    cases = [
        ("abcdefghijk", "abcdefghijklmno", 85),
        ("abcdefghij", "abcdefghijklmno", 80),
        ("athe drol", "drol athe", 100),
        ("a", "abcdefghijklmno", 12),
        ("abc", "abcdefghijklm", 38),
        ("", "", 100),
        ("", "a", 0),
        ("a", None, None),
        *(
            ("a" * length, "a" * length, 100)
            for length in (8, 9, 32, 33, 64, 65, 1_000)
        ),
    ]
    for case in cases:
        pair = table([case[:2]], "a string, b string")
        assert_rows_equal(
            pair.withColumn("score", to_score(key_ratio("a", "b"))), [case]
        )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(KEYS, KEYS), min_size=1, max_size=30))
def test_key_ratio_matches_reference(pairs):
    scored = (
        table(pairs, "a string, b string")
        .coalesce(1)
        .withColumn("ratio", key_ratio("a", "b"))
    )
    assert_rows_equal(scored, [(a, b, plain_ratio(a, b)) for a, b in pairs])


def test_bins_include_their_upper_edge():
    cases = {
        -0.1: "low",
        0.0: "low",
        0.05: "mid",
        0.051: "high",
        float("inf"): "high",
        None: None,
    }
    label = right_closed_bin(F.col("x"), [0.0, 0.05], ["low", "mid", "high"])
    assert_rows_equal(
        table([(x,) for x in cases], "x double").select("x", label), cases.items()
    )
    with pytest.raises(ValueError, match="ascending edges"):
        right_closed_bin(F.col("x"), [1.0, 0.0], ["a", "b", "c"])


def test_row_total_is_null_only_if_all_inputs_are_null():
    numbers = table([(2, 3), (2, None), (None, None)], "a int, b int")
    assert_rows_equal(
        numbers.select(row_total([F.col("a"), F.col("b")])), [(5,), (2,), (None,)]
    )


def test_month_number_returns_null_for_invalid_dates():
    dates = table([("2026-03-12",), ("soon",), ("",)], "day string")
    assert_rows_equal(dates.select(month_number("day")), [(3,), (None,), (None,)])
