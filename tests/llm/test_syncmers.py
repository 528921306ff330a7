"""Tests for closed syncmers against a reference implementation, and for pairing consecutive rows."""

import random
from base64 import b64encode

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
)
from tests.support import assert_rows_equal, data_dir, executed_plan
from valuelink.llm import queries, syncmers
from valuelink.llm.ring import with_next_row

pytestmark = pytest.mark.usefixtures("spark")


def reference_syncmers(text: str | None, k: int = 16, s: int = 5) -> dict[int, bytes]:
    """Return the closed syncmers keyed by byte offset. Hashes are compared as signed integers."""
    data = (text or "").encode()
    ranks = [
        (xxh64_intdigest(data[start : start + s], 42) + 2**63) % 2**64
        for start in range(len(data) - s + 1)
    ]
    windows = (
        (start, ranks[start : start + k - s + 1]) for start in range(len(data) - k + 1)
    )
    return {
        start: data[start : start + k]
        for start, window in windows
        if window.index(min(window)) in (0, k - s)
    }


def reference_jaccard(text_a: str, text_b: str) -> float:
    set_a, set_b = (set(reference_syncmers(text).values()) for text in (text_a, text_b))
    return (
        len(set_a & set_b) / len(set_a | set_b)
        if set_a | set_b
        else float(text_a == text_b)
    )


def compare_pairs(pairs):
    df = make_df(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    a, b = F.col("a"), F.col("b")
    fingerprints_df = df.select(
        "doc_id",
        syncmers.compute_fingerprint(a).alias("a"),
        syncmers.compute_fingerprint(b).alias("b"),
    )
    metrics = {
        "likeness": syncmers.jaccard_similarity(a, b),
        "matches": syncmers.match_anchors(a, b),
    }
    return collect_sorted_by_id(
        fingerprints_df.withColumns(
            metrics
            | {
                "a_text": syncmers.format_fingerprint(a),
                "b_text": syncmers.format_fingerprint(b),
            }
        )
    )


@pytest.mark.parametrize("setting", [(16, 5), (2, 1), (40, 8)])
def test_anchors_match_reference(setting):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        random_text(rng, 40_000),
        *(random_text(rng, 30)[:length] for length in range(1, 60)),
    ]
    df = make_documents(texts).withColumn(
        "found", syncmers.compute_fingerprint(F.col("text"), *setting)
    )
    for row in collect_sorted_by_id(df):
        assert row["found"]["offsets"] == list(
            reference_syncmers(row["text"], *setting)
        )
    assert "Python" not in executed_plan(df.limit(1))


def test_anchors_are_independent_of_surrounding_text():
    rng = random.Random(5)

    def random_string(max_length: int) -> str:
        alphabet = rng.choice(
            ["ab", "ab ", "abcdefghijklmnop", "abcdefgh  \n", "é漢\U0001f600 x"]
        )
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    cases = [
        (random_string(20), random_string(90), random_string(20)) for _ in range(2_000)
    ]
    cases.append(
        ("", "international telecommunications infrastructure modernisation", " x")
    )
    results = compare_pairs(
        [(text, prefix + text + suffix) for prefix, text, suffix in cases]
    )
    for (prefix, text, _), row in zip(cases, results, strict=True):
        anchors, padded_anchors = (
            dict(zip(row[side]["offsets"], row[side]["hashes"], strict=True))
            for side in "ab"
        )
        shift, starts = len(prefix.encode()), range(
            len(text.encode()) - syncmers.KMER_LENGTH + 1
        )
        assert anchors == {
            start: padded_anchors[start + shift]
            for start in starts
            if start + shift in padded_anchors
        }
        assert (
            anchors
            or len(text.encode()) < 2 * syncmers.KMER_LENGTH - syncmers.SMER_LENGTH - 1
        )
    assert results[-1]["likeness"] > 0.75


def test_moved_passage_anchors_match_at_shifted_offsets():
    passage, prefix, other_prefix, suffix = (
        random_text(random.Random(n_words), n_words) for n_words in (200, 50, 90, 60)
    )
    (result,) = compare_pairs(
        [(f"{prefix} {passage}", f"{other_prefix} {passage} {suffix}")]
    )
    start = len(prefix.encode())
    other_start = len(other_prefix.encode())
    assert {match["other_offset"] - match["offset"] for match in result["matches"]} == {
        other_start - start
    }
    passage_offsets = {offset for offset in result["a"]["offsets"] if offset >= start}
    assert (
        passage_offsets <= {match["offset"] for match in result["matches"]}
        and 0.4 < result["likeness"] < 0.6
    )


def test_edit_preserves_other_anchors_in_long_words_and_short_texts():
    # The blobs and the URL are synthetic test data.
    rng = random.Random(3)
    blob, other_blob = (b64encode(rng.randbytes(1_500)).decode() for _ in range(2))
    short_text = " ".join(rng.randbytes(10).hex() for _ in range(4))
    texts = [
        blob,
        f"see https://a.example/{rng.randbytes(300).hex()}",
        f"{random_text(rng, 20)} {blob}",
    ]
    edited_pairs = [
        (text, text[: -(len(text) // 4)] + random_text(rng, 200)[: len(text) // 4])
        for text in texts
    ]
    *similar, unrelated = compare_pairs(
        [
            *edited_pairs,
            (short_text, short_text[:-20] + other_blob[:20]),
            (blob, other_blob),
        ]
    )
    assert (
        all(0.4 < row["likeness"] < 0.9 for row in similar)
        and unrelated["likeness"] == 0
    )
    assert all(
        match["offset"] == match["other_offset"]
        for row in similar
        for match in row["matches"]
    )


def test_similarity_of_identical_unrelated_repetitive_and_empty_texts():
    text = random_text(random.Random(1), 300)
    other_text = random_text(random.Random(2), 300)
    pairs = [
        (text, text),
        (text, other_text),
        (None, ""),
        ("", text),
        ("tiny", "tiny"),
        ("a" * 5_000, "a" * 900),
    ]
    results = compare_pairs([*pairs, ("tiny", "wee")])
    assert [row["likeness"] for row in results] == [1, 0, 1, 0, 1, 1, 0]
    assert [row["a_text"] == row["b_text"] for row in results] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [len(row["matches"]) for row in results[1:]] == [0, 0, 0, 0, 1, 0]
    assert list(map(int, results[0]["a_text"].split())) == [
        results[0]["a"]["digest"],
        *results[0]["a"]["hashes"],
    ]


@pytest.mark.parametrize("setting", [(16, 5), (4, 2)])
def test_spliced_fingerprint_matches_full_recompute(setting):
    rng = random.Random(6)
    head = F.left("a", "m")
    tail = F.left("b", "n")
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 25) for _ in range(40))]
    cases = [
        (*rng.choices(texts, k=2), rng.randint(0, 70), rng.randint(0, 50))
        for _ in range(3_000)
    ]
    fingerprint_a, fingerprint_b = (
        syncmers.compute_fingerprint(F.col(name), *setting) for name in "ab"
    )
    spliced = syncmers.splice_fingerprints(
        head, fingerprint_a, tail, fingerprint_b, *setting
    )
    is_equal = spliced == syncmers.compute_fingerprint(
        F.concat_ws("", head, tail), *setting
    )
    assert_rows_equal(
        make_df(cases, "a string, b string, m int, n int").select(is_equal),
        [(True,)] * len(cases),
    )


def test_similarity_to_edited_and_next_document_matches_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(data_dir("sf0.001"), "documents")),
    ]
    df = make_documents(texts).withColumns({"fingerprint": F.lit(1), "row": F.lit(2)})
    splice_columns = {
        "head": F.expr("left(text, length(text) div 2)"),
        "tail": F.expr("left(next_text, 50)"),
    }
    texts, expected = [text or "" for text in texts], []
    for doc_id, (text, next_text) in enumerate(
        zip(texts, texts[1:] + texts[:1], strict=True)
    ):
        edited = text[: len(text) // 2] + next_text[:50]
        anchors_in_place = len(
            reference_syncmers(text).items() & reference_syncmers(edited).items()
        )
        expected.append(
            (
                doc_id,
                reference_jaccard(text, edited),
                reference_jaccard(text, next_text),
                anchors_in_place,
            )
        )
    result_df = queries.compare_fingerprints(
        syncmers.with_next_fingerprint(df).withColumns(splice_columns)
    )
    assert_rows_equal(
        result_df.select("doc_id", "near_edited", "near_next", "anchors_in_place"),
        expected,
    )
    assert_rows_equal(syncmers.with_next_fingerprint(df.limit(0)), [])


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [None, None],
        [3, 3, 1, None, 3, -(2**63), 2**63 - 2],
        range(2**60, 2**60 + 300),
        range(-9, 999, 3),
    ],
)
def test_pairs_each_row_with_next_and_wraps_around(keys):
    rows = [(key, f"row {i:04}") for i, key in enumerate(keys)]
    ordered = [
        name
        for _, name in sorted(
            rows, key=lambda row: (row[0] is None, row[0] or 0, row[1])
        )
    ]
    paired_df = with_next_row(
        make_df(rows, "key long, row string"), "key", lambda row: F.upper(row["row"])
    )
    expected = [
        (name, next_name, next_name.upper())
        for name, next_name in zip(ordered, ordered[1:] + ordered[:1], strict=True)
    ]
    assert_rows_equal(
        paired_df.select(
            "row.row", F.col("next_row.row").alias("next"), "next_derived"
        ),
        expected,
    )
