"""Tests for the CRF against exhaustive enumeration, and for secret detection against regexes and unseen secrets.

Every credential in this file is made up for the tests.
"""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
    write_table,
)
from tests.support import data_dir, executed_plan
from valuelink.llm import crf, queries, secret_scan


def plain_matches(text: str | None, whole: bool = False) -> list[tuple[str, int, int]]:
    """Return the spans of each regex's leftmost matches, then filtered by minimum secret length."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(
    emissions: np.ndarray, transitions: np.ndarray, tags: tuple[int, ...]
) -> float:
    return emissions[range(len(tags)), tags].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise((0, *tags))
    )


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_secret_spans(
    texts: list[str | None], model: crf.LinearChainCRF
) -> list[list[tuple]]:
    rows = collect_sorted_by_id(
        secret_scan.detect_secrets(make_documents(texts), model)
    )
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


@pytest.fixture(scope="module")
def model(spark) -> crf.LinearChainCRF:
    return secret_scan.fit(
        secret_scan.generate_weak_labels(
            queries.read_table(spark, data_dir("sf0.01"), "documents")
        )
    )


@settings(deadline=None)
@given(st.integers(1, 7), st.integers(0, 10**6))
def test_viterbi_finds_best_path_and_breaks_ties_from_last_tag(length, seed):
    rng = np.random.default_rng(seed)
    emissions = rng.integers(-2, 3, (length, 3))
    transitions = rng.integers(-2, 3, (3, 3))
    sequences = product(range(3), repeat=length)
    best_path = min(
        sequences,
        key=lambda tags: (-path_score(emissions, transitions, tags), tags[::-1]),
    )
    assert tuple(crf.viterbi(emissions, transitions)) == best_path


@pytest.mark.parametrize("length", [99, 100, 5_000])
def test_blockwise_viterbi_matches_sequential_decoding(length):
    rng = np.random.default_rng(length)
    emissions = rng.integers(-3, 4, (length, 3))
    transitions = rng.integers(-2, 3, (3, 3)) + 9 * np.eye(3, dtype=int)
    best_scores = transitions[0] + emissions[0]
    backpointers = []
    for scores in emissions[1:]:
        backpointers.append((best_scores[:, None] + transitions).argmax(axis=0))
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + scores
    path = [best_scores.argmax()]
    for previous_tags in reversed(backpointers):
        path.append(previous_tags[path[-1]])
    assert crf.viterbi(emissions, transitions).tolist() == path[::-1]


def test_gradient_matches_finite_differences_of_log_likelihood():
    scores = np.random.default_rng(0).normal(size=(7, 3))
    tags = (1, 2, 0, 1)

    def log_likelihood(scores: np.ndarray) -> float:
        all_path_scores = [
            path_score(scores[:4], scores[4:], path)
            for path in product(range(3), repeat=4)
        ]
        return path_score(scores[:4], scores[4:], tags) - np.logaddexp.reduce(
            all_path_scores
        )

    perturbations = 1e-6 * np.eye(scores.size).reshape(-1, *scores.shape)
    numerical_grad = [
        (log_likelihood(scores + delta) - log_likelihood(scores - delta)) / 2e-6
        for delta in perturbations
    ]
    emission_grad, transition_grad = crf.likelihood_gradient(
        scores[None, :4], scores[4:], np.array([tags])
    )
    assert np.append(emission_grad, transition_grad) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_preserves_all_regex_matches(model):
    rng = random.Random(4)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "ſecret",
        "api_key",
        "APIKEY",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abcde", "é\U0001f600", "-"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)] + [
        "token:token: abcdefg",
        *EDGE_CASE_TEXTS,
    ]
    regex_spans = [
        [span for span in spans if span[0] != secret_scan.TAGGED_KIND]
        for spans in collect_secret_spans(texts, model)
    ]
    assert regex_spans == list(map(plain_matches, texts))
    assert {span[0] for spans in regex_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_precision_and_recall_on_held_out_data(spark, model):
    rng = random.Random(5)
    examples_df = secret_scan.generate_weak_labels(
        make_documents([random_text(rng, 200) for _ in range(300)])
    )
    n_predicted = n_expected = n_regex = true_positives = 0
    for row in secret_scan.detect_secrets(
        examples_df.withColumnRenamed("secrets", "truth"), model
    ).collect():
        predicted, expected = (
            {offset for _, *span in spans for offset in range(*span)}
            for spans in (row.secrets, row.truth)
        )
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
        true_positives = true_positives + len(predicted & expected)
        n_regex += len(
            {offset for _, *span in plain_matches(row.text) for offset in range(*span)}
        )
    assert (
        true_positives / n_predicted > 0.98
        and true_positives / n_expected > 0.97
        and n_regex / n_expected < 0.3
    )


def test_secrets_missed_by_regexes_are_detected_with_code_point_offsets(model):
    cases = [
        (
            "curl -H 'Authorization: Bearer ",
            random_string(1, 32),
            "' https://example.com",
        ),
        ("Übrigens \U0001f600 liegt ", f"ghp_{random_string(2, 36)}", " im Protokoll."),
        ("DATABASE_URL=mysql://app:", random_string(3, 14), "@10.0.0.7/shop"),
        ("[mail]\nport = 587\npwd = ", "Lantern!4471", "\nhost = example.org"),
        (
            'const SIGNING_KEY = "',
            f"{random_string(4, 20)}/{random_string(5, 22)}=",
            '";',
        ),
    ]
    expected = [
        [("tagged", len(prefix), len(prefix + secret))] for prefix, secret, _ in cases
    ]
    assert collect_secret_spans(list(map("".join, cases)), model) == expected


def test_no_false_positives_on_prose_and_secret_like_strings(model):
    texts = [
        "Keep your password secret, and never share a token or a private key with anyone.",
        "request_id: 3f2b8c1e-9d4a-4e7b-8a65-0c1d2e3f4a5b at 2024-03-09T12:30:00Z from 192.0.2.17",
        "Call getElementsByClassName on /usr/share/doc/report_2023.txt, version v2.14.1-rc2.",
        "Write to jo.34@mail7.example.com or ring +1 (017) 555-7713 about order 9807915762804490.",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_secret_spans(texts, model) == [[]] * len(texts)


def test_tagging_is_independent_of_batching_and_covers_full_text(model):
    endings = [
        "pwd =",
        random_string(6, 9),
        f"hf_{random_string(7, 30)}",
        "",
        f"{random_string(8, 30)} x",
        "auth:",
    ]
    texts = [
        *endings,
        *endings[::-1],
        random_text(random.Random(6), 300_000) + f" hf_{random_string(7, 30)}",
    ]
    batched_rows = collect_sorted_by_id(
        secret_scan.detect_secrets(
            make_documents(texts).coalesce(1).sortWithinPartitions("doc_id"), model
        )
    )
    unbatched_spans = [
        secret_scan._predict_spans(pa.array([text]), model)[0] for text in texts
    ]
    assert [
        [tuple(span.values()) for span in row["secrets"]] for row in batched_rows
    ] == unbatched_spans
    assert unbatched_spans[-1] == [("tagged", len(texts[-1]) - 33, len(texts[-1]))]


def test_fit_learns_custom_secret_type(spark):
    rng = random.Random(7)

    def make_example(example_id: int) -> tuple:
        prefix = f"{random_text(rng, 5)} {rng.choice(['tresor', 'zimmer'])} "
        code = str(rng.randint(10_000, 99_999))
        span = {"start": len(prefix), "end": len(prefix + code)}
        return (
            example_id,
            f"{prefix}{code} {random_text(rng, 5)}",
            [span] if "tresor" in prefix else None,
        )

    examples_df = make_df(
        list(map(make_example, range(800))),
        "id int, body string, marks array<struct<start: int, end: int>>",
    )
    custom_model = secret_scan.fit(
        examples_df, max_windows=700, text="body", secrets="marks"
    )
    assert collect_secret_spans(
        ["ba tresor 48213 be zimmer 70125 bi"], custom_model
    ) == [[("tagged", 10, 15)]]


def test_redaction_handles_column_name_collisions_and_duplicate_rows(model):
    text = f"é token={'0a' * 12} and pwd: '{random_string(9, 18)}' end"
    df = make_df(
        [(None, text, "old")] * 2 + [(1, None, "old")],
        "doc_id long, text string, secrets string",
    )
    redacted_df = secret_scan.detect_secrets(df, model).withColumn(
        "text", secret_scan.redact_secrets(F.col("text"), F.col("secrets"))
    )
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == [
        None,
        *["é token=[SECRET] and pwd: '[SECRET]' end"] * 2,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_text(spark, tmp_path, texts):
    input_dir = write_table(
        tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string"
    )
    assert [
        row["spans"]
        for row in collect_sorted_by_id(queries.document_secrets(spark, input_dir))
    ] == [""] * len(texts)


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    texts = [f'é Token = "{"0a" * 12}"', "secret=abcde", "secret=abcdef"]
    input_dir = write_table(
        tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string"
    )
    rows = collect_sorted_by_id(queries.document_secrets(spark, input_dir))
    expected_spans = ["assign:2:35,hex:11:35", "", "assign:0:13"]
    assert [row["base_sha256"] for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert rows[0]["spans"] == expected_spans[0]
    assert (
        collect_sorted_by_id(queries.redacted_texts(spark, input_dir))[0]["text"]
        == 'é Token = "[SECRET]"'
    )


def test_sample_documents_match_regex_reference_without_shuffle(spark):
    secrets_df = queries.document_secrets(spark, data_dir("sf0.01"))
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(data_dir("sf0.01"), "documents")
    }
    rows = collect_sorted_by_id(secrets_df)
    for doc_id, *counts, digest, spans in (row.values() for row in rows):
        matches = plain_matches(texts[doc_id], whole=True)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert counts == [
            sum(span[0] == kind for span in matches)
            for kind in ("assign", "access", "hex")
        ]
        assert (digest, spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
    assert len(rows) == len(texts) and "Exchange" not in executed_plan(secrets_df)
