"""Secret detection in text using regex patterns and a conditional random field (CRF).

The patterns catch known credential formats. The CRF assigns each token a BIO tag based on its shape, the surrounding
words and the file type, so it also finds keys under other names, in headers and URLs, or on their own. The model is
trained on a bounded sample; detection scans full texts and requires no shuffle.
"""

import re
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.llm import crf
from valuelink.llm.batches import (
    broadcast_per_worker,
    run_slices,
    slice_by_bytes,
    sanitised_text,
    with_computed,
)
from valuelink.llm.secret_examples import generate_snippets
from valuelink.llm.secret_features import FEATURE_COUNT, TokenBatch
from valuelink.schemas import quoted
from valuelink.session import checkpoint

# Training sample limits: the number of documents to label and the number of token windows to train on.
MAX_DOCUMENTS = 1_000
MAX_WINDOWS = 6_000
WINDOW_TOKENS = 32
EPOCHS = 4

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"
# Shorter predictions are treated as false positives.
MIN_TAGGED_LENGTH = 4
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_INSERTIONS_PER_DOCUMENT = 8


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. The last capture group is the secret and needs at least ``min_length`` characters."""

    kind: str
    expression: str
    min_length: int


# Values assigned to a credential-like name, cloud access keys, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)


class Span(NamedTuple):
    """A secret's location as zero-based code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def detect_secrets(
    documents: DataFrame,
    model: crf.LinearChainCRF,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array of spans with ``kind``, ``start`` and ``end``.

    The array holds all ``PATTERNS`` matches, plus model predictions (kind ``tagged``) that no match covers and that
    are at least ``MIN_TAGGED_LENGTH`` long. Spans of different kinds may overlap. They are sorted by start, then by
    pattern order with predictions last. An assignment's span is its value; ``whole_matches`` includes the name too.

    Null or empty text yields no spans. All rows are preserved, including duplicates, and empty input gives empty
    output. An existing ``secrets`` column is replaced.
    """
    get_model = broadcast_per_worker(
        documents.sparkSession, lambda arrays: crf.LinearChainCRF(**arrays), vars(model)
    )

    def detect_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [
            list(
                map(
                    _merge_spans,
                    _find_pattern_spans(texts, whole_matches),
                    _predict_spans(texts, get_model()),
                )
            )
        ]

    return with_computed(
        documents, detect_batch, f"secrets {SPANS_SCHEMA}", sanitised_text(text)
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in ``secrets`` with ``mask``. Overlapping spans share a single mask."""

    def redact_span(acc: Column, secret: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, secret["start"] - acc["end"])
        masked = F.when(
            secret["start"] >= acc["end"], F.concat(acc["text"], gap_text, F.lit(mask))
        )
        end = F.greatest(acc["end"], secret["end"])
        return F.struct(masked.otherwise(acc["text"]).alias("text"), end.alias("end"))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def generate_weak_labels(
    documents: DataFrame, max_documents: int = MAX_DOCUMENTS, text: str = "text"
) -> DataFrame:
    """Generate training examples (``text``, ``secrets``) for ``fit`` from an unlabelled corpus.

    Samples up to ``max_documents`` distinct texts by hash and inserts synthetic credentials and hard negatives into
    each. The labels are the inserted credentials plus any ``PATTERNS`` matches.
    """
    texts = documents.select(sanitised_text(text).alias("text")).withColumn(
        "seed", F.xxhash64("text")
    )
    seeds = texts.select("seed").distinct().orderBy("seed").limit(max_documents)
    sampled = texts.join(F.broadcast(seeds), "seed", "left_semi").distinct()

    def label_batch(originals: pa.Array, seeds: pa.Array) -> list[list]:
        augmented, inserted_spans = zip(
            *map(_insert_snippets, originals.to_pylist(), seeds.to_pylist()),
            strict=True,
        )
        return [
            augmented,
            list(
                map(
                    _merge_spans,
                    inserted_spans,
                    _find_pattern_spans(pa.array(augmented)),
                )
            ),
        ]

    labelled = with_computed(
        sampled,
        label_batch,
        f"text string, secrets {SPANS_SCHEMA}",
        F.col("text"),
        F.col("seed"),
    )
    return labelled.select("text", "secrets")


def fit(
    examples: DataFrame,
    max_windows: int = MAX_WINDOWS,
    text: str = "text",
    secrets: str = "secrets",
) -> crf.LinearChainCRF:
    """Train the CRF on texts labelled with ``secrets`` spans (``start``, ``end``). Null means no secrets.

    Features are extracted from full texts, then split into windows of ``WINDOW_TOKENS`` tokens. Up to ``max_windows``
    windows are sampled by hash, half with secrets and half without, and only that sample is collected to the driver.
    A model trained on no examples predicts no secrets.
    """
    labelled = examples.select(
        sanitised_text(text).alias("text"), F.col(quoted(secrets)).alias("secrets")
    )
    windows = checkpoint(
        labelled.mapInArrow(
            _iter_token_windows, "has_secret boolean, features binary, tags binary"
        )
    )
    hashed = windows.withColumn("lot", F.xxhash64("features", "tags"))
    positives, negatives = (
        hashed.filter(condition).orderBy("lot").limit(max_windows // 2)
        for condition in ("has_secret", "!has_secret")
    )
    sample = positives.union(negatives).toArrow().sort_by("lot")
    features, tags = (
        np.array(
            [
                np.frombuffer(window, dtype).reshape(shape)
                for window in sample[name].to_pylist()
            ]
        )
        for name, dtype, shape in (
            ("features", np.int32, (WINDOW_TOKENS, -1)),
            ("tags", np.int8, WINDOW_TOKENS),
        )
    )
    return crf.train(
        features, tags, FEATURE_COUNT, len((OUTSIDE, BEGIN, INSIDE)), EPOCHS
    )


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the pattern matches for each text. Only texts that pass the Arrow prefilter are rescanned for offsets."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, expression, min_length in PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, expression)
        ).to_pylist():
            for match in re.finditer(expression, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    spans[row].append(
                        Span(kind, *match.span(0 if whole_matches else match.lastindex))
                    )
    return spans


def _predict_spans(texts: pa.Array, model: crf.LinearChainCRF) -> list[list[Span]]:
    """Predict the secret spans in each text using Viterbi decoding."""
    tokens = TokenBatch(texts)
    emissions = model.emissions(tokens.features())
    emissions[tokens.is_end, BEGIN:] = crf.IMPOSSIBLE_SCORE
    tags = crf.viterbi(emissions, model.transitions)
    continues_span = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    first, last = (
        np.flatnonzero((tags != OUTSIDE) & ~mask)
        for mask in (continues_span, np.roll(continues_span, -1))
    )
    rows = tokens.rows[first]
    offsets = tokens.code_points(
        rows, np.stack([tokens.starts[first], tokens.ends[last]])
    )
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, start, end in zip(rows.tolist(), *offsets.tolist(), strict=True):
        if end - start >= MIN_TAGGED_LENGTH:
            spans[row].append(Span(TAGGED_KIND, start, end))
    return spans


def _merge_spans(certain: list[Span], further: list[Span]) -> list[Span]:
    """Return all ``certain`` spans plus the ``further`` spans that none of them covers, stably sorted by start."""
    merged, max_end = [], 0
    for index, span in sorted(
        enumerate([*certain, *further]), key=lambda entry: entry[1].start
    ):
        if index < len(certain):
            max_end = max(max_end, span.end)
        elif span.end <= max_end:
            continue
        merged.append(span)
    return merged


def _insert_snippets(text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic snippets between words and return the augmented text and the inserted secrets' spans."""
    rng = Random(seed)
    offsets = [
        0,
        *(match.end() for match in re.finditer(r"(?<=[^\s:=])\s+(?=\w)", text)),
        len(text),
    ]
    snippets = generate_snippets(rng, re.findall(r"\b[a-z]{3,10}\b", text))
    augmented, spans, cursor = "", [], 0
    for offset in sorted(rng.choices(offsets, k=_INSERTIONS_PER_DOCUMENT)):
        (prefix, secret, suffix), separator = next(snippets), rng.choice(" \n")
        augmented = f"{augmented}{text[cursor:offset]}{separator}{prefix}"
        cursor = offset
        if secret:
            spans.append(
                Span(TAGGED_KIND, len(augmented), len(augmented) + len(secret))
            )
        augmented += secret + (suffix or rng.choice(["", "", "", ".", ","])) + separator
    return augmented + text[cursor:], spans


def _iter_token_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into fixed-length token windows, padding the last window with the end-of-text token."""
    for examples in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        tokens = TokenBatch(examples["text"])
        features = np.column_stack(list(tokens.features())).astype(np.int32)
        starts, ends = tokens.code_points(
            tokens.rows, np.stack([tokens.starts, tokens.ends])
        )
        tags, windows = np.full(len(starts), OUTSIDE, np.int8), []
        for doc_slice, spans in zip(
            run_slices(tokens.rows), examples["secrets"].to_pylist(), strict=True
        ):
            for span in sorted(spans or (), key=lambda span: -span["start"]):
                first = ends[doc_slice].searchsorted(span["start"], "right")
                last = starts[doc_slice].searchsorted(span["end"])
                tags[doc_slice][:-1][first:last] = INSIDE
                tags[doc_slice][:-1][first:last][:1] = BEGIN
            window_starts = np.arange(doc_slice.start, doc_slice.stop, WINDOW_TOKENS)
            windows.extend(
                np.minimum(
                    window_starts[:, None] + np.arange(WINDOW_TOKENS),
                    doc_slice.stop - 1,
                )
            )
        yield pa.record_batch(
            {
                "has_secret": tags[np.array(windows)].any(axis=1),
                "features": [features[window].tobytes() for window in windows],
                "tags": [tags[window].tobytes() for window in windows],
            }
        )
