"""Detect periodic runs: consecutive repeats of a word sequence, such as repetition loops in generated or scraped text.

Runs are found by internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015):

1. Split the text into dyadic blocks of 1, 2, 4, ... words. A run of at least four periods contains a full block of
   one to two periods, and that block occurs again one period to its left or right.
2. Look up each block's occurrences in the windows on either side of it. Occurrences form a suffix array range, and
   a wavelet tree returns the first one at or after any position.
3. Occurrences within one block length form an arithmetic progression, whose step is the candidate period.
4. Extend each candidate in both directions for as long as its period holds.

Words are compared exactly, and periods of any length are detected. A text of n words takes O(n log n) time and memory
in the worst case, when the entire text repeats. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from valuelink.llm.batches import sanitised_text, with_computed
from valuelink.llm.suffix_index import SuffixArray, WaveletTree
from valuelink.llm.words import WordBatch, split_words

MIN_LENGTH = 6
MIN_EXPONENT = 4

# Small enough for the index of one slice of text to fit in the CPU cache.
_SLICE_BYTES = 2**19


def find_runs(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_exponent: int = MIN_EXPONENT,
    text: str = "text",
) -> DataFrame:
    """Add each document's periodic ``runs``, and a ``collapsed`` text with every run truncated to its first period.

    A run has a zero-based ``start``, a ``length`` and a smallest ``period``, all in words. Runs are maximal (no
    adjacent word continues the period) and span at least ``min_length`` words and ``min_exponent`` periods. They may
    overlap or nest, and are sorted by start, then period. ``collapsed`` joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. All rows are preserved, including duplicates, so
    empty input returns an empty DataFrame. Existing ``runs`` and ``collapsed`` columns are overwritten.
    """
    if min_exponent < MIN_EXPONENT:
        raise ValueError(
            f"only runs of at least {MIN_EXPONENT} periods are certain to hold a block that repeats"
        )

    def compute_run_columns(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, keep_case=True)
        text_offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        start, period, length = _detect_runs(
            words, text_offsets, min_length, min_exponent
        )
        fields = {
            "start": start - text_offsets[words.rows[start]],
            "length": length,
            "period": period,
        }
        runs = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in fields.values()], list(fields)
        )
        retained_indices = _indices_outside_ranges(
            start + period, start + length, len(words.codes)
        )
        collapsed = pc.binary_join(
            _group_by_text(
                words.distinct.take(words.codes[retained_indices]),
                retained_indices,
                text_offsets,
            ),
            " ",
        )
        return [_group_by_text(runs, start, text_offsets), collapsed]

    output_schema = (
        "runs array<struct<start: int, length: int, period: int>>, collapsed string"
    )
    return with_computed(
        documents,
        compute_run_columns,
        output_schema,
        sanitised_text(text),
        max_bytes=_SLICE_BYTES,
    )


def _detect_runs(
    words: WordBatch, text_offsets: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the runs in a batch of texts as a three-row array: start (word index in the batch), period and length."""
    # Give each text a disjoint alphabet and an end sentinel so that matches cannot cross text boundaries.
    alphabet_size = len(words.distinct) + 1
    sentinels = np.arange(1, len(text_offsets)) * alphabet_size - 1
    symbols = np.insert(
        words.rows * alphabet_size + words.codes, text_offsets[1:], sentinels
    )
    suffixes = SuffixArray(symbols)
    position, period = np.hstack(
        [*_candidates(suffixes, min_length, min_exponent), np.zeros((2, 0), np.int32)]
    )
    start = position - suffixes.common_before(position, period)
    length = position + period + suffixes.common_after(position, period) - start
    is_run = (length >= min_length) & (length // period >= min_exponent)
    return np.unique(
        np.stack([start - symbols[start] // alphabet_size, period, length])[:, is_run],
        axis=1,
    )


def _candidates(
    suffixes: SuffixArray, min_length: int, min_exponent: int
) -> Iterator[np.ndarray]:
    """Yield a two-row array per dyadic block size: occurrence positions and the steps of their progressions.

    Each block size covers the periods in ``(block_size / 2, block_size]``. No occurrence lies between consecutive
    terms of a progression, so its step is the smallest period of any run that contains it.
    """
    wavelet_tree = WaveletTree(suffixes.places, len(suffixes.places))
    for level in range(len(suffixes.ranks) - 1):
        block_size = 1 << level
        block_starts = np.arange(0, len(suffixes.places), block_size, dtype=np.int32)
        low, high = suffixes.occurrences(level, block_starts)
        is_frequent = high - low >= max(
            min_exponent - 2, (min_length + 1) // block_size - 1
        )
        block_starts, low, high = (
            block_starts[is_frequent],
            low[is_frequent],
            high[is_frequent],
        )

        # The progression in the right window starts at the block itself; the one in the left window ends at it.
        leftmost = wavelet_tree.successor(low, high, block_starts - block_size)
        has_left = leftmost < block_starts
        first, low, high = (
            np.append(right, left[has_left])
            for right, left in ((block_starts, leftmost), (low, low), (high, high))
        )
        second = wavelet_tree.successor(low, high, first + 1)
        step = second - first
        yield np.stack([first, step])[
            :,
            (second < wavelet_tree.limit)
            & (step <= block_size)
            & (2 * step > block_size),
        ]


def _indices_outside_ranges(
    starts: np.ndarray, ends: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices below ``count`` that are not covered by any ``[start, end)`` range."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=count + 1)
        - np.bincount(ends, minlength=count + 1)
    )
    return np.flatnonzero(coverage[:count] == 0)


def _group_by_text(
    values: pa.Array, word_indices: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices, text_offsets).astype(np.int32), values
    )
