"""Similarity scoring for name keys, on a scale from 0 to 100.

The ratio is ``200 * L / N``, where ``L`` is the length of the longest common subsequence (LCS) of the two keys with
their words sorted and ``N`` is the sum of their lengths. Equivalently, ``N - 2 * L`` characters have to be
inserted or deleted to turn one into the other (the indel distance); the operators call these *edits*.

Spark has no such function (``levenshtein`` counts a substitution as one step and ranks names differently), so
``L`` is computed on Arrow batches with the bit-vector method of Crochemore, Iliopoulos, Pinzon and Reid (2001).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from valuelink.functions.text import sort_words

# Serialise these helpers with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters allowed in a name key. A character's code is its index here; one extra code pads short keys.
ALPHABET = "abcdefghijklmnopqrstuvwxyz 0123456789"
_PADDING = len(ALPHABET)
_CODES = np.full(256, _PADDING, np.uint8)
_CODES[list(ALPHABET.encode())] = range(len(ALPHABET))
_WORD_BITS = 64


def group_by_bitmask_width(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by bitmask width in machine words, so that one long name does not widen a whole batch."""
    widths = np.maximum(lengths - 1, 0) // _WORD_BITS
    return [np.flatnonzero(widths == width) for width in np.unique(widths)]


def encode(keys: pa.Array) -> np.ndarray:
    """Encode each key as a row of character codes, padded to the length of the longest key."""
    fixed_width = keys.to_numpy(zero_copy_only=False).astype(bytes)
    return _CODES[
        fixed_width.view(np.uint8).reshape(len(fixed_width), fixed_width.itemsize)
    ]


def position_masks(codes: np.ndarray) -> np.ndarray:
    """Return a bitmask of each character's positions in each key. Long keys use arbitrary-precision integers."""
    masks = np.zeros(
        (len(codes), _PADDING + 1), np.min_scalar_type(2 ** codes.shape[1] - 1)
    )
    rows = np.arange(len(codes))
    for position, characters in enumerate(codes.T):
        masks[rows, characters] |= 1 << position
    masks[:, _PADDING] = 0
    return masks


def lcs_lengths(
    masks: np.ndarray, rows: np.ndarray, other_codes: np.ndarray
) -> np.ndarray:
    """For each ``i``, return the LCS length of the key encoded by ``masks[rows[i]]`` and ``other_codes[:, i]``."""
    unmatched = ~np.zeros(len(rows), masks.dtype)
    offsets = rows * masks.shape[1]
    for characters in other_codes:
        matches = unmatched & masks.take(offsets + characters)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def ratios_from_lcs(lcs: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    """Compute similarity ratios from LCS lengths and combined key lengths. Two empty keys score 100."""
    return np.divide(
        200.0 * lcs,
        total_lengths,
        out=np.full(len(total_lengths), 100.0),
        where=total_lengths > 0,
    )


def letter_sketches(codes: np.ndarray) -> np.ndarray:
    """Return a 64-bit sketch of each key's letter counts.

    An edit flips one bit, so the Hamming distance between two sketches is a lower bound on the edit distance between
    their keys. That rules out most pairs with one machine instruction.
    """
    sketches = np.zeros(len(codes), np.uint64)
    counts = np.zeros((len(codes), _PADDING + 1), np.uint64)
    rows = np.arange(len(codes))
    for characters in codes.T:
        bits = (
            characters + counts[rows, characters] * ALPHABET.index("0")
        ) % _WORD_BITS
        sketches ^= (characters != _PADDING).astype(np.uint64) << bits
        counts[rows, characters] += 1
    return sketches


@F.arrow_udf(DoubleType())
def _compute_ratios(first: pa.Array, second: pa.Array) -> pa.Array:
    is_null = pc.or_(first.is_null(), second.is_null()).to_numpy(zero_copy_only=False)
    first, second = first.fill_null(""), second.fill_null("")
    lengths = np.stack([pc.binary_length(keys).to_numpy() for keys in (first, second)])
    lcs = np.zeros(len(first), np.int64)
    for pairs in group_by_bitmask_width(lengths.max(axis=0)):
        masks = position_masks(encode(first.take(pairs)))
        lcs[pairs] = lcs_lengths(
            masks, np.arange(len(pairs)), encode(second.take(pairs)).T
        )
    return pa.array(ratios_from_lcs(lcs, lengths.sum(axis=0)), mask=is_null)


def key_ratio(first: Column | str, second: Column | str) -> Column:
    """Return the unrounded similarity of two name keys: 100 if both are empty, null if either is null."""
    # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and scores each pair twice.
    return _compute_ratios.asNondeterministic()(sort_words(first), sort_words(second))


def to_score(ratio: Column | str) -> Column:
    """Round the ratio half to even. Thresholds apply to this integer score; ranking uses the unrounded ratio."""
    return F.rint(ratio).cast("int")
