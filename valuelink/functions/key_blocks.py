"""Per-task candidate generation and scoring for one route of the similarity join.

Signatures are computed in blocks and candidate pairs are processed in chunks, so memory use does not grow with the
number of pairs.
"""

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from valuelink.functions.signatures import SignatureScheme, letter_pair_sketches
from valuelink.functions.similarity import (
    ALPHABET,
    lcs_lengths,
    encode,
    group_by_bitmask_width,
    position_masks,
    ratios_from_lcs,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURES_PER_BLOCK = 2**21
MEETINGS_PER_STEP = 2**19

# Each bit of the 64-bit sketch is set if a key contains a given letter at least n times. An edit flips at most one bit.
_SKETCH_LETTERS_BY_COUNT = {1: ALPHABET[:26], 2: ALPHABET[:26], 3: "earnilostmhd"}
_SKETCH_LETTER_INDICES = [
    ALPHABET.index(letter)
    for letters in _SKETCH_LETTERS_BY_COUNT.values()
    for letter in letters
]
_SKETCH_COUNT_THRESHOLDS = np.array(
    [count for count, letters in _SKETCH_LETTERS_BY_COUNT.items() for _ in letters],
    np.int8,
)


class KeyBlock:
    """Length-sorted rows of ``name_key``, ``tags`` and token-sorted ``text``, with their signatures for one route."""

    def __init__(
        self, keys: pa.RecordBatch, scheme: SignatureScheme, route: int
    ) -> None:
        self._scheme, self._route = scheme, route
        self._keys = keys["name_key"]
        self._codes = encode(keys["text"])
        self._lengths = _key_lengths(keys)
        self._tags = keys["tags"].to_numpy()
        self._rows, self._signatures = scheme.sign_on_route(
            self._codes, self._lengths, route
        )
        self._letter_counts = _letter_counts(self._codes)
        sketch_bits = (
            self._letter_counts.take(_SKETCH_LETTER_INDICES, axis=1)
            >= _SKETCH_COUNT_THRESHOLDS
        )
        self._letters = np.packbits(sketch_bits).view(np.uint64)
        # View as unsigned because np.bitwise_count uses the absolute value of signed integers.
        self._pairs = [
            sketch.view(np.uint64) for sketch in letter_pair_sketches(self._codes)
        ]

    def meetings(self, right: "KeyBlock") -> Iterator[dict[str, pa.Array | np.ndarray]]:
        """Yield ``left_key``, ``right_key`` and ``signature`` columns, with one row per signature shared by two keys."""
        for sig_indices, right_rows in self._meet(right):
            yield self._named(right, self._rows[sig_indices], right_rows) | {
                "signature": self._signatures[sig_indices]
            }

    def similar(
        self, right: "KeyBlock", ascending: bool = False
    ) -> Iterator[dict[str, pa.Array | np.ndarray]]:
        """Yield ``left_key``, ``right_key`` and ``ratio`` columns for pairs scoring at least ``threshold - 0.5``.

        A pair may be a candidate on several routes, but only one route emits it. If ``ascending`` is set, keep only
        pairs where ``left_key < right_key``.
        """
        for a, b in self._candidates(right):
            if ascending:
                is_ascending = pc.less(
                    self._keys.take(a), right._keys.take(b)
                ).to_numpy(zero_copy_only=False)
                a, b = a[is_ascending], b[is_ascending]
            if not len(a):
                continue
            total_len = self._lengths[a] + right._lengths[b]
            lcs = lcs_lengths(self._masks, a, right._codes[b].T)
            is_match = total_len - 2 * lcs <= self._scheme.allowed_edits(total_len)
            a = a[is_match]
            b = b[is_match]
            total_len = total_len[is_match]
            lcs = lcs[is_match]
            diff_mask = self._letter_counts[a] != right._letter_counts[b]
            on_route = (
                self._scheme.first_routes(
                    self._codes[a], right._codes[b], diff_mask, total_len - 2 * lcs
                )
                == self._route
            )
            yield self._named(right, a[on_route], b[on_route]) | {
                "ratio": ratios_from_lcs(lcs[on_route], total_len[on_route])
            }

    def _candidates(self, right: "KeyBlock") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct row index pairs that share a signature and pass the tag, sketch and letter count filters."""
        edit_bounds = self._scheme.reach(self._lengths)
        for sig_indices, b in self._meet(right):
            a = self._rows.take(sig_indices)
            letter_dist = np.bitwise_count(
                self._letters.take(a) ^ right._letters.take(b)
            )
            selected = np.flatnonzero(letter_dist <= edit_bounds.take(a))
            selected = selected[self._tags[a[selected]] & right._tags[b[selected]] != 0]
            a, b, letter_dist = a[selected], b[selected], letter_dist[selected]
            max_edits = self._scheme.allowed_edits(self._lengths[a] + right._lengths[b])
            bigram_dist = sum(
                np.bitwise_count(x[a] ^ y[b])
                for x, y in zip(self._pairs, right._pairs, strict=True)
            )
            pair_ids = (a * len(right._keys) + b)[
                (letter_dist <= max_edits) & (bigram_dist <= 3 * max_edits)
            ]
            a, b = np.divmod(pc.unique(pair_ids).to_numpy(), len(right._keys))
            count_dist = np.abs(self._letter_counts[a] - right._letter_counts[b]).sum(
                axis=1
            )
            selected = count_dist <= self._scheme.allowed_edits(
                self._lengths[a] + right._lengths[b]
            )
            yield a[selected], b[selected]

    def _meet(self, right: "KeyBlock") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of left signature indices and matching ``right`` row indices. A left key never spans chunks."""
        right_signatures, offsets, right_rows = right._by_signature
        lookup = (
            pc.index_in(self._signatures, pa.array(right_signatures))
            .fill_null(-1)
            .to_numpy()
        )
        sig_indices = np.flatnonzero(lookup >= 0)
        starts = offsets[lookup[sig_indices]]
        sizes = np.diff(offsets)[lookup[sig_indices]]
        left_rows = self._rows[sig_indices]
        chunk_ids = (
            np.bincount(left_rows, sizes).cumsum()[left_rows] // MEETINGS_PER_STEP
        )
        for chunk in _split_by_label(np.arange(len(sig_indices)), chunk_ids):
            counts = sizes[chunk]
            positions = (starts[chunk] - counts.cumsum() + counts).repeat(
                counts
            ) + np.arange(counts.sum())
            yield sig_indices[chunk].repeat(counts), right_rows.take(positions)

    def _named(
        self, right: "KeyBlock", a: np.ndarray, b: np.ndarray
    ) -> dict[str, pa.Array]:
        return {"left_key": self._keys.take(a), "right_key": right._keys.take(b)}

    @cached_property
    def _by_signature(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inverted index in CSR layout: distinct signatures, offsets (including the end offset) and row indices."""
        order = self._signatures.argsort()
        sorted_signatures = self._signatures[order]
        offsets = np.flatnonzero(
            np.r_[True, sorted_signatures[1:] != sorted_signatures[:-1], True]
        )
        return sorted_signatures[offsets[:-1]], offsets, self._rows[order]

    @cached_property
    def _masks(self) -> np.ndarray:
        return position_masks(self._codes)


def block_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, scheme: SignatureScheme, route: int
) -> Iterator[tuple[KeyBlock, KeyBlock]]:
    """Split the ``left`` and ``right`` keys into blocks and yield the Cartesian product of those blocks."""

    def split_keys(keys: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = keys.take(_key_lengths(keys).argsort())
        lengths = _key_lengths(keys)
        for width_group in group_by_bitmask_width(lengths):
            block_ids = (
                scheme.signature_counts(lengths[width_group], route).cumsum()
                // SIGNATURES_PER_BLOCK
            )
            yield from map(keys.take, _split_by_label(width_group, block_ids))

    left_batches = list(split_keys(left))
    for right_batch in (
        left_batches if right is left or not left_batches else split_keys(right)
    ):
        right_block = KeyBlock(right_batch, scheme, route)
        for left_batch in left_batches:
            yield (
                right_block
                if left_batch is right_batch
                else KeyBlock(left_batch, scheme, route)
            ), right_block


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each alphabet character in each key."""
    width = len(ALPHABET) + 1
    flat_indices = (np.arange(len(codes))[:, None] * width + codes).ravel()
    counts = np.bincount(flat_indices, minlength=len(codes) * width).reshape(-1, width)
    return counts[:, :-1].astype(np.min_scalar_type(-1 - codes.shape[1]))


def _key_lengths(keys: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(keys["text"]).to_numpy().astype(np.int64)


def _split_by_label(values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into consecutive runs with the same label."""
    return np.split(values, np.flatnonzero(np.diff(labels)) + 1)
