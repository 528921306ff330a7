"""Locality-sensitive signatures for finding similar name keys with an equi-join, without false negatives.

An edit affects one letter of the alphabet. If two keys are at most ``d`` edits apart, removing ``d`` suitable
letters from both leaves the same text: without ``a`` and ``o``, both ``jan drol`` and ``jon drol`` become
``jn drl``. A *signature* is the hash of a key after applying a *mask*, which selects the letters to keep.

The masks are the non-zero codewords of a binary linear code of dimension ``d + 1``. Excluding ``d`` given letters
imposes ``d`` linear constraints, which at least one of those codewords satisfies (Pagh, "Locality-sensitive hashing
without false negatives", 2016). Unrelated keys rarely collide, because a mask keeps half the letters of the whole name.

The code doubles in size with each additional edit. Keys long enough to be more than eleven edits apart therefore also
get skip-gram signatures (*stretches*): about seven consecutive letters, with a few skips allowed.

A key has hundreds of signatures, too many to store or shuffle. The masks are therefore grouped into *routes*, whose
masks all keep the same three letters. Keys that share a signature are also equal when reduced to those three letters,
and the hash of that reduced text is their *address* (bucket id) on the route. Each key is shuffled once per route, and
its signatures are computed after the shuffle.
"""

import math
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from valuelink.functions.similarity import ALPHABET, encode, letter_sketches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_SIGNATURES_SCHEMA = "name_key string, tags bigint, letters bigint, pairs_low bigint, pairs_high bigint, signatures array<bigint>"
KEY_COSTS_SCHEMA = (
    "name_key string, tags bigint, address_count bigint, signature_count bigint"
)
KEY_ADDRESSES_SCHEMA = "name_key string, tags bigint, addresses array<int>"

# An address modulo ``ROUTE_SLOTS`` is its route. All skip-grams use one route, which has a single address.
ROUTE_SLOTS = 256
STRETCH_ROUTE = 0

# The alphabet, ordered roughly by frequency in names. Keeping a common letter is more selective than a rare one.
_LETTERS_BY_FREQUENCY = "earnilost mhdcuybkgjvwpfzxq0123456789"
_FREQUENCY_RANKS = np.array(
    [_LETTERS_BY_FREQUENCY.index(letter) for letter in ALPHABET]
)
_LETTER_WEIGHTS = 2.8 / (1 + (_FREQUENCY_RANKS / 18) ** 2)

_MAX_CODED_EDITS = 11
_MAX_STRETCH, _SKIPS_PER_STRETCH = 8, 2
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_PER_BATCH = 20_000
_LETTERS_PER_ROUTE = 3
_CHOICES_PER_STEP = 32


class SignatureScheme:
    """Generates signatures for a given similarity threshold."""

    def __init__(self, threshold: int) -> None:
        # A ratio half a point below the threshold may round up to it, which allows ``_spare`` edits per ``_common``
        # letters in common.
        self._common = 2 * threshold - 1
        self._spare = 400 - 2 * self._common
        self._code = _build_nested_code(_MAX_CODED_EDITS + 1)
        self._route_letters, self._route_of = _build_routes(self._code)
        self._stretch = min(
            _MAX_STRETCH,
            *map(self._certain_stretch, range(_MAX_CODED_EDITS + 1, 1_000)),
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute signatures for rows of ``name_key``, ``tags`` and word-sorted ``text``.

        Yields ``KEY_SIGNATURES_SCHEMA`` batches, each holding keys of one length.
        """
        for keys, length in _batch_by_length(batches):
            yield self._sign_equally_long(keys, length)

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map the same input as ``sign`` to ``KEY_COSTS_SCHEMA``: address count and maximum signature count per key."""
        for keys, length in _batch_by_length(batches):
            counts = self._signatures_per_route(length)
            yield pa.record_batch(
                {
                    "name_key": keys["name_key"],
                    "tags": keys["tags"],
                    "address_count": np.full(len(keys), np.count_nonzero(counts)),
                    "signature_count": np.full(len(keys), counts.sum()),
                }
            )

    def address(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map the same input as ``sign`` to ``KEY_ADDRESSES_SCHEMA``: one address per route that the key uses."""
        for keys, length in _batch_by_length(batches):
            routes = np.flatnonzero(self._signatures_per_route(length))
            hashes = (
                _hash_kept_letters(encode(keys["text"]), self._route_letters[routes])
                * _HASH_FACTOR
            )
            addresses = (hashes >> 41).astype(np.int32) * ROUTE_SLOTS + routes.astype(
                np.int32
            )
            yield keys.select(["name_key", "tags"]).append_column(
                "addresses", _distinct_per_row(addresses)
            )

    def reach(self, lengths: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance to a match, reached when the whole key is a subsequence of the match."""
        return lengths * self._spare // self._common

    def allowed_edits(self, total_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance at which two keys may still reach the threshold."""
        return total_lengths - 2 * -(total_lengths * self._common // -400)

    def signature_counts(
        self, lengths: np.ndarray | int, route: int
    ) -> np.ndarray | int:
        """Return the maximum number of signatures on ``route`` for keys of the given lengths."""
        if route == STRETCH_ROUTE:
            per_position = math.comb(
                self._stretch + _SKIPS_PER_STRETCH - 1, _SKIPS_PER_STRETCH
            )
            return (self.reach(lengths) > _MAX_CODED_EDITS) * lengths * per_position
        return np.flatnonzero(self._route_of == route).searchsorted(
            self._choice_limit(lengths)
        )

    def sign_on_route(
        self, codes: np.ndarray, lengths: np.ndarray, route: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending row indices and their signatures on ``route``. Keys must be sorted by length."""
        counts = self.signature_counts(lengths, route)
        masks = self._code[self._route_of == route]
        rows, signatures = [], []
        for group in np.split(
            np.arange(len(codes)), np.flatnonzero(np.diff(counts)) + 1
        ):
            group_codes = codes[group, : lengths[group[-1]]]
            if route == STRETCH_ROUTE:
                hashes = _distinct_per_row(
                    np.hstack(list(_hash_skip_grams(group_codes, self._stretch)))
                )
                rows.append(group.repeat(hashes.value_lengths().to_numpy()))
                signatures.append(hashes.values.to_numpy())
            else:
                rows.append(group.repeat(counts[group]))
                signatures.append(
                    _hash_kept_letters(group_codes, masks[: counts[group[0]]]).ravel()
                )
        return np.concatenate(rows), np.concatenate(signatures).view(np.int64)

    def first_routes(
        self,
        left: np.ndarray,
        right: np.ndarray,
        mismatch: np.ndarray,
        edits: np.ndarray,
    ) -> np.ndarray:
        """Return one route on which each pair of similar keys must collide: that of the first mask making them equal.

        ``mismatch`` flags the letters whose counts differ within a pair. Masks that keep any of them cannot match.
        """
        routes = np.full(len(edits), STRETCH_ROUTE)
        pending = np.flatnonzero(edits <= _MAX_CODED_EDITS)
        bits = 1 << np.arange(len(ALPHABET))
        mismatch_bits = mismatch @ bits
        mask_bits = self._code @ bits
        masks = np.pad(self._code, ((0, 0), (0, 1)))
        start = 1
        while len(pending):
            stop = start + min(start, _CHOICES_PER_STEP)
            positions, mask_ids = np.nonzero(
                mismatch_bits[pending, None] & mask_bits[start:stop] == 0
            )
            pairs = pending[positions]
            mask_ids = mask_ids + start
            start = stop
            left_codes = left[pairs]
            right_codes = right[pairs]
            keep_left = masks[mask_ids[:, None], left_codes]
            keep_right = masks[mask_ids[:, None], right_codes]
            differs = np.zeros(left_codes.shape, bool)
            differs[keep_left] = left_codes[keep_left] != right_codes[keep_right]
            is_equal = ~differs.any(axis=1)
            resolved, first_indices = np.unique(pairs[is_equal], return_index=True)
            routes[resolved] = self._route_of[mask_ids[is_equal][first_indices]]
            pending = pending[routes[pending] == STRETCH_ROUTE]
        return routes

    def _signatures_per_route(self, length: int) -> np.ndarray:
        counts = np.bincount(self._route_of[1 : self._choice_limit(length)])
        counts[STRETCH_ROUTE] = self.signature_counts(length, STRETCH_ROUTE)
        return counts

    def _choice_limit(self, lengths: np.ndarray | int) -> np.ndarray | int:
        """Return the exclusive upper index of the codewords used for keys of the given lengths."""
        return 2 << np.minimum(self.reach(lengths), _MAX_CODED_EDITS)

    def _certain_stretch(self, edits: int) -> int:
        """Return the length of a skip-gram that two matching keys ``edits`` apart are guaranteed to share.

        Their common letters are split into enough segments that, by the pigeonhole principle, one has few edits.
        """
        min_lcs = math.ceil(edits * self._common / self._spare)
        return (min_lcs - 1) // (edits // (_SKIPS_PER_STRETCH + 1) + 1) + 1

    def _sign_equally_long(self, keys: pa.RecordBatch, length: int) -> pa.RecordBatch:
        codes = encode(keys["text"])[:, :length]
        signatures = [
            _hash_kept_letters(codes, self._code[1 : self._choice_limit(length)])
        ]
        if self.reach(length) > _MAX_CODED_EDITS:
            signatures += _hash_skip_grams(codes, self._stretch)
        pairs_low, pairs_high = letter_pair_sketches(codes)
        return pa.record_batch(
            {
                "name_key": keys["name_key"],
                "tags": keys["tags"],
                "letters": letter_sketches(codes).view(np.int64),
                "pairs_low": pairs_low,
                "pairs_high": pairs_high,
                "signatures": _distinct_per_row(np.hstack(signatures).view(np.int64)),
            }
        )


def _batch_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Split the input into small batches of equal ``text`` length, and yield each with that length."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            batch_size = _CHARACTERS_PER_BATCH // (length + 1) + 1
            for start in range(0, len(rows), batch_size):
                yield batch.take(rows[start : start + batch_size]), length


def _build_nested_code(dimension: int) -> np.ndarray:
    """Build a linear code over the alphabet, ordered so that the first ``2**k`` codewords form a subcode.

    Any code finds all pairs. Each generator is picked from random candidates to avoid low-selectivity codewords.
    """
    rng = np.random.default_rng(0)
    codewords = np.zeros((1, len(ALPHABET)), bool)
    for _ in range(dimension):
        candidates = rng.random((256, len(ALPHABET))) < 0.5
        weights = (candidates * _LETTER_WEIGHTS) @ ~codewords.T + (
            ~candidates * _LETTER_WEIGHTS
        ) @ codewords.T
        codewords = np.vstack(
            [codewords, codewords ^ candidates[np.exp(-weights).sum(axis=1).argmin()]]
        )
    return codewords


def _build_routes(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily group codewords into routes, and return each route's letters and each codeword's route.

    An unassigned codeword starts a new route, using those of its most frequent letters that cover the most unassigned
    codewords. Earlier codewords are weighted higher, since later ones apply only to long keys.
    """
    route_letters = [np.zeros(len(ALPHABET), bool)]
    route_ids = np.full(len(code), STRETCH_ROUTE)
    weights = np.maximum(np.arange(len(code)), 128) ** -2.0
    by_frequency = _FREQUENCY_RANKS.argsort()
    for index in range(1, len(code)):
        if route_ids[index] == STRETCH_ROUTE:
            top_letters = by_frequency[code[index, by_frequency]][
                : 2 * _LETTERS_PER_ROUTE
            ]
            candidates = np.array(list(combinations(top_letters, _LETTERS_PER_ROUTE)))
            covered = (
                code[:, candidates].all(axis=2) & (route_ids == STRETCH_ROUTE)[:, None]
            )
            best = (weights @ covered).argmax()
            route_ids[covered[:, best]] = len(route_letters)
            route_letters.append(np.isin(range(len(ALPHABET)), candidates[best]))
    return np.array(route_letters), route_ids


def _hash_kept_letters(codes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """For each key and mask, hash the mask together with the letters of the key that it keeps."""
    letters = np.arange(1, len(ALPHABET) + 1, dtype=np.uint64)
    factors = np.where(
        np.pad(masks.T, ((0, 1), (0, 0))), _HASH_FACTOR, np.uint64(1)
    ).copy()
    terms = np.pad(masks.T * letters[:, None], ((0, 1), (0, 0))).copy()
    hashes = np.tile(masks @ (np.uint64(256) << letters), (len(codes), 1))
    for characters in codes.T:
        hashes *= factors.take(characters, axis=0)
        hashes += terms.take(characters, axis=0)
    return hashes


def _hash_skip_grams(codes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each skip-gram pattern of ``length`` letters, yield the hashes at every position in each key."""
    factors = _HASH_FACTOR ** np.arange(1, length + 1, dtype=np.uint64)
    for tail_offsets in combinations(range(1, length + _SKIPS_PER_STRETCH), length - 1):
        offsets = [0, *tail_offsets]
        if offsets[-1] < codes.shape[1]:
            yield np.lib.stride_tricks.sliding_window_view(
                codes, offsets[-1] + 1, axis=1
            )[:, :, offsets] @ factors


def letter_pair_sketches(codes: np.ndarray) -> list[np.ndarray]:
    """Return a sketch of two 64-bit words per key, in which each bigram flips one bit.

    An edit replaces one bigram with two or two with one, so it changes at most three bits.
    """
    words, bits = np.divmod(
        (np.arange(64 * 64, dtype=np.uint64) * _HASH_FACTOR >> 57).astype(np.int64), 64
    )
    # Ignore the padding-only bigrams after a short key.
    words[len(ALPHABET) * 64 + len(ALPHABET)] = -1
    padded = np.pad(codes, ((0, 0), (1, 1)), constant_values=len(ALPHABET)).astype(
        np.uint16
    )
    bigrams = (padded[:, :-1] * 64 + padded[:, 1:]).T.astype(np.intp, order="C")
    return [
        np.bitwise_xor.reduce(np.where(words == word, 1 << bits, 0).take(bigrams))
        for word in (0, 1)
    ]


def _distinct_per_row(hashes: np.ndarray) -> pa.ListArray:
    """Deduplicate the hashes in each row, so that a repetitive key does not produce duplicate candidate pairs."""
    hashes = np.sort(hashes, axis=1)
    is_new = np.ones(hashes.shape, bool)
    is_new[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
    offsets = np.append(0, is_new.sum(axis=1).cumsum())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[is_new])
