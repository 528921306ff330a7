"""Vectorised tokenization and feature extraction for the secret tagger, over a batch of texts.

A token is a run of letters and digits, a single other character, or a line break. A *span* is a run of tokens that
could form one credential, delimited by whitespace, quotes, brackets and assignment operators.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FEATURE_BITS = 18
FEATURE_COUNT = 2**FEATURE_BITS

# This byte never occurs in valid UTF-8, so it is safe as a text terminator.
_END_OF_TEXT = b"\xff"
_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _SIGN, _DELIMITER = (
    1 << bit for bit in range(7)
)
_WORD_MASK = _LOWER | _UPPER | _DIGIT | _FOREIGN
_CHAR_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _FOREIGN: bytes(range(0x80, 0xFF)),
    _NOT_HEX: (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    _SIGN: b"!#$%*+-./\\^_~",
    _DELIMITER: b"\n\"&'(),:;<=>?@[]`{|}" + _END_OF_TEXT,
}
_CHAR_CLASS_TABLE = bytes(
    sum(flag for flag, members in _CHAR_CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)
# Lookup table that buckets lengths and counts at these boundaries.
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 6, 8, 12, 16, 20, 28, 40], np.arange(41), side="right"
).astype(np.uint32)
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 1, 2)
_HASH_MULTIPLIER = 0x9E3779B1


class TokenBatch:
    """Tokens from a batch of texts, flattened into one sequence. Each text ends with a sentinel flagged by ``is_end``.

    Token ``i`` belongs to text ``rows[i]`` and covers the byte range ``[starts[i], ends[i])``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._text = _END_OF_TEXT.join(
            [*texts.cast(pa.large_binary()).to_pylist(), b""]
        )
        self._bytes = np.frombuffer(self._text, np.uint8)
        self._classes = np.frombuffer(self._text.translate(_CHAR_CLASS_TABLE), np.uint8)
        is_word = self._classes & _WORD_MASK != 0
        in_token = self._classes != 0
        is_boundary = np.r_[True, ~(is_word[1:] & is_word[:-1]), True]
        self.starts = np.flatnonzero(in_token & is_boundary[:-1])
        self.ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
        self.is_end = self._bytes[self.starts] == _END_OF_TEXT[0]
        self.rows = np.cumsum(self.is_end) - self.is_end

    def code_points(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert batch byte offsets to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self._bytes >> 6 == 0b10)
        text_starts = np.append(0, self.ends[self.is_end])[rows]
        return (
            offsets
            - text_starts
            - (
                continuations.searchsorted(offsets)
                - continuations.searchsorted(text_starts)
            )
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature type, holding each token's hashed feature index in ``[0, FEATURE_COUNT)``."""
        for feature_type, values in enumerate(self._descriptions(), 1):
            hashed = (
                values.astype(np.uint32, copy=False) + (feature_type << 26)
            ) * np.uint32(_HASH_MULTIPLIER)
            yield (hashed ^ hashed >> 15) * np.uint32(
                _HASH_MULTIPLIER
            ) >> 32 - FEATURE_BITS

    def _descriptions(self) -> Iterator[np.ndarray]:
        """Yield raw features: token and span shapes, context words, and text statistics that indicate the file type."""
        lengths = self.ends - self.starts
        first_bytes = self._bytes[self.starts]
        classes = np.bitwise_or.reduceat(self._classes, self.starts)
        # Random strings switch between lowercase, uppercase and digits far more often than identifiers do.
        alnum_flags = self._classes & (_LOWER | _UPPER | _DIGIT)
        changed = np.r_[
            (alnum_flags[1:] != alnum_flags[:-1])
            & (alnum_flags[1:] != 0)
            & (alnum_flags[:-1] != 0),
            False,
        ]
        transitions = np.bincount(
            self.starts.searchsorted(np.flatnonzero(changed), "right") - 1,
            minlength=len(lengths),
        )
        shape, (word_hash, prefix, suffix) = _encode_token_shape(
            classes, lengths, transitions
        ), self._spellings(lengths)

        is_adjacent = self.starts == self._beside(self.ends, -1)
        is_delimiter = classes & _DELIMITER != 0
        is_adjacent &= self.starts > 0
        is_span_start = ~is_adjacent | is_delimiter | np.roll(is_delimiter, 1)
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        span_totals = (
            np.add.reduceat(values, span_starts) for values in (lengths, transitions)
        )
        span_shape = _encode_token_shape(
            np.bitwise_or.reduceat(classes, span_starts), *span_totals
        )[span_ids]
        position = (
            is_span_start + 2 * np.roll(is_span_start, -1) + 4 * is_adjacent
        ).astype(np.uint32)

        # Treat the word before a span as its key name; a "=" or ":" between them marks an assignment.
        is_word = classes & _WORD_MASK != 0
        is_assignment = (first_bytes == ord("=")) | (first_bytes == ord(":"))
        last_word_index = np.maximum.accumulate(
            np.where(is_word | self.is_end, np.arange(len(lengths)), -1)
        )
        key_index = np.append(-1, last_word_index)[span_starts]
        assignments = np.append(0, np.cumsum(is_assignment))
        role = (
            (assignments[span_starts] > assignments[key_index + 1])
            + 2 * is_delimiter[span_starts]
        ).astype(np.uint32)

        yield from (
            shape,
            word_hash,
            prefix,
            classes.astype(np.uint32) << 3 | position,
            word_hash << 3 | position,
        )
        yield from (
            span_shape << 3 | position,
            span_shape << 2 | role[span_ids],
            prefix[span_starts][span_ids] << 3 | position,
        )
        yield from (
            (feature[key_index] << 2 | role)[span_ids] << 1 | is_span_start
            for feature in (word_hash, suffix)
        )
        yield from (self._beside(word_hash, offset) for offset in _CONTEXT_OFFSETS)
        yield from (
            self._beside(shape, offset) << 3 | position for offset in (-2, -1, 1, 2)
        )
        for mask in (is_assignment, classes & _DIGIT != 0, first_bytes == ord("\n")):
            percent = 100 * np.bincount(self.rows, mask) // np.bincount(self.rows)
            yield _LENGTH_BUCKETS.take(percent.astype(np.int64), mode="clip")[
                self.rows
            ] << 8 | classes

    def _spellings(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lowercased token's hash (of its first 8 bytes and length), 3-byte prefix and 3-byte suffix."""
        byte_windows = np.ndarray(
            len(self._text), "<u8", self._text.lower() + bytes(8), strides=(1,)
        )
        masks = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)
        prefix = byte_windows[self.starts] & masks.take(lengths, mode="clip")
        suffix = (
            byte_windows[np.maximum(self.ends - 3, self.starts)]
            & masks[np.minimum(lengths, 3)]
        )
        word_hash = (prefix * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(
            np.uint32
        ) + lengths.astype(np.uint32)
        return (
            word_hash,
            (prefix & masks[3]).astype(np.uint32),
            suffix.astype(np.uint32),
        )

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token at ``offset`` from each token, or 0 across a text boundary."""
        shifted = np.roll(values, -offset)
        ends = np.flatnonzero(self.is_end)
        for distance in range(abs(offset)):
            shifted.put(
                ends - distance if offset > 0 else ends + 1 + distance, 0, mode="wrap"
            )
        return shifted


def _encode_token_shape(
    classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    return (
        _LENGTH_BUCKETS.take(lengths, mode="clip") << 12
        | _LENGTH_BUCKETS.take(transitions, mode="clip") // 2 << 8
        | classes
    )
