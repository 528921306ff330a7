"""Word splitting, counting and hashing. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# In Java regexes, \s matches only ASCII whitespace.
WORD_PATTERN = r"\S+"


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a batch: word ``i`` is ``distinct[codes[i]]``, from text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array, keep_case: bool = False) -> WordBatch:
    """Split texts into words, lowercasing A-Z unless ``keep_case`` is set.

    The result is dictionary-encoded so that later steps process each distinct word only once.
    """
    splits = pc.ascii_split_whitespace(texts if keep_case else pc.ascii_lower(texts))
    words = splits.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(splits).filter(is_word).to_numpy(),
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(texts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
