"""Text trimming and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Generational suffixes, which some sources include and others omit.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_SUFFIX_WORD = (
    f"(^|[^{_WORD_CHARACTERS}])(?:{'|'.join(NAME_SUFFIXES)})(?![{_WORD_CHARACTERS}])"
)


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is neither null nor blank."""
    return strip_to_null(text).isNotNull()


def normalise_sheet_name(name: Column | str) -> Column:
    """Lowercase and trim a name to build the join key for the sheet."""
    return strip(F.lower(name))


def name_key(name: Column | str) -> Column:
    """Build the key for matching names across sources, such as ``cj drolathe`` for ``C.J. Drol-Athe Jr.``.

    The key is lowercase and has no generational suffixes. Only ``a`` to ``z``, digits and single spaces remain;
    other characters are deleted rather than replaced, so a key can be empty.
    """
    without_suffixes = F.regexp_replace(F.lower(name), _SUFFIX_WORD, "$1")
    cleaned = F.regexp_replace(without_suffixes, "[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(cleaned, " {2,}", " "))


def non_empty_key(name: Column | str) -> Column:
    """Return ``name_key`` as a generator column that drops rows whose key is null or empty.

    A filter would do the same, but Spark would push it below any ``distinct`` and normalise every row twice.
    """
    return F.explode(F.array_remove(F.array(F.coalesce(name_key(name), F.lit(""))), ""))


def sort_words(key: Column | str) -> Column:
    """Sort the words of a key in ascending order, so that scores are independent of word order."""
    return F.array_join(F.sort_array(F.split(key, " ")), " ")


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )
