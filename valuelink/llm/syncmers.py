"""Document fingerprints from closed syncmers (Edgar, 2021), as column expressions that run in the JVM.

Text is processed as UTF-8 bytes. A k-mer (k consecutive bytes) is a closed syncmer, or anchor, if its minimum-hash
s-mer is the first or last one. Selection depends only on the k-mer, so a text keeps all its anchors when embedded in a
longer one, and an edit affects only the anchors it overlaps. About 2 in ``k - s + 1`` k-mers are anchors, and two texts
with a common substring of ``2k - s - 1`` bytes are guaranteed to share one. The same rule applies to prose, writing
systems without spaces and encoded blobs, regardless of length.
"""

from collections.abc import Callable
from functools import reduce
from operator import le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.llm.batches import sanitised_text
from valuelink.llm.ring import with_next_row
from valuelink.schemas import quoted

KMER_LENGTH = 16
SMER_LENGTH = 5

_OFFSET_BITS = 31
_OFFSET_MASK = 2**_OFFSET_BITS - 1


def compute_fingerprint(
    text: Column, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> Column:
    """Compute the closed syncmers of the full text as ascending zero-based byte ``offsets`` and 32-bit ``hashes``.

    Ties between s-mers go to the leftmost. Null text is treated as empty. Texts shorter than ``k`` bytes have no
    anchors and are distinguished by ``digest``, a hash of the full text.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")

    def find_anchor_offsets(smer_hashes: Column) -> Column:
        def find_boundary_minima(
            direction: int, compare: Callable[[Column, Column], Column]
        ) -> Column:
            def get_anchor_offset(smer_hash: Column, index: Column) -> Column:
                # Right-nested ANDs short-circuit at the first smaller neighbour, after three comparisons on average.
                conditions = [
                    compare(smer_hash, F.get(smer_hashes, index + direction * distance))
                    for distance in range(k - s, 0, -1)
                ]
                is_minimum = reduce(lambda acc, condition: condition & acc, conditions)
                return F.call_function(
                    "if",
                    is_minimum,
                    index if direction > 0 else index - (k - s),
                    F.lit(-1),
                )

            return F.array_remove(F.transform(smer_hashes, get_anchor_offset), -1)

        return F.sort_array(
            F.concat(find_boundary_minima(1, le), find_boundary_minima(-1, lt))
        )

    def fingerprint_bytes(data: Column) -> Column:
        def with_hashes(offsets: Column) -> Column:
            return _build_fingerprint_struct(
                data,
                offsets,
                F.transform(
                    offsets, lambda offset: F.hash(F.substring(data, offset + 1, k))
                ),
            )

        starts = F.sequence(F.lit(1), F.length(data) - s + 1)
        smer_hashes = F.transform(
            starts, lambda start: F.xxhash64(F.substring(data, start, s))
        )
        return _let(
            F.when(
                F.length(data) >= k, _let(smer_hashes, find_anchor_offsets)
            ).otherwise(F.array()),
            with_hashes,
        )

    return _let(_bytes(text), fingerprint_bytes)


def splice_fingerprints(
    head: Column,
    head_fingerprint: Column,
    tail: Column,
    tail_fingerprint: Column,
    k: int = KMER_LENGTH,
    s: int = SMER_LENGTH,
) -> Column:
    """Fingerprint ``head`` concatenated with ``tail``, reusing the fingerprints of two texts they are prefixes of.

    Anchors are context-independent, so only the k-mers spanning the boundary need to be computed. The result equals
    ``compute_fingerprint`` of the concatenated text.
    """
    head, tail = _bytes(head), _bytes(tail)

    def get_prefix_anchors(
        fingerprint: Column, length: Column, shift: Column | None
    ) -> Column:
        def truncate(args: Column) -> Column:
            offsets = F.filter(args.found.offsets, lambda offset: offset <= args.last)
            shifted = (
                offsets
                if shift is None
                else F.transform(offsets, lambda offset: offset + args.shift)
            )
            return _let(
                shifted,
                lambda new_offsets: _build_fingerprint_struct(
                    F.lit(0),
                    new_offsets,
                    F.slice(args.found.hashes, 1, F.size(new_offsets)),
                ),
            )

        shift_fields = [] if shift is None else [shift.alias("shift")]
        return _let(
            F.struct(
                fingerprint.alias("found"), (length - k).alias("last"), *shift_fields
            ),
            truncate,
        )

    boundary_start = F.greatest(F.length(head) - (k - 1), F.lit(0))
    boundary = F.concat(
        F.substring(head, boundary_start + 1, k - 1), F.substring(tail, 1, k - 1)
    )
    parts = F.array(
        get_prefix_anchors(head_fingerprint, F.length(head), None),
        get_prefix_anchors(
            compute_fingerprint(boundary, k, s), F.length(boundary), boundary_start
        ),
        get_prefix_anchors(tail_fingerprint, F.length(tail), F.length(head)),
    )
    return _let(
        parts,
        lambda segments: _build_fingerprint_struct(
            F.concat(head, tail),
            F.flatten(segments.offsets),
            F.flatten(segments.hashes),
        ),
    )


def with_next_fingerprint(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``fingerprint``, plus ``next_text`` and ``next_fingerprint`` from the next row.

    Rows are paired in ascending id order, nulls last, and the last wraps around to the first. Null text is treated as
    empty. All rows are preserved, including duplicates, and empty input gives empty output. Other columns are ignored.
    """
    rows = documents.select(
        F.col(quoted(doc_id)).alias("doc_id"), sanitised_text(text).alias("text")
    )
    paired = with_next_row(rows, "doc_id", lambda row: compute_fingerprint(row["text"]))
    flattened = paired.select("row.*", "derived", "next_row.text", "next_derived")
    return flattened.toDF(
        "doc_id", "text", "fingerprint", "next_text", "next_fingerprint"
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated integers: the digest followed by the anchor hashes in order."""
    return F.concat_ws(
        " ", fingerprint["digest"], fingerprint["hashes"].cast("array<string>")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchors, from 0 to 1.

    If neither has anchors, the result is 1 when their digests match and 0 otherwise.
    """
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(
        F.try_divide(intersection_size, union_size),
        (left["digest"] == right["digest"]).cast("double"),
    )


def count_aligned_anchors(left: Column, right: Column) -> Column:
    """Count the anchors that have the same hash and offset in both fingerprints."""
    return F.size(
        F.array_intersect(
            *(
                _pack_anchors(fingerprint, lambda offset: offset)
                for fingerprint in (left, right)
            )
        )
    )


def match_anchors(left: Column, right: Column) -> Column:
    """Return ``offset`` and ``other_offset`` for each anchor shared by two fingerprints, sorted by ``offset``.

    Matches with the same offset difference belong to one passage that was preserved or moved as a whole. A repeated
    anchor yields a single match between its first occurrences, so repetitive texts add no extra cost.
    """
    # Pack each anchor as (hash, side, offset), with the left text's offsets reversed. After sorting, the first
    # occurrences of a hash in the two texts are adjacent.
    side_bit = 2**_OFFSET_BITS

    def find_matches(merged: Column) -> Column:
        def is_match(position: Column) -> Column:
            return (
                F.shiftright(
                    merged[position].bitwiseXOR(merged[position - 1]), _OFFSET_BITS
                )
                == 1
            )

        def build_match(position: Column) -> Column:
            reversed_offset, other_offset = (
                _unpack_offset(merged[index]) for index in (position - 1, position)
            )
            return F.struct(
                (_OFFSET_MASK - reversed_offset).alias("offset"),
                other_offset.alias("other_offset"),
            )

        positions = F.when(
            F.size(merged) > 1, F.sequence(F.lit(1), F.size(merged) - 1)
        ).otherwise(F.array())
        return F.sort_array(F.transform(F.filter(positions, is_match), build_match))

    packed = F.concat(
        _pack_anchors(left, lambda offset: side_bit - 1 - offset),
        _pack_anchors(right, lambda offset: offset + side_bit),
    )
    return _let(F.sort_array(packed), find_matches)


def _bytes(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def _build_fingerprint_struct(data: Column, offsets: Column, hashes: Column) -> Column:
    return F.struct(
        F.hash(data).alias("digest"), offsets.alias("offsets"), hashes.alias("hashes")
    )


def _pack_anchors(
    fingerprint: Column, encode_offset: Callable[[Column], Column]
) -> Column:
    """Pack each anchor into a long, with its hash in the upper 32 bits and ``encode_offset(offset)`` in the lower 32."""
    hashes, offsets = (
        fingerprint[name].cast("array<long>") for name in ("hashes", "offsets")
    )
    return F.zip_with(
        hashes,
        offsets,
        lambda anchor_hash, offset: F.shiftleft(anchor_hash, 32).bitwiseOR(
            encode_offset(offset)
        ),
    )


def _unpack_offset(packed: Column) -> Column:
    return packed.bitwiseAND(_OFFSET_MASK).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), body)[0]
