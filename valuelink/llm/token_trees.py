"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short runs of pre-tokens and whose nodes sum character and token
counts. An edit locates the affected leaves by character offset, re-encodes them with their boundary context, and
updates their ancestors. The tree is a regular column: persist it with the text, and later jobs only re-encode the
regions they edit. No shuffle is required.
"""

import base64
from collections.abc import Iterable
from itertools import accumulate, batched, pairwise
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from valuelink.llm.batches import (
    MemoCache,
    broadcast_per_worker,
    sanitised_text,
    with_computed,
)
from valuelink.llm.bpe import BYTE_LEVEL_PATTERN
from valuelink.schemas import quoted

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
TREE_SCHEMA = "struct<checksum: long, chars: array<int>, tokens: array<int>>"

PRE_TOKENS_PER_LEAF = 16
# Maximum lookahead, in characters, that the split pattern needs to find the end of a pre-token.
CONTEXT_CHARS = 2


def count_tokens(
    documents: DataFrame, ranks_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` for each full text, using a byte-level vocabulary in ``tiktoken`` format.

    Special tokens are treated as ordinary text. Null or empty texts have 0 tokens. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with these names are overwritten.
    """
    get_counter = broadcast_per_worker(
        documents.sparkSession, TokenCounter, Path(ranks_file).read_bytes()
    )

    def count_batch(texts: pa.Array) -> list[list]:
        trees = [TokenTree(get_counter(), value) for value in texts.to_pylist()]
        return [[tree.total for tree in trees], [tree.saved() for tree in trees]]

    return with_computed(
        documents,
        count_batch,
        f"n_tokens long, token_tree {TREE_SCHEMA}",
        sanitised_text(text),
    )


def apply_edits(
    documents: DataFrame,
    ranks_file: str,
    edits: str = "edits",
    text: str = "text",
    tree: str | None = None,
) -> DataFrame:
    """Apply each row's list of edits and incrementally update its exact token count.

    An edit replaces ``length`` code points at ``start``, a zero-based offset into the text after all preceding
    edits. Ranges are clipped to the text. A null list, edit or start is a no-op, a null length is 0, and a null
    text or replacement is treated as empty. ``tree`` names the tree column from a previous call; the tree is
    rebuilt if it is null or was built for a different text or vocabulary.

    Adds or overwrites ``edited_text``, ``n_tokens_before``, ``n_tokens``, ``reencoded_chars`` (the cost of the edits)
    and ``token_tree``. All rows are preserved, including duplicates, and empty input gives empty output.
    """
    get_counter = broadcast_per_worker(
        documents.sparkSession, TokenCounter, Path(ranks_file).read_bytes()
    )

    def edit_row(
        value: str, row_edits: list[dict | None] | None, saved_tree: dict | None
    ) -> tuple:
        token_tree = TokenTree(get_counter(), value, saved_tree)
        n_tokens_before = token_tree.total
        reencoded_chars = 0
        for edit in row_edits or ():
            if edit and edit["start"] is not None:
                reencoded_chars += token_tree.replace(
                    edit["start"], edit["length"] or 0, edit["replacement"] or ""
                )
        return (
            token_tree.text,
            n_tokens_before,
            token_tree.total,
            reencoded_chars,
            token_tree.saved(),
        )

    return with_computed(
        documents,
        lambda *columns: list(
            zip(
                *map(edit_row, *(column.to_pylist() for column in columns)), strict=True
            )
        ),
        f"edited_text string, n_tokens_before long, n_tokens long, reencoded_chars long, token_tree {TREE_SCHEMA}",
        sanitised_text(text),
        F.col(quoted(edits)).cast(EDITS_SCHEMA),
        (F.col(quoted(tree)) if tree else F.lit(None)).cast(TREE_SCHEMA),
    )


class TokenCounter:
    """Splits texts into pre-tokens and counts their tokens."""

    def __init__(self, ranks_data: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in batched(ranks_data.split(), 2)
        }
        encoding = tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._tokens = MemoCache(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._vocabulary_hash = xxh64_intdigest(ranks_data)

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens that concatenate back to the original."""
        return self._pattern.findall(text, concurrent=False)

    def leaves(
        self, pre_tokens: list[str], leaf_size: int
    ) -> tuple[list[str], list[int]]:
        """Group pre-tokens into leaves of ``leaf_size`` and return their texts and token counts."""
        token_counts = map(self._tokens.__getitem__, pre_tokens)
        return list(map("".join, batched(pre_tokens, leaf_size))), list(
            map(sum, batched(token_counts, leaf_size))
        )

    def checksum(self, text: str) -> int:
        """Return a checksum of the text and vocabulary, used to validate a saved tree."""
        return xxh64_intdigest(text.encode(), self._vocabulary_hash) >> 1


class TokenTree:
    """Segment tree for one document. Node ``i`` has children ``2i`` and ``2i + 1``; leaves may be empty."""

    def __init__(
        self, counter: TokenCounter, text: str, saved_tree: dict | None = None
    ) -> None:
        self._counter = counter
        if saved_tree and saved_tree["checksum"] == counter.checksum(text):
            offsets = accumulate(saved_tree["chars"], initial=0)
            self._build(
                [text[start:end] for start, end in pairwise(offsets)],
                saved_tree["tokens"],
            )
        else:
            self._build(*counter.leaves(counter.split(text), PRE_TOKENS_PER_LEAF))

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._texts)

    @property
    def total(self) -> int:
        """The number of tokens in the text."""
        return self._tokens[1]

    def saved(self) -> dict:
        """Serialise the checksum and non-empty leaf counts so the tree can be restored without re-encoding."""
        chars, tokens = (
            list(filter(None, sums[self._size :]))
            for sums in (self._chars, self._tokens)
        )
        return {
            "checksum": self._counter.checksum(self.text),
            "chars": chars,
            "tokens": tokens,
        }

    def replace(self, start: int, length: int, replacement: str) -> int:
        """Replace a range of the text and return the number of re-encoded characters."""
        start, end = (
            min(max(bound, 0), self._chars[1])
            for bound in (start, start + max(length, 0))
        )
        first, offset = self._leaf_at(max(start - CONTEXT_CHARS, 0))
        last, _ = self._leaf_at(max(end - 1, 0))
        old_text = "".join(self._texts[first : last + 1])
        region = old_text[: start - offset] + replacement + old_text[end - offset :]
        region_end = offset + len(old_text)
        # The pattern has no lookbehind, so pre-tokens after a preserved boundary are unchanged.
        while (pre_tokens := self._split_up_to(region, region_end)) is None:
            new_last, _ = self._leaf_at(region_end + len(region))
            extension = "".join(self._texts[last + 1 : new_last + 1])
            region = region + extension
            region_end = region_end + len(extension)
            last = new_last
        self._store(first, last + 1, pre_tokens)
        return len(region)

    def _split_up_to(self, region: str, region_end: int) -> list[str] | None:
        """Split ``region`` into pre-tokens, or return None if the last one extends into the text at ``region_end``."""
        context = ""
        while (
            len(context) < CONTEXT_CHARS and region_end + len(context) < self._chars[1]
        ):
            context += self._texts[self._leaf_at(region_end + len(context))[0]]
        context = context[:CONTEXT_CHARS]
        pre_tokens = self._counter.split(region + context)
        excess_chars = len(context)
        while excess_chars > 0:
            excess_chars -= len(pre_tokens.pop())
        return None if excess_chars else pre_tokens

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the last character."""
        position = min(position, self._chars[1] - 1)
        node = 1
        start = 0
        while node < self._size:
            node *= 2
            if position >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node - self._size, start

    def _store(self, first: int, end: int, pre_tokens: list[str]) -> None:
        """Distribute pre-tokens across leaves ``[first, end)``, rebuilding the tree with more leaves on overflow."""
        leaf_size = len(pre_tokens) // (end - first) + 1
        if leaf_size > 4 * PRE_TOKENS_PER_LEAF:
            texts = self._texts
            tokens = self._tokens[self._size :]
            texts[first:end], tokens[first:end] = self._counter.leaves(
                pre_tokens, PRE_TOKENS_PER_LEAF
            )
            self._build(list(filter(None, texts)), filter(None, tokens))
            return
        new_leaves = zip(*self._counter.leaves(pre_tokens, leaf_size), strict=True)
        for leaf in range(first, end):
            self._texts[leaf], tokens = next(new_leaves, ("", 0))
            node = self._size + leaf
            char_delta = len(self._texts[leaf]) - self._chars[node]
            token_delta = tokens - self._tokens[node]
            while node:
                self._chars[node] += char_delta
                self._tokens[node] += token_delta
                node //= 2

    def _build(self, texts: list[str], tokens: Iterable[int]) -> None:
        self._size = 1 << (len(texts) - 1).bit_length()
        padding = self._size - len(texts)
        self._texts = texts + [""] * padding
        self._chars = _build_sum_tree(list(map(len, self._texts)))
        self._tokens = _build_sum_tree([*tokens] + [0] * padding)


def _build_sum_tree(level: list[int]) -> list[int]:
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
