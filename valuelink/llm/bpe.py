"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Each pre-token is merged using a segment tree over the ranks of its adjacent pairs, which takes O(n log n) time even
for a million-character word. No shuffle is needed: the tokenizer file is broadcast, and each worker caches the
pre-tokens it has merged.
"""

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valuelink.llm.batches import (
    MemoCache,
    broadcast_per_worker,
    sanitised_text,
    with_computed,
)
from valuelink.schemas import quoted

# The pre-tokenization pattern used by byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}

_NON_LATIN = regex.compile(r"[^\x00-\u017f]")
_DELETED = -1


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text into an ``ids`` column and, if ``with_decoded``, add the round-tripped text as ``decoded``.

    Special tokens are not inserted, but any that appear literally in the text map to their ids. There is no truncation
    or padding. Null or empty text yields no tokens. All rows are preserved, including duplicates, and empty input
    gives empty output. Existing columns with the same names are replaced.
    """
    get_codec = _broadcast_codec(documents.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    output_ddl = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_computed(documents, encode_batch, output_ddl, sanitised_text(text))


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_path)
    id_lists = F.coalesce(F.col(quoted(ids)), F.array()).cast("array<long>")
    return with_computed(
        encoded, lambda values: [get_codec().decode(values)], "decoded string", id_lists
    )


def merge_pairs(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked adjacent pair into ``merged_ids[rank]`` until no merge applies.

    Leaf ``i`` of the segment tree stores ``rank * size + i`` for the pair starting at position ``i``. Each internal
    node stores the minimum of its children, so the root identifies the next merge. A merge updates three leaves.
    """
    count, no_rank = len(symbols), len(merged_ids)
    size = 1 << (count - 1).bit_length()
    sentinel = no_rank * size
    leaves = [
        ranks.get(pair, no_rank) * size + pos
        for pos, pair in enumerate(pairwise(symbols))
    ]
    tree = [sentinel] * size + leaves + [sentinel] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_rank(pos: int, rank: int) -> None:
        node, minimum = size + pos, rank * size + pos
        while node and tree[node] != minimum:
            tree[node] = minimum
            if tree[node ^ 1] < minimum:
                minimum = tree[node ^ 1]
            node >>= 1

    symbols = [*symbols, _DELETED]
    prev_links = list(range(-1, count))
    next_links = list(range(1, count + 1))
    while tree[1] < sentinel:
        rank, pos = divmod(tree[1], size)
        right_pos = next_links[pos]
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        symbols[pos], symbols[right_pos] = merged_ids[rank], _DELETED
        update_rank(right_pos, no_rank)
        if prev_pos >= 0:
            update_rank(prev_pos, ranks.get((symbols[prev_pos], symbols[pos]), no_rank))
        update_rank(pos, ranks.get((symbols[pos], symbols[next_pos]), no_rank))
    return [symbol for symbol in symbols if symbol != _DELETED]


class BytePairCodec:
    """Batch BPE encoder and decoder built from tokenizer JSON. Unsupported settings raise ``ValueError``."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _require_supported(model["type"] == "BPE", "models other than BPE")
        for setting in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ):
            _require_supported(not model.get(setting), setting)
        for setting in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[setting] for token in added_tokens),
                f"added tokens with {setting}",
            )
        _require_supported(
            not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
            "decoders other than ByteLevel",
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]
        _require_supported(
            all(char + end in vocab for char in _BYTE_TO_CHAR for end in ("", suffix)),
            "missing bytes",
        )
        self._inner_ids = [vocab[char] for char in _BYTE_TO_CHAR]
        self._final_ids = [vocab[char + suffix] for char in _BYTE_TO_CHAR]
        self._splitter = _PreTokenizer(spec)
        self._packed_ids = MemoCache(self._merge)

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            token_id: _token_to_bytes(token) if spec["decoder"] else token.encode()
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._shown = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            [0, *accumulate(len(buffer) // ids.itemsize for buffer in packed)], ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        ids = id_lists.flatten().fill_null(_DELETED).to_numpy()
        tokens = self._shown.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._shown)))
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        ).astype(offsets.dtype)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_text(self, text: str) -> bytes:
        packed = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                packed.append(array("i", [self._added[part]]).tobytes())
            else:
                packed.extend(
                    map(self._packed_ids.__getitem__, self._splitter.pre_tokens(part))
                )
        return b"".join(packed)

    def _merge(self, pre_token: str) -> bytes:
        *inner_bytes, final_byte = pre_token.encode()
        symbols = [
            *map(self._inner_ids.__getitem__, inner_bytes),
            self._final_ids[final_byte],
        ]
        return array("i", merge_pairs(symbols, self._ranks, self._products)).tobytes()


class _PreTokenizer:
    """Normalises text and splits it into pre-tokens.

    Python and ``tokenizers`` use different Unicode versions. Text containing a character they may handle
    differently falls back to the ``tokenizers`` implementation, which is several times slower.
    """

    def __init__(self, spec: dict) -> None:
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ]
        match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
                "use_regex", True
            ):
                self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._pattern = regex.compile(pattern)
            case unsupported:
                raise ValueError(
                    f"not supported in a tokenizer file: the pre-tokenizer {unsupported}"
                )
        _require_supported(
            not self._pattern.groups, "capturing groups in the split pattern"
        )
        spec_without_vocab = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._is_settled = MemoCache(_is_settled)

    def pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or all(
            map(self._is_settled.__getitem__, _NON_LATIN.findall(text))
        ):
            for normalise in self._normalisers:
                text = normalise(text)
            return self._pattern.findall(text, concurrent=False)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            _token_to_bytes(token).decode()
            for token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], BytePairCodec]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    BytePairCodec(tokenizer_json)
    return broadcast_per_worker(spark, BytePairCodec, tokenizer_json)


def _is_settled(character: str) -> bool:
    """Return whether a character is a non-decomposable symbol (e.g. emoji) or has kept its Unicode 3.2 category."""
    ucd_3_2 = unicodedata.ucd_3_2_0
    if unicodedata.category(character) == "So" and not unicodedata.decomposition(
        character
    ):
        return True
    return all(
        ucd_3_2.category(char) == unicodedata.category(char) != "Cn"
        for char in character + character.lower()
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma never becomes a word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.compile(pattern).sub,
                content.replace("\\", r"\\"),
                concurrent=False,
            )
    raise ValueError(f"not supported in a tokenizer file: the normalizer {step}")


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"not supported in a tokenizer file: {feature}")
