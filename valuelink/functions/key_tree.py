"""A tree index for nearest-neighbour search over name keys of equal length, using branch and bound.

The keys are sorted by their reversed text, so adjacent keys share a suffix, and form the leaves of a tree with a
fan-out of four. A node's *profile* is the union of the letters its keys have at each position. Any subsequence a
query shares with one of those keys is also shared with the profile, so the longest common subsequence (LCS) with the
profile is an upper bound for the subtree. Unlike a bound from letter counts, it accounts for letter order, and it
costs no more than scoring one key.

Nodes are expanded best-first, and pruned once their bound cannot beat the best key found.
"""

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from valuelink.functions.similarity import (
    lcs_lengths,
    encode,
    group_by_bitmask_width,
    position_masks,
    ratios_from_lcs,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_OUT = 4

# The first limits the memory used by the search frontier; the second keeps arrays within the CPU cache.
_PAIRS_PER_TRAVERSAL = 2**25
_NODES_PER_STEP = 2**12


class KeyTree:
    """A search tree over ``keys`` and their word-sorted ``texts``, which must all have the same length.

    Results are exact for any input order, but the search is faster when the input is sorted by reversed text.

    Attributes:
        bounded: The number of comparisons between a query and a node profile.
        scored: The number of comparisons between a query and a key.
    """

    def __init__(self, keys: pa.Array, texts: pa.Array) -> None:
        sort_order = pc.sort_indices(keys)
        self._keys = keys.take(sort_order)
        self._length = len(texts[0].as_py())
        # Each level holds the node profiles and the rank of the smallest key in each subtree.
        self._levels = [
            (position_masks(encode(texts)), np.argsort(sort_order.to_numpy()))
        ]
        while len(self._levels[-1][1]) > 1:
            masks, ranks = self._levels[-1]
            starts = np.arange(0, len(ranks), FAN_OUT)
            self._levels.append(
                (
                    np.bitwise_or.reduceat(masks, starts),
                    np.minimum.reduceat(ranks, starts),
                )
            )
        self.bounded = self.scored = 0

    def nearest(
        self, texts: pa.Array, min_ratios: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the best key and its ratio for each text, breaking ties by the smallest key.

        If no key reaches a text's value in ``min_ratios``, return null and that value.
        """
        key_count = len(self._keys)
        lengths = pc.binary_length(texts).to_numpy()
        total_lengths = lengths.astype(np.int64) + self._length
        min_lcs = np.ceil(min_ratios * total_lengths / 200 - 1e-6).astype(np.int64)
        # Pack LCS length and key rank into one score, which prefers the longer LCS and then the smaller key.
        scores = min_lcs * key_count - 1
        for group in group_by_bitmask_width(lengths):
            by_length = group[np.argsort(lengths[group])]
            for rows in np.array_split(
                by_length, -(-len(group) * key_count // _PAIRS_PER_TRAVERSAL)
            ):
                scores[rows] = self._descend(
                    encode(texts.take(rows)).T.copy(), lengths[rows], scores[rows]
                )
        is_found = scores >= min_lcs * key_count
        best_keys = self._keys.take(
            pa.array(key_count - 1 - scores % key_count, mask=~is_found)
        )
        return best_keys, np.where(
            is_found, ratios_from_lcs(scores // key_count, total_lengths), min_ratios
        )

    def _descend(
        self, codes: np.ndarray, lengths: np.ndarray, best_scores: np.ndarray
    ) -> np.ndarray:
        """Search the tree, updating ``best_scores`` in place wherever a key scores higher."""
        frontier: dict[tuple[int, int], list[np.ndarray]] = defaultdict(list)

        def visit_nodes(level: int, text_ids: np.ndarray, node_ids: np.ndarray) -> None:
            masks, ranks = self._levels[level]
            lcs = lcs_lengths(
                masks, node_ids, codes[: lengths[text_ids].max()].take(text_ids, axis=1)
            )
            scores = (lcs + 1) * len(self._keys) - 1 - ranks[node_ids]
            if level == 0:
                self.scored += len(node_ids)
                np.maximum.at(best_scores, text_ids, scores)
                return
            self.bounded += len(node_ids)
            can_improve = scores > best_scores[text_ids]
            entries = np.stack([text_ids, node_ids, scores]).compress(
                can_improve, axis=1
            )
            lcs = lcs[can_improve]
            for bound in np.flatnonzero(np.bincount(lcs)).tolist():
                frontier[bound, level].append(entries.compress(lcs == bound, axis=1))

        visit_nodes(
            len(self._levels) - 1,
            np.arange(len(best_scores)),
            np.zeros(len(best_scores), np.int64),
        )
        while frontier:
            bound, level = max(frontier)
            entries = np.hstack(frontier.pop((bound, level)))
            texts, nodes, _ = entries.compress(
                entries[2] > best_scores[entries[0]], axis=1
            )
            for start in range(0, len(nodes), _NODES_PER_STEP):
                chunk = slice(start, start + _NODES_PER_STEP)
                children = (nodes[chunk, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                exists = children < len(self._levels[level - 1][1])
                visit_nodes(
                    level - 1,
                    np.repeat(texts[chunk], FAN_OUT)[exists],
                    children[exists],
                )
        return best_scores
