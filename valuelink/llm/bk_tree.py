"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), with many trees stored in one set of arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance ``d``
from a node can only match in the subtrees keyed ``d - radius`` to ``d + radius``. Construction and search are
vectorised across all trees in a forest, one level at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from valuelink.llm.batches import concat_ranges

_DISTANCES = 65
_PROBES_PER_BATCH = 2**17


class Forest(NamedTuple):
    """Array-backed BK-trees. Node ``i`` stores ``fingerprints[i]``, and ``trees`` holds the sorted tree ids.

    The roots come first, one per tree. The remaining nodes line up with their incoming ``edges``, encoded as
    ``parent * 65 + distance``. Nodes are numbered in level order, so ``edges`` is also sorted.
    """

    trees: np.ndarray
    edges: np.ndarray
    fingerprints: np.ndarray


def hamming(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((first ^ second).view(np.uint64)).astype(np.int64)


def build_forest(tree_ids: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Build a forest with ``fingerprints[i]`` in tree ``tree_ids[i]``. The result is independent of input order."""
    order = np.argsort(fingerprints)
    slots = tree_ids[order]
    pending = fingerprints[order]
    levels, nodes, offset = [], [], 0
    while len(pending) or not levels:
        # Insert the first fingerprint for each empty slot as a node, and route the rest to that node's child edges.
        slots, inserted, parents = np.unique(
            slots, return_index=True, return_inverse=True
        )
        levels.append(slots)
        nodes.append(pending[inserted])
        edges = (offset + parents) * _DISTANCES + hamming(pending, nodes[-1][parents])
        slots = np.delete(edges, inserted)
        pending = np.delete(pending, inserted)
        offset = offset + len(inserted)
    return Forest(
        levels[0], np.concatenate(levels)[len(levels[0]) :], np.concatenate(nodes)
    )


def search_forest(
    forest: Forest, tree_ids: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search tree ``tree_ids[i]`` for ``probes[i]``, yielding batches of probes and their matches within ``radius``."""
    has_tree = np.isin(tree_ids, forest.trees)
    stack = [(probes[has_tree], np.searchsorted(forest.trees, tree_ids[has_tree]))]
    while stack:
        probes, nodes = stack.pop()
        if len(probes) > _PROBES_PER_BATCH:
            stack.extend(
                zip(np.array_split(probes, 2), np.array_split(nodes, 2), strict=True)
            )
            continue
        candidates = forest.fingerprints[nodes]
        distances = hamming(probes, candidates)
        yield probes[distances <= radius], candidates[distances <= radius]
        start = np.searchsorted(
            forest.edges, nodes * _DISTANCES + np.maximum(distances - radius, 0)
        )
        end = np.searchsorted(
            forest.edges,
            nodes * _DISTANCES + np.minimum(distances + radius + 1, _DISTANCES),
        )
        if (end > start).any():
            stack.append(
                (
                    np.repeat(probes, end - start),
                    len(forest.trees) + concat_ranges(start, end - start),
                )
            )
