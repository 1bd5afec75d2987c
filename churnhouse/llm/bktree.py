"""Array-backed BK-trees for Hamming distance search over 64-bit fingerprints (Burkhard and Keller, 1973)."""

from typing import NamedTuple

import numpy as np

from churnhouse.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A tree of distinct fingerprints in which each edge is labelled with the distance from parent to child.

    Attributes:
        fingerprints: The nodes in breadth-first order, starting with the root.
        edges: `parent * 65 + distance` for each non-root node. Sorted in ascending order, so a node's children within
            a distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray


def build_tree(fingerprints: np.ndarray) -> tuple[BKTree, np.ndarray]:
    """Insert distinct unsigned fingerprints in order, level by level. Return the tree and each node's input index."""
    input_indices = np.zeros(1, np.int64)
    edges = np.zeros(0, np.int64)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
            fingerprints[pending] ^ fingerprints[input_indices[parents]]
        )
        # The first fingerprint for each edge becomes the child node; the rest are inserted into its subtree.
        new_edges, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(input_indices) + edge_indices, first_indices)
        input_indices = np.append(input_indices, pending[first_indices])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_indices)
    return BKTree(fingerprints[input_indices], edges), input_indices


def search_tree(
    tree: BKTree, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all pairs with a Hamming distance of at most `radius`.

    The traversal is vectorised across queries. By the triangle inequality, only the edges from d - radius to
    d + radius need to be followed from a node at distance d.
    """
    query_ids = np.arange(len(queries))
    node_ids = np.zeros(len(queries), np.int64)
    matches = [np.zeros((2, 0), np.int64)]
    while len(query_ids):
        distance = np.bitwise_count(
            queries[query_ids] ^ tree.fingerprints[node_ids]
        ).astype(np.int64)
        is_match = distance <= radius
        matches.append(np.stack([query_ids[is_match], node_ids[is_match]]))
        starts = np.searchsorted(
            tree.edges, node_ids * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        counts = (
            np.searchsorted(
                tree.edges,
                node_ids * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            - starts
        )
        query_ids = np.repeat(query_ids, counts)
        node_ids = concat_ranges(starts + 1, counts)
    return tuple(np.concatenate(matches, axis=1))
