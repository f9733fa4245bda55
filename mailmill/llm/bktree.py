"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored as flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from mailmill.llm.arrays import concat_ranges

# Hamming distances range from 0 to 64.
_N_DISTANCES = 65
_MAX_FRONTIER = 1 << 16


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """BK-trees where node i stores `prints[i]`. `edges` holds the sorted keys (parent * 65 + distance) of `children`."""

    prints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def plant(cls, fingerprints: np.ndarray, roots: np.ndarray) -> "Forest":
        """Build all trees one level at a time, inserting each fingerprint under its root."""
        nodes = np.flatnonzero(roots != np.arange(len(fingerprints)))
        parents = roots[nodes]
        edges = [nodes[:0]]
        children = [nodes[:0]]
        while len(nodes):
            edge_keys = parents * _N_DISTANCES + _distance(
                fingerprints[nodes], fingerprints[parents]
            )
            unique_keys, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(nodes[first_indices])
            # The first node at each distance becomes the child; the rest go into its subtree.
            next_parents = children[-1][edge_indices]
            nodes, parents = (
                nodes[nodes != next_parents],
                next_parents[nodes != next_parents],
            )
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(fingerprints, edges[order], children[order])

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices within Hamming distance `radius`, searching from each query's root.

        By the triangle inequality, matches can only be under edges whose distance is within `radius` of
        the query's distance to the parent.
        """
        frontiers = [(np.arange(len(queries)), roots)]
        while frontiers:
            query_ids, nodes = frontiers.pop()
            if len(query_ids) > _MAX_FRONTIER:
                frontiers += zip(np.array_split(query_ids, 2), np.array_split(nodes, 2))
            elif len(query_ids):
                distance = _distance(queries[query_ids], self.prints[nodes])
                yield query_ids[distance <= radius], nodes[distance <= radius]
                starts = np.searchsorted(
                    self.edges, nodes * _N_DISTANCES + np.maximum(distance - radius, 0)
                )
                ends = np.searchsorted(
                    self.edges,
                    nodes * _N_DISTANCES + np.minimum(distance + radius, 64),
                    "right",
                )
                frontiers.append(
                    (
                        np.repeat(query_ids, ends - starts),
                        self.children[concat_ranges(starts, ends - starts)],
                    )
                )
