"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from addrecon.llm.arrays import ranges

#: Edges are encoded as ``parent * _FAN_OUT + distance``. The Hamming distance is at most 64.
_FAN_OUT = 65


@dataclass(frozen=True)
class BKTree:
    """An array-backed BK-tree. Node 0 is the root, and ``edges[i]`` leads to node ``i + 1``.

    Nodes are numbered in level order, so the edges are sorted and a node's children within any
    distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct unsigned fingerprints."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            candidate_edges = parents * _FAN_OUT + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, inserted_idx, child_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of probe-node pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can only contain a match if its edge distance is
        within ``radius`` of the probe's distance to the parent. All other subtrees are pruned.
        """
        first_child = np.ones(len(self.fingerprints) * _FAN_OUT + 1, np.int32)
        first_child[1:] += np.bincount(
            self.edges, minlength=len(first_child) - 1
        ).cumsum()
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        while len(probe_idx):
            distance = np.bitwise_count(
                probes[probe_idx] ^ self.fingerprints[node_idx]
            ).astype(np.int64)
            is_match = distance <= radius
            yield probe_idx[is_match], node_idx[is_match]
            start = first_child[node_idx * _FAN_OUT + np.maximum(distance - radius, 0)]
            end = first_child[
                node_idx * _FAN_OUT + np.minimum(distance + radius + 1, _FAN_OUT)
            ]
            probe_idx = np.repeat(probe_idx, end - start)
            node_idx = ranges(start, end - start)
