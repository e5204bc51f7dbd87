"""BK-trees (Burkhard and Keller, 1973) over 64-bit values, stored in flat arrays.

A forest has one tree per bucket. Nodes are sorted by bucket, and the first node of each bucket is
its root. Every other node is linked to its parent by an edge keyed by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NODE = np.dtype([("bucket", "<i8"), ("value", "<u8"), ("parent", "<i4")])

# Edges are encoded as parent * _FAN + distance, which leaves room for any search radius.
_FAN = 256
# Probe batch size. Together with the forest size, this bounds the number of active search paths.
_PROBES_AT_ONCE = 256
_NODES_PER_SCOUT = 16


def build_forest(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build one BK-tree per bucket, adding a level to every tree in each iteration."""
    forest = np.zeros(len(values), NODE)
    order = np.lexsort((values, buckets))
    buckets, values = buckets[order], values[order]
    forest["bucket"], forest["value"], forest["parent"] = buckets, values, -1
    parents = np.searchsorted(buckets, buckets)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    parents = parents[pending]
    while len(pending):
        edges = parents * _FAN + np.bitwise_count(values[pending] ^ values[parents])
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        forest["parent"][pending[first_idx]] = parents[first_idx]
        parents = pending[first_idx][edge_idx]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return forest


def search(
    forest: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, node indices) for matches within ``radius`` in the same bucket.

    By the triangle inequality, only edges whose key is within ``radius`` of the probe's distance to
    the parent can lead to a match, so all other edges are pruned.
    """
    values = forest["value"]
    parents = forest["parent"].astype(np.int64)
    edges = parents * _FAN + np.bitwise_count(values ^ values[parents])
    children = np.argsort(edges)
    edges = edges[children]
    roots = np.searchsorted(forest["bucket"], probes["bucket"]) % len(forest)
    searchable_idx = np.flatnonzero(forest["bucket"][roots] == probes["bucket"])
    for start in range(0, len(searchable_idx), _PROBES_AT_ONCE):
        probe_idx = searchable_idx[start : start + _PROBES_AT_ONCE]
        node_idx = roots[probe_idx]
        while len(probe_idx):
            distance = np.bitwise_count(probes["value"][probe_idx] ^ values[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            low = np.searchsorted(edges, node_idx * _FAN + distance - radius)
            count = (
                np.searchsorted(edges, node_idx * _FAN + distance + radius, "right")
                - low
            )
            probe_idx = np.repeat(probe_idx, count)
            node_idx = children[
                np.repeat(low + count - count.cumsum(), count)
                + np.arange(len(probe_idx))
            ]


class _UnionFind:
    """Union-find over node values that merges components based on search matches."""

    def __init__(self, *node_arrays: np.ndarray):
        self.values = np.unique(
            np.concatenate([nodes["value"] for nodes in node_arrays])
        )
        self.leader = np.arange(len(self.values))

    def of(self, nodes: np.ndarray) -> np.ndarray:
        return self.leader[np.searchsorted(self.values, nodes["value"])]

    def join_matches(self, forest: np.ndarray, probes: np.ndarray, radius: int) -> None:
        probe_labels = self.of(probes)
        node_labels = self.of(forest)
        leader = self.leader
        for probe_idx, node_idx in search(forest, probes, radius):
            edges = leader[np.stack([probe_labels[probe_idx], node_labels[node_idx]])]
            while (edges := edges[:, edges[0] != edges[1]]).size:
                np.minimum.at(leader, edges.max(axis=0), edges.min(axis=0))
                while (leader[leader] != leader).any():
                    leader = leader[leader]
                edges = leader[edges]
        self.leader = leader

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        is_non_root = self.leader != np.arange(len(self.values))
        return self.values[is_non_root], self.values[self.leader[is_non_root]]


def spanning_links(
    forest: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per value, preserving the match graph's connected components."""
    components = _UnionFind(forest, probes)
    components.join_matches(forest, probes, radius)
    return components.links()


def inner_links(forest: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`spanning_links` using the forest's own nodes as probes.

    A sample of nodes is searched first. Members of the largest resulting component are then
    skipped: they are already connected, and any match with an outside node is found when that node
    is the probe.
    """
    components = _UnionFind(forest)
    is_sampled = np.arange(len(forest)) % _NODES_PER_SCOUT == 0
    components.join_matches(forest, forest[is_sampled], radius)
    labels = components.of(forest)
    is_outside_largest = labels != np.bincount(labels).argmax()
    components.join_matches(forest, forest[is_outside_largest & ~is_sampled], radius)
    return components.links()
