"""Vectorized BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays.

A node has at most one child per Hamming distance, and that child's whole subtree lies at the same
distance from the node. By the triangle inequality, a probe at distance ``d`` from a node can only
match in the subtrees at distances ``d - radius`` to ``d + radius``.
"""

from typing import NamedTuple

import numpy as np

from closebell.llm.arrays import expand_ranges

# Edges are sorted by ``parent * EDGE_SLOTS + distance``; distance + radius must stay below this value.
EDGE_SLOTS = 256
VISITS_PER_BATCH = 2**16


class BKForest(NamedTuple):
    """Per-node fingerprint, parent index and distance to the parent. A root is its own parent."""

    fingerprints: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(fingerprints: np.ndarray, roots: np.ndarray) -> BKForest:
    """Insert each fingerprint into the tree given by ``roots``, building all trees level by level."""
    parents = roots.copy()
    distances = np.zeros(len(roots), np.int64)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        distances[pending] = hamming_distance(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        edges = parents[pending] * EDGE_SLOTS + distances[pending]
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child = pending[first_indices][edge_indices]
        has_collision = child != pending
        pending = pending[has_collision]
        parents[pending] = child[has_collision]
    return BKForest(fingerprints, parents, distances)


def link_probes(
    forest: BKForest, probes: np.ndarray, roots: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each probe's tree and pair matched fingerprints with the minimum of their connected component.

    Returns at most one pair per fingerprint, regardless of the number of matches. Subtrees already
    entirely in the probe's component are pruned, which avoids most visits among near duplicates.
    """
    unique_fingerprints, fingerprint_ids = np.unique(
        np.r_[forest.fingerprints, probes], return_inverse=True
    )
    node_ids, probe_ids = np.split(fingerprint_ids, [len(forest.fingerprints)])
    labels = np.arange(len(unique_fingerprints))
    subtree_labels = _subtree_labels(labels[node_ids], forest.parents)

    children = np.flatnonzero(forest.parents != np.arange(len(forest.parents)))
    edges = forest.parents[children] * EDGE_SLOTS + forest.distances[children]
    order = np.argsort(edges)
    children, edges = children[order], edges[order]

    pending = _batch_visits(np.arange(len(probes)), roots)
    while pending:
        probe, node = pending.pop()
        needs_visit = subtree_labels[node] != labels[probe_ids[probe]]
        probe = probe[needs_visit]
        node = node[needs_visit]
        distance = hamming_distance(probes[probe], forest.fingerprints[node])
        is_match = distance <= radius
        if _union_labels(labels, probe_ids[probe[is_match]], node_ids[node[is_match]]):
            subtree_labels = _subtree_labels(labels[node_ids], forest.parents)
        visit, edge = expand_ranges(
            np.searchsorted(
                edges, node * EDGE_SLOTS + np.maximum(distance - radius, 0)
            ),
            np.searchsorted(edges, node * EDGE_SLOTS + distance + radius, "right"),
        )
        pending += _batch_visits(probe[visit], children[edge])
    is_linked = labels != np.arange(len(unique_fingerprints))
    return unique_fingerprints[is_linked], unique_fingerprints[labels[is_linked]]


def _batch_visits(
    probes: np.ndarray, nodes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    starts = range(0, len(probes), VISITS_PER_BATCH)
    return [
        (
            probes[start : start + VISITS_PER_BATCH],
            nodes[start : start + VISITS_PER_BATCH],
        )
        for start in starts
    ]


def _union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Merge linked components in place, keeping the minimum label. Return True if any label changed."""
    changed = False
    while (differs := labels[left] != labels[right]).any():
        left = labels[left[differs]]
        right = labels[right[differs]]
        changed = True
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((next_labels := labels[labels]) != labels).any():
            labels[:] = next_labels
    return changed


def _subtree_labels(labels: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return each node's label if its whole subtree shares that label, otherwise -1."""
    subtree_labels = labels.copy()
    mixed_nodes = parents[labels != labels[parents]]
    while len(mixed_nodes := mixed_nodes[subtree_labels[mixed_nodes] >= 0]):
        subtree_labels[mixed_nodes] = -1
        mixed_nodes = parents[mixed_nodes]
    return subtree_labels
