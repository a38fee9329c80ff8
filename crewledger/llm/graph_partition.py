"""Balanced partitioning of the neighbour graph of a bounded sample."""

import math

import numpy as np

# Maximum relative deviation of a partition's size from the mean.
IMBALANCE = 0.05

# Refinement stops when a pass reduces the edge cut by at most this fraction of all edges.
_TOLERANCE = 2e-4


def _recursive_bisect(points: np.ndarray, num_parts: int) -> np.ndarray:
    """Split points into equal partitions by recursive bisection along the principal axis."""
    labels = np.zeros(len(points), np.int64)
    if num_parts > 1:
        centred = points - points.mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        left_parts = num_parts // 2
        order = np.argsort(centred @ principal_axis, kind="stable")
        left, right = np.split(order, [len(points) * left_parts // num_parts])
        labels[left] = _recursive_bisect(points[left], left_parts)
        labels[right] = left_parts + _recursive_bisect(
            points[right], num_parts - left_parts
        )
    return labels


def count_neighbour_labels(
    edges: np.ndarray, labels: np.ndarray, num_parts: int
) -> np.ndarray:
    """Count the edges from each node into each partition."""
    flat_indices = edges[:, 0] * num_parts + labels[edges[:, 1]]
    return np.bincount(flat_indices, minlength=len(labels) * num_parts).reshape(
        -1, num_parts
    )


def partition_graph(
    points: np.ndarray, edges: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign each point to a partition so that few ``edges`` (pairs of point indices) are cut.

    Starts from a geometric bisection, then greedily moves each node to the partition that holds
    most of its neighbours, provided both partitions stay within the size bounds. Every move reduces
    the edge cut, so refinement always terminates.
    """
    labels = _recursive_bisect(points, num_parts)
    edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    edge_offsets = np.searchsorted(edges[:, 0], np.arange(len(points) + 1))
    votes = count_neighbour_labels(edges, labels, num_parts)
    sizes = np.bincount(labels, minlength=num_parts)
    min_size = max(1, math.floor((1 - IMBALANCE) * len(points) / num_parts))
    max_size = math.ceil((1 + IMBALANCE) * len(points) / num_parts)
    total_gain = math.inf
    while total_gain > _TOLERANCE * len(edges):
        gains = votes.max(axis=1) - votes[np.arange(len(labels)), labels]
        total_gain = 0
        for node in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains)
        ].tolist():
            eligible_votes = np.where(sizes < max_size, votes[node], 0)
            source = labels[node]
            target = eligible_votes.argmax()
            if (
                sizes[source] > min_size
                and eligible_votes[target] > votes[node, source]
            ):
                total_gain += eligible_votes[target] - votes[node, source]
                neighbours = edges[edge_offsets[node] : edge_offsets[node + 1], 1]
                for part, delta in ((source, -1), (target, 1)):
                    votes[neighbours, part] += delta
                    sizes[part] += delta
                labels[node] = target
    return labels
