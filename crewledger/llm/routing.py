"""Routing classifiers for a learned index: assign a vector to a region, then to a cell within it.

Each classifier is a softmax weight matrix over L2-normalised vectors. Its last row is the bias.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from crewledger.llm import ragged
from crewledger.llm.exact_search import to_matrix
from crewledger.llm.fitting import minimise
from crewledger.llm.graph_partition import partition_graph, count_neighbour_labels

_L2_PENALTY = 1e-3


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _predict_log_probs(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = points @ weights[:-1] + weights[-1]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_classifier(
    matrix: np.ndarray, edges: np.ndarray, num_classes: int
) -> np.ndarray:
    """Partition a neighbour graph and fit a softmax to each row's neighbourhood labels."""
    points = _normalize_rows(matrix)
    labels = partition_graph(points, edges, num_classes)
    targets = (
        count_neighbour_labels(edges, labels, num_classes) + np.eye(num_classes)[labels]
    )
    targets /= targets.sum(axis=1, keepdims=True)
    # Scale the features to roughly the same magnitude as the constant bias input.
    scale = np.append(np.full(points.shape[1], math.sqrt(points.shape[1])), 1)
    features = np.column_stack([points, np.ones(len(points))]) * scale
    observed = features.T @ targets

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights.reshape(observed.shape)
        max_logits = logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits - max_logits)
        exp_sums = exp_logits.sum(axis=1, keepdims=True)
        loss = np.sum(max_logits + np.log(exp_sums)) - observed.ravel() @ weights
        gradient = (features / exp_sums).T @ exp_logits - observed
        return (
            loss + _L2_PENALTY / 2 * (weights @ weights),
            gradient.ravel() + _L2_PENALTY * weights,
        )

    fitted_weights = minimise(objective, np.zeros(observed.size))
    return fitted_weights.reshape(observed.shape) * scale[:, None]


@dataclass(frozen=True)
class Router:
    """Two-level router: ``regions`` is the top-level classifier, ``divided`` the per-region ones.

    A region missing from ``divided`` has a single cell. Cells are numbered in region order.
    """

    regions: np.ndarray
    divided: Mapping[int, np.ndarray] = field(default_factory=dict)

    @property
    def width(self) -> int:
        """Number of vector dimensions used by the classifiers."""
        return len(self.regions) - 1

    @property
    def offsets(self) -> np.ndarray:
        """The first cell id of each region, followed by the total cell count."""
        cell_counts = np.ones(self.regions.shape[1], np.int64)
        cell_counts[list(self.divided)] = [
            weights.shape[1] for weights in self.divided.values()
        ]
        return ragged.lengths_to_offsets(cell_counts)

    def place(self, vectors: pa.Array) -> np.ndarray:
        """Assign each vector to the most probable cell of its most probable region."""
        points = _normalize_rows(to_matrix(vectors, self.width))
        regions = _predict_log_probs(points, self.regions).argmax(axis=1)
        cells = self.offsets[regions]
        for region, weights in self.divided.items():
            in_region = regions == region
            cells[in_region] += _predict_log_probs(points[in_region], weights).argmax(
                axis=1
            )
        return cells

    def preferences(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return all cell ids for each vector, sorted by descending probability."""
        points = _normalize_rows(to_matrix(vectors, self.width))
        offsets = self.offsets
        log_probs = _predict_log_probs(points, self.regions).repeat(
            np.diff(offsets), axis=1
        )
        for region, weights in self.divided.items():
            log_probs[:, offsets[region] : offsets[region + 1]] += _predict_log_probs(
                points, weights
            )
        return np.argsort(-log_probs, axis=1, kind="stable")
