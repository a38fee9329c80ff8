"""Context-tree weighting over a table of byte n-gram counts.

A byte is encoded as eight binary decisions, and each of the 255 possible decisions has a context
tree over the preceding bytes, most recent first. Every node mixes its Krichevsky-Trofimov estimate
with its children's, weighted by the likelihood of the training counts under each (Willems, Shtarkov
and Tjalkens, 1995). The result is the exact mixture of all pruned context trees.

The counts are static, so a byte's code length depends only on its *gram*: its context and itself,
packed into one integer with the oldest byte least significant. The trees are split at a fixed
depth. Below the split, grams are bucketed by their most recent context bytes, and each subtree
emits partial aggregates. Above it, each decision's tree is weighted independently and its mixture
contribution is joined back to the buckets. Both kinds of group span at most three bytes, which
bounds their size regardless of the corpus.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from crewledger.llm import ragged
from crewledger.workspace import materialize

DEPTHS = range(2, 7)

_MAX_SPLIT_DEPTH = 4
_GRAMS_PER_BUCKET = 1 << 16


class _TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by key. A key is a decision followed by its context."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def estimates(self) -> np.ndarray:
        """Return the Krichevsky-Trofimov probabilities of a 0 and a 1 at each node."""
        return (self.counts + 0.5) / (self.counts.sum(axis=1, keepdims=True) + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _estimator_log_prob(counts: np.ndarray) -> np.ndarray:
    """Return the log probability of each node's observed bits under its estimator."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=1)
    return log_numerator - _log_gamma(counts.sum(axis=1) + 1) - 2 * math.lgamma(0.5)


def _build_weighted_level(
    keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray
) -> _TreeLevel:
    log_estimate = _estimator_log_prob(counts)
    log_total = np.logaddexp(log_estimate, log_children)
    return _TreeLevel(
        keys, counts, log_total - math.log(2), np.exp(log_estimate - log_total)
    )


def _aggregate_by_parent(
    level: _TreeLevel,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parent_keys = level.keys >> 8
    starts = ragged.run_offsets(parent_keys)[:-1]
    totals = (
        np.add.reduceat(column, starts) for column in (level.counts, level.log_weighted)
    )
    return parent_keys[starts], *totals


def _expand_bit_decisions(
    grams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value for each bit of each gram's last byte."""
    with_sentinel = (grams >> 8 * depth | 256)[:, None]
    context = (grams & (1 << 8 * depth) - 1)[:, None]
    shifts = np.arange(7, -1, -1)
    return (
        with_sentinel >> shifts + 1
    ) << 8 * depth | context, with_sentinel >> shifts & 1


def _propagate_up(
    level: _TreeLevel, node: np.ndarray, bits: np.ndarray, steps: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return the level ``steps`` above and each ``node``'s bit probability mixed along its path."""
    probs = level.own_share[node] * level.estimates()[node, bits]
    for _ in range(steps):
        node = (np.cumsum(ragged.is_run_start(level.keys >> 8)) - 1)[node]
        level = _build_weighted_level(*_aggregate_by_parent(level))
        probs += level.own_share[node] * (level.estimates()[node, bits] - probs)
    return level, probs


def _weight_subtrees(
    bucket: pa.Table, depth: int, split_depth: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return a bucket's subtree roots and the probabilities they assign to each gram's bits."""
    leaves, bits = _expand_bit_decisions(bucket["gram"].to_numpy(), depth)
    keys, node = np.unique(leaves, return_inverse=True)
    train_counts = np.repeat(bucket["trained"].to_numpy(), 8)
    counts = np.bincount(
        (2 * node + bits).ravel(), train_counts, 2 * len(keys)
    ).reshape(-1, 2)
    level = _TreeLevel(keys, counts, _estimator_log_prob(counts), np.ones(len(keys)))
    return _propagate_up(level, node, bits, depth - split_depth)


def _weight_upper_levels(partials: DataFrame, split_depth: int) -> DataFrame:
    """Return the ``zero`` and ``one`` probability mass for each ``node`` just above the split.

    The mass comes from the node and its ancestors. The subtree below distributes the remainder.
    """

    def weight_tree(tree: pa.Table) -> pa.Table:
        keys, zeros, ones, log_children = map(
            np.asarray, tree.sort_by("node").columns[:4]
        )
        level = _build_weighted_level(
            keys, np.column_stack([zeros, ones]), log_children
        )
        _, mass = _propagate_up(
            level, np.arange(len(keys))[:, None], np.arange(2), split_depth - 1
        )
        return pa.table({"node": keys, "zero": mass[:, 0], "one": mass[:, 1]})

    return (
        partials.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "log_children")))
        .withColumn("decision", shiftright("node", 8 * (split_depth - 1)))
        .groupBy("decision")
        .applyInArrow(weight_tree, "node long, zero double, one double")
    )


def compute_code_lengths(grams: DataFrame, gram_count: int, depth: int) -> DataFrame:
    """Add ``bits``, the code length of each distinct ``gram``'s last byte given ``trained`` counts.

    A gram that needs scoring but was unseen in training has a count of 0.
    """
    split_depth = min(depth - 1, _MAX_SPLIT_DEPTH)
    suffix = shiftright("gram", 8 * (depth - split_depth)).bitwiseAND(
        (1 << 8 * split_depth) - 1
    )
    bucket_id = pmod(xxhash64(suffix), lit(gram_count // _GRAMS_PER_BUCKET + 1))
    buckets = grams.withColumn("bucket", bucket_id).groupBy("bucket")

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        keys, counts, log_children = _aggregate_by_parent(
            _weight_subtrees(group, depth, split_depth)[0]
        )
        columns = [
            pa.repeat(group["bucket"][0], len(keys)),
            keys,
            *counts.T,
            log_children,
        ]
        return pa.table(columns, ["sender", "node", "zeros", "ones", "log_children"])

    def score_bucket(group: pa.Table, parents: pa.Table) -> pa.Table:
        leaves, bits = _expand_bit_decisions(group["gram"].to_numpy(), depth)
        parents = parents.sort_by("node")
        mass = np.column_stack([parents["zero"].to_numpy(), parents["one"].to_numpy()])
        idx = np.searchsorted(
            parents["node"].to_numpy(), leaves >> 8 * (depth - split_depth + 1)
        )
        residual_mass = (1 - mass.sum(axis=1)).clip(0)[idx]
        probs = (
            mass[idx, bits]
            + residual_mass * _weight_subtrees(group, depth, split_depth)[1]
        )
        return group.drop_columns("bucket").append_column(
            "bits", [-np.log2(probs).sum(axis=1)]
        )

    partial_schema = (
        "sender long, node long, zeros double, ones double, log_children double"
    )
    partials = materialize(
        buckets.applyInArrow(aggregate_bucket, partial_schema), "subtree-totals"
    )
    parent_mass = partials.select("sender", "node").join(
        _weight_upper_levels(partials, split_depth), "node"
    )
    output_schema = grams.withColumn("bits", lit(None).cast("double")).schema
    return buckets.cogroup(parent_mass.groupBy("sender")).applyInArrow(
        score_bucket, output_schema
    )
