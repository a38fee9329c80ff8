"""Traverse parent-child hierarchies of any depth in O(log depth) iterations.

The input has one row per ``node``. Its ``parent`` is another node, or null for a root. Links may
form cycles. Traversal uses pointer jumping: each iteration replaces a node's ancestor with that
ancestor's ancestor, doubling the distance covered while keeping at most one row per node.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from crewledger.operators.frames import union_all, filter_not_null
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.workspace import materialize, materialize_and_count, release


def _join_ancestors(nodes: DataFrame, active_count: int) -> DataFrame:
    """Join the ``active_count`` nodes that have an ``ancestor`` to its row, nested as ``above``."""
    ancestors = nodes.select(
        col("node").alias("ancestor"), struct(*nodes.columns).alias("above")
    )
    descendants = filter_not_null(nodes, "ancestor")
    hot_keys = find_hot_keys(descendants, "ancestor", row_count=active_count)
    return salted_join(descendants, ancestors, "ancestor", hot=hot_keys)


def _traverse_ancestors(
    nodes: DataFrame, step: Callable[[DataFrame, int], DataFrame]
) -> tuple[DataFrame, int]:
    """Apply ``step`` until convergence; return the nodes and the number that reach no root.

    A node is active while it has an ancestor. A path to a root has a node at every smaller depth,
    so each step reduces the active count until only rootless nodes remain active.
    """
    is_active = col("ancestor").isNotNull()
    nodes, active_count = materialize_and_count(nodes, "hierarchy", is_active)
    prev_count = None
    while active_count not in (0, prev_count):
        prev_nodes, prev_count = nodes, active_count
        nodes, active_count = materialize_and_count(
            step(prev_nodes, prev_count), "hierarchy", is_active
        )
        release(prev_nodes)
    return nodes, active_count


def _find_cycle_nodes(rootless: DataFrame, rootless_count: int) -> DataFrame:
    """Return the nodes in cycles: those that remain ancestors after any number of pointer jumps."""

    def distinct_ancestors(nodes: DataFrame) -> DataFrame:
        return nodes.select(col("ancestor").alias("node")).distinct()

    prev_count = None
    ancestor_count = distinct_ancestors(rootless).count()
    while ancestor_count != prev_count:
        jumped = _join_ancestors(rootless, rootless_count).select(
            "node", "above.ancestor"
        )
        prev_rootless = rootless
        rootless = materialize(jumped, "hierarchy")
        release(prev_rootless)
        prev_count = ancestor_count
        ancestor_count = distinct_ancestors(rootless).count()
    return distinct_ancestors(rootless)


def find_roots(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth`` (null if rootless) and ``in_loop``."""

    def step(nodes: DataFrame, active_count: int) -> DataFrame:
        depth = col("depth") + col("above.depth")
        jumped = _join_ancestors(nodes, active_count).select(
            "node", "above.ancestor", "above.root", depth.alias("depth")
        )
        return (
            nodes.filter(col("ancestor").isNull()).unionByName(jumped).hint("rebalance")
        )

    is_root = col("parent").isNull()
    initial_nodes = links.select(
        "node",
        col("parent").alias("ancestor"),
        when(is_root, col("node")).alias("root"),
        (~is_root).cast("bigint").alias("depth"),
    )
    nodes, rootless_count = _traverse_ancestors(initial_nodes, step)
    rooted = (
        filter_not_null(nodes, "root")
        .drop("ancestor")
        .withColumn("in_loop", lit(False))
    )
    if not rootless_count:
        return rooted
    rootless = filter_not_null(nodes, "ancestor").select("node", "ancestor")
    cycle_nodes = _find_cycle_nodes(rootless, rootless_count).withColumn(
        "in_loop", lit(True)
    )
    flagged = (
        rootless.select("node")
        .join(cycle_nodes, "node", "left")
        .fillna({"in_loop": False})
    )
    return union_all([rooted, flagged])


def subtree_sums(links: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum ``value_columns`` over each ``node`` and its descendants, for nodes that reach a root.

    After k steps a node holds the sums of the nodes less than 2**k levels below it. Propagating
    them to the ancestor exactly 2**k levels up doubles that range without double counting.
    """

    def step(nodes: DataFrame, active_count: int) -> DataFrame:
        jumped = _join_ancestors(nodes.select("node", "ancestor"), active_count)
        propagated = filter_not_null(nodes, "ancestor").withColumn(
            "node", col("ancestor")
        )
        parts = [
            jumped.select("node", "above.ancestor"),
            nodes.select("node", *value_columns),
            propagated.select("node", *value_columns),
        ]
        sums = (F.sum(column).alias(column) for column in value_columns)
        return (
            union_all(parts)
            .groupBy("node")
            .agg(F.max("ancestor").alias("ancestor"), *sums)
        )

    nodes, _ = _traverse_ancestors(
        links.select("node", col("parent").alias("ancestor"), *value_columns), step
    )
    return nodes.filter(col("ancestor").isNull()).drop("ancestor")
