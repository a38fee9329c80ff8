"""PageRank over an undirected bipartite graph, such as people and projects.

Scores propagate to the opposite side on every iteration, so those initialized on the left are
independent of those initialized on the right. After the latter have propagated once, both are on
the same side and are processed together as two columns. This takes ``iterations + 1`` passes over
the edges instead of ``2 * iterations``.

Each pass joins one row per node to its adjacency list and pre-aggregates contributions before the
shuffle. Adjacency lists are cached with the join's partitioning, so only scores are shuffled. A
high-degree node's list is split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crewledger import settings
from crewledger.operators.skew import salted_join, shuffle_partitions
from crewledger.workspace import materialize, materialize_and_count, release

# Iterations between checkpoints. Bounds both the plan size and the work lost to a failure.
_CHECKPOINT_INTERVAL = 7


def _neighbour_part_count(nodes: DataFrame) -> Column:
    """Return the number of parts to split a node's adjacency list into, given ``link_count``."""
    return ceil(col("link_count") / settings.HOT_KEY_ROWS.value(nodes.sparkSession))


def _adjacency_lists(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``part``, with that part's ``neighbours``."""
    hubs = degrees.select("node", _neighbour_part_count(degrees).alias("parts")).filter(
        col("parts") > 1
    )
    part = pmod(xxhash64("neighbour"), coalesce("parts", lit(1)))
    return (
        salted_join(edges, hubs, "node", "left")
        .withColumn("part", part)
        .repartition(shuffle_partitions(edges), "node", "part")
        .groupBy("node", "part")
        .agg(collect_list("neighbour").alias("neighbours"))
        .sortWithinPartitions("node", "part")
    )


def _propagate_scores(
    source_nodes: DataFrame,
    adjacency: DataFrame,
    score_cols: Sequence[str],
    base_score: float,
    damping: float,
) -> DataFrame:
    """Score the opposite side by splitting each source node's scores among its neighbours."""
    contributions = source_nodes.select(
        "node",
        explode(sequence(lit(0), _neighbour_part_count(source_nodes) - 1)).alias(
            "part"
        ),
        *(
            (col(score_col) / col("link_count")).alias(score_col)
            for score_col in score_cols
        ),
    )
    return (
        contributions.join(adjacency, ["node", "part"])
        .select(explode("neighbours").alias("node"), *score_cols)
        .groupBy("node")
        .agg(
            count("*").alias("link_count"),
            *(
                (base_score + damping * F.sum(score_col)).alias(score_col)
                for score_col in score_cols
            ),
        )
    )


def bipartite_pagerank(
    edges: DataFrame, left_col: str, right_col: str, steps: int, damping: float
) -> dict[str, DataFrame]:
    """Run exactly ``steps`` PageRank iterations over distinct ``edges``, from uniform scores.

    Returns a DataFrame of ``node``, ``link_count`` and ``score`` per side, keyed by column name.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    edges = materialize(edges.select(left_col, right_col), "links")
    degrees, adjacency, node_count = {}, {}, 0
    for side, other_side in ((left_col, right_col), (right_col, left_col)):
        outgoing = edges.select(side, other_side).toDF("node", "neighbour")
        side_degrees = outgoing.groupBy("node").agg(count("*").alias("link_count"))
        degrees[side], side_count = materialize_and_count(side_degrees, "degrees")
        adjacency[side] = _adjacency_lists(outgoing, degrees[side]).persist()
        node_count += side_count
    initial_score = 1 / max(node_count, 1)

    def propagate(source_nodes: DataFrame, side: str, *score_cols: str) -> DataFrame:
        return _propagate_scores(
            source_nodes,
            adjacency[side],
            score_cols,
            (1 - damping) * initial_score,
            damping,
        )

    # After each pass, `ahead` holds the scores of iteration `step` and `behind` of `step - 1`.
    current_side, opposite_side = right_col, left_col
    checkpoint = nodes = degrees[right_col].withColumns(
        {"ahead": lit(initial_score), "behind": lit(initial_score)}
    )
    try:
        for step in range(1, steps + 1):
            nodes = propagate(nodes, current_side, "ahead", "behind")
            current_side, opposite_side = opposite_side, current_side
            if step == 1:
                nodes = nodes.withColumn("behind", lit(initial_score))
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                nodes = materialize(nodes, "scores")
                release(checkpoint)
                checkpoint = nodes
        opposite_nodes = materialize(propagate(nodes, current_side, "behind"), "scores")
    finally:
        for cached in adjacency.values():
            cached.unpersist()
    release(edges, *degrees.values())
    return {
        current_side: nodes.select("node", "link_count", col("ahead").alias("score")),
        opposite_side: opposite_nodes.withColumnRenamed("behind", "score"),
    }
