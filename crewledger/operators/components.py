"""Connected components using joins and aggregations over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.workspace import materialize_and_count, release


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _run_star_contraction(edges: DataFrame, max_edges: int) -> DataFrame:
    """Run one large-star and one small-star step. ``moved`` flags the edges that changed."""
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    hot_keys = find_hot_keys(edges, "low", row_count=max_edges)
    large_star_edges = salted_join(
        edges, _min_neighbours(edges, "low"), "low", "left", hot_keys
    ).select(
        high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
    )
    hot_keys = find_hot_keys(edges, "high", row_count=max_edges)
    return (
        salted_join(
            large_star_edges,
            _min_neighbours(large_star_edges, "high"),
            "high",
            hot=hot_keys,
        )
        .groupBy(
            when(low == lowest, high).otherwise(low).alias("high"), lowest.alias("low")
        )
        .agg(bool_or(col("moved") | (low != lowest)).alias("moved"))
    )


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted from the output. Uses the alternating star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and long chains converge in few iterations.
    """
    endpoints = (src_column, dst_column)
    edges = (
        links.filter(col(src_column) != col(dst_column))
        .select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .distinct()
    )
    edges, max_edges = materialize_and_count(edges, "components")
    changed_count = max_edges
    while changed_count:
        prev_edges = edges
        contracted = _run_star_contraction(prev_edges.select("high", "low"), max_edges)
        edges, changed_count = materialize_and_count(
            contracted, "components", col("moved")
        )
        release(prev_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))
