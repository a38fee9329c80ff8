"""Tests for PageRank against a standard power iteration reference."""

import collections
import random

import pytest

from crewledger.operators.frames import union_with_source
from crewledger.operators.pagerank import bipartite_pagerank
from tests.support import TINY_LIMITS, assert_same_rows, configured, create_df


@pytest.mark.parametrize("steps, limits", [(1, {}), (2, {}), (3, TINY_LIMITS)])
def test_scores_match_reference_after_fixed_iterations(spark, steps, limits):
    rng = random.Random(0)
    edges = {
        (rng.randint(1, 30), rng.choice([1, rng.randint(1, 9)])) for _ in range(60)
    }
    neighbours = collections.defaultdict(list)
    for left, right in edges:
        neighbours["left", left].append(("right", right))
        neighbours["right", right].append(("left", left))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(steps):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }

    with configured(spark, limits):
        edges_df = create_df(spark, edges, "left bigint, right bigint")
        actual = union_with_source(
            bipartite_pagerank(edges_df, "left", "right", steps, 0.85), "side"
        )
        assert_same_rows(
            actual, [(*node, len(neighbours[node]), scores[node]) for node in scores]
        )
