"""Tests for connected components against a set-merging reference in plain Python."""

import itertools
import random

from crewledger.operators.components import connected_components
from tests.support import assert_same_rows, create_df


def test_labels_nodes_with_minimum_id_in_component(spark, either_way):
    rng = random.Random(0)
    chain = itertools.pairwise(rng.sample(range(100, 130), 30))
    star = ((250, node) for node in range(200, 300))
    random_edges = ((rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(35))
    edges = [*chain, *star, *random_edges, (500, 500), (501, 502), (502, 501)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        create_df(spark, [*edges, (1, None)], "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        actual,
        [(n, min(members)) for n, members in components.items() if n != min(members)],
    )
