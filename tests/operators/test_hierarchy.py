"""Tests for roots, cycle detection and subtree sums against a plain Python traversal."""

import collections

from crewledger.operators.hierarchy import find_roots, subtree_sums
from tests.support import assert_same_rows, create_df

CHAIN = {node: node - 1 if node else None for node in range(34)}
WIDE_TEAM = dict.fromkeys(range(100, 150), 3)
CYCLES = {200: 201, 201: 200} | {210 + step: 210 + (step + 1) % 7 for step in range(7)}
CYCLE_DESCENDANTS = {node: node - 1 for node in range(217, 228)}
PARENTS = CHAIN | WIDE_TEAM | CYCLES | CYCLE_DESCENDANTS | {300: None}


def get_ancestor_path(node: int) -> list[int]:
    """Return the node and its ancestors, stopping at a root or when a cycle is detected."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def test_finds_roots_depths_and_cycles(spark):
    def get_expected_row(node: int) -> tuple:
        path = get_ancestor_path(node)
        if PARENTS[path[-1]] is None:
            return node, path[-1], len(path) - 1, False
        return node, None, None, PARENTS[path[-1]] == node

    actual = find_roots(create_df(spark, PARENTS.items(), "node bigint, parent bigint"))
    assert_same_rows(actual, map(get_expected_row, PARENTS))


def test_subtree_sums_include_each_descendant_once(spark):
    expected = collections.defaultdict(int)
    for node in PARENTS:
        path = get_ancestor_path(node)
        for ancestor in path if PARENTS[path[-1]] is None else ():
            expected[ancestor] += node - 20

    rows = [(node, parent, node - 20) for node, parent in PARENTS.items()]
    actual = subtree_sums(
        create_df(spark, rows, "node bigint, parent bigint, hours bigint"), ["hours"]
    )
    assert_same_rows(actual, expected.items())
