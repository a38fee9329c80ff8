"""Tests for item co-occurrence counts against a brute-force reference."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql.functions import asc, col, desc, lit

from crewledger.operators.overlap import closest_items, frequent_pairs
from tests.support import assert_same_rows, configured, create_df, get_physical_plan


@pytest.fixture(scope="module")
def holders_of() -> dict[int, set[int]]:
    """Map items to holders, covering short, long and duplicate lists and one with every item."""
    rng = random.Random(0)
    item_lists = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 8, 20])) for _ in range(30)
    ]
    holders_by_item = collections.defaultdict(set)
    for holder, items in enumerate([*item_lists, *[[1, 2, 3]] * 4, range(60)]):
        for item in items:
            holders_by_item[item].add(holder)
    return holders_by_item


def links(spark, holders_by_item, item_type="bigint"):
    rows = [
        (holder, item)
        for item, holders in holders_by_item.items()
        for holder in holders
    ]
    return create_df(spark, rows, f"holder bigint, item {item_type}")


def brute_force_overlaps(holders_by_item) -> list[tuple]:
    return [
        (item, len(holders), other, len(other_holders), len(holders & other_holders))
        for (item, holders), (other, other_holders) in itertools.permutations(
            sorted(holders_by_item.items()), 2
        )
        if holders & other_holders
    ]


def test_frequent_pairs(spark, holders_of, either_way):
    expected = [
        pair
        for pair in brute_force_overlaps(holders_of)
        if pair[0] < pair[2] and pair[4] >= 3
    ]
    assert_same_rows(frequent_pairs(links(spark, holders_of), 3), expected)


def test_frequent_pairs_shuffles_on_integer_ids_instead_of_strings(spark):
    plan = get_physical_plan(
        frequent_pairs(links(spark, {"a": {1, 2}, "b": {1, 2}}, "string"), 2)
    )
    assert re.search(r"Exchange hashpartitioning\(item#\d+L, other#\d+L, \d+\)", plan)


def test_frequent_pairs_preserves_string_order_across_partitions_and_skips_null_items(
    spark, holders_of, either_way
):
    prefixes = ["", "z", "Z", "é", "\uff5e", "\U0001f600"]
    holders_by_name = {
        f"{prefixes[item % 6]}{item}": holders for item, holders in holders_of.items()
    }
    holders_by_name |= {"": {0, 1, None}, " ": {0, 1, None}}
    expected = [
        pair
        for pair in brute_force_overlaps(holders_by_name)
        if pair[0] < pair[2] and pair[4] >= 3
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = frequent_pairs(
            links(spark, holders_by_name | {None: set(range(35))}, "string"), 3
        )
        assert_same_rows(actual, expected)


def test_closest_items(spark, holders_of, either_way):
    def jaccard_sort_key(pair: tuple) -> tuple:
        _, size, other, other_size, shared = pair
        return -shared / (size + other_size - shared), other

    expected = [
        (*pair, rank)
        for _, pairs in itertools.groupby(
            brute_force_overlaps(holders_of), lambda pair: pair[0]
        )
        for rank, pair in enumerate(sorted(pairs, key=jaccard_sort_key)[:2], start=1)
    ]
    jaccard = col("shared") / (col("item_size") + col("other_size") - col("shared"))
    actual = closest_items(links(spark, holders_of), 2, [jaccard.desc(), asc("other")])
    assert_same_rows(actual, expected)


def test_closest_items_avoids_pair_explosion_for_large_item_list(spark):
    single_holder_df = spark.range(50_000).select(
        lit(1).alias("holder"), col("id").alias("item")
    )
    actual = closest_items(single_holder_df, 1, [desc("shared"), asc("other")])
    assert_same_rows(actual.groupBy("other").count(), [(0, 49_999), (1, 1)])
