"""Tests for ranking, running totals, as-of lookups and exact sampling against plain Python."""

import collections
import itertools
import math
import random

from pyspark.sql.functions import asc, col, desc, when

from crewledger.operators.ordered import (
    rank_with_running_total,
    sample_per_group,
    top_overall,
    top_per_group,
    with_previous,
)
from crewledger.operators.skew import find_hot_keys
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_rows,
)


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("group", when(col("id") > 0, 1))
    per_group = top_per_group(df, ["group"], [desc("id")], 2)
    overall = top_overall(df.select("id"), [desc("id")], 2)
    assert "Partial" in get_physical_plan(per_group)
    assert "TakeOrderedAndProject" in get_physical_plan(overall)
    assert_same_rows(per_group, [(0, None, 1), (99, 1, 1), (98, 1, 2)])
    assert collect_rows(overall) == [(1, 99), (2, 98)]


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [(row_id, rng.choice([-3, 0, 5, 5, 2**53 + 1])) for row_id in range(300)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked, total = rank_with_running_total(
            create_df(spark, rows, "id int, amount bigint"),
            [desc("amount"), asc("id")],
            "amount",
            "so_far",
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(itertools.accumulate(amount for _, amount in sorted_rows))
    assert total == running_totals[-1]
    assert "SinglePartition" not in get_physical_plan(ranked)
    assert_same_rows(
        ranked, [(*row, i + 1, running_totals[i]) for i, row in enumerate(sorted_rows)]
    )


def test_with_previous_returns_last_preceding_non_null_value_per_key(spark, either_way):
    rng = random.Random(0)
    rows = [
        (rng.choice([1] * 40 + [2, 3]), position, rng.choice([None] * 6 + [i]))
        for i, position in enumerate(sorted(rng.sample(range(-(2**36), 2**36), 150)))
    ]
    expected, latest = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value
    df = create_df(spark, rows, "key int, position bigint, value int")
    hot_keys = find_hot_keys(df, "key")
    actual = with_previous(df, "key", col("position"), col("value"), "before", hot_keys)
    assert_same_rows(actual, expected)


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    group_sizes = {None: 21, 1: 1, 2: 20, 3: 20_000}
    groups = [group for group, size in group_sizes.items() for _ in range(size)]
    population_df = create_df(spark, enumerate(groups), "id bigint, group int")

    def collect_sample(df, seed: int) -> list[tuple]:
        return sorted(
            collect_rows(sample_per_group(df, "group", "id", 20, seed, "size"))
        )

    sample = collect_sample(population_df, seed=0)
    assert collections.Counter((group, size) for _, group, size in set(sample)) == {
        (group, size): math.ceil(size / 20) for group, size in group_sizes.items()
    }
    lower_half_count = sum(
        group == 3 and row_id < len(groups) / 2 for row_id, group, _ in sample
    )
    assert abs(lower_half_count - 500) < 5 * math.sqrt(1000 / 4)
    assert (
        collect_sample(population_df.repartition(5), seed=0)
        == sample
        != collect_sample(population_df, seed=1)
    )
