"""Tests for set similarity matching against a brute-force pairwise comparison."""

import random

import pytest

from crewledger.operators.similar_sets import (
    MIN_SIMILARITY,
    candidate_pairs,
    signature_index,
    find_similar_partners,
)
from crewledger.operators.skew import HotKeys
from tests.support import create_df, collect_rows


def similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def make_threshold_pairs(size: int, count: int) -> list[set]:
    """Build pairs of sets with a Jaccard similarity of 0.5 and no overlap with other pairs."""
    return [
        {f"{size}-{pair}-{item}" for item in range(start, start + size)}
        for pair in range(count)
        for start in (0, size // 3)
    ]


def test_finds_valid_partner_for_every_matchable_set(spark, either_way):
    rng = random.Random(0)
    small_sets = [
        set(map(str, rng.sample(range(30), rng.randint(1, 9)))) for _ in range(200)
    ]
    small_sets += [
        *make_threshold_pairs(3, 5),
        *make_threshold_pairs(12, 5),
        *[{"a", "b", "c"}] * 100,
    ]
    disjoint_sets = [set(map(str, range(1000, 1150))), {"x", "y", "z"}]
    sets = [
        *small_sets,
        *make_threshold_pairs(15, 20),
        *make_threshold_pairs(60, 20),
        *disjoint_sets,
    ]

    holders_df = create_df(
        spark, enumerate(map(sorted, sets)), "holder bigint, items array<string>"
    )
    matches = collect_rows(find_similar_partners(holders_df))
    for holder, partner, score in matches:
        assert holder != partner
        assert (
            MIN_SIMILARITY
            <= score
            == pytest.approx(similarity(sets[holder], sets[partner]))
        )
    matched_ids = {holder for holder, _, _ in matches}
    expected_ids = {
        holder
        for holder, items in enumerate(sets)
        if sum(similarity(items, other) >= MIN_SIMILARITY for other in sets) > 1
    }
    assert len(matched_ids) == len(matches)
    assert matched_ids == expected_ids


@pytest.mark.parametrize("count", [1_000, 2_000])
def test_candidate_pairs_prunes_dissimilar_sets_sharing_frequent_items(spark, count):
    common_items = [f"common {item}" for item in range(8)]
    rows = [
        (n, [*common_items, *(f"{n}.{item}" for item in range(8))], False)
        for n in range(count)
    ]
    rows.append((-1, common_items, False))
    schema = "set_id long, items array<string>, has_twin boolean"
    index_df = signature_index(create_df(spark, rows, schema))
    assert candidate_pairs(index_df, index_df, HotKeys()).count() == 2 * count


def test_large_dissimilar_sets_produce_compact_index_rows_and_no_candidates(spark):
    rng = random.Random(0)
    skills = [f"skill {number}" for number in range(1_000)]
    rows = [(n, sorted(rng.sample(skills, 120)), False) for n in range(30)]
    schema = "set_id long, items array<string>, has_twin boolean"
    index_df = signature_index(create_df(spark, rows, schema))
    assert index_df.selectExpr("max(length(to_json(struct(*))))").first()[0] < 400
    assert candidate_pairs(index_df, index_df, HotKeys()).count() == 0


def test_small_and_large_sets_match_supersets_at_most_twice_their_size(spark):
    rows, expected = [], []
    for size in range(10, 28):
        for extra in (0, 1):
            holder = 10 * size + 2 * extra
            items = sorted(f"{holder}-{item}" for item in range(2 * size + extra))
            rows += [(holder, items[:size]), (holder + 1, items)]
        expected += [(10 * size, 10 * size + 1, 0.5), (10 * size + 1, 10 * size, 0.5)]
    holders_df = create_df(spark, rows, "holder bigint, items array<string>")
    assert sorted(collect_rows(find_similar_partners(holders_df))) == expected
