"""Tests for exact and approximate vector search against a brute-force reference."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql.functions import col

from crewledger.errors import LoadError, OutputError
from crewledger.llm.exact_search import TilingConfig, top_k
from crewledger.llm.graph_partition import IMBALANCE, partition_graph
from crewledger.llm.learned_index import build_index, load_index
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf]),
    (None, [1.0]),
]


def vectors(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(operator.mul, query, vec)), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_rows=9, shard_rows=30, fan_in=2)]
)
def test_tied_integer_scores_rank_consistently_across_tilings(spark, tiling):
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 3, (200, 3)).tolist()))
    df = vectors(spark, rows, "long")
    actual = top_k(df.filter("vec_id % 7 = 0"), df, 5, tiling)
    assert_same_rows(actual, brute_force_top_k(rows[::7], rows, 5))


def test_duplicate_vectors_tie_exactly(spark):
    points = np.random.default_rng(0).normal(size=(300, 33))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    actual = top_k(
        vectors(spark, rows[:20]), vectors(spark, rows), 4, TilingConfig(shard_rows=70)
    )
    assert_same_rows(actual, brute_force_top_k(rows[:20], rows, 4))


def test_top_k_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (1, [2.0, 1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (2, [9.0]),
        (3, []),
        *INVALID_VECTORS,
    ]
    df = vectors(spark, rows, "float")
    assert_same_rows(
        top_k(df.filter("vec_id <> 3"), df, 5),
        [(1, 1, 2, 6.0), (1, 2, 3, 0.0), (2, 1, 1, 6.0), (2, 2, 3, 0.0)],
    )
    assert top_k(df, vectors(spark, []), 5).isEmpty()


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_int64(spark):
    rows = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**62), 0])]
    actual = top_k(
        vectors(spark, [(0, [2**30, 1])], "long"), vectors(spark, rows, "long"), 3
    )
    assert_same_rows(
        actual, [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60), (0, 3, 3, 1 - 2**63)]
    )


def test_graph_partitioning_is_balanced_and_cuts_fewer_edges_than_geometric_baseline():
    points = np.random.default_rng(0).normal(size=(600, 8))
    neighbours = np.argsort(((points[:, None] - points) ** 2).sum(axis=2), axis=1)[
        :, 1:7
    ]
    edges = np.column_stack([np.repeat(np.arange(600), 6), neighbours.ravel()])
    baseline, labels = (
        partition_graph(points, edge_list, 6) for edge_list in (edges[:0], edges)
    )
    assert np.abs(np.bincount(labels) - 100).max() <= 100 * IMBALANCE + 1
    assert (
        np.diff(labels[edges]).astype(bool).sum()
        < 0.9 * np.diff(baseline[edges]).astype(bool).sum()
    )


def test_index_trained_on_sample_covers_all_rows_and_meets_recall_with_few_probes(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(rng.normal(size=(16, 12))[rng.integers(0, 16, 3_000)], 0.4)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = vectors(spark, [*rows, *INVALID_VECTORS, (-5, [0.0] * 12)])
    queries = df.filter((col("vec_id") % 20 == 0) | (col("vec_id") < 0))
    index = build_index(df, sample_rows=1_536, tiling=TilingConfig(shard_rows=400))
    probes = index.probes_for(queries, 10)
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_rows(index.search(queries, 10, probes))
    }

    expected = {(row[0], row[2]) for row in brute_force_top_k(rows[::20], rows, 10)}
    assert index.sizes.sum() == 3_000 and probes <= len(index.sizes) / 2
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )
    assert list(actual.values()) == pytest.approx(
        [points[a] @ points[b] for a, b in actual]
    )


@pytest.mark.parametrize("count", [0, 1, 6])
def test_search_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(count, 4)).tolist()))
    df = vectors(spark, rows * 2)
    index = build_index(df)
    assert index.probes_for(df, 20) >= 1
    assert_same_rows(index.search(df, 20, probes=1), brute_force_top_k(rows, rows, 20))


def test_subdivided_index_meets_recall_scanning_fewer_rows_and_round_trips(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    points = rng.normal(rng.normal(size=(100, 24))[rng.integers(0, 100, 4_000)], 0.2)
    rows = list(enumerate(points.tolist()))
    df = vectors(spark, rows)
    queries = df.filter("vec_id % 40 = 0")
    index = build_index(df, sample_rows=1_024, cell_rows=80)
    probes = index.probes_for(queries, 10)
    actual = collect_rows(index.search(queries, 10, probes))

    expected = {(row[0], row[2]) for row in brute_force_top_k(rows[::40], rows, 10)}
    assert len(expected & {(row[0], row[2]) for row in actual}) >= 0.9 * len(expected)
    assert index.sizes.sum() == 4_000 and len(index.sizes) >= 4_000 / 80
    region_fraction = 1 / index.router.regions.shape[1]
    assert probes / len(index.sizes) < region_fraction

    index.save(str(tmp_path))
    assert_same_rows(
        load_index(spark, str(tmp_path)).search(queries, 10, probes), actual
    )
    with pytest.raises(OutputError):
        index.save(str(tmp_path))
    with pytest.raises(LoadError):
        load_index(spark, str(tmp_path / "vectors"))


def test_subdividing_region_with_duplicate_and_short_vectors_preserves_all_rows(spark):
    rows = list(enumerate([[1.0, 2.0]] * 40 + [[-1.0]] * 3 + [[0.5, -3.0, 1.0]]))
    df = vectors(spark, [*rows, *INVALID_VECTORS])
    index = build_index(df, sample_rows=16, cell_rows=2)
    assert index.router.divided and index.sizes.sum() == len(rows)
    assert_same_rows(index.search(df, 50, probes=1), brute_force_top_k(rows, rows, 50))
