"""Tests for weighted source mixing against hand-calculated targets."""

import collections

import pytest

from crewledger.llm.mixing import mix_sources, assign_cyclic_weights
from tests.llm.samples import documents, edge_case_rows, tokenize
from tests.support import assert_same_rows, create_df, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


def make_equal_length_documents(counts: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "￿", "\U0001f600", None]
    docs_df = documents(
        spark, make_equal_length_documents(dict.fromkeys(reversed(sources), 2))
    )
    assert_same_rows(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        zip(sources, [5.0, 2.0, 1.0, 5.0, 2.0]),
    )


def test_excess_budget_from_capped_sources_is_redistributed(spark, either_way):
    # Source "a" is capped at 60 of the 2,000 words. Redistributing its excess raises the
    # allocation for "b" from 400 to above its own cap of 450.
    docs_df = documents(
        spark, make_equal_length_documents({"a": 2, "b": 15, "c": 133, None: 50})
    )
    weights_df = create_df(
        spark, [("a", 5), ("b", 2), ("c", 1), (None, 2)], WEIGHTS_SCHEMA
    )
    targets = {"a": 60, "b": 450, "c": 1_490 / 3, None: 2 * 1_490 / 3}
    repeat_counts = collections.defaultdict(list)
    for source, size, _, target, sampled_words in collect_rows(
        mix_sources(docs_df, weights_df).report("source")
    ):
        assert target == pytest.approx(targets[source])
        repeat_counts[source].append(sampled_words // size)
    assert sum(map(sum, repeat_counts.values())) == 200
    for source, counts in repeat_counts.items():
        assert abs(10 * sum(counts) - targets[source]) <= 10
        assert max(counts) <= min(3, min(counts) + 1)


def test_oversized_document_does_not_oversample_other_sources(spark):
    docs_df = documents(
        spark,
        [(-1, "word " * 10_000, None, "a"), *make_equal_length_documents({"b": 300})],
    )
    mix = mix_sources(
        docs_df, create_df(spark, [("a", 1), ("b", 1)], WEIGHTS_SCHEMA), budget=2_000
    )
    assert_same_rows(
        mix.report("source").groupBy("source").sum("taken"), [("a", 0), ("b", 1_000)]
    )


def test_mix_interleaves_sources_by_weight_and_is_deterministic(spark):
    docs_df = documents(
        spark, make_equal_length_documents({"a": 100, "b": 100, "unweighted": 5})
    )
    weights_df = create_df(spark, [("a", 3), ("b", 1), ("absent", 9)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, budget=800).rows()
    actual = collect_rows(mixed_df)
    assert mixed_df.columns == docs_df.columns
    assert [row[3] for row in actual] == ["a", "a", "a", "b"] * 20
    assert actual == collect_rows(
        mix_sources(docs_df.repartition(5), weights_df, budget=800).rows()
    )
    assert actual != collect_rows(
        mix_sources(docs_df, weights_df, budget=800, seed=1).rows()
    )


def test_single_source_of_edge_case_rows_is_sampled_exactly_once(spark):
    docs_df = documents(spark, edge_case_rows())
    doc_sizes = [(doc_id, len(tokenize(text))) for doc_id, text in edge_case_rows()]
    total_words = sum(size for _, size in doc_sizes)
    assert_same_rows(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).report("doc_id"),
        [
            (doc_id, size, total_words, float(total_words), size)
            for doc_id, size in doc_sizes
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert_same_rows(
        mix.report("doc_id"), [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows]
    )
