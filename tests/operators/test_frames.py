"""Tests for building, counting and splitting DataFrames."""

import pytest

from crewledger.operators.frames import (
    count_rows,
    literal_rows,
    split_by_quantiles,
    union_with_source,
)
from tests.support import assert_same_rows, create_df, collect_rows


def test_literal_rows_preserves_values(spark):
    rows = [(2**63 - 1, 'a "b"\n\U0001f600', 0.1, ["x"]), (None, "", None, None)]
    actual = literal_rows(spark, rows, "a bigint, b string, c double, d array<string>")
    assert collect_rows(actual) == rows


def test_count_rows_includes_duplicates_and_nulls(spark):
    tables = {"odd": [(1,), (1,), (None,)], "empty": []}
    counts = {
        name: count_rows(create_df(spark, rows, "id int"))
        for name, rows in tables.items()
    }
    assert_same_rows(union_with_source(counts, "name"), [("odd", 3), ("empty", 0)])


@pytest.mark.parametrize("values", [[*range(9), None], [7] * 5, [None], []])
def test_quantile_splits_are_ordered_and_contain_each_row_once(spark, values):
    splits = split_by_quantiles(
        create_df(spark, zip(values), "value bigint"), "value", parts=3
    )
    actual = collect_rows(
        union_with_source({str(i): df for i, df in enumerate(splits)}, "part")
    )
    assert_same_rows([(value,) for _, value in actual], zip(values))
    values_in_split_order = [
        value for _, value in sorted(row for row in actual if row[1] is not None)
    ]
    assert values_in_split_order == sorted(values_in_split_order)
