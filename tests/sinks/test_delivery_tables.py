"""Tests for exactly-once writes to append and upsert tables."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crewledger.sinks.delivery_tables import AppendTable, UpsertTable
from tests.support import assert_same_rows, create_df

SCHEMA = StructType().add("id", "long").add("name", "string")


def test_append_is_idempotent_per_delivery(spark, tmp_path):
    df = create_df(spark, [(1, "a"), (1, "a")], SCHEMA)
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    assert table.take(df, "monday")

    reopened = AppendTable(spark, table.path, SCHEMA)
    assert not reopened.take(df, "monday")
    assert reopened.take(df.limit(1), "a-later-day")
    assert not table.take(df, "a-later-day")
    assert reopened.deliveries() == ["monday", "a-later-day"]
    assert_same_rows(reopened.read(), [(1, "a")] * 3)


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path, compact_after):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after)
    unchanged_rows = [(None, "nobody"), (2, "kept"), (2, "kept")]
    table.replace(
        create_df(spark, [(1, "a"), (1, "b"), *unchanged_rows], SCHEMA), "start"
    )
    for day, rows in enumerate(
        [[(1, "c"), (3, "c")], [(3, "d"), (4, "d")], [(4, None)]]
    ):
        table.take(create_df(spark, rows, SCHEMA), f"day-{day}")
    assert_same_rows(table.read(), [(1, "c"), (3, "d"), (4, None), *unchanged_rows])


def test_uncommitted_delivery_is_ignored_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.take(create_df(spark, [(1, "old")], SCHEMA), "first")
    table.take(create_df(spark, [(1, "half done"), (9, "half done")], SCHEMA), "second")
    # Remove the _SUCCESS marker to simulate a failure just before the write commits.
    next(tmp_path.glob("*-second/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [(1, "old")])

    assert table.take(create_df(spark, [(1, "new")], SCHEMA), "second")
    assert_same_rows(table.read(), [(1, "new")])


def test_read_returns_snapshot_unaffected_by_later_deliveries(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=1)
    table.take(create_df(spark, [(1, "old")], SCHEMA), "first")
    snapshot_df = table.read()
    table.take(snapshot_df.withColumn("name", lit("new")), "second")
    assert_same_rows(snapshot_df.union(table.read()), [(1, "old"), (1, "new")])


@pytest.mark.parametrize("name", ["../escape", "", "a*"])
def test_rejects_unsafe_delivery_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="folder name"):
        AppendTable(spark, str(tmp_path), SCHEMA).take(
            create_df(spark, [], SCHEMA), name
        )


def test_rejects_schema_mismatch_before_writing(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(ValueError, match="id:double"):
        table.take(create_df(spark, [(1.5, "a")], "id double, name string"), "first")
    assert not table.deliveries()
