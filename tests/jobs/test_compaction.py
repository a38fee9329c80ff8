"""Tests for file compaction of the nightly assignments table, including interrupted runs."""

import pathlib
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from crewledger import filesystem, workspace
from crewledger.errors import OutputError
from crewledger.jobs.compaction import (
    assignments_table,
    assignments_table_compaction,
    merge_assignment_files,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table,
    parse_utc,
)

EXPORTS = ["01-01", "01-01", "01-31 23:59:59", "02-01", "02-02", "03-01"]
ROWS = [(None, 7, 8, None, parse_utc(f"2024-{timestamp}")) for timestamp in EXPORTS] + [
    (None,) * 5
] * 2

MONTHLY_DELIVERIES_SQL = """
SELECT date_trunc('month', day)::DATE AS month_start,
       greatest(count(DISTINCT day), 1) AS delivery_count, count(*) AS row_count,
       coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
FROM (SELECT timezone('UTC', exported_at)::DATE AS day, hours_per_week FROM assignments) GROUP BY 1
"""


@pytest.fixture
def stored(spark, tmp_path):
    nightly_table = assignments_table(spark, str(tmp_path))
    nightly_table.load(table(spark, "assignments", ROWS), "first-quarter")
    return nightly_table


def data_files(folder: pathlib.Path) -> dict:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_compaction_is_idempotent_and_preserves_rows(spark, stored, tmp_path):
    total_bytes = sum(file.stat().st_size for file in data_files(tmp_path))
    report = merge_assignment_files(spark, str(tmp_path))
    months = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1), None]
    assert_same_rows(report.drop("bytes_before"), zip(months, [2, 2, 1, 1], [1] * 4))
    assert sum(row[2] for row in collect_rows(report)) == total_bytes
    assert_same_rows(stored.read(), ROWS)

    compacted_files = data_files(tmp_path)
    merge_assignment_files(spark, str(tmp_path))
    assert not stored.load(table(spark, "assignments", ROWS), "first-quarter")
    assert (
        len(compacted_files) == 4
        and data_files(tmp_path) == compacted_files
        and not stored.superseded()
    )


def test_late_delivery_recompacts_only_affected_month(spark, stored):
    assert stored.merge(1 << 20) == ["2024-01-01", "2024-02-01"]
    assert stored.load(table(spark, "assignments", ROWS[:1]), "late")
    assert_same_rows(stored.read(), ROWS + ROWS[:1])
    assert stored.merge(1 << 20) == ["2024-01-01"]
    assert_same_rows(stored.read(), ROWS + ROWS[:1])


def test_month_over_target_size_is_split_into_multiple_files(spark, tmp_path):
    rows = [(day, 1, 8, None, parse_utc(f"2024-01-{day:02d}")) for day in range(1, 25)]
    nightly_table = assignments_table(spark, str(tmp_path))
    nightly_table.load(table(spark, "assignments", rows), "january")
    target_bytes = nightly_table.files_by_month()[0].size_in_bytes // 3 + 1
    assert nightly_table.merge(target_bytes) and not nightly_table.merge(target_bytes)
    assert nightly_table.files_by_month()[0].files == 3
    assert nightly_table.merge(100 * target_bytes) and len(data_files(tmp_path)) == 1
    assert_same_rows(nightly_table.read(), rows)


def test_interrupted_compaction_is_atomic_per_month_and_resumable(stored, monkeypatch):
    original_mark_checked = filesystem.mark_checked

    def fail_on_february(spark, folder):
        if filesystem.glob_paths(spark, f"{folder}/_month=2024-02-01"):
            raise InterruptedError
        original_mark_checked(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "mark_checked", fail_on_february)
        stored.merge(1 << 20)
    assert [month_stats.files for month_stats in stored.files_by_month()] == [
        1,
        2,
        1,
        1,
    ]
    assert_same_rows(stored.read(), ROWS)
    assert stored.merge(1 << 20) == ["2024-02-01"]
    assert_same_rows(stored.read(), ROWS)


def test_failed_validation_keeps_original_files(stored, tmp_path, monkeypatch):
    original_files = data_files(tmp_path)
    write_parquet = DataFrameWriter.parquet
    # Inject a fault: swap a value with the null in the adjacent column.
    swapped_cols = {"emp_id": col("proj_id"), "proj_id": col("emp_id")}

    def write_swapped(writer, path):
        write_parquet(writer._df.withColumns(swapped_cols).write, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_swapped)
    with pytest.raises(OutputError, match="not those"):
        stored.merge(1 << 20)
    assert data_files(tmp_path) == original_files
    assert_same_rows(stored.read(), ROWS)


def test_files_from_previous_run_are_superseded_but_not_deleted(
    stored, tmp_path, monkeypatch
):
    original_files = data_files(tmp_path)
    monkeypatch.setattr(workspace, "_own_table_folders", set())
    stored.merge(1 << 20)
    assert original_files.items() < data_files(tmp_path).items()
    assert [path[-10:] for path in stored.superseded()] == ["2024-01-01", "2024-02-01"]
    assert_same_rows(stored.read(), ROWS)


def test_compaction_query_returns_monthly_totals(spark, small_tables):
    report = assignments_table_compaction(spark, small_tables)
    assert_matches_sql(
        report.select(report.columns[:4]), MONTHLY_DELIVERIES_SQL, small_tables
    )
    assert report.filter("files_before < delivery_count or files_after != 1").isEmpty()
