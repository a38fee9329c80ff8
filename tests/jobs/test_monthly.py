"""Tests for the assignments table partitioned by month."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from crewledger.jobs.monthly import overwrite_month_partition, write_monthly_partitions
from tests.support import assert_same_rows, table, parse_utc


def test_overwrite_rewrites_only_target_partition(spark, tmp_path):
    def make_assignments(hours: int):
        timestamps = [
            parse_utc("2024-01-31 23:59:59"),
            parse_utc("2024-02-01"),
            parse_utc("2024-03-01"),
            None,
        ]
        rows = [
            {"hours_per_week": hours, "assigned_at": timestamp}
            for timestamp in timestamps
        ]
        return table(spark, "assignments", rows)

    def get_other_partition_mtimes() -> dict:
        files = {*tmp_path.glob("*/*.parquet")} - {*tmp_path.glob("*2024-02-01/*")}
        return {file: file.stat().st_mtime_ns for file in files}

    output = write_monthly_partitions(make_assignments(hours=1), str(tmp_path))
    mtimes_before = get_other_partition_mtimes()
    overwrite_month_partition(
        make_assignments(hours=2), str(tmp_path), date(2024, 2, 15)
    )

    assert len(mtimes_before) == 3
    assert get_other_partition_mtimes() == mtimes_before
    assert_same_rows(
        output.read().select("month_start", "hours_per_week"),
        [
            (date(2024, 1, 1), 1),
            (date(2024, 2, 1), 2),
            (date(2024, 3, 1), 1),
            (None, 1),
        ],
    )


def test_failed_overwrite_preserves_partition_and_empty_overwrite_clears_it(
    spark, tmp_path
):
    assignments_df = table(spark, "assignments", [(1, 1, 8, parse_utc("2024-02-01"))])
    output = write_monthly_partitions(assignments_df, str(tmp_path))
    failing_df = assignments_df.checkpoint().withColumn(
        "emp_id", raise_error("broken").cast("bigint")
    )
    with pytest.raises(Exception, match="broken"):
        overwrite_month_partition(failing_df, output.path, date(2024, 2, 1))
    assert output.read().count() == 1
    overwrite_month_partition(assignments_df.limit(0), output.path, date(2024, 2, 1))
    assert output.read().isEmpty()
