"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import pathlib
from datetime import date

import pytest

from crewledger import schemas
from crewledger.sources.extracts import watch_files
from crewledger.streaming import assignments, employees
from crewledger.streaming.runner import backfill, watch_folder
from tests.support import assert_same_rows, configured, table, parse_utc, write_file

MONDAY = parse_utc("2024-01-01")
TUESDAY = parse_utc("2024-01-02")
MUCH_LATER = parse_utc("2026-01-01")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class RestartHarness:
    """Feeds rows to a streaming job, restarting the job for each input batch."""

    def __init__(self, spark, folder: pathlib.Path, table_name: str, build_job):
        self.spark, self.folder = spark, folder
        self.table_name = table_name
        self.build_job = build_job

    def deliver(self, *rows: tuple):
        input_dir = str(self.folder / "inbox")
        table(self.spark, self.table_name, rows).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        stream_df = watch_folder(self.spark, input_dir, schemas.TABLES[self.table_name])
        job = self.build_job(stream_df, str(self.folder / "table"))
        job.catch_up()
        return job.read()


def delete_last_commit(folder: pathlib.Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max((folder / "table" / "_checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_effort_job_counts_replayed_batch_once(spark, tmp_path):
    projects_df = table(spark, "projects", [(1, "a"), (2, None)])
    harness = RestartHarness(
        spark,
        tmp_path,
        "assignments",
        lambda *args: assignments.effort_job(*args, projects_df),
    )
    assert_same_rows(
        harness.deliver((7, 1, 10), (7, 2, None)), [(1, "a", 10), (2, None, None)]
    )
    delete_last_commit(tmp_path)
    assert_same_rows(
        harness.deliver((7, 1, 5), (7, 9, 1)), [(1, "a", 15), (2, None, None)]
    )


def test_dedup_state_survives_replay_and_never_expires(spark, tmp_path):
    row = (7, 1, 10, TUESDAY)
    null_row = (None, None, None, None)
    late_row = (8, 1, 10, MONDAY)
    harness = RestartHarness(spark, tmp_path, "assignments", assignments.dedup_job)
    assert_same_rows(harness.deliver(row, (*row, TUESDAY), null_row), [row, null_row])
    delete_last_commit(tmp_path)
    assert_same_rows(
        harness.deliver((*row, MUCH_LATER), null_row, late_row),
        [row, null_row, late_row],
    )


def test_late_row_updates_its_event_time_week(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, "assignments", assignments.weekly_job)
    harness.deliver(
        (7, 1, 10, MONDAY, parse_utc("2024-01-03")), (7, 1, None, MUCH_LATER, None)
    )
    assert_same_rows(
        harness.deliver((8, 1, 5, parse_utc("2024-01-07 23:59"), MUCH_LATER)),
        [(1, date(2024, 1, 1), 2, 15, 1), (1, date(2025, 12, 29), 1, 0, 0)],
    )


def test_one_alert_per_employee_when_export_spans_batches(spark, tmp_path):
    def make_row(emp_id: int, hours: int, exported_at) -> tuple:
        return emp_id, 1, hours, None, exported_at

    harness = RestartHarness(
        spark, tmp_path, "assignments", assignments.overbooking_job
    )
    first_batch = [
        make_row(1, 41, MONDAY),
        make_row(2, 40, MONDAY),
        make_row(3, 30, MONDAY),
    ]
    assert_same_rows(harness.deliver(*first_batch), [(1, MONDAY, 41)])
    delete_last_commit(tmp_path)
    second_batch = [
        make_row(1, 2, MONDAY),
        make_row(1, 50, TUESDAY),
        make_row(2, -9, TUESDAY),
    ]
    assert_same_rows(
        harness.deliver(*second_batch, make_row(2, 1, MUCH_LATER)),
        [(1, MONDAY, 43), (2, MUCH_LATER, 41)],
    )


def test_backfill_uses_bounded_batches_and_writes_only_new_alerts(spark):
    rows = [
        (emp_id, 1, 21, None, day) for day in (MONDAY, TUESDAY) for emp_id in range(200)
    ]
    jobs = []

    def build_job(*args):
        jobs.append(assignments.overbooking_job(*args))
        return jobs[-1]

    alerts_df = backfill(
        table(spark, "assignments", rows), "exported_at", build_job, batch_rows=100
    )
    assert_same_rows(alerts_df, [(emp_id, TUESDAY, 42) for emp_id in range(200)])
    assert len(jobs[-1].table.deliveries()) == 4
    assert spark.read.parquet(f"{jobs[-1].table.path}/0*").count() == 200


def test_alerts_update_one_state_row_per_employee_once(spark, tmp_path):
    days = [parse_utc(f"2024-01-{day:02d}") for day in range(1, 21)]
    rows = [(emp_id, 1, 3, None, day) for day in days for emp_id in range(5)]
    table(spark, "assignments", rows).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    stream_df = watch_folder(spark, input_dir, schemas.TABLES["assignments"])
    job = assignments.overbooking_job(stream_df, str(tmp_path / "table"))
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 5
    )
    assert_same_rows(job.read(), [(emp_id, days[13], 42) for emp_id in range(5)])


def test_alert_is_rewritten_only_when_same_export_adds_hours(
    spark, tmp_path, either_way
):
    harness = RestartHarness(
        spark, tmp_path, "assignments", assignments.overbooking_job
    )
    harness.deliver(
        (1, 1, 41, None, MONDAY),
        *[(emp_id, 1, 41, None, TUESDAY) for emp_id in (1, 2, 3, 4)],
    )
    harness.deliver((None, 1, 41, None, TUESDAY))
    tuesday_rows = [(1, 1, 1, None, TUESDAY), (2, 1, 1, None, TUESDAY)]
    later_rows = [(2, 1, 1, None, MUCH_LATER), (3, 1, 1, None, MUCH_LATER)]
    assert_same_rows(
        harness.deliver(*tuesday_rows * 5, *later_rows * 5),
        [(1, MONDAY, 41), (2, TUESDAY, 46), (3, TUESDAY, 41), (4, TUESDAY, 41)],
    )
    assert spark.read.parquet(f"{tmp_path}/table/0*").count() == 5


def test_alerts_count_duplicates_and_ignore_nulls_and_non_positive_hours(
    spark, tmp_path, either_way
):
    timestamps = [parse_utc(f"2024-01-01 00:{minute:02d}") for minute in range(60)]
    ignored_rows = [(None, 1, 50, None, MONDAY), (3, 1, 50, None, None), (None,)]
    alerts_df = RestartHarness(
        spark, tmp_path, "assignments", assignments.overbooking_job
    ).deliver(
        *[(1, None, 1, None, timestamp) for timestamp in timestamps],
        *[(2, 1, 1, None, MONDAY)] * 100,
        *[(3, 1, hours, None, MONDAY) for hours in (40, 0, None)],
        *[(4, 1, hours, None, MONDAY) for hours in (2**31 - 1, 2**31 - 1, -5)],
        *ignored_rows,
    )
    assert_same_rows(
        alerts_df, [(1, timestamps[40], 41), (2, MONDAY, 100), (4, MONDAY, 2**32 - 2)]
    )


def test_stale_upsert_does_not_overwrite_newer_row_or_undo_delete(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, "employee_updates", employees.latest_job)
    harness.deliver((1, 1, "upsert", TUESDAY, "new", "1|"), (2, 2, "delete", TUESDAY))
    delete_last_commit(tmp_path)
    assert_same_rows(
        harness.deliver(
            (3, 1, "upsert", MONDAY, "old"), (4, 2, "upsert", MONDAY, "old")
        ),
        [(1, 1, TUESDAY, "new", None, ["1", ""])],
    )


def test_each_file_is_ingested_once_regardless_of_name(spark, tmp_path):
    def ingest_files(*files: tuple[str, str]):
        for filename, content in files:
            write_file(tmp_path / "inbox" / filename, content)
        file_stream = watch_files(spark, str(tmp_path / "inbox"), files_per_batch=2)
        job = employees.extracts_job(file_stream, str(tmp_path / "table"))
        job.catch_up()
        return job.read().select("emp_id")

    assert_same_rows(
        ingest_files(("north [1] 5%.csv", "emp_id\n1\n"), ("empty.csv", "")), [(1,)]
    )
    delete_last_commit(tmp_path)
    assert_same_rows(ingest_files(("also empty.csv", "")), [(1,)])
    result_df = ingest_files(
        ("again.csv", "emp_id\n1\n"), ("south/{a,b}.csv", "note,emp_id\nx,2")
    )
    assert_same_rows(result_df, [(1,), (1,), (2,)])
