"""Tests for tables that are updated incrementally, one batch at a time."""

import pytest

from crewledger.jobs.incremental import (
    IncrementalEffortTable,
    IncrementalEmployeesTable,
)
from tests.support import assert_same_rows, table, parse_utc


def test_effort_merge_is_idempotent_across_restarts(spark, tmp_path):
    projects_df = table(
        spark, "projects", [(1, "twice"), (1, "twice"), (2, None), (3, "c"), (4, "d")]
    )
    first_batch_df = table(spark, "assignments", [(0, 1, 10), (0, 2, None), (0, 3, 7)])
    second_batch_df = table(
        spark, "assignments", [(0, 1, 1), (0, 2, 5), (0, 4, None), (0, 9, 1)]
    )
    assert IncrementalEffortTable(spark, str(tmp_path)).add(
        projects_df, first_batch_df, "first"
    )
    assert IncrementalEffortTable(spark, str(tmp_path)).add(
        projects_df, second_batch_df, "second"
    )

    reopened_table = IncrementalEffortTable(spark, str(tmp_path))
    assert not reopened_table.add(projects_df, first_batch_df, "first")
    assert not reopened_table.add(projects_df, second_batch_df, "second")
    assert_same_rows(
        reopened_table.read(),
        [
            (1, "twice", 22, 20),
            (2, None, 5, None),
            (3, "c", 7, 7),
            (4, "d", None, None),
        ],
    )


@pytest.mark.parametrize("order", [("older", "newer"), ("newer", "older")])
def test_employee_merge_is_independent_of_batch_order(spark, tmp_path, order):
    early_ts = parse_utc("2024-01-01")
    late_ts = parse_utc("2024-06-01")
    batches = {
        "older": [
            (5, 1, "upsert", early_ts, "old"),
            (6, 2, "upsert", early_ts),
            (1, 3, "delete", late_ts),
        ],
        "newer": [
            (2, 1, "upsert", late_ts, "new"),
            (3, 2, "delete", late_ts),
            (4, 3, "upsert", late_ts),
        ],
    }
    initial_rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (4, "kept"),
        (4, "kept"),
        (None, "nobody"),
    ]
    employees_table = IncrementalEmployeesTable(spark, str(tmp_path))
    assert employees_table.start_from(table(spark, "employees", initial_rows))
    for batch_id in order:
        assert employees_table.merge(
            table(spark, "employee_updates", batches[batch_id]), batch_id
        )
    assert not employees_table.start_from(table(spark, "employees", initial_rows))

    assert_same_rows(
        employees_table.read().select("emp_id", "full_name", "last_update_id"),
        [(1, "new", 2), (3, None, 4), *((*row, None) for row in initial_rows[3:])],
    )
