"""Tests for employee history reports against hand-calculated results."""

from datetime import date

from crewledger.plans.history import (
    change_log,
    department_periods,
    headcount_by_month,
    hours_by_department_as_of,
)
from tests.support import assert_same_rows, table, parse_utc

JANUARY = parse_utc("2024-01-31 23:59")
MARCH = parse_utc("2024-03-01")
APRIL = parse_utc("2024-04-10")


def move(update_id: int, emp_id: int | None, changed_at, dept_id: int) -> tuple:
    return update_id, emp_id, "upsert", changed_at, None, None, None, dept_id


def make_employees_and_change_feed(spark) -> tuple:
    """Build an employee snapshot and its change feed.

    Employee 3 joins in January. In March, employee 1 changes department and employee 2 leaves.
    The April update is a no-op.
    """
    employees = [
        {"emp_id": 1, "dept_id": 10},
        {"emp_id": 2, "dept_id": 10},
        {"emp_id": 4},
    ]
    updates = [move(1, 3, JANUARY, 20), move(2, 1, MARCH, 99), move(3, 1, MARCH, 20)]
    updates += [(4, 2, "delete", MARCH), move(5, 3, APRIL, 20)]
    return table(spark, "employees", employees), table(
        spark, "employee_updates", updates
    )


def test_department_periods_end_on_transfer_or_delete(spark, either_way):
    assert_same_rows(
        department_periods(*make_employees_and_change_feed(spark)),
        [
            (1, None, MARCH, 10),
            (1, MARCH, None, 20),
            (2, None, MARCH, 10),
            (3, JANUARY, None, 20),
            (4, None, None, None),
        ],
    )


def test_opening_headcount_carries_forward_through_months_without_changes(spark):
    monthly_counts_by_dept = {
        10: [(2, 0, 0, 2), (2, 0, 0, 2), (2, 0, 2, 0)],
        20: [(0, 1, 0, 1), (1, 0, 0, 1), (1, 1, 0, 2), (2, 0, 0, 2)],
        None: [(1, 0, 0, 1)] * 4,
    }
    assert_same_rows(
        headcount_by_month(*make_employees_and_change_feed(spark)),
        [
            (dept_id, date(2024, month, 1), *counts)
            for dept_id, monthly_counts in monthly_counts_by_dept.items()
            for month, counts in enumerate(monthly_counts, start=1)
        ],
    )


def test_assignment_at_change_timestamp_uses_new_department(spark, either_way):
    assignments = [
        (1, 7, 1, JANUARY),
        (1, 7, 2, MARCH),
        (2, 7, 4, APRIL),
        (9, 7, None, APRIL),
    ]
    assert_same_rows(
        hours_by_department_as_of(
            table(spark, "assignments", assignments),
            *make_employees_and_change_feed(spark)
        ),
        [
            ("employed", 10, 1, 1),
            ("employed", 20, 1, 2),
            ("left", None, 1, 4),
            ("unknown", None, 1, 0),
        ],
    )


def test_change_log_has_one_row_per_update_and_diffs_against_last_effective_row(
    spark, either_way
):
    employees = [
        (1, "Ann", "1", None, 10, 8),
        (1, "Ann", "2", None, 10, 7),
        (2, "Bob", "3"),
    ]
    updates_and_outcomes = [
        ((1, 1, "upsert", JANUARY, "Ann", "2", None, 10, 7), "no_effect", []),
        ((2, 1, "delete", MARCH), "superseded", []),
        (
            (3, 1, "upsert", MARCH, "Anne", "2", None, 20, 7),
            "changed",
            ["full_name", "dept_id"],
        ),
        ((4, 2, "upsert", JANUARY, "Bob"), "changed", ["phone_numbers"]),
        ((6, 2, "delete", MARCH), "left", []),
        ((5, 2, "upsert", APRIL, "Bob"), "hired", []),
        ((7, 3, "delete", APRIL), "no_effect", []),
        ((8, 4, "upsert", APRIL), "hired", []),
        ((9, None, "upsert", APRIL, "Nobody"), "ignored", []),
    ]
    updates = [update for update, _, _ in updates_and_outcomes]
    assert_same_rows(
        change_log(
            table(spark, "employees", employees),
            table(spark, "employee_updates", updates * 2),
        ),
        [
            (update[1], update[3], update[0], *outcome)
            for update, *outcome in updates_and_outcomes
        ],
    )
