"""Tests for department, workload and team reports against hand-calculated results."""

import pytest

from crewledger.plans.departments import hours_between_departments, hours_by_owner
from crewledger.plans.skills import skill_cooccurrence
from crewledger.plans.teams import (
    overlapping_teams,
    team_experience,
    team_skills,
    top_contributors,
)
from crewledger.plans.workload import available_staff, workload
from tests.support import assert_same_rows, get_physical_plan, table


@pytest.fixture
def employees(spark):
    rows = [
        (1, "Ann", None, '{"experience": 4, "skills": ["SQL"]}', 10),
        (1, "Anne", None, '{"experience": 6, "skills": [" etl"]}', 20),
        (2, "Bob", None, '{"experience": 9, "skills": ["sql"]}', 20),
        (3, "Cid", None, None, None),
        (4, "Dee", None, '{"experience": 5, "skills": ["sql"]}', 20),
    ]
    return table(spark, "employees", rows)


@pytest.fixture
def projects(spark):
    return table(
        spark, "projects", [(7, "a", 10), (7, "a", 10), (8, "b", 20), (9, "idle", 20)]
    )


@pytest.fixture
def assignments(spark):
    valid_rows = [(1, 7, 10), (1, 7, 10), (1, 8, 5), (2, 7, 41), (3, 8, None)]
    return table(
        spark, "assignments", [*valid_rows, (99, 8, 15), (2, 99, 1), (None, 7, 3)]
    )


def test_every_rollup_level_sums_to_same_total_hours(spark, projects, assignments):
    departments = table(
        spark, "departments", [(10, "Research", "North"), (10, "Twin", "South")]
    )
    assert_same_rows(
        hours_by_owner(projects, assignments, departments),
        [
            ("department", "North", 10, "Research", 1, 64),
            ("department", None, 20, None, 1, 20),
            ("site", "North", None, None, 1, 64),
            ("site", None, None, None, 1, 20),
            ("all", None, None, None, 2, 84),
        ],
    )


def test_hours_between_departments(projects, assignments, employees):
    assert_same_rows(
        hours_between_departments(projects, assignments, employees),
        [
            (10, 10, 1, 20, 0.8),
            (10, 20, 1, 5, 0.2),
            (20, 10, 1, 41, 1.0),
            (None, 20, 1, 0, None),
        ],
    )


def test_workload_and_available_staff(employees, assignments):
    assert_same_rows(
        workload(employees, assignments),
        [
            (1, "Ann", 3, 2, 25, "within"),
            (2, "Bob", 2, 2, 42, "over"),
            (3, "Cid", 1, 1, 0, "within"),
            (4, "Dee", 0, 0, 0, "unassigned"),
        ],
    )
    available_df = available_staff(employees, assignments, ["Sql"], min_experience=5)
    assert_same_rows(available_df, [(1, 6, 25, 15), (4, 5, 0, 40)])


def test_team_reports_count_each_known_employee_once(projects, assignments, employees):
    assert_same_rows(
        team_experience(projects, assignments, employees),
        [(7, 2, 2, 7.5, 7.5, 9), (8, 2, 1, 6.0, 6.0, 6), (9, 0, 0, None, None, None)],
    )
    assert_same_rows(
        team_skills(projects, assignments, employees),
        [
            (7, "sql", 2, 61, None),
            (7, "etl", 1, 20, 1),
            (8, "sql", 1, 5, 1),
            (8, "etl", 1, 5, 1),
        ],
    )


def test_team_skills_explodes_after_final_shuffle_without_sort(
    projects, assignments, employees
):
    plan = get_physical_plan(team_skills(projects, assignments, employees))
    last_stage = plan.partition("Exchange")[0]
    assert "explode(skills" in last_stage
    assert "Sort" not in last_stage


def test_team_skills_handles_nulls_duplicates_and_unknown_ids(
    spark, employees, either_way
):
    edge_case_rows = [
        (None, "Eve", None, '{"skills": ["sql"]}'),
        (5, "Fay", None, '{"skills": [" "]}'),
    ]
    all_employees_df = employees.union(employees).union(
        table(spark, "employees", edge_case_rows)
    )
    projects = table(spark, "projects", [(7,), (7,), (8,), (9,), (None,)])
    large_teams = [
        (emp_id, proj_id, 2)
        for emp_id in (1, 1, 2, 3, 99, None)
        for proj_id in (7, 98, None)
    ]
    small_teams = [(1, 8, None), (4, 8, -3), (3, 9, 1), (5, 9, 1), (2, 99, 1)]
    assert_same_rows(
        team_skills(
            projects,
            table(spark, "assignments", large_teams + small_teams),
            all_employees_df,
        ),
        [
            (7, "sql", 2, 6, None),
            (7, "etl", 1, 4, 1),
            (8, "sql", 2, -3, None),
            (8, "etl", 1, 0, 1),
        ],
    )


def test_skill_cooccurrence_merges_duplicate_ids_and_skips_null_ids_and_empty_skills(
    spark, employees
):
    profile = '{"skills": ["ETL", "sql", "sql ", "", null]}'
    extra_df = table(
        spark, "employees", [(emp_id, None, None, profile) for emp_id in (5, 5, None)]
    )
    assert_same_rows(
        skill_cooccurrence(employees.union(extra_df), 2), [("etl", "sql", 2, 1.0)]
    )


def test_contributors_and_overlaps_include_unknown_employees(projects, assignments):
    assert_same_rows(
        top_contributors(projects, assignments, k=1),
        [(7, 1, 2, 41, 41 / 61), (8, 1, 99, 15, 0.75)],
    )
    assert_same_rows(
        overlapping_teams(assignments, k=1),
        [(7, 1, 99, 1, 0.5), (8, 1, 7, 1, 0.25), (99, 1, 7, 1, 0.5)],
    )
