"""Tests for the effort report's sort order, SQL interface and physical plan."""

import re

from crewledger.plans.adhoc import run_sql
from crewledger.plans.effort import project_effort
from crewledger.sources.tables import load_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)

PROJECTS = [
    (1, "twice"),
    (1, "twice"),
    (1, None),
    (2, "no hours"),
    (3, "idle"),
    (None, "no id"),
]
BOOKINGS = [
    (7, 1, 2**31 - 1),
    (7, 1, 1),
    (7, 1, None),
    (7, 2, None),
    (7, None, 3),
    (7, 9, 3),
]
EXPECTED_REPORT = [(1, "twice", 2**32), (1, None, 2**31), (2, "no hours", None)]


def test_report_matches_plain_join_and_sorts_by_hours_descending(spark, tmp_path):
    data_dir = write_tables(tmp_path, projects=PROJECTS, assignments=BOOKINGS)
    assert collect_rows(project_effort(spark, data_dir)) == EXPECTED_REPORT
    joined_df = spark.table("projects").join(spark.table("assignments"), "proj_id")
    assert_same_rows(
        joined_df.groupBy("proj_id", "proj_name").sum("hours_per_week"), EXPECTED_REPORT
    )


def test_run_sql_replaces_stale_views_and_binds_parameters(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("projects")
    tables = load_tables(spark, write_tables(tmp_path, projects=PROJECTS), "projects")
    statement = "SELECT COUNT(*) AS copies FROM projects p WHERE p.proj_name = :name"
    assert collect_rows(run_sql(spark, tables, statement, {"name": "twice"})) == [(2,)]


def test_assignments_are_pruned_and_aggregated_before_join(spark, small_tables):
    plan = get_physical_plan(project_effort(spark, small_tables))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "proj_id:bigint,hours_per_week:int",
        "proj_id:bigint,proj_name:string",
    ]
    assert plan.count("PushedFilters: [IsNotNull(proj_id)]") == 2
    assert plan.index("Join") < plan.index("partial_sum(hours_per_week")
