"""Hours per project: the main effort report and its variants.

Assignments are always aggregated per project before the join to the projects table. The largest
table is therefore scanned once and never joined directly, and partial aggregation means that even
a hot key with a third of all assignments shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from crewledger.functions.basic import sum_or_zero
from crewledger.functions.dates import month_start
from crewledger.operators.frames import filter_not_null
from crewledger.operators.ordered import rank_with_running_total, top_overall
from crewledger.operators.skew import adaptive_join, find_hot_keys, salted_join
from crewledger.plans.entities import (
    booked_hours,
    distinct_employees,
    distinct_projects,
)
from crewledger.sources.tables import load_tables, register_views

TOP_PROJECTS = 20

# Minimum years of experience for the mid-level and senior bands.
MID_LEVEL_YEARS = 5
SENIOR_YEARS = 10


def effort_sort_order() -> list[Column]:
    """Return the report's sort order: total hours descending, nulls last, then id and name."""
    return [desc_nulls_last("total_hours"), asc("proj_id"), asc_nulls_last("proj_name")]


def booking_totals(assignments: DataFrame) -> DataFrame:
    """Count assignments and sum hours per ``proj_id``. The sum is null if all hours are null."""
    return assignments.groupBy("proj_id").agg(
        count("*").alias("assignment_count"),
        F.sum("hours_per_week").alias("total_hours"),
    )


def _join_project_names(projects: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    project_names = projects.groupBy("proj_id", "proj_name").agg(
        count("*").alias("copies")
    )
    return adaptive_join(project_names, totals, "proj_id", how)


def name_totals(projects: DataFrame, totals: DataFrame) -> DataFrame:
    """Join project names to the totals, multiplying hours by the number of project rows."""
    return _join_project_names(projects, totals, "inner").select(
        "proj_id",
        "proj_name",
        (col("total_hours") * col("copies")).alias("total_hours"),
    )


def hours_per_project(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``total_hours`` per ``proj_id`` and ``proj_name``, unsorted.

    Equivalent to an inner join followed by a sum: unmatched rows and null ids are dropped,
    duplicate project rows multiply the hours, and a project with only null hours has a null total.
    ``audits.effort_reconciliation`` reports the dropped and overcounted hours.
    """
    return name_totals(projects, booking_totals(assignments))


def project_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weekly hours per project, busiest first. Both tables stay available to SQL."""
    tables = load_tables(spark, data_dir, "projects", "assignments")
    register_views(tables)
    return hours_per_project(**tables).orderBy(*effort_sort_order())


def project_effort_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 projects by hours with their ranks, avoiding a global sort."""
    effort = hours_per_project(
        **load_tables(spark, data_dir, "projects", "assignments")
    )
    return top_overall(effort, effort_sort_order(), TOP_PROJECTS)


def current_hours(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum hours per project, using only the latest assignment per employee and project.

    Assignments are ordered by ``assigned_at``, ``exported_at``, then hours; nulls sort lowest.
    """
    latest = F.max(struct("assigned_at", "exported_at", "hours_per_week"))
    project_totals = (
        filter_not_null(assignments, "proj_id", "emp_id")
        .groupBy("proj_id", "emp_id")
        .agg(latest["hours_per_week"].alias("hours"), count("*").alias("bookings"))
        .groupBy("proj_id")
        .agg(
            count("*").alias("headcount"),
            F.sum("hours").alias("total_hours"),
            F.sum(col("bookings") - 1).alias("superseded_rows"),
        )
    )
    return distinct_projects(projects, "proj_name").join(project_totals, "proj_id")


def project_effort_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours and headcount per project, excluding duplicate and superseded assignments."""
    return current_hours(**load_tables(spark, data_dir, "projects", "assignments"))


def projects_without_hours(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return projects without hours, labeled ``null_id``, ``no_assignments`` or ``no_hours``."""
    reason = (
        when(col("proj_id").isNull(), "null_id")
        .when(col("assignment_count").isNull(), "no_assignments")
        .otherwise("no_hours")
    )
    return (
        _join_project_names(projects, booking_totals(assignments), "left")
        .filter(col("total_hours").isNull())
        .select("proj_id", "proj_name", reason.alias("reason"), "assignment_count")
        .fillna({"assignment_count": 0})
    )


def unstaffed_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects that the effort report omits or shows with null hours, with the reason."""
    return projects_without_hours(
        **load_tables(spark, data_dir, "projects", "assignments")
    )


def cumulative_shares(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rank projects that have assignments by hours, adding a running total and cumulative share."""
    totals = (
        booked_hours(assignments, "proj_id")
        .join(distinct_projects(projects), "proj_id")
        .withColumnRenamed("booked_hours", "total_hours")
    )
    order = [desc("total_hours"), asc("proj_id")]
    ranked, grand_total = rank_with_running_total(
        totals, order, "total_hours", "running_hours"
    )
    return ranked.withColumn(
        "running_share", try_divide("running_hours", lit(grand_total))
    )


def project_effort_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report projects ranked by hours with cumulative shares, for Pareto analysis."""
    return cumulative_shares(**load_tables(spark, data_dir, "projects", "assignments"))


def hours_by_month(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return hours added per project and month, with a running total and month-over-month change.

    A calendar month without assignments has no row and counts as 0 for the next month's change.
    """
    added = col("added_hours")
    window = Window.partitionBy("proj_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    prev_month_hours = when(is_consecutive, lag(added).over(window)).otherwise(0)
    dated_assignments = filter_not_null(assignments, "proj_id", "assigned_at")
    return (
        dated_assignments.groupBy(
            "proj_id", month_start("assigned_at").alias("month_start")
        )
        .agg(sum_or_zero("hours_per_week").alias("added_hours"))
        .join(distinct_projects(projects), "proj_id")
        .withColumns(
            {
                "running_hours": F.sum(added).over(window),
                "change_hours": added - prev_month_hours,
            }
        )
    )


def project_effort_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and cumulative booked hours per project."""
    return hours_by_month(**load_tables(spark, data_dir, "projects", "assignments"))


def hours_by_experience(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Pivot each project's hours into four experience bands that sum to its booked hours.

    Assignments with a null or unmatched ``emp_id``, or with null experience, count as ``unknown``.
    """
    years = col("experience")
    bands = {
        "junior_hours": years < MID_LEVEL_YEARS,
        "mid_hours": (years >= MID_LEVEL_YEARS) & (years < SENIOR_YEARS),
        "senior_hours": years >= SENIOR_YEARS,
        "unknown_hours": years.isNull(),
    }
    emp_hours = (
        filter_not_null(assignments, "proj_id")
        .groupBy("proj_id", "emp_id")
        .agg(F.sum("hours_per_week").alias("hours"))
    )
    experience = distinct_employees(employees, "experience")
    sums = (
        sum_or_zero(when(band, col("hours"))).alias(name)
        for name, band in bands.items()
    )
    return (
        salted_join(
            emp_hours,
            experience,
            "emp_id",
            "left",
            find_hot_keys(assignments, "emp_id"),
        )
        .groupBy("proj_id")
        .agg(*sums)
        .join(distinct_projects(projects), "proj_id")
    )


def project_effort_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's hours by experience band: junior, mid-level, senior and unknown."""
    tables = load_tables(spark, data_dir, "projects", "assignments", "employees")
    return hours_by_experience(**tables)
