"""Hours aggregated by department, for budgeting and cross-department chargebacks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, grouping, lit, try_divide

from crewledger.functions.basic import sum_or_zero
from crewledger.operators.frames import literal_rows
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.plans.entities import (
    booked_hours,
    distinct_employees,
    distinct_projects,
)
from crewledger.sources.tables import load_tables


def hours_by_owner(
    projects: DataFrame, assignments: DataFrame, departments: DataFrame
) -> DataFrame:
    """Roll up project counts and hours at each ``grain``: ``department``, ``site`` and ``all``.

    Projects with an unknown department or site form their own group, so every grain sums to the
    same totals.
    """
    dept_attributes = departments.groupBy("dept_id").agg(
        F.min("site").alias("site"), F.min("dept_name").alias("dept_name")
    )
    dept_totals = (
        booked_hours(assignments, "proj_id")
        .join(distinct_projects(projects, "dept_id"), "proj_id")
        .groupBy("dept_id")
        .agg(
            count("*").alias("project_count"),
            F.sum("booked_hours").alias("total_hours"),
        )
        .join(dept_attributes, "dept_id", "left")
        .select("site", "dept_id", "dept_name", "project_count", "total_hours")
    )
    agg_exprs = {
        name: sum_or_zero(name).alias(name) for name in ("project_count", "total_hours")
    }
    group_keys = ["site", "dept_id", "dept_name"]
    rollup_level = grouping("site") + grouping("dept_id")
    grain = get(lit(["department", "site", "all"]), rollup_level.cast("int")).alias(
        "grain"
    )
    # An all-null row guarantees a grand total even when there are no assignments.
    null_row = literal_rows(
        dept_totals.sparkSession, [()], dept_totals.schema.simpleString()
    )
    return (
        dept_totals.union(null_row)
        .groupingSets([group_keys, ["site"], []], *group_keys)
        .agg(grain, *agg_exprs.values())
        .filter("project_count > 0 or grain = 'all'")
        .select("grain", *group_keys, *agg_exprs)
    )


def department_effort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours by owning department, with subtotals per site and a grand total."""
    return hours_by_owner(
        **load_tables(spark, data_dir, "projects", "assignments", "departments")
    )


def hours_between_departments(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Aggregate headcount and hours by employee (home) and project (owner) department.

    Pre-aggregating by owning department before the second join leaves at most one row per employee
    and department, regardless of the number of assignments.
    """
    owners = distinct_projects(projects, "dept_id").withColumnRenamed(
        "dept_id", "owner_dept_id"
    )
    emp_depts = distinct_employees(employees, "dept_id").withColumnRenamed(
        "dept_id", "home_dept_id"
    )
    assignment_hours = booked_hours(assignments, "emp_id", "proj_id")
    home_dept_hours = F.sum("total_hours").over(Window.partitionBy("home_dept_id"))
    return (
        salted_join(
            assignment_hours,
            owners,
            "proj_id",
            hot=find_hot_keys(assignments, "proj_id"),
        )
        .groupBy("emp_id", "owner_dept_id")
        .agg(F.sum("booked_hours").alias("booked_hours"))
        .join(emp_depts, "emp_id")
        .groupBy("home_dept_id", "owner_dept_id")
        .agg(
            count("*").alias("employee_count"),
            F.sum("booked_hours").alias("total_hours"),
        )
        .withColumn("home_share", try_divide("total_hours", home_dept_hours))
    )


def cross_department_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours each department's employees book on each department's projects."""
    tables = load_tables(spark, data_dir, "projects", "assignments", "employees")
    return hours_between_departments(**tables)
