"""Employee workload and availability reports."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    transform,
    when,
)

from crewledger.functions.people import skill_name
from crewledger.operators.frames import filter_not_null
from crewledger.plans.entities import (
    distinct_employees,
    with_booked_hours,
    with_profile_fields,
)
from crewledger.sources.tables import load_tables

FULL_WEEK_HOURS = 40


def workload(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate bookings, projects and hours per employee.

    ``load_state`` is ``unassigned``, ``within`` or ``over``.
    """
    booking_totals = (
        filter_not_null(assignments, "emp_id")
        .groupBy("emp_id")
        .agg(
            count("*").alias("assignment_count"),
            count_distinct("proj_id").alias("project_count"),
            F.sum("hours_per_week").alias("total_hours"),
        )
    )
    load_state = (
        when(col("assignment_count") == 0, "unassigned")
        .when(col("total_hours") > FULL_WEEK_HOURS, "over")
        .otherwise("within")
    )
    return (
        distinct_employees(employees, "full_name")
        .join(booking_totals, "emp_id", "left")
        .fillna(0, ["assignment_count", "project_count", "total_hours"])
        .withColumn("load_state", load_state)
    )


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly hours and projects per employee, flagging overbooked and unassigned staff."""
    return workload(**load_tables(spark, data_dir, "employees", "assignments"))


def available_staff(
    employees: DataFrame,
    assignments: DataFrame,
    skills: Sequence[str],
    min_experience: int,
) -> DataFrame:
    """Return employees with all of ``skills``, enough experience and less than a full week booked.

    Each row is reduced to one flag per required skill to avoid shuffling skill arrays.
    """
    flags = (
        bool_or(array_contains("skills", skill_name(lit(skill)))) for skill in skills
    )
    is_qualified = functools.reduce(
        operator.and_, flags, F.max("experience") >= min_experience
    )
    qualified_staff = (
        with_profile_fields(
            filter_not_null(employees, "emp_id"), "experience", "skills"
        )
        .withColumn("skills", transform("skills", skill_name))
        .groupBy("emp_id")
        .agg(F.max("experience").alias("experience"), is_qualified.alias("qualifies"))
        .filter("qualifies")
        .drop("qualifies")
    )
    return (
        with_booked_hours(qualified_staff, assignments)
        .withColumn("free_hours", FULL_WEEK_HOURS - col("booked_hours"))
        .filter(col("free_hours") > 0)
    )


def available_staff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with SQL, Python, at least five years of experience and spare capacity."""
    tables = load_tables(spark, data_dir, "employees", "assignments")
    return available_staff(**tables, skills=("sql", "python"), min_experience=5)
