"""Employees, projects and assignments, deduplicated or aggregated to one row per key.

Employees and projects are identified by a non-null id. Conflicting rows are merged by taking the
minimum non-null name, department, manager and hire date, the maximum experience, and the union of
skills and phone numbers. Reports join these DataFrames to avoid fan-out from duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    posexplode,
    sort_array,
)

from crewledger import schemas
from crewledger.functions import people
from crewledger.functions.basic import sum_or_zero
from crewledger.operators.frames import filter_not_null


def distinct_projects(projects: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate projects by ``proj_id``, keeping the columns named in ``attributes``."""
    valid_df = filter_not_null(projects, "proj_id")
    if not attributes:
        return valid_df.select("proj_id").distinct()
    return valid_df.groupBy("proj_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def with_profile_fields(employees: DataFrame, *fields: str) -> DataFrame:
    """Add the given profile fields as columns, parsing each profile once."""
    parsed = employees.withColumn("_profile", people.parse_profile_fields(*fields))
    return parsed.select(*employees.columns, "_profile.*")


def distinct_employees(employees: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate employees by ``emp_id`` in one scan and one shuffle.

    ``attributes`` are columns of ``employees``, or ``experience`` or ``skills`` from the profile.
    Skills are deduplicated and sorted, so array size is bounded by the number of distinct skills.
    """
    df = filter_not_null(employees, "emp_id")
    if not attributes:
        return df.select("emp_id").distinct()
    agg_exprs = {name: F.min(name) for name in attributes}
    if profile_fields := [name for name in schemas.PROFILE.names if name in agg_exprs]:
        df = with_profile_fields(df, *profile_fields)
    if "experience" in agg_exprs:
        agg_exprs["experience"] = F.max("experience")
    if "skills" in agg_exprs:
        df = df.withColumn("element", explode_outer("skills"))
        agg_exprs["skills"] = sort_array(collect_set(people.skill_name(col("element"))))
    return df.groupBy("emp_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def employee_skills(employees: DataFrame) -> DataFrame:
    """Return one row per ``emp_id`` and ``skill``."""
    exploded = filter_not_null(employees, "emp_id").select(
        "emp_id",
        explode(people.parse_profile_fields("skills")["skills"]).alias("element"),
    )
    skills = exploded.select("emp_id", people.skill_name(col("element")).alias("skill"))
    return filter_not_null(skills, "skill").distinct()


def phone_mentions(employees: DataFrame, *columns: str) -> DataFrame:
    """Explode phone numbers into one row per occurrence, keeping ``emp_id`` and ``columns``.

    Each row has the raw text (``piece``), its 1-based position (``place``) and ``phone_digits``.
    """
    return (
        filter_not_null(employees, "emp_id")
        .select(
            "emp_id", *columns, posexplode(people.phone_array()).alias("place", "piece")
        )
        .withColumn("place", col("place") + 1)
        .filter(col("piece").rlike("[0-9]"))
        .withColumn("phone_digits", people.phone_digits(col("piece")))
    )


def employee_phones(employees: DataFrame) -> DataFrame:
    """Return one row per ``emp_id`` and ``phone_digits``."""
    return phone_mentions(employees).select("emp_id", "phone_digits").distinct()


def booked_hours(assignments: DataFrame, *group_keys: str) -> DataFrame:
    """Sum ``booked_hours`` per non-null key, including duplicates and treating null hours as 0."""
    hours = sum_or_zero("hours_per_week").alias("booked_hours")
    return filter_not_null(assignments, *group_keys).groupBy(*group_keys).agg(hours)


def with_booked_hours(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add total ``booked_hours`` to deduplicated employees, using 0 if they have no assignments."""
    hours = booked_hours(assignments, "emp_id")
    return employees.join(hours, "emp_id", "left").fillna({"booked_hours": 0})


def team_members(assignments: DataFrame) -> DataFrame:
    """Return distinct (``emp_id``, ``proj_id``) pairs without checking referential integrity."""
    return (
        filter_not_null(assignments, "emp_id", "proj_id")
        .select("emp_id", "proj_id")
        .distinct()
    )
