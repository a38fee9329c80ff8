"""Phone number reports. Numbers are normalized to their digits before comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, trim

from crewledger.operators.components import connected_components
from crewledger.operators.skew import salted_join
from crewledger.plans.entities import (
    distinct_employees,
    employee_phones,
    phone_mentions,
)
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize


def build_phone_directory(employees: DataFrame) -> DataFrame:
    """Deduplicate each employee's numbers, keeping the first occurrence's position and format."""
    occurrence = struct(
        col("place").alias("first_place"), trim("piece").alias("as_written")
    )
    return (
        phone_mentions(employees)
        .groupBy("emp_id", "phone_digits")
        .agg(F.min(occurrence).alias("earliest"))
        .select("emp_id", "phone_digits", "earliest.*")
    )


def phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the delimited phone lists into one row per employee and normalized number."""
    return build_phone_directory(load_table(spark, data_dir, "employees"))


def shared_numbers(phones: DataFrame) -> DataFrame:
    """Find numbers listed by multiple employees in the output of ``entities.employee_phones``."""
    return (
        phones.groupBy("phone_digits")
        .agg(
            count("*").alias("employee_count"),
            F.min("emp_id").alias("first_emp_id"),
            F.max("emp_id").alias("last_emp_id"),
        )
        .filter(col("employee_count") > 1)
    )


def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared numbers, which may indicate shared desks, switchboards or duplicate records."""
    return shared_numbers(employee_phones(load_table(spark, data_dir, "employees")))


def phone_groups(employees: DataFrame) -> DataFrame:
    """Return each employee's connected component: ``group_id`` (its minimum id) and ``group_size``.

    Each employee who lists a number gets an edge only to the smallest ``emp_id`` with that number.
    This gives the same components as linking all pairs, with one edge per occurrence even for a
    widely shared number such as a switchboard.
    """
    phones = materialize(employee_phones(employees), "phones")
    edges = salted_join(phones, shared_numbers(phones), "phone_digits")
    non_roots = connected_components(edges, "emp_id", "first_emp_id").toDF(
        "emp_id", "group_id"
    )
    group_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    group_members = salted_join(non_roots, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("emp_id", col("group_id"))
    )
    return (
        distinct_employees(employees)
        .join(group_members, "emp_id", "left")
        .withColumn("group_id", coalesce("group_id", "emp_id"))
        .fillna({"group_size": 1})
    )


def shared_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees who are directly or transitively connected by shared numbers."""
    return phone_groups(load_table(spark, data_dir, "employees"))
