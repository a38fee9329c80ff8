"""Skill reports: inventory, co-occurrence, association rules and employee similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, size

from crewledger.operators.itemsets import association_rules, frequent_itemsets
from crewledger.operators.overlap import frequent_pairs
from crewledger.operators.similar_sets import find_similar_partners
from crewledger.plans.entities import (
    distinct_employees,
    employee_skills,
    with_booked_hours,
)
from crewledger.sources.tables import load_table, load_tables
from crewledger.workspace import materialize


def _skill_links(employees: DataFrame) -> tuple[DataFrame, int]:
    """Return employee-skill pairs and their distinct employee count, parsing profiles only once."""
    links = materialize(employee_skills(employees).toDF("holder", "item"), "skills")
    return links, links.select("holder").distinct().count()


def skill_totals(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate employee count, mean experience and hours across all projects by skill."""
    staff = with_booked_hours(
        distinct_employees(employees, "experience", "skills"), assignments
    )
    return (
        staff.withColumn("skill", explode("skills"))
        .groupBy("skill")
        .agg(
            count("*").alias("employee_count"),
            avg("experience").alias("mean_experience"),
            F.sum("booked_hours").alias("booked_hours"),
        )
    )


def skill_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the employee count, mean experience and booked hours for each skill."""
    return skill_totals(**load_tables(spark, data_dir, "employees", "assignments"))


def skill_cooccurrence(employees: DataFrame, min_employees: int = 5) -> DataFrame:
    """Find skill pairs shared by at least ``min_employees``. A ``lift`` of 1 means independence."""
    links, skilled_count = _skill_links(employees)
    support_product = col("item_size").cast("double") * col("other_size")
    return frequent_pairs(links, min_employees).select(
        col("item").alias("skill_a"),
        col("other").alias("skill_b"),
        col("shared").alias("employee_count"),
        (col("shared") * float(skilled_count) / support_product).alias("lift"),
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring skill pairs and their lift."""
    return skill_cooccurrence(load_table(spark, data_dir, "employees"))


def implied_skills(
    employees: DataFrame,
    *,
    max_antecedent_size: int = 3,
    min_confidence: float = 0.5,
    min_employees: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine association rules in which up to ``max_antecedent_size`` skills imply one other skill.

    A rule must hold for at least ``min_employees`` employees and for at least a ``min_support``
    fraction of those with any skill.
    """
    links, skilled_count = _skill_links(employees)
    min_count = max(min_employees, math.ceil(min_support * skilled_count))
    rules = association_rules(
        frequent_itemsets(links, min_count, max_antecedent_size + 1), min_confidence
    )
    return rules.withColumnsRenamed(
        {
            "given": "given_skills",
            "implied": "implied_skill",
            "holders": "employee_count",
        }
    )


def skill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report association rules between skills, to suggest skills missing from profiles."""
    return implied_skills(load_table(spark, data_dir, "employees"))


def find_stand_ins(employees: DataFrame, min_skills: int = 3) -> DataFrame:
    """Match each employee with at least ``min_skills`` to one with Jaccard similarity >= 0.5."""
    staff = distinct_employees(employees, "skills").filter(size("skills") >= min_skills)
    return find_similar_partners(staff.toDF("holder", "items")).withColumnsRenamed(
        {"holder": "emp_id", "partner": "stand_in_emp_id"}
    )


def similar_skill_stand_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stand-in with a similar skill set for each employee."""
    return find_stand_ins(load_table(spark, data_dir, "employees"))
