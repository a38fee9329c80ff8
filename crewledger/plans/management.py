"""Reports on the management hierarchy, which may be deep and may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from crewledger.operators.frames import filter_not_null
from crewledger.operators.hierarchy import find_roots, subtree_sums
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.plans.entities import distinct_employees, with_booked_hours
from crewledger.sources.tables import load_table, load_tables
from crewledger.workspace import materialize

_LINK_COLUMN_MAPPING = {"emp_id": "node", "manager_id": "parent"}


def reporting_lines(employees: DataFrame) -> DataFrame:
    """Return each ``emp_id`` with its ``manager_id``, or null (a root) if not another employee."""
    known_ids = (
        distinct_employees(employees)
        .toDF("manager_id")
        .withColumn("is_known", lit(True))
    )
    staff = distinct_employees(employees, "manager_id")
    is_valid = col("is_known") & (col("manager_id") != col("emp_id"))
    hot_keys = find_hot_keys(employees, "manager_id")
    return salted_join(staff, known_ids, "manager_id", "left", hot_keys).select(
        "emp_id", when(is_valid, col("manager_id")).alias("manager_id")
    )


def resolve_reporting_chains(employees: DataFrame) -> DataFrame:
    """Classify each chain as ``ok`` (with its root and depth), ``in_loop`` or ``under_loop``."""
    chain_state = (
        when(col("root").isNotNull(), "ok")
        .when(col("in_loop"), "in_loop")
        .otherwise("under_loop")
    )
    return find_roots(
        reporting_lines(employees).withColumnsRenamed(_LINK_COLUMN_MAPPING)
    ).select(
        col("node").alias("emp_id"),
        chain_state.alias("chain_state"),
        col("root").alias("top_emp_id"),
        col("depth").cast("int"),
    )


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root and flag cycles."""
    return resolve_reporting_chains(load_table(spark, data_dir, "employees"))


def manager_totals(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Roll up report counts and hours for each manager whose chain reaches a root.

    Hours include the manager's own. Employees are pre-aggregated by direct manager, so the
    traversal only visits managers.
    """
    staff = with_booked_hours(reporting_lines(employees), assignments)
    staff = materialize(staff.withColumnsRenamed(_LINK_COLUMN_MAPPING), "staff")
    managers = (
        filter_not_null(staff, "parent")
        .groupBy(col("parent").alias("node"))
        .agg(count("*").alias("reports"), F.sum("booked_hours").alias("hours_below"))
        .join(staff, "node")
    )
    own_totals = managers.select(
        "node", col("reports").alias("direct_reports"), "booked_hours"
    )
    return (
        subtree_sums(managers, ["reports", "hours_below"])
        .join(own_totals, "node")
        .select(
            col("node").alias("emp_id"),
            "direct_reports",
            col("reports").alias("all_reports"),
            (col("booked_hours") + col("hours_below")).alias("team_hours"),
        )
    )


def manager_effort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and booked hours over each manager's direct and indirect reports."""
    return manager_totals(**load_tables(spark, data_dir, "employees", "assignments"))
