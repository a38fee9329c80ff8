"""Ad hoc SQL queries over the four core tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crewledger.schemas import CORE_TABLES
from crewledger.sources.tables import load_tables, register_views

# Headcount, projects and booked hours per department. Each table is aggregated to one row per id
# before joining, so duplicate rows cannot fan out and inflate the totals.
DEPARTMENT_OVERVIEW_SQL = """
WITH named AS (
    SELECT dept_id, MIN(dept_name) AS dept_name
    FROM departments WHERE dept_id IS NOT NULL GROUP BY dept_id
), homes AS (
    SELECT MIN(dept_id) AS dept_id FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id
), staffed AS (
    SELECT dept_id, COUNT(*) AS employee_count FROM homes GROUP BY dept_id
), owners AS (
    SELECT proj_id, MIN(dept_id) AS dept_id
    FROM projects WHERE proj_id IS NOT NULL GROUP BY proj_id
), booked AS (
    SELECT proj_id, SUM(hours_per_week) AS booked_hours FROM assignments GROUP BY proj_id
), owned AS (
    SELECT o.dept_id, COUNT(*) AS project_count, SUM(b.booked_hours) AS booked_hours
    FROM owners o LEFT JOIN booked b ON o.proj_id = b.proj_id
    GROUP BY o.dept_id
)
SELECT n.dept_id, n.dept_name,
       COALESCE(s.employee_count, 0) AS employee_count,
       COALESCE(o.project_count, 0) AS project_count,
       CAST(COALESCE(o.booked_hours, 0) AS BIGINT) AS total_hours
FROM named n
LEFT JOIN staffed s ON n.dept_id = s.dept_id
LEFT JOIN owned o ON n.dept_id = o.dept_id
"""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``statement`` with ``tables`` as views, binding ``parameters`` to ``:name`` markers."""
    register_views(tables)
    return spark.sql(statement, args=dict(parameters or {}))


def adhoc_sql_over_tables(
    spark: SparkSession, data_dir: str, statement: str = DEPARTMENT_OVERVIEW_SQL
) -> DataFrame:
    """Run a SQL statement over the core tables. Defaults to the department overview."""
    return run_sql(spark, load_tables(spark, data_dir, *CORE_TABLES), statement)
