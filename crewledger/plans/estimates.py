"""Low-cost approximate aggregations using sketches that stay bounded regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    when,
)

from crewledger.functions.basic import sum_or_zero
from crewledger.operators.frames import union_all, filter_not_null
from crewledger.plans.entities import distinct_employees, with_booked_hours
from crewledger.sources.tables import load_table, load_tables

# 2**14 HyperLogLog registers give a standard error below 1%. Small sketches use sparse list mode.
_HEADCOUNT_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

WORKLOAD_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_headcounts(assignments: DataFrame) -> DataFrame:
    """Count assignments and estimate headcount per project and overall (null ``proj_id``)."""
    per_project = (
        filter_not_null(assignments, "emp_id", "proj_id")
        .groupBy("proj_id")
        .agg(
            count("*").alias("assignment_count"),
            hll_sketch_agg("emp_id", _HEADCOUNT_PRECISION).alias("people"),
        )
    )
    overall = per_project.agg(
        sum_or_zero("assignment_count").alias("assignment_count"),
        hll_union_agg("people").alias("people"),
    )
    return union_all([per_project, overall]).select(
        "proj_id", "assignment_count", hll_sketch_estimate("people").alias("headcount")
    )


def approx_project_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct employee count per project and across all projects."""
    return estimate_headcounts(load_table(spark, data_dir, "assignments"))


def estimate_workload_quantiles(
    employees: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Estimate ``WORKLOAD_QUANTILES`` of hours per department, including unassigned employees."""
    workloads = with_booked_hours(distinct_employees(employees, "dept_id"), assignments)
    quantiles = percentile_approx(
        "booked_hours", list(WORKLOAD_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return workloads.groupBy("dept_id").agg(
        count("*").alias("employee_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(WORKLOAD_QUANTILES)),
    )


def approx_workload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 of employees' weekly hours per department."""
    return estimate_workload_quantiles(
        **load_tables(spark, data_dir, "employees", "assignments")
    )


def busiest_projects(assignments: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return projects with at least ``1 / inverse_support`` of assignments that have a project id.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. A second scan counts each candidate exactly, and all other projects as one group.
    """
    project_ids = filter_not_null(assignments, "proj_id").select("proj_id")
    candidates = project_ids.freqItems(
        ["proj_id"], support=1 / (2 * inverse_support)
    ).first()[0]
    candidate_id = when(col("proj_id").isin(candidates), col("proj_id"))
    return (
        project_ids.groupBy(candidate_id.alias("proj_id"))
        .agg(count("*").alias("estimated_rows"))
        .agg(
            collect_list(struct("proj_id", "estimated_rows")).alias("candidates"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(col("proj_id").isNotNull())
        .filter(col("estimated_rows") * inverse_support >= col("total_rows"))
    )


def approx_busiest_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report projects with at least 1% of all assignments, without counting every project."""
    return busiest_projects(load_table(spark, data_dir, "assignments"))
