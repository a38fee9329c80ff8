"""Cluster employees into segments with similar skills using k-means.

Spark's KMeans initialises from a sample that depends on the input partitioning, so reruns may give
different clusters. This implementation initialises from the most common skills and aggregates only
counts in each iteration, which makes it deterministic. Centroids are stored in a table with one row
per skill, so there is no limit on vocabulary size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from crewledger.operators.frames import literal_rows
from crewledger.operators.skew import lookup_join
from crewledger.plans.entities import distinct_employees
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize, materialize_and_measure, release


class _Centroids(NamedTuple):
    """Per-``skill`` counts by segment (``holders``), plus each segment's size and squared norm."""

    table: DataFrame
    rows: int
    sizes: list[int]
    norms: list[float]

    def explained(self) -> float:
        """Return the sum of squares explained by the centroids, relative to the origin."""
        return sum(size * norm for size, norm in zip(self.sizes, self.norms))


def _initial_centroids(profiles: DataFrame, segments: int) -> _Centroids:
    """Initialise one centroid at each of the most common skills, and the last at the origin."""
    skill_counts = (
        profiles.select(explode("skills").alias("skill")).groupBy("skill").count()
    )
    top_skills = skill_counts.orderBy(desc("count"), "skill").take(segments - 1)
    segment_ids = range(segments)
    rows = [
        (row.skill, [int(i == rank) for i in segment_ids])
        for rank, row in enumerate(top_skills)
    ]
    table = literal_rows(
        profiles.sparkSession, rows, "skill string, holders array<bigint>"
    )
    return _Centroids(
        table, len(rows), [1] * segments, [float(i < len(rows)) for i in segment_ids]
    )


def _assign_segments(profiles: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add the ``segment_no`` of each employee's nearest centroid."""
    # Squared distances, omitting the employee's squared norm, which is the same for every centroid.
    distances = [
        norm - 2 * coalesce(F.sum(col("holders")[segment_id]), lit(0)) / max(size, 1)
        for segment_id, (size, norm) in enumerate(zip(centroids.sizes, centroids.norms))
    ]
    employee_skills = profiles.select("emp_id", explode("skills").alias("skill"))
    employee_distances = (
        lookup_join(employee_skills, centroids.table, centroids.rows, "skill", "left")
        .groupBy("emp_id")
        .agg(array(*distances).alias("distances"))
    )
    segment_id = array_position("distances", array_min("distances")).cast("int") - 1
    return profiles.join(
        employee_distances.select("emp_id", segment_id.alias("segment_no")), "emp_id"
    )


def _compute_centroids(assigned: DataFrame, segments: int) -> _Centroids:
    # Append a null sentinel skill to every employee to count segment sizes in the same pass.
    segment_skills = assigned.select(
        "segment_no", explode(array_append("skills", None)).alias("skill")
    )
    segment_ids = range(segments)
    is_total = col("skill").isNull()
    counts = array(
        *(count_if(col("segment_no") == segment_id) for segment_id in segment_ids)
    )
    metric_exprs = {"rows": count("*")}
    for segment_id in segment_ids:
        employee_count = col("holders")[segment_id].cast("decimal(18)")
        metric_exprs[f"size_{segment_id}"] = F.sum(when(is_total, employee_count))
        metric_exprs[f"squares_{segment_id}"] = F.sum(
            when(~is_total, employee_count * employee_count)
        )
    table = segment_skills.groupBy("skill").agg(counts.alias("holders"))
    table, metrics = materialize_and_measure(table, "centres", **metric_exprs)
    sizes = [int(metrics[f"size_{segment_id}"] or 0) for segment_id in segment_ids]
    norms = [
        int(metrics[f"squares_{i}"] or 0) / max(sizes[i], 1) ** 2 for i in segment_ids
    ]
    return _Centroids(table, metrics["rows"], sizes, norms)


def segment_staff(
    employees: DataFrame, segments: int = 8, tolerance: float = 0.005
) -> DataFrame:
    """Assign a ``segment_no`` in ``range(segments)`` to every employee with skills.

    Iteration stops once the relative gain in explained sum of squares is at most ``tolerance``.
    """
    profiles = distinct_employees(employees, "skills").filter(F.size("skills") > 0)
    profiles = materialize(profiles, "features")
    centroids = _initial_centroids(profiles, segments)
    prev_explained = 0.0
    while True:
        prev_centroids = centroids
        centroids = _compute_centroids(_assign_segments(profiles, centroids), segments)
        release(prev_centroids.table)
        if centroids.explained() <= prev_explained * (1 + tolerance):
            break
        prev_explained = centroids.explained()
    return _assign_segments(profiles, centroids).select(
        "emp_id", F.size("skills").alias("skill_count"), "segment_no"
    )


def skill_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into eight skill segments for training and hiring plans."""
    return segment_staff(load_table(spark, data_dir, "employees"))
