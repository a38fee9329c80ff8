"""Project team reports: composition, skill coverage and overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, percentile, try_divide, when

from crewledger.functions.basic import sum_or_zero
from crewledger.operators.frames import union_with_source
from crewledger.operators.ordered import top_per_group
from crewledger.operators.overlap import closest_items
from crewledger.operators.pagerank import bipartite_pagerank
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.plans.entities import (
    booked_hours,
    distinct_employees,
    distinct_projects,
    team_members,
)
from crewledger.sources.tables import load_table, load_tables
from crewledger.workspace import materialize


def team_experience(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute team size and experience over known employees for every project, staffed or not.

    The median is exact. It is computed from a histogram of members by years of experience, so
    memory use does not grow with team size.
    """
    members = salted_join(
        team_members(assignments),
        distinct_employees(employees, "experience"),
        "emp_id",
        hot=find_hot_keys(assignments, "emp_id"),
    )
    years, count = col("experience"), col("count")
    non_null_count = sum_or_zero(when(years.isNotNull(), count))
    team_stats = (
        members.groupBy("proj_id", "experience")
        .count()
        .groupBy("proj_id")
        .agg(
            F.sum(count).alias("team_size"),
            non_null_count.alias("with_experience"),
            try_divide(F.sum(years * count), non_null_count).alias("mean_experience"),
            percentile(years, 0.5, count).alias("median_experience"),
            F.max(years).alias("max_experience"),
        )
    )
    return (
        distinct_projects(projects)
        .join(team_stats, "proj_id", "left")
        .fillna(0, ["team_size", "with_experience"])
    )


def project_team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and the mean, median and maximum experience of each project's team."""
    return team_experience(
        **load_tables(spark, data_dir, "projects", "assignments", "employees")
    )


def _skill_holders(members: DataFrame) -> DataFrame:
    return (
        members.withColumn("skill", explode("skills"))
        .groupBy("proj_id", "skill")
        .agg(
            F.count("*").alias("holder_count"),
            F.sum("booked_hours").alias("holder_hours"),
            when(F.count("*") == 1, F.min("emp_id")).alias("sole_emp_id"),
        )
    )


def team_skills(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Aggregate employee count and hours by project and skill.

    ``sole_emp_id`` is set when only one team member has the skill. The join to projects partitions
    rows by ``proj_id`` before aggregation, so each task holds only its own teams' totals. Projects
    too large for one task are aggregated before that join, while still partitioned by employee.
    """
    bookings = booked_hours(assignments, "emp_id", "proj_id")
    project_ids = distinct_projects(projects)
    staff = distinct_employees(employees, "skills")
    hot_projects = find_hot_keys(assignments, "proj_id")
    hot_employees = find_hot_keys(assignments, "emp_id")

    def with_skills(df: DataFrame) -> DataFrame:
        return salted_join(df, staff, "emp_id", hot=hot_employees)

    def aggregate_by_team(df: DataFrame) -> DataFrame:
        # A broadcast join would not co-locate teams; a sort-merge join would sort all skill arrays.
        return _skill_holders(
            with_skills(df).join(project_ids.hint("shuffle_hash"), "proj_id")
        )

    if not hot_projects:
        return aggregate_by_team(bookings)
    tagged = hot_projects.with_parts(bookings, "proj_id")
    is_hot = col("_parts") > 1
    non_skewed, skewed = (
        tagged.filter(condition).drop("_parts") for condition in (~is_hot, is_hot)
    )
    return aggregate_by_team(non_skewed).unionByName(
        salted_join(
            _skill_holders(with_skills(skewed)),
            project_ids,
            "proj_id",
            hot=hot_projects,
        )
    )


def project_skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project team's skills, flagging those that depend on a single employee."""
    return team_skills(
        **load_tables(spark, data_dir, "projects", "assignments", "employees")
    )


def top_contributors(
    projects: DataFrame, assignments: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` employees by hours on each project. Ties go to the smaller id."""
    employee_hours = booked_hours(assignments, "proj_id", "emp_id")
    project_hours = (
        employee_hours.groupBy("proj_id")
        .agg(F.sum("booked_hours").alias("project_hours"))
        .join(distinct_projects(projects), "proj_id")
    )
    return (
        top_per_group(
            employee_hours, ["proj_id"], [desc("booked_hours"), asc("emp_id")], k
        )
        .join(project_hours, "proj_id")
        .select(
            "proj_id",
            "place",
            "emp_id",
            col("booked_hours").alias("total_hours"),
            try_divide("booked_hours", "project_hours").alias("project_share"),
        )
    )


def top_contributors_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three employees by hours on each project and their share of its total."""
    return top_contributors(**load_tables(spark, data_dir, "projects", "assignments"))


def overlapping_teams(assignments: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` other projects for each project, by Jaccard similarity of the teams."""
    members = materialize(team_members(assignments).toDF("holder", "item"), "members")
    shared_count = col("shared")
    jaccard = shared_count / (col("item_size") + col("other_size") - shared_count)
    return closest_items(members, k, [jaccard.desc(), asc("other")]).select(
        col("item").alias("proj_id"),
        "place",
        col("other").alias("related_proj_id"),
        shared_count.alias("shared_staff"),
        jaccard.alias("overlap"),
    )


def related_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five projects with the highest team overlap for each project."""
    return overlapping_teams(load_table(spark, data_dir, "assignments"))


def booking_centrality(
    assignments: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the bipartite employee-project graph of bookings. Scores sum to 1."""
    scores = bipartite_pagerank(
        team_members(assignments), "emp_id", "proj_id", steps, damping
    )
    nodes = union_with_source(
        {"employee": scores["emp_id"], "project": scores["proj_id"]}, "node_type"
    )
    return nodes.withColumnRenamed("node", "node_id")


def staffing_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the centrality of each employee and project in the booking graph."""
    return booking_centrality(load_table(spark, data_dir, "assignments"))
