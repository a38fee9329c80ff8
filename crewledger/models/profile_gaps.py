"""Impute missing experience or department from an employee's other attributes.

Every employee gets a prediction. One in five is ``held_out`` of training, so the output can also be
used for evaluation. Per-skill and per-department parameters are stored in tables that are joined to
the employees, so there is no limit on the cardinality of either.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    percentile_approx,
    size,
    struct,
    unix_date,
    when,
)

from crewledger import settings
from crewledger.operators.frames import filter_not_null
from crewledger.operators.skew import lookup_join, repartition_for_expansion
from crewledger.plans.entities import distinct_employees
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize, materialize_and_count

HOLDOUT_MODULUS = 5

# Huber loss threshold: larger residuals have no more influence than one of this size.
HUBER_DELTA_YEARS = 8.0

# The regression is refitted until its predictions change by less than this many years.
_CONVERGENCE_TOLERANCE_YEARS = 0.01

# A trait needs about this many training examples to have half its full effect.
_TRAIT_SHRINKAGE = 200

# Weight of the global skill distribution when smoothing a department's distribution.
_SMOOTHING = 0.05

# Log odds are summed as fixed-point integers, so the result is independent of summation order.
_FIXED_POINT_SCALE = 1_000_000


def _with_holdout_flag(profiles: DataFrame) -> DataFrame:
    flagged = profiles.withColumn("held_out", col("emp_id") % HOLDOUT_MODULUS == 0)
    return materialize(flagged, "features")


def _huber_weight(estimate: Column) -> Column:
    return HUBER_DELTA_YEARS / greatest(
        F.abs(col("experience") - estimate), lit(HUBER_DELTA_YEARS)
    )


def _fit_huber_regression(training: DataFrame) -> Column:
    """Regress experience on ``hire_day`` using iteratively reweighted least squares.

    The returned prediction column falls back to a fitted constant where ``hire_day`` is null.
    """
    y = col("experience")
    medians = training.agg(
        percentile_approx(y, 0.5), percentile_approx("hire_day", 0.5)
    )
    intercept, median_hire_day = (float(median or 0) for median in medians.first())
    x = col("hire_day") - median_hire_day
    slope = 0.0
    fallback = intercept

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    while True:
        weight = when(x.isNotNull(), _huber_weight(intercept + slope * x))
        new_fallback, mean_x, mean_xx, mean_y, mean_xy = training.agg(
            weighted_mean(y, _huber_weight(lit(fallback))),
            *(weighted_mean(value, weight) for value in (x, x * x, y, x * y)),
        ).first()
        change = abs((new_fallback or 0.0) - fallback)
        fallback = new_fallback or 0.0
        if mean_x is None:
            intercept = fallback
        else:
            variance = max(mean_xx - mean_x * mean_x, 0.0)
            new_slope = (mean_xy - mean_x * mean_y) / variance if variance else 0.0
            change += (
                abs(mean_y - intercept - slope * mean_x)
                + abs(new_slope - slope) * variance**0.5
            )
            intercept = mean_y - new_slope * mean_x
            slope = new_slope
        if change <= _CONVERGENCE_TOLERANCE_YEARS * max(
            1.0, abs(intercept) / 100, abs(fallback) / 100
        ):
            return coalesce(intercept + slope * x, lit(fallback))


def estimate_experience(employees: DataFrame) -> DataFrame:
    """Compute ``estimated_experience`` from a linear regression on hire date plus trait effects.

    The traits are the department and each skill. A trait's effect is the mean residual of employees
    with that trait, shrunk towards zero, and each employee gets the mean effect of their traits.
    Training values are not cleaned; the Huber loss limits the influence of outliers.
    """
    profiles = distinct_employees(
        employees, "experience", "hire_date", "dept_id", "skills"
    )
    profiles = _with_holdout_flag(
        profiles.withColumn("hire_day", unix_date("hire_date"))
    )
    is_training = ~col("held_out") & col("experience").isNotNull()
    traits = array_append("skills", concat_ws(" ", lit("DEPARTMENT"), "dept_id"))
    base_columns = ("emp_id", "held_out", "experience")
    employee_traits = profiles.select(
        *base_columns,
        _fit_huber_regression(profiles.filter(is_training)).alias("line"),
        explode(traits).alias("trait"),
    )
    clipped_residual = _huber_weight(col("line")) * (col("experience") - col("line"))
    effect = (F.sum(clipped_residual) / (count("*") + _TRAIT_SHRINKAGE)).alias("effect")
    effects = materialize_and_count(
        employee_traits.filter(is_training).groupBy("trait").agg(effect), "effects"
    )
    estimate = F.min("line") + avg(coalesce("effect", lit(0.0)))
    return (
        lookup_join(employee_traits, *effects, "trait", "left")
        .groupBy(*base_columns)
        .agg(estimate.alias("estimated_experience"))
    )


def experience_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate experience from hire date, department and skills, to impute missing values."""
    return estimate_experience(load_table(spark, data_dir, "employees"))


def _log_odds(ratio: Column) -> Column:
    return (log(ratio) * _FIXED_POINT_SCALE).cast("bigint")


def _fit_naive_bayes(training: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute the log ``prior`` and log-likelihood ``gain`` per ``skill`` and ``candidate``."""
    counts = training.select("dept_id", explode("skills").alias("skill"))
    counts = counts.groupBy("skill", "dept_id").count()
    skill_totals = counts.groupBy("skill").agg(F.sum("count").alias("everywhere"))
    total_mentions = departments.agg(F.sum("mentions")).first()[0]
    lift = col("count") / col("mentions") * total_mentions / col("everywhere")
    return (
        counts.join(skill_totals, "skill")
        .join(departments, "dept_id")
        .select(
            "skill",
            col("dept_id").alias("candidate"),
            "prior",
            _log_odds(1 + lift * (1 - _SMOOTHING) / _SMOOTHING).alias("gain"),
        )
    )


def _join_skill_evidence(
    profiles: DataFrame, evidence: DataFrame, evidence_count: int
) -> DataFrame:
    """Return one row per employee, skill and ``candidate``, in bounded partitions by employee.

    Each skill's candidates stay in a single array until after the last shuffle.
    """

    def explode_skills(df: DataFrame) -> DataFrame:
        return df.withColumn("skill", explode("skills")).drop("skills")

    candidates = collect_list(struct("candidate", "prior", "gain")).alias("candidates")
    candidates_by_skill = evidence.groupBy("skill").agg(candidates)
    skill_counts = explode_skills(profiles).groupBy("skill").count()
    expanded_rows = evidence.join(skill_counts, "skill").agg(F.sum("count")).first()[0]

    def join_candidates(df: DataFrame) -> DataFrame:
        return lookup_join(
            explode_skills(df), candidates_by_skill, evidence_count, "skill", "left"
        )

    if evidence_count <= settings.BROADCAST_ROWS.value(profiles.sparkSession):
        joined = join_candidates(
            repartition_for_expansion(profiles, expanded_rows, "emp_id")
        )
    else:
        joined = repartition_for_expansion(
            join_candidates(profiles), expanded_rows, "emp_id"
        )
    return joined.select("*", inline_outer("candidates")).drop("candidates")


def predict_departments(employees: DataFrame) -> DataFrame:
    """Compute ``predicted_dept_id`` for employees with skills, using naive Bayes on those skills.

    Counts are smoothed towards the global distribution, so all departments with none of an
    employee's skills have the same likelihood. Only the largest department, which represents those,
    and the departments with a matching skill are scored. Ties are broken by the smaller id.
    """
    profiles = distinct_employees(employees, "dept_id", "skills").filter(
        size("skills") > 0
    )
    profiles = _with_holdout_flag(profiles)
    training = filter_not_null(profiles, "dept_id").filter(~col("held_out"))
    base_columns = ("emp_id", "held_out", "dept_id")
    departments = training.groupBy("dept_id").agg(
        _log_odds(count("*")).alias("prior"), F.sum(size("skills")).alias("mentions")
    )
    largest_dept = departments.orderBy(desc("prior"), "dept_id").first()
    if largest_dept is None:
        return profiles.select(
            *base_columns, lit(None).cast("bigint").alias("predicted_dept_id")
        )

    def sort_key(score: Column, department: Column) -> Column:
        return struct(
            (-score).alias("loss"), department.cast("bigint").alias("department")
        )

    evidence = materialize_and_count(
        _fit_naive_bayes(training, departments), "evidence"
    )
    best_candidate = least(
        F.min(sort_key(coalesce("score", lit(-1)), col("candidate"))),
        sort_key(lit(largest_dept.prior).cast("bigint"), lit(largest_dept.dept_id)),
    )
    return (
        _join_skill_evidence(profiles, *evidence)
        .groupBy(*base_columns, "candidate")
        .agg((F.max("prior") + F.sum("gain")).alias("score"))
        .groupBy(*base_columns)
        .agg(best_candidate["department"].alias("predicted_dept_id"))
    )


def department_from_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict departments from skills, to impute missing values or check suspect ones."""
    return predict_departments(load_table(spark, data_dir, "employees"))
