"""Tests for experience and department predictions on held-out employees."""

import collections
import datetime
import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger import settings
from crewledger.models.profile_gaps import estimate_experience, predict_departments
from crewledger.plans.entities import distinct_employees
from crewledger.sources.tables import load_table
from tests.support import assert_same_rows, configured, collect_rows, table


def generate_employees(held_out_shift: int = 0) -> list[dict]:
    """Generate employees with skills correlated with department and experience with hire date."""
    rng, rows = random.Random(0), []
    for emp_id in range(-50, 400):
        dept_id, years = rng.randrange(4), rng.randrange(30)
        shift = held_out_shift if emp_id % 5 == 0 else 0
        skills = ["talking", *(f"skill {dept_id}.{rng.randrange(5)}" for _ in range(2))]
        rows.append(
            {
                "emp_id": emp_id,
                "profilejson": json.dumps(
                    {"experience": years + shift, "skills": skills}
                ),
                "dept_id": dept_id,
                "hire_date": datetime.date(2024 - years, 1, 1),
            }
        )
    return [
        *rows,
        {"emp_id": 1001},
        {"emp_id": 1005, "profilejson": '{"skills": ["unseen"]}'},
        {},
    ]


def test_experience_rmse_is_comparable_to_linear_regression_on_hire_date(
    spark, medium_tables
):
    employees = load_table(spark, medium_tables, "employees")
    hire_dates = distinct_employees(employees, "hire_date")
    estimates = estimate_experience(employees).join(hire_dates, "emp_id")
    estimates_pdf = estimates.selectExpr("*", "unix_date(hire_date) AS day").toPandas()
    labelled = estimates_pdf.dropna(subset="experience")
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    training_with_dates = training.dropna(subset="day")
    slope, intercept = np.polyfit(
        training_with_dates.day, training_with_dates.experience, 1
    )
    baseline = (slope * held_out.day + intercept).fillna(training.experience.mean())

    def rmse(predictions) -> float:
        return np.sqrt(np.mean((predictions - held_out.experience) ** 2))

    assert np.isfinite(estimates_pdf.estimated_experience).all()
    assert len(held_out) >= 200
    assert rmse(held_out.estimated_experience) <= 1.05 * rmse(baseline)


def test_held_out_experience_does_not_leak_into_estimates(spark):
    def collect_estimates(shift: int) -> list[tuple]:
        estimates = estimate_experience(
            table(spark, "employees", generate_employees(shift))
        )
        return collect_rows(estimates.drop("experience"))

    assert_same_rows(collect_estimates(shift=0), collect_estimates(shift=500))


def test_held_out_department_accuracy_meets_threshold(spark, medium_tables):
    predictions = predict_departments(load_table(spark, medium_tables, "employees"))
    is_correct = [
        row[2] == row[3]
        for row in collect_rows(predictions)
        if row[1] and row[2] is not None
    ]
    assert len(is_correct) >= 500
    assert np.mean(is_correct) >= 0.6


def test_held_out_departments_do_not_leak_into_predictions(spark):
    def collect_predictions(rows: list[dict]) -> list[tuple]:
        return collect_rows(
            predict_departments(table(spark, "employees", rows)).drop("dept_id")
        )

    rows = generate_employees()
    relabelled = [
        row | {"dept_id": 99} if row.get("emp_id", 1) % 5 == 0 else row for row in rows
    ]
    actual = collect_predictions(relabelled)
    assert {predicted for _, _, predicted in actual} == {0, 1, 2, 3}
    assert_same_rows(actual, collect_predictions(rows))


@pytest.mark.parametrize("emp_id, years, dept_id", [(1, 7.0, 3), (5, 0.0, None)])
def test_handles_zero_or_one_training_example(spark, emp_id, years, dept_id):
    row = {
        "emp_id": emp_id,
        "dept_id": 3,
        "profilejson": '{"experience": 7, "skills": ["a"]}',
    }
    employees = table(spark, "employees", [row])
    assert collect_rows(estimate_experience(employees)) == [
        (emp_id, emp_id == 5, 7, years)
    ]
    assert collect_rows(predict_departments(employees)) == [
        (emp_id, emp_id == 5, 3, dept_id)
    ]


def test_experience_estimates_are_robust_to_outliers(spark):
    outliers = [
        {"emp_id": emp_id, "profilejson": json.dumps({"experience": years})}
        for emp_id, years in ((2001, -(2**31)), (2002, 2**31 - 1))
    ]
    mixed_estimates = collect_rows(
        estimate_experience(table(spark, "employees", generate_employees() + outliers))
    )
    assert all(-5 < estimate < 35 for *_, estimate in mixed_estimates)
    outlier_estimates = collect_rows(
        estimate_experience(table(spark, "employees", outliers))
    )
    assert np.isfinite([estimate for *_, estimate in outlier_estimates]).all()


def test_department_prediction_handles_high_cardinality_labels(spark):
    rows = [
        (
            5 * dept_id + offset,
            None,
            None,
            json.dumps({"skills": [f"skill {dept_id}"]}),
            dept_id,
        )
        for dept_id in range(1_000)
        for offset in range(3)
    ]
    actual = collect_rows(predict_departments(table(spark, "employees", rows)))
    assert len(actual) == 3_000 and all(row[2] == row[3] for row in actual)


def test_rare_high_experience_is_not_treated_as_outlier(spark):
    rows = [
        {
            "emp_id": emp_id,
            "profilejson": json.dumps({"experience": 40 * (emp_id < 3)}),
            "hire_date": datetime.date(2024 - 40 * (emp_id < 3), 1, 1),
        }
        for emp_id in range(2_000)
    ]
    actual = estimate_experience(table(spark, "employees", rows)).where(
        "emp_id in (0, 5)"
    )
    assert {row[0]: round(row[3]) for row in collect_rows(actual)} == {0: 40, 5: 0}


def test_expanded_rows_limit_bounds_partition_size_without_changing_predictions(
    spark, either_way
):
    employees = table(spark, "employees", generate_employees())
    with configured(spark, {settings.EXPANDED_ROWS.key: 50}):
        actual = collect_rows(
            predict_departments(employees).withColumn("task", spark_partition_id())
        )
    assert max(collections.Counter(row[-1] for row in actual).values()) <= 25
    assert_same_rows(predict_departments(employees), [row[:-1] for row in actual])
