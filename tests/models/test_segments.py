"""Tests for clustering employees into segments by skill similarity."""

import collections
import json
import random

from crewledger.models.segments import segment_staff
from crewledger.plans.entities import distinct_employees
from crewledger.sources.tables import load_table
from tests.support import assert_same_rows, collect_rows, table


def spread(skill_sets: list[list[str]]) -> float:
    """Return the sum of squared distances from the binary skill vectors to their centroid."""
    skill_counts = collections.Counter(
        skill for skills in skill_sets for skill in skills
    )
    return sum(count - count**2 / len(skill_sets) for count in skill_counts.values())


def test_segmentation_reduces_inertia_and_is_deterministic(spark, medium_tables):
    employees = load_table(spark, medium_tables, "employees")
    skills_by_emp = dict(
        row for row in collect_rows(distinct_employees(employees, "skills")) if row[1]
    )
    actual = collect_rows(segment_staff(employees))

    assert_same_rows(
        [row[:2] for row in actual], [(e, len(s)) for e, s in skills_by_emp.items()]
    )
    members = collections.defaultdict(list)
    for emp_id, _, segment_no in actual:
        members[segment_no].append(tuple(skills_by_emp[emp_id]))
    assert sorted(members) == list(range(8))
    distinct_sets = {tuple(skills) for skills in skills_by_emp.values()}
    assert sum(len(set(skill_sets)) for skill_sets in members.values()) == len(
        distinct_sets
    )
    assert sum(map(spread, members.values())) <= 0.93 * spread(
        list(skills_by_emp.values())
    )
    assert_same_rows(segment_staff(employees.repartition(5)), actual)


def test_zero_tolerance_assigns_nearest_centroid_with_large_vocabulary(spark):
    rng = random.Random(0)
    skill_sets = [
        {*rng.sample(range(8), 3), *rng.sample(range(30_000), 60)} for _ in range(90)
    ]
    rows = [
        (emp_id, None, None, json.dumps({"skills": [*skills]}))
        for emp_id, skills in enumerate(skill_sets)
    ]
    actual = collect_rows(
        segment_staff(table(spark, "employees", rows), segments=3, tolerance=0)
    )

    def squared_distance(emp_skills: set, segment_no: int) -> float:
        members = [skill_sets[row[0]] for row in actual if row[2] == segment_no]
        counts = collections.Counter(skill for skills in members for skill in skills)
        return sum(
            ((skill in emp_skills) - counts[skill] / len(members)) ** 2
            for skill in emp_skills | set(counts)
        )

    for emp_id, _, segment_no in actual:
        distances = [
            squared_distance(skill_sets[emp_id], segment) for segment in range(3)
        ]
        assert distances[segment_no] <= min(distances) + 1e-9
