"""Tests comparing sketch-based estimates with exact counts."""

import collections
import random

import pytest

from crewledger.plans import estimates
from tests.support import assert_same_rows, collect_rows, table


def test_headcounts_are_within_tolerance_and_ignore_duplicates(spark):
    teams = {1: range(30_000), 2: range(29_000, 31_000), 3: range(7), 4: range(1)}
    rows = [(emp_id, proj_id) for proj_id, team in teams.items() for emp_id in team] * 2
    assignments_df = table(spark, "assignments", [*rows, (None, 5), (1, None)])
    result_df = estimates.estimate_headcounts(assignments_df)
    assert {proj_id: counts for proj_id, *counts in collect_rows(result_df)} == {
        None: [len(rows), pytest.approx(31_000, rel=0.03)],
        **{
            p: [2 * len(team), pytest.approx(len(team), rel=0.03)]
            for p, team in teams.items()
        },
    }


def test_headcount_without_assignments_is_zero(spark):
    assert collect_rows(
        estimates.estimate_headcounts(table(spark, "assignments", []))
    ) == [(None, 0, 0)]


def test_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(0)
    dept_by_emp = dict(enumerate([1] * 30_000 + [None] * 50 + [2]))
    assignments = [
        (emp_id, 1, rng.randint(-9, 10**6))
        for emp_id in rng.choices([*dept_by_emp], k=60_000)
    ]
    hours_by_emp = collections.Counter()
    for emp_id, _, hours in assignments:
        hours_by_emp[emp_id] += hours

    result_df = estimates.estimate_workload_quantiles(
        table(
            spark,
            "employees",
            [{"emp_id": e, "dept_id": d} for e, d in dept_by_emp.items()] * 2,
        ),
        table(
            spark, "assignments", [*assignments, (0, 1, None), (None, 1, 5), (-1, 1, 5)]
        ),
    )
    rows = collect_rows(result_df)
    assert {row[0]: row[1] for row in rows} == collections.Counter(dept_by_emp.values())
    for dept_id, headcount, *quantiles in rows:
        workloads = sorted(
            hours_by_emp[emp_id]
            for emp_id, dept in dept_by_emp.items()
            if dept == dept_id
        )
        for probability, estimate in zip(
            estimates.WORKLOAD_QUANTILES.values(), quantiles, strict=True
        ):
            ranks = [
                rank
                for rank, workload in enumerate(workloads, start=1)
                if workload == estimate
            ]
            assert (
                min(abs(rank - probability * headcount) for rank in ranks)
                <= 0.001 * headcount + 1
            )


def test_busiest_projects_finds_all_projects_with_at_least_one_percent_share(spark):
    row_counts = {-1: 3_000, -2: 100, -3: 99} | dict.fromkeys(range(6_801), 1)
    rows = [
        (None, proj_id) for proj_id, count in row_counts.items() for _ in range(count)
    ]
    assignments_df = table(
        spark, "assignments", rows + [(1, None)] * 5_000
    ).repartition(7)
    assert_same_rows(
        estimates.busiest_projects(assignments_df),
        [(-1, 3_000, 10_000), (-2, 100, 10_000)],
    )
