"""Tests for project recommendations, evaluated on assignments after the training cutoff."""

import collections
import itertools
import math
import random

from crewledger.models.recommendations import (
    TRAINING_END,
    project_recommendations,
    recommend_projects,
)
from crewledger.operators.overlap import Overlaps
from crewledger.sources.tables import load_table
from tests.support import assert_same_rows, collect_rows, table


def assert_top_k_unseen_projects(
    actual: list[tuple], assigned_pairs: set[tuple], k: int
) -> None:
    projects = {proj_id for _, proj_id in assigned_pairs}
    project_counts = collections.Counter(emp_id for emp_id, _ in assigned_pairs)
    recommended_pairs = {(emp_id, proj_id) for emp_id, _, proj_id in actual}
    assert len(recommended_pairs) == len(actual)
    assert not recommended_pairs & assigned_pairs
    assert {proj_id for _, proj_id in recommended_pairs} <= projects
    assert sorted(row[:2] for row in actual) == [
        (emp_id, rank + 1)
        for emp_id, num_assigned in sorted(project_counts.items())
        for rank in range(min(k, len(projects) - num_assigned))
    ]


def test_recommendations_outperform_popularity_baseline(spark, medium_tables):
    assignments = load_table(spark, medium_tables, "assignments")
    rows = collect_rows(assignments.select("emp_id", "proj_id", "assigned_at").dropna())
    train_pairs = {row[:2] for row in rows if row[2] < TRAINING_END}
    held_out_pairs = {row[:2] for row in rows} - train_pairs
    team_sizes = collections.Counter(proj_id for _, proj_id in train_pairs)
    by_popularity = sorted(
        team_sizes, key=lambda proj_id: (-team_sizes[proj_id], proj_id)
    )
    baseline_pairs = set()
    for emp_id in {emp_id for emp_id, _ in train_pairs}:
        eligible = (
            (emp_id, proj_id)
            for proj_id in by_popularity
            if (emp_id, proj_id) not in train_pairs
        )
        baseline_pairs.update(itertools.islice(eligible, 5))

    actual = collect_rows(project_recommendations(spark, medium_tables))
    assert_top_k_unseen_projects(actual, train_pairs, k=5)
    hits = sum((emp_id, proj_id) in held_out_pairs for emp_id, _, proj_id in actual)
    assert hits >= 1.1 * len(baseline_pairs & held_out_pairs)


def test_recommendations_are_backfilled_to_k_unless_too_few_unseen_projects(spark):
    projects_by_emp = {1: range(8), 2: range(6), 3: [7], 4: [0, 1], 5: [0], 6: [8]}
    assigned_pairs = {
        (emp_id, proj_id)
        for emp_id, projects in projects_by_emp.items()
        for proj_id in projects
    }
    assignments = table(
        spark, "assignments", [*assigned_pairs, *assigned_pairs, (None, 9), (7, None)]
    )
    actual = collect_rows(recommend_projects(assignments, k=4, neighbours=2))
    assert_top_k_unseen_projects(actual, assigned_pairs, k=4)
    assert (5, 1, 1) in actual


def test_top_k_matches_brute_force_with_one_initial_neighbour(spark, either_way):
    rng = random.Random(0)
    projects_by_emp = [set(rng.sample(range(60), rng.randint(2, 9))) for _ in range(70)]
    projects_by_emp.append(set(range(52)))
    teams = [
        {
            emp_id
            for emp_id, projects in enumerate(projects_by_emp)
            if proj_id in projects
        }
        for proj_id in range(60)
    ]

    def score(projects: set, candidate: int) -> int:
        return sum(
            len(teams[p] & teams[candidate]) * math.ceil(1e9 / len(teams[p]))
            for p in projects
        )

    expected = [
        (emp_id, rank, proj_id)
        for emp_id, projects in enumerate(projects_by_emp)
        for rank, (_, proj_id) in enumerate(
            sorted(
                (-score(projects, candidate), candidate)
                for candidate in set(range(60)) - projects
            )[:3],
            start=1,
        )
    ]
    rows = [
        (emp_id, proj_id)
        for emp_id, projects in enumerate(projects_by_emp)
        for proj_id in projects
    ]
    actual = recommend_projects(table(spark, "assignments", rows), k=3, neighbours=1)
    assert_same_rows(actual, expected)


def brute_force_recommendations(projects_by_emp: list[set], k: int) -> list[tuple]:
    teams = collections.defaultdict(set)
    for emp_id, projects in enumerate(projects_by_emp):
        for proj_id in projects:
            teams[proj_id].add(emp_id)

    def score(projects: set, candidate: int) -> int:
        return sum(
            len(teams[p] & teams[candidate]) * math.ceil(1e9 / len(teams[p]))
            for p in projects
        )

    return [
        (emp_id, rank, proj_id)
        for emp_id, projects in enumerate(projects_by_emp)
        for rank, (_, proj_id) in enumerate(
            sorted(
                (-score(projects, candidate), candidate)
                for candidate in teams.keys() - projects
            )[:k],
            start=1,
        )
    ]


def test_skips_redundant_overlap_lookups(spark, monkeypatch):
    lookup_counts = []
    original_look_up = Overlaps.look_up

    def look_up_spy(overlaps, pairs):
        lookup_counts.append(pairs.count())
        return original_look_up(overlaps, pairs)

    monkeypatch.setattr(Overlaps, "look_up", look_up_spy)
    rng = random.Random(0)
    projects_by_emp = [set(rng.sample(range(20), 5)) for _ in range(60)]
    rows = [
        (emp_id, proj_id)
        for emp_id, projects in enumerate(projects_by_emp)
        for proj_id in projects
    ]
    actual = recommend_projects(table(spark, "assignments", rows))
    assert_same_rows(actual, brute_force_recommendations(projects_by_emp, k=5))
    assert sum(lookup_counts) == 0


def test_top_k_matches_brute_force_around_64_projects_per_employee(spark):
    rng = random.Random(1)
    project_counts = [63, 64, 65, 80, *[6] * 150]
    projects_by_emp = [set(rng.sample(range(120), count)) for count in project_counts]
    rows = [
        (emp_id, proj_id)
        for emp_id, projects in enumerate(projects_by_emp)
        for proj_id in projects
    ]
    actual = recommend_projects(table(spark, "assignments", rows), neighbours=10)
    assert_same_rows(actual, brute_force_recommendations(projects_by_emp, k=5))
