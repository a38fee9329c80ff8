"""Tests for audit behaviour that cannot be expressed in SQL."""

import collections

from crewledger.plans.audits import department_sample
from crewledger.plans.extract_audits import check_folders
from tests.support import assert_same_rows, collect_rows, table, write_file


def test_department_sample_counts_distinct_employees(spark):
    dept_by_emp = dict(enumerate([1] * 41 + [None] * 20 + [2]))
    rows = [
        {"emp_id": emp_id, "dept_id": dept_id}
        for emp_id, dept_id in dept_by_emp.items()
    ]
    rows += [{"emp_id": 0, "dept_id": 7}] * 100 + [{"dept_id": 8}]
    sample = collect_rows(department_sample(table(spark, "employees", rows)))
    assert len(
        {emp_id for emp_id, dept_id, _ in sample if dept_by_emp[emp_id] == dept_id}
    ) == len(sample)
    assert collections.Counter(row[1:] for row in sample) == {
        (1, 41): 3,
        (None, 20): 1,
        (2, 1): 1,
    }


def test_check_folders_reports_missing_folder_and_continues(spark, tmp_path, caplog):
    for name in ("first.csv", "again.csv"):
        write_file(tmp_path / "full" / name, 'a\n"1\n2"\n\n3')
    write_file(tmp_path / "bare" / "header.csv", "a\n")
    paths = {name: str(tmp_path / name) for name in ("gone", "full", "bare")}
    assert_same_rows(
        check_folders(spark, paths),
        [
            ("gone", 0, 0, 0, "missing"),
            ("full", 2, 4, 1, "ok"),
            ("bare", 1, 0, 0, "empty"),
        ],
    )
    assert paths["gone"] in caplog.text
