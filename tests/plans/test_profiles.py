"""Row-by-row readings of the employees table. Names and numbers are made up for the tests."""

import pytest

from crewledger.plans import profiles
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    table,
    write_tables,
)


def test_preview_of_small_table_returns_all_rows_untruncated(spark, tmp_path):
    long_text = "x" * 30_000
    data_dir = write_tables(
        tmp_path, employees=[(1, long_text, "|1 |", long_text), (), ()]
    )
    assert_same_rows(
        profiles.employee_preview(spark, data_dir),
        [(1, long_text, ["", "1 ", ""], long_text), *[(None, None, None, None)] * 2],
    )


def test_preview_of_large_table_returns_ten_distinct_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, employees=zip(range(99)))
    rows = collect_rows(profiles.employee_preview(spark, data_dir))
    assert len(rows) == len(set(rows)) == 10


@pytest.mark.parametrize(
    "query",
    [
        profiles.profile_path_lookup,
        profiles.profile_certifications,
        profiles.experience_reading_mismatches,
    ],
)
def test_profile_queries_scan_two_columns_without_shuffle(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    assert "ReadSchema: struct<emp_id:bigint,profilejson:string>" in plan
    assert "Exchange" not in plan


def test_malformed_certification_keeps_its_name_and_does_not_affect_others(spark):
    profile = """{"certifications": "first", "certifications": [
        {"year": [2020], "name": " a "}, {"name": {"k": [1, "x"]}, "year": 2021},
        {"name": "old", "name": "new", "year": 1, "year": 3000000000}, {}
    ]}"""
    employees_df = table(
        spark, "employees", [{"profilejson": profile}, {"profilejson": profile[:-1]}]
    )
    assert collect_rows(profiles.certifications(employees_df).drop("emp_id")) == [
        (1, " a ", None),
        (2, '{"k":[1,"x"]}', 2021),
        (3, "new", None),
        (4, None, None),
    ]
