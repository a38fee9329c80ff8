"""Tests for published outputs: row order across files and rerun behaviour."""

from crewledger.jobs.publishing import (
    project_effort_multi_csv,
    verify_outputs,
    write_outputs,
)
from crewledger.sources.tables import load_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_rows, write_tables


def test_effort_files_contain_full_report_in_order(spark, tmp_path):
    names = [' "padded" ', "a,b", "two\nlines", "back\\slash", None]
    expected = [(i, names[i % 5], 100 - i) for i in range(200)]
    expected.append((200, "no hours", None))
    data_dir = write_tables(
        tmp_path,
        projects=[(proj_id, name) for proj_id, name, _ in expected],
        assignments=[
            (None, proj_id, hours) for proj_id, _, hours in reversed(expected)
        ],
    )
    actual = collect_rows(
        project_effort_multi_csv(spark, data_dir).orderBy("file_name", "record_no")
    )
    assert [row[:3] for row in actual] == expected
    files = [row[3] for row in actual]
    expected_record_numbers = [
        i - files.index(file) + 1 for i, file in enumerate(files)
    ]
    assert [row[4] for row in actual] == expected_record_numbers


def test_rerun_removes_stale_files_from_interrupted_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    tables = load_tables(spark, data_dir, "projects", "assignments", "employees")
    next(write_outputs(**tables, folder=str(tmp_path / "out")))
    stale_files = list(tmp_path.glob("out/*/part-*"))

    outputs = dict(write_outputs(**tables, folder=str(tmp_path / "out")))
    assert stale_files
    assert not any(file.exists() for file in stale_files)
    assert [row[:2] for row in collect_rows(verify_outputs(spark, outputs))] == [
        ("project_effort", "csv"),
        ("employees_parsed", "parquet"),
        ("employees", "parquet"),
    ]
