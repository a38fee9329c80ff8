"""Tests for the command-line interface."""

import pytest

from crewledger.cli import main
from crewledger.jobs.compaction import assignments_table
from tests.small_extracts import write_extracts
from tests.support import table, parse_utc, write_file, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def to_cli_flags(**options: object) -> list[str]:
    return [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]


def test_list_describes_each_query(capsys):
    assert main(["list"]) == 0
    assert "project_effort: Total weekly hours per project" in capsys.readouterr().out


def test_query_writes_result(tmp_path, small_tables, capsys):
    flags = to_cli_flags(data=small_tables, output=tmp_path, format="csv")
    assert main(["query", "project_effort_top20", *flags]) == 0
    assert "wrote 20 rows" in capsys.readouterr().out
    (output_file,) = tmp_path.glob("*.csv")
    assert output_file.read_text().startswith("place,proj_id,proj_name,total_hours\n1,")


def test_sql_prints_result_or_error(small_tables, capsys):
    assert (
        main(
            [
                "sql",
                "SELECT COUNT(*) AS staff FROM employees",
                *to_cli_flags(data=small_tables),
            ]
        )
        == 0
    )
    assert "staff" in capsys.readouterr().out
    assert (
        main(["sql", "SELECT salary FROM employees", *to_cli_flags(data=small_tables)])
        == 1
    )
    assert "salary" in capsys.readouterr().err


def test_extract_job_prints_report(tmp_path, capsys):
    output_flags = to_cli_flags(
        effort_output=tmp_path / "effort", employees_output=tmp_path / "staff"
    )
    input_flags = to_cli_flags(**write_extracts(tmp_path, "doubled"), quoting="doubled")
    assert main(["typed-profiles", *input_flags, *output_flags, "--infer-types"]) == 0
    assert "assignment_count: 7" in capsys.readouterr().out
    (output_file,) = tmp_path.glob("effort/*.csv")
    assert output_file.read_text().split()[1:] == [
        "1,Apollo,30",
        "4,Dune,5",
        "5,Echo,5",
        "2,Borealis,",
    ]


def test_extra_columns_and_profile_fields_can_be_declared(spark, tmp_path):
    input_paths = write_extracts(tmp_path)
    employees_csv = "emp_id,badge,profilejson\n1,07,{'remote': true}\n"
    input_paths["employees"] = write_file(tmp_path / "staff.csv", employees_csv)
    schema_ddl = "emp_id int, full_name string, phone_numbers string, profilejson string, badge string"
    output_flags = to_cli_flags(
        effort_output=tmp_path / "effort", employees_output=tmp_path / "staff"
    )
    schema_flags = to_cli_flags(
        columns=f"employees={schema_ddl}", profile_schema="remote boolean"
    )
    assert (
        main(
            [
                "typed-profiles",
                *to_cli_flags(**input_paths),
                *output_flags,
                *schema_flags,
            ]
        )
        == 0
    )
    (row,) = spark.read.parquet(str(tmp_path / "staff")).collect()
    assert (row.badge, row.remote) == ("07", True)


def test_corrupt_input_returns_exit_code_1(tmp_path, capsys):
    input_paths = write_extracts(tmp_path)
    input_paths["departments"] = write_file(
        tmp_path / "departments.csv.gz", "not compressed"
    )
    output_flags = to_cli_flags(
        effort_output=tmp_path / "effort", employees_output=tmp_path / "staff"
    )
    assert main(["path-profiles", *to_cli_flags(**input_paths), *output_flags]) == 1
    assert f"cannot load {input_paths['departments']}" in capsys.readouterr().err


def test_failed_load_reports_path_and_returns_exit_code_1(tmp_path, capsys):
    missing_path = tmp_path / "nowhere"
    assert (
        main(
            [
                "report",
                *to_cli_flags(
                    projects=missing_path,
                    assignments=missing_path,
                    employees=missing_path,
                ),
            ]
        )
        == 1
    )
    assert f"cannot load {missing_path}" in capsys.readouterr().err


def test_query_refuses_to_overwrite_input_tables(tmp_path, capsys):
    data_dir = write_tables(tmp_path)
    assert (
        main(["query", "project_effort", *to_cli_flags(data=data_dir, output=data_dir)])
        == 1
    )
    assert "would destroy" in capsys.readouterr().err
    assert (tmp_path / "projects.parquet").exists()


def test_load_employees_preserves_undeclared_columns(tmp_path, capsys):
    extract_path = write_file(tmp_path / "staff.csv", "emp_id,badge\n1,b1\n")
    flags = to_cli_flags(
        extracts=extract_path, table=tmp_path / "out", profile_schema="remote boolean"
    )
    assert main(["load-employees", *flags]) == 0
    assert "remote:boolean,badge:string>" in capsys.readouterr().out


def test_merge_files_reports_each_month(spark, tmp_path, capsys):
    rows = [{"exported_at": parse_utc(day)} for day in ("2024-05-01", "2024-05-02")]
    assignments_table(spark, str(tmp_path)).load(
        table(spark, "assignments", rows), "may"
    )
    assert main(["merge-files", *to_cli_flags(table=tmp_path)]) == 0
    assert "2024-05-01" in capsys.readouterr().out
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
