"""End-to-end tests for the three extract jobs, using inputs with known results."""

import gzip
import pathlib

import pytest
from pyspark.sql.types import StructType

from crewledger.errors import LoadError, OutputError
from crewledger.jobs.extract_jobs import (
    CsvFormat,
    run_path_profiles,
    run_report_only,
    run_typed_profiles,
)
from tests.small_extracts import (
    EXPECTED_EFFORT,
    EXPECTED_PARSED_PROFILES,
    EXPECTED_PHONES_AND_EXPERIENCE,
    write_extracts,
)
from tests.support import assert_same_rows, collect_rows, write_file

FORMATS = {
    "declared": CsvFormat(quoting="doubled"),
    "inferred": CsvFormat(quoting="backslash", infer_types=True),
}
parametrize_csv_formats = pytest.mark.parametrize(
    "csv_format", FORMATS.values(), ids=FORMATS
)


@pytest.fixture
def outputs(tmp_path) -> dict[str, str]:
    return {
        name: str(tmp_path / "out" / name)
        for name in ("effort_output", "employees_output")
    }


@parametrize_csv_formats
def test_typed_profiles_job_writes_expected_outputs(
    spark, tmp_path, outputs, csv_format
):
    write_file(
        tmp_path / "out" / "effort_output" / "stale.csv", "left by a stopped run"
    )
    input_paths = write_extracts(tmp_path, csv_format.quoting)
    report = run_typed_profiles(spark, **input_paths, **outputs, csv_format=csv_format)

    assert report.counts == {"employee_count": 6, "assignment_count": 7}
    preview_counts = {title: len(rows) for title, rows in report.previews.items()}
    assert preview_counts == {
        "top_projects": 4,
        "phones": 5,
        "raw_profile": 1,
        "profiles": 6,
    }
    assert len(list(tmp_path.glob("out/effort_output/*.csv"))) == 1
    assert collect_rows(report.outputs["project_effort"].read()) == EXPECTED_EFFORT
    parsed_df = spark.read.parquet(outputs["employees_output"])
    added_columns = ["profile_parsed", "experience", "skills"]
    assert parsed_df.columns == [*spark.table("employees").columns, *added_columns]
    assert_same_rows(
        parsed_df.select("emp_id", *added_columns), EXPECTED_PARSED_PROFILES
    )
    assert collect_rows(spark.sql("SELECT COUNT(*) FROM departments")) == [(2,)]


@parametrize_csv_formats
def test_path_profiles_job_reads_input_directories(
    spark, tmp_path, outputs, csv_format
):
    input_dirs = {
        name: str(tmp_path / name)
        for name in write_extracts(tmp_path, csv_format.quoting)
    }
    write_file(
        tmp_path / "assignments" / "late.csv",
        "emp_id,proj_id,hours_per_week\n1,3,40.5\n",
    )
    report = run_path_profiles(spark, **input_dirs, **outputs, csv_format=csv_format)

    assert report.counts == {"employee_count": 6, "project_count": 6}
    assert report.previews["top_projects"] == [(3, "Cassini", 40.5), *EXPECTED_EFFORT]
    enriched_df = spark.read.parquet(outputs["employees_output"])
    actual_df = enriched_df.select("emp_id", "phone_array", "experience_years")
    assert_same_rows(actual_df, EXPECTED_PHONES_AND_EXPERIENCE)


def test_report_only_job_needs_no_departments_and_writes_nothing(spark, tmp_path):
    input_paths = write_extracts(tmp_path)
    del input_paths["departments"]
    paths_before = sorted(tmp_path.rglob("*"))
    report = run_report_only(spark, **input_paths)

    assert report.counts == {"employee_count": 6, "assignment_count": 7}
    assert report.previews["top_projects"] == EXPECTED_EFFORT
    assert report.previews["phones"][0] == (1, ["555-1", "555-2"])
    assert report.previews["profiles"][0] == (1, "Ann", 5, ["sql", "spark"])
    assert not report.outputs
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_profile_schema_is_configurable(spark, tmp_path, outputs):
    report = run_typed_profiles(
        spark,
        **write_extracts(tmp_path),
        **outputs,
        profile_schema=StructType.fromDDL("experience double"),
    )
    assert [row.experience for row in report.previews["profiles"]][:4] == [
        5.0,
        None,
        None,
        5.5,
    ]


@parametrize_csv_formats
def test_missing_input_fails_before_writing_output(
    spark, tmp_path, outputs, csv_format
):
    input_paths = write_extracts(tmp_path) | {"departments": str(tmp_path / "nowhere")}
    with pytest.raises(LoadError, match="nowhere"):
        run_typed_profiles(spark, **input_paths, **outputs, csv_format=csv_format)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("fault", ["cut off", "no file", "other header"])
@pytest.mark.parametrize(
    "name", ["projects", "assignments", "employees", "departments"]
)
def test_invalid_input_preserves_existing_outputs(
    spark, tmp_path, outputs, name, fault
):
    existing_files = [
        write_file(pathlib.Path(path, "report"), "good") for path in outputs.values()
    ]
    input_paths = write_extracts(tmp_path)
    invalid_dir = tmp_path / "delivery"
    invalid_dir.mkdir()
    if fault == "cut off":
        compressed = gzip.compress(pathlib.Path(input_paths[name]).read_bytes())
        (invalid_dir / "export.csv.gz").write_bytes(compressed[:-10])
    if fault == "other header":
        write_file(invalid_dir / "export.csv", "invoice,amount\n1,2\n")
    with pytest.raises(LoadError) as exc_info:
        run_typed_profiles(spark, **input_paths | {name: str(invalid_dir)}, **outputs)
    assert exc_info.value.path == str(invalid_dir)
    assert sorted(map(str, tmp_path.glob("out/*/*"))) == existing_files


def test_rejects_inferred_schema_missing_required_columns(spark, tmp_path, outputs):
    input_paths = write_extracts(tmp_path)
    input_paths["projects"] = input_paths["departments"]
    with pytest.raises(LoadError, match="lacks the columns proj_id, proj_name"):
        run_path_profiles(
            spark, **input_paths, **outputs, csv_format=FORMATS["inferred"]
        )


@pytest.mark.parametrize("unsafe", [".", "projects", "out/../employees/", "out"])
def test_rejects_output_path_overlapping_input_or_other_output(
    spark, tmp_path, outputs, unsafe
):
    input_paths = write_extracts(tmp_path)
    paths_before = sorted(tmp_path.rglob("*"))
    outputs["effort_output"] = f"file://{tmp_path}/{unsafe}"
    with pytest.raises(OutputError, match="would destroy"):
        run_typed_profiles(
            spark, **input_paths, **outputs, csv_format=FORMATS["inferred"]
        )
    assert sorted(tmp_path.rglob("*")) == paths_before
