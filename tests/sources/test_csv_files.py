"""Tests for Spark's CSV reader with inferred or explicit schemas."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from crewledger.errors import LoadError
from crewledger.functions.people import phone_array
from crewledger.sources.csv_files import read_csv
from tests.csv_writer import csv_file
from tests.support import assert_same_rows, collect_rows, write_file


@pytest.mark.parametrize(
    "hours, inferred", [("10", "int"), ("10.5", "double"), ("ten", "string")]
)
def test_infers_column_types_from_values(spark, tmp_path, hours, inferred):
    path = write_file(
        tmp_path / "a.csv", f"emp_id,hours_per_week\n5000000000,5\n2,{hours}\n"
    )
    assert read_csv(spark, path).dtypes == [
        ("emp_id", "bigint"),
        ("hours_per_week", inferred),
    ]


def test_phone_array_handles_column_inferred_as_int(spark, tmp_path):
    employees_df = read_csv(
        spark, write_file(tmp_path / "e.csv", "phone_numbers\n1\n2\n")
    )
    assert employees_df.dtypes == [("phone_numbers", "int")]
    assert collect_rows(employees_df.select(phone_array())) == [(["1"],), (["2"],)]


def test_directory_read_skips_headers_and_keeps_ragged_records(spark, tmp_path):
    write_file(tmp_path / "1.csv", "a,b\n1\n2,\n")
    write_file(tmp_path / "2.csv", "a,b\n3,4,5\n")
    result_df = read_csv(spark, str(tmp_path), StructType.fromDDL("a bigint, b bigint"))
    assert_same_rows(result_df, [(1, None), (2, None), (3, 4)])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_file(tmp_path / "2.csv", "b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("quoting", ["doubled", "backslash"])
def test_preserves_embedded_json_and_newlines_in_both_quoting_styles(
    spark, tmp_path, quoting
):
    row = (1, '{"experience": 5,\n "skills": ["a\\\\b", "c"]}')
    path = write_file(
        tmp_path / "e.csv", csv_file([("emp_id", "profilejson"), row], quoting)
    )
    assert collect_rows(read_csv(spark, path, quoting=quoting, multi_line=True)) == [
        row
    ]


def test_load_error_includes_missing_path(spark, tmp_path):
    with pytest.raises(LoadError, match="nowhere.csv") as exc_info:
        read_csv(spark, str(tmp_path / "nowhere.csv"))
    assert exc_info.value.path == str(tmp_path / "nowhere.csv")


def test_rejects_unknown_quoting_style(spark, tmp_path):
    with pytest.raises(ValueError, match="quoting"):
        read_csv(spark, str(tmp_path), quoting="single")
