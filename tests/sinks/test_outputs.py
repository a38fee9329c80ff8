"""Tests for overwrite-mode outputs and their read-back verification."""

import dataclasses
import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import asc, desc

from crewledger.errors import OutputError
from crewledger.sinks.outputs import (
    checked,
    partition_for_sorted_write,
    write_csv,
    write_parquet,
)
from tests.support import assert_same_rows, configured, create_df, parse_utc, write_file


@pytest.mark.parametrize("quoting", ["doubled", "backslash"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, quoting):
    # Deliberately garbled input: every sequence of up to three CSV-sensitive characters.
    special_chars = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "\x00",
        "\ufeff",
        "\u2028",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [
        (text, parse_utc("2024-01-01 00:00:00.000001"), text)
        for text in [*texts, "null", "NaN"]
    ]
    rows.append((None, None, None))
    df = create_df(spark, rows, "first string, at timestamp, last string")
    assert_same_rows(checked(write_csv(df, str(tmp_path), quoting)).read(), rows)


def test_csv_writes_header_and_empty_fields_for_nulls(spark, tmp_path):
    df = create_df(spark, [(2, None), (1, "")], "id bigint, name string")
    output = write_csv(
        partition_for_sorted_write(df, [asc("id")], files=1), str(tmp_path)
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        'id,name\n1,""\n2,\n'
    ]
    assert_same_rows(output.read(), [(1, None), (2, None)])


def test_sorted_write_preserves_global_order_across_part_files(spark, tmp_path):
    write_csv(
        partition_for_sorted_write(spark.range(100), [desc("id")], files=4),
        str(tmp_path),
    )
    files = [file.read_text().split() for file in sorted(tmp_path.glob("*.csv"))]
    assert [lines[0] for lines in files] == ["id"] * 4
    assert [int(line) for lines in files for line in lines[1:]] == list(
        range(99, -1, -1)
    )


def test_nested_columns_require_parquet(spark, tmp_path):
    rows = [((5, ["a", None]),), ((None, None),), (None,)]
    df = create_df(
        spark, rows, "profile struct<experience: int, skills: array<string>>"
    )
    assert_same_rows(checked(write_parquet(df, str(tmp_path))).read(), rows)
    with pytest.raises(AnalysisException, match="UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE"):
        write_csv(df, str(tmp_path / "csv"))


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in ([(1, "old"), (2, "new")], [(3, "new")]):
            output = write_parquet(
                create_df(spark, rows, "id int, age string"), str(tmp_path), ["age"]
            )
    assert_same_rows(checked(output).read(), [(3, "new")])


@pytest.mark.parametrize("folder_value", [7, None])
def test_partition_column_type_is_preserved(spark, tmp_path, folder_value):
    df = create_df(spark, [(1, folder_value)], "id int, dept_id bigint")
    assert (
        checked(write_parquet(df, str(tmp_path), ["dept_id"])).read().dtypes
        == df.dtypes
    )


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_verify_detects_missing_outputs_rows_and_columns(spark, tmp_path, write):
    output = write(spark.range(10, numPartitions=2), str(tmp_path))
    assert output.verify() == (["id"], 10)
    with pytest.raises(OutputError, match="missing"):
        dataclasses.replace(output, path=str(tmp_path / "nowhere")).verify()
    with pytest.raises(OutputError, match="columns"):
        dataclasses.replace(output, schema=spark.range(0).toDF("other").schema).verify()
    next(tmp_path.glob("part-*")).unlink()
    with pytest.raises(OutputError, match="5 rows, not 10"):
        output.verify()


def test_verify_detects_corrupt_file(spark, tmp_path):
    output = write_parquet(spark.range(10), str(tmp_path))
    write_file(tmp_path / "part-99999.parquet", "made up for the test: not Parquet")
    with pytest.raises(OutputError, match="cannot be read back"):
        output.verify()
