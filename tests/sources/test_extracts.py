"""Extracts whose files differ in header and quoting. Garbled cells are made up for the tests."""

import random
import re

import pytest
from pyspark.sql.types import StructType

from crewledger import settings
from crewledger.errors import LoadError
from crewledger.sources.archive import archive_path
from crewledger.sources.extracts import (
    file_records,
    parse_records,
    read_extract,
    read_files,
    read_records,
)
from tests.csv_writer import csv_file, csv_record
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_rows,
    table,
    write_file,
    write_tables,
)

STRING_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")
CSV_DIALECTS = [
    (quoting, line_end)
    for quoting in ("doubled", "backslash")
    for line_end in ("\n", "\r\n")
]


def generate_fuzz_records(count: int) -> list[tuple]:
    rng = random.Random(count)
    tokens = [*'""\\,\n\r xé\U0001f600\x00\u2028', "\r\n"]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randint(0, 6))) or None
            for _ in STRING_SCHEMA
        )
        for _ in range(count)
    ]


def build_expected_rows(records: list[tuple]) -> list[tuple]:
    return [
        (file_id, record_no, csv_record(fields, quoting), "ok", *fields)
        for file_id, (quoting, _) in enumerate(CSV_DIALECTS)
        for record_no, fields in enumerate(records, start=1)
    ]


def create_extract_files_df(spark, records: list[tuple]):
    files = [
        (
            file_id,
            "texts",
            "f.csv",
            quoting,
            None,
            csv_file([STRING_SCHEMA.names, *records], quoting, line_end),
        )
        for file_id, (quoting, line_end) in enumerate(CSV_DIALECTS)
    ]
    return table(spark, "extract_files", files)


def test_round_trip_preserves_arbitrary_text(spark):
    records = generate_fuzz_records(1500)
    result_df = parse_records(
        file_records(create_extract_files_df(spark, records)), STRING_SCHEMA
    )
    assert_same_rows(result_df.drop("file_name"), build_expected_rows(records))


@pytest.mark.parametrize("count, block_bytes", [(120, 499), (15_000, 200_000)])
def test_chunked_read_of_large_files_preserves_records(
    spark, tmp_path, count, block_bytes
):
    records = [
        *generate_fuzz_records(count),
        ("spans\n" * 400, "blocks", None),
        *generate_fuzz_records(30),
    ]
    for file_id, (quoting, line_end) in enumerate(CSV_DIALECTS):
        partition_dir = tmp_path / f"quoting={quoting}" / f"file_id={file_id}"
        write_file(
            partition_dir / "f.csv",
            csv_file([STRING_SCHEMA.names, *records], quoting, line_end),
        )
    chunked_conf = {
        settings.WHOLE_FILE_BYTES.key: 1,
        "spark.sql.files.maxPartitionBytes": block_bytes,
    }
    with configured(spark, chunked_conf):
        result_df = parse_records(read_records(spark, str(tmp_path)), STRING_SCHEMA)
        assert_same_rows(result_df.drop("file_name"), build_expected_rows(records))


def test_reads_large_files_of_single_line_records_without_shuffle(spark, tmp_path):
    records = [
        tuple(field and field.replace("\n", "n") for field in fields)
        for fields in generate_fuzz_records(900)
    ]
    for file_id, (quoting, line_end) in enumerate(CSV_DIALECTS):
        text = line_end + csv_file([STRING_SCHEMA.names, *records], quoting, line_end)
        write_file(tmp_path / f"quoting={quoting}" / f"{file_id}.csv", text)
    chunked_conf = {
        settings.WHOLE_FILE_BYTES.key: 1,
        "spark.sql.files.maxPartitionBytes": 4_000,
    }
    with configured(spark, chunked_conf):
        result_df = read_extract(spark, str(tmp_path), STRING_SCHEMA)
        assert not re.search(r"\bExchange", get_physical_plan(result_df))
        assert_same_rows(result_df, records * len(CSV_DIALECTS))

        write_file(tmp_path / "spanning.csv", 'c,a\n"one\ntwo",3\n')
        write_file(tmp_path / "glued.csv", "a,b\n1,2\na,b\n")
        edge_case_rows = [("3", None, "one\ntwo"), ("1", "2", None), ("a", "b", None)]
        assert_same_rows(
            read_extract(spark, str(tmp_path), STRING_SCHEMA),
            records * len(CSV_DIALECTS) + edge_case_rows,
        )


def test_reads_megabyte_field_without_truncation(spark):
    records = [('say "so",\\\n' * 100_000, "b", "c")]
    result_df = parse_records(
        file_records(create_extract_files_df(spark, records)), STRING_SCHEMA
    )
    assert collect_rows(result_df.select(*STRING_SCHEMA.names)) == records * len(
        CSV_DIALECTS
    )


def test_resolves_columns_by_per_file_header(spark, tmp_path):
    write_file(tmp_path / "usual.csv", "\N{BYTE ORDER MARK}a,b,c\n\n1,2,3")
    write_file(
        tmp_path / "quoting=doubled" / "other.csv", 'note,"c",a\r\nx,"3""",1\r\n'
    )
    write_file(tmp_path / "header_only.csv", "a,b,c\n")
    write_file(tmp_path / "empty.csv", "")
    result_df = read_extract(spark, str(tmp_path), STRING_SCHEMA)
    assert_same_rows(result_df, [("1", "2", "3"), ("1", None, '3"')])


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    path = write_file(tmp_path / "inches.csv", 'a,b,c\n5" disk,2,3\n4,5,6\n')
    assert collect_rows(read_extract(spark, path, STRING_SCHEMA)) == [
        ('5" disk', "2", "3"),
        ("4", "5", "6"),
    ]


def test_parse_records_reports_first_error_and_keeps_valid_fields(spark, tmp_path):
    path = write_file(
        tmp_path / "hours.csv", "id,hours\n1,7.5\n2,\nx\n4,x,surplus\n5,x\n"
    )
    parsed_df = parse_records(
        read_records(spark, path), StructType.fromDDL("id bigint, hours double")
    )
    assert collect_rows(parsed_df.select("record_no", "verdict", "id", "hours")) == [
        (1, "ok", 1, 7.5),
        (2, "ok", 2, None),
        (3, "short", None, None),
        (4, "long", 4, None),
        (5, "bad_value", 5, None),
    ]


def test_read_files_returns_same_rows_from_disk_and_archive(spark, tmp_path):
    write_file(
        tmp_path / "projects" / "quoting=doubled" / "file_id=-1" / "a.csv", "a\n1"
    )
    archived_files = [
        (-1, "projects", "a.csv", "doubled", None, "a\n1"),
        (2, "projects", "b.csv"),
    ]
    data_dir = write_tables(tmp_path, extract_files=archived_files)
    for path in (str(tmp_path / "projects"), archive_path(data_dir, "projects/a.csv")):
        result_df = read_files(spark, path).drop("file_name")
        assert collect_rows(result_df) == [(-1, "projects", "doubled", "a\n1")]


def test_load_error_includes_missing_path(spark, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    archive_paths = archive_path(write_tables(tmp_path), "nowhere"), archive_path(
        missing_dir, "projects"
    )
    for path in (missing_dir, *archive_paths):
        with pytest.raises(LoadError) as exc_info:
            read_records(spark, path)
        assert exc_info.value.path == path


def test_filter_does_not_reparse_records(spark, tmp_path):
    df = read_extract(
        spark, write_file(tmp_path / "texts.csv", "a,b,c\n"), STRING_SCHEMA
    )
    assert (
        get_physical_plan(df.filter("a IS NOT NULL AND b > c")).count("split(record")
        == 1
    )
