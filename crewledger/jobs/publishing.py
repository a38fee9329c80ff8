"""Publish the effort report and the employee tables, overwriting any previous output."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from crewledger.functions.csv_text import ESCAPE_CHARACTERS
from crewledger.operators.frames import literal_rows, union_with_source
from crewledger.plans.effort import effort_sort_order, hours_per_project
from crewledger.plans.entities import booked_hours, distinct_employees, phone_mentions
from crewledger.plans.profiles import with_parsed_profile, with_phones_and_experience
from crewledger.sinks.outputs import (
    Output,
    checked,
    partition_for_sorted_write,
    write_csv,
    write_parquet,
)
from crewledger.sources.csv_files import with_file_positions
from crewledger.sources.tables import load_table, load_tables
from crewledger.workspace import scratch_folder


def write_effort_csv(effort: DataFrame, path: str, files: int | None = None) -> Output:
    """Write the effort report to up to ``files`` CSV files, globally sorted by descending hours."""
    return write_csv(
        partition_for_sorted_write(effort, effort_sort_order(), files), path
    )


def _publish_effort(spark: SparkSession, data_dir: str, files: int | None) -> DataFrame:
    effort = hours_per_project(
        **load_tables(spark, data_dir, "projects", "assignments")
    )
    output = write_effort_csv(effort, scratch_folder(spark, "project_effort"), files)
    return with_file_positions(checked(output).read())


def project_effort_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hours per project as a single sorted CSV file with a header."""
    return _publish_effort(spark, data_dir, files=1).drop("file_name")


def project_effort_multi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hours per project as globally sorted CSV; data size determines the file count."""
    return _publish_effort(spark, data_dir, files=None)


def employees_parsed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employees with typed experience and skills as nested Parquet."""
    parsed = with_parsed_profile(load_table(spark, data_dir, "employees"))
    return checked(
        write_parquet(parsed, scratch_folder(spark, "employees_parsed"))
    ).read()


def employees_enriched_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employees with phone number arrays and experience text as Parquet."""
    enriched = with_phones_and_experience(load_table(spark, data_dir, "employees"))
    return checked(write_parquet(enriched, scratch_folder(spark, "employees"))).read()


def build_nested_records(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per employee with ascending ``phones``, ``skills`` and ``bookings`` arrays.

    Elements are deduplicated or aggregated first to keep the arrays small.
    """
    phones = (
        phone_mentions(employees)
        .groupBy("emp_id")
        .agg(sort_array(collect_set("phone_digits")).alias("phones"))
    )
    booking = struct("proj_id", col("booked_hours").alias("total_hours"))
    bookings = (
        booked_hours(assignments, "emp_id", "proj_id")
        .groupBy("emp_id")
        .agg(sort_array(collect_list(booking)).alias("bookings"))
    )
    arrays = (
        coalesce(name, array()).alias(name) for name in ("phones", "skills", "bookings")
    )
    return (
        distinct_employees(employees, "skills")
        .join(phones, "emp_id", "left")
        .join(bookings, "emp_id", "left")
        .select("emp_id", *arrays)
    )


def employee_records_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one nested record per employee with phones, skills and hours per project."""
    records = build_nested_records(
        **load_tables(spark, data_dir, "employees", "assignments")
    )
    return checked(
        write_parquet(records, scratch_folder(spark, "employee_records"))
    ).read()


def export_csv_quoting_styles(df: DataFrame, folder: str) -> dict[str, Output]:
    """Write ``df`` as CSV to ``folder/<style>`` for each quoting style and verify both outputs."""
    return {
        quoting: checked(write_csv(df, f"{folder}/{quoting}", quoting))
        for quoting in ESCAPE_CHARACTERS
    }


def employees_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employees as CSV in both quoting styles, and read both back."""
    employees = load_table(spark, data_dir, "employees")
    outputs = export_csv_quoting_styles(
        employees, scratch_folder(spark, "employees_csv")
    )
    return union_with_source(
        {style: output.read() for style, output in outputs.items()}, "quoting"
    )


def write_outputs(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame, folder: str
) -> Iterator[tuple[str, Output]]:
    """Write the three standard outputs under ``folder``, yielding each once it is complete."""
    effort = hours_per_project(projects, assignments)
    yield "project_effort", write_effort_csv(effort, f"{folder}/project_effort")
    parsed = with_parsed_profile(employees)
    yield "employees_parsed", write_parquet(parsed, f"{folder}/employees_parsed")
    yield "employees", write_parquet(
        with_phones_and_experience(employees), f"{folder}/employees"
    )


def verify_outputs(spark: SparkSession, outputs: Mapping[str, Output]) -> DataFrame:
    """Summarise each output's files. Raise ``OutputError`` if they differ from what was written."""
    return literal_rows(
        spark,
        [
            (name, output.file_format, *output.verify())
            for name, output in outputs.items()
        ],
        "output_name string, file_format string, column_names array<string>, row_count bigint",
    )


def outputs_rerun_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt publishing after one output, rerun and verify all outputs."""
    tables = load_tables(spark, data_dir, "projects", "assignments", "employees")
    folder = scratch_folder(spark, "outputs")
    interrupted_run = write_outputs(**tables, folder=folder)
    next(interrupted_run)
    interrupted_run.close()
    return verify_outputs(spark, dict(write_outputs(**tables, folder=folder)))
