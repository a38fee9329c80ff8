"""The three end-to-end jobs from CSV extracts to a report.

Each input is a CSV file or a directory of CSV files, on a file system or in the archive. All three
jobs first read every input once and materialize it in the shared directory. An input that is
missing, is corrupt, contains no files or belongs to another table fails the job with a
``LoadError`` before any output is modified. The tables remain registered as SQL views afterwards.
"""

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import arrays_overlap, col, count_if, lit
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.errors import LoadError
from crewledger.functions.csv_text import BACKSLASH
from crewledger.jobs.publishing import write_effort_csv
from crewledger.operators.frames import literal_rows, union_with_source
from crewledger.plans.effort import TOP_PROJECTS, effort_sort_order, hours_per_project
from crewledger.plans.profiles import (
    with_parsed_profile,
    with_phone_array,
    with_phones_and_experience,
)
from crewledger.sinks.outputs import (
    Output,
    checked,
    check_no_path_overlap,
    write_parquet,
)
from crewledger.sources.archive import archive_path
from crewledger.sources.csv_files import read_csv
from crewledger.sources.extracts import parse_records, read_records
from crewledger.sources.guard import loading
from crewledger.sources.tables import register_views
from crewledger.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

# Columns that the jobs require in each table.
REQUIRED_COLUMNS = {
    "projects": ("proj_id", "proj_name"),
    "assignments": ("proj_id", "hours_per_week"),
    "employees": ("emp_id", "full_name", "phone_numbers", "profilejson"),
    "departments": ("dept_id",),
}


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading CSV extracts.

    By default, columns are resolved from each file's header and typed using ``schemas.EXTRACTS``,
    with per-table overrides in ``columns``. With ``infer_types``, Spark's CSV reader loads all
    columns and infers the schema. All files in a directory must then share the same layout, and
    line breaks within fields require ``multi_line``.
    """

    quoting: str = BACKSLASH
    infer_types: bool = False
    multi_line: bool = False
    columns: Mapping[str, StructType] = field(default_factory=dict)

    def load(self, spark: SparkSession, name: str, path: str) -> DataFrame:
        """Read and materialize the extract of table ``name`` from a file or directory."""
        with loading(path):
            loader = self._load_inferred if self.infer_types else self._load_declared
            return loader(spark, name, path)

    def _load_inferred(self, spark: SparkSession, name: str, path: str) -> DataFrame:
        df = read_csv(spark, path, quoting=self.quoting, multi_line=self.multi_line)
        _require_columns(df.schema, name, path)
        return materialize(df, name)

    def _load_declared(self, spark: SparkSession, name: str, path: str) -> DataFrame:
        """Load with the declared schema. Files may omit columns if any file has a required one."""
        schema = self.columns.get(name, schemas.EXTRACTS[name])
        required = REQUIRED_COLUMNS[name]
        _require_columns(schema, name, path)
        matches = arrays_overlap("header", lit(list(required)))
        observation = Observation()
        records = read_records(spark, path, self.quoting, schema.names).observe(
            observation,
            count_if((col("record_no") == 0) & matches).alias("fitting_files"),
        )
        df = materialize(parse_records(records, schema).select(*schema.names), name)
        if not observation.get["fitting_files"]:
            raise LoadError(
                path, f"no file has any of the columns {', '.join(required)}"
            )
        return df


def _require_columns(schema: StructType, name: str, path: str) -> None:
    present = {column.lower() for column in schema.names}
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in present
    ]:
        raise LoadError(path, f"it lacks the columns {', '.join(missing)}")


@dataclass
class JobReport:
    """A job's row counts, result previews and verified outputs."""

    counts: dict[str, int] = field(default_factory=dict)
    previews: dict[str, list[Row]] = field(default_factory=dict)
    outputs: dict[str, Output] = field(default_factory=dict)

    def add_preview(self, title: str, df: DataFrame, num_rows: int) -> None:
        """Record the first ``num_rows`` rows of ``df`` without truncating values."""
        self.previews[title] = df.take(num_rows)

    def add_top_projects(self, effort: DataFrame) -> None:
        """Record the top projects by total hours from the effort report."""
        self.add_preview(
            "top_projects", effort.orderBy(*effort_sort_order()), TOP_PROJECTS
        )

    def add_output(self, name: str, output: Output) -> DataFrame:
        """Verify and record ``output``, then read it back as a DataFrame."""
        self.outputs[name] = checked(output)
        return output.read()

    def __str__(self) -> str:
        lines = [f"{name}: {count}" for name, count in self.counts.items()]
        for title, rows in self.previews.items():
            lines += [f"{title}:", *(f"  {row.asDict()}" for row in rows)]
        for name, output in self.outputs.items():
            lines.append(f"wrote {name}: {output.row_count} rows in {output.path}")
        return "\n".join(lines)


def load_extracts(
    spark: SparkSession, paths: Mapping[str, str], csv_format: CsvFormat = CsvFormat()
) -> dict[str, DataFrame]:
    """Load the extracts of the named tables concurrently and register them as SQL views."""
    with ThreadPoolExecutor(max_workers=len(schemas.CORE_TABLES)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(csv_format.load), spark, name, path
            )
            for name, path in paths.items()
        }
    tables = {name: future.result() for name, future in futures.items()}
    register_views(tables)
    return tables


def _compute_project_effort(tables: Mapping[str, DataFrame]) -> DataFrame:
    return hours_per_project(tables["projects"], tables["assignments"])


def run_typed_profiles(
    spark: SparkSession,
    *,
    projects: str,
    assignments: str,
    employees: str,
    departments: str,
    effort_output: str,
    employees_output: str,
    csv_format: CsvFormat = CsvFormat(),
    profile_schema: StructType = schemas.PROFILE,
) -> JobReport:
    """Run the main job: write hours per project to one CSV file and parsed profiles to Parquet."""
    paths = dict(
        zip(schemas.CORE_TABLES, (projects, assignments, employees, departments))
    )
    check_no_path_overlap(spark, paths.values(), [effort_output, employees_output])
    tables = load_extracts(spark, paths, csv_format)
    parsed = with_parsed_profile(tables["employees"], profile_schema)

    report = JobReport()
    effort_csv = write_effort_csv(
        _compute_project_effort(tables), effort_output, files=1
    )
    report.add_top_projects(report.add_output("project_effort", effort_csv))
    parsed = report.add_output(
        "employees_parsed", write_parquet(parsed, employees_output)
    )
    report.counts["employee_count"] = report.outputs["employees_parsed"].row_count
    report.counts["assignment_count"] = tables["assignments"].count()
    phones = with_phone_array(parsed).select("emp_id", "full_name", "phone_array")
    report.add_preview("phones", phones, 5)
    report.add_preview("raw_profile", parsed.select("profilejson"), 1)
    report.add_preview(
        "profiles", parsed.select("emp_id", "full_name", *profile_schema.names), 10
    )
    logger.info("%s", report)
    return report


def run_path_profiles(
    spark: SparkSession,
    *,
    projects: str,
    assignments: str,
    employees: str,
    departments: str,
    effort_output: str,
    employees_output: str,
    csv_format: CsvFormat = CsvFormat(),
) -> JobReport:
    """Write hours per project to CSV, and employees with phones and experience text to Parquet."""
    paths = dict(
        zip(schemas.CORE_TABLES, (projects, assignments, employees, departments))
    )
    check_no_path_overlap(spark, paths.values(), [effort_output, employees_output])
    tables = load_extracts(spark, paths, csv_format)
    enriched = with_phones_and_experience(tables["employees"])

    report = JobReport()
    effort_csv = write_effort_csv(_compute_project_effort(tables), effort_output)
    report.add_top_projects(report.add_output("project_effort", effort_csv))
    enriched = report.add_output("employees", write_parquet(enriched, employees_output))
    report.counts["employee_count"] = report.outputs["employees"].row_count
    report.counts["project_count"] = tables["projects"].count()
    preview = enriched.select("emp_id", "full_name", "phone_array", "experience_years")
    report.add_preview("employees", preview, 10)
    logger.info("%s", report)
    return report


def run_report_only(
    spark: SparkSession,
    *,
    projects: str,
    assignments: str,
    employees: str,
    csv_format: CsvFormat = CsvFormat(),
) -> JobReport:
    """Run the read-only job: report row counts, top projects, and phone and profile previews."""
    paths = {"projects": projects, "assignments": assignments, "employees": employees}
    tables = load_extracts(spark, paths, csv_format)
    emp_df = tables["employees"]

    report = JobReport()
    report.counts["employee_count"] = emp_df.count()
    report.counts["assignment_count"] = tables["assignments"].count()
    report.add_top_projects(_compute_project_effort(tables))
    report.add_preview(
        "phones", with_phone_array(emp_df).select("emp_id", "phone_array"), 5
    )
    profiles = with_parsed_profile(emp_df).select(
        "emp_id", "full_name", *schemas.PROFILE.names
    )
    report.add_preview("profiles", profiles, 5)
    logger.info("%s", report)
    return report


def _get_archive_paths(data_dir: str, *folders: str) -> dict[str, str]:
    return {folder: archive_path(data_dir, folder) for folder in folders}


def union_job_outputs(
    report: JobReport, employees_key: str, *employee_columns: str
) -> DataFrame:
    """Read back and union a job's two outputs, aligning their ID and name columns."""
    effort = (
        report.outputs["project_effort"]
        .read()
        .toDF("row_id", "row_name", "total_hours")
    )
    employees = report.outputs[employees_key].read()
    employees = employees.select(
        col("emp_id").alias("row_id"),
        col("full_name").alias("row_name"),
        *employee_columns,
    )
    return union_with_source(
        {"project_effort": effort, employees_key: employees}, "output_name"
    )


def full_job_typed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the archived extracts; return hours per project and parsed profiles."""
    report = run_typed_profiles(
        spark,
        **_get_archive_paths(data_dir, *schemas.CORE_TABLES),
        effort_output=scratch_folder(spark, "project_effort"),
        employees_output=scratch_folder(spark, "employees_parsed"),
    )
    return union_job_outputs(report, "employees_parsed", "experience", "skills")


def full_job_path_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archived extracts; return hours per project, phones and experience text."""
    report = run_path_profiles(
        spark,
        **_get_archive_paths(data_dir, *schemas.CORE_TABLES),
        effort_output=scratch_folder(spark, "project_effort"),
        employees_output=scratch_folder(spark, "employees"),
    )
    return union_job_outputs(report, "employees", "phone_array", "experience_years")


def full_job_report_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the read-only job on the archived extracts; return row counts and the top 20 projects."""
    report = run_report_only(
        spark, **_get_archive_paths(data_dir, "projects", "assignments", "employees")
    )
    rows = [(name, None, None, count) for name, count in report.counts.items()]
    rows += [("project_effort", *row) for row in report.previews["top_projects"]]
    schema = "section string, row_id bigint, row_name string, amount double"
    return literal_rows(spark, rows, schema)
