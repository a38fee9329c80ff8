"""Command-line interface for extract jobs, table maintenance, named queries and ad-hoc SQL."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewledger.catalog import get_named_queries, get_query_description
from crewledger.errors import CrewledgerError, ConfigurationError
from crewledger.functions.csv_text import BACKSLASH, ESCAPE_CHARACTERS
from crewledger.jobs import compaction, evolution, extract_jobs
from crewledger.plans.adhoc import adhoc_sql_over_tables
from crewledger.schemas import CORE_TABLES, TABLES
from crewledger.session import build_session
from crewledger.sinks.outputs import (
    checked,
    check_no_path_overlap,
    write_csv,
    write_parquet,
)
from crewledger.sources.tables import table_path

_WRITERS = {"parquet": write_parquet, "csv": write_csv}
_JOB_OUTPUTS = ("effort_output", "employees_output")

# Maps each command to its job function, input extracts and output directories.
_EXTRACT_JOBS = {
    "typed-profiles": (extract_jobs.run_typed_profiles, CORE_TABLES, _JOB_OUTPUTS),
    "path-profiles": (extract_jobs.run_path_profiles, CORE_TABLES, _JOB_OUTPUTS),
    "report": (
        extract_jobs.run_report_only,
        ("projects", "assignments", "employees"),
        (),
    ),
}


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        result_df.show(options.show, truncate=False)
        return
    input_paths = (table_path(options.data, name) for name in TABLES)
    check_no_path_overlap(result_df.sparkSession, input_paths, [options.output])
    output = checked(_WRITERS[options.format](result_df, options.output))
    print(f"wrote {output.row_count} rows to {output.path}")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(get_named_queries().items()):
        print(f"{name}: {get_query_description(query)}")


def _run_query(options: argparse.Namespace) -> None:
    _output_result(
        get_named_queries()[options.name](_create_session(options), options.data),
        options,
    )


def _run_sql(options: argparse.Namespace) -> None:
    _output_result(
        adhoc_sql_over_tables(
            _create_session(options), options.data, options.statement
        ),
        options,
    )


def _run_extract_job(options: argparse.Namespace) -> None:
    job, inputs, outputs = _EXTRACT_JOBS[options.command]
    spark = _create_session(options)
    job_kwargs = {name: getattr(options, name) for name in (*inputs, *outputs)}
    if getattr(options, "profile_schema", None):
        job_kwargs["profile_schema"] = StructType.fromDDL(options.profile_schema)
    schema_overrides = {
        table: StructType.fromDDL(ddl) for table, ddl in options.columns
    }
    if unknown_tables := schema_overrides.keys() - set(inputs):
        raise ConfigurationError(
            f"--columns names no input of this job: {', '.join(sorted(unknown_tables))}"
        )
    read_options = (
        options.quoting,
        options.infer_types,
        options.multi_line,
        schema_overrides,
    )
    print(job(spark, **job_kwargs, csv_format=extract_jobs.CsvFormat(*read_options)))


def _load_employees(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    schema_ddls = {
        "declared": options.declared,
        "profile_schema": options.profile_schema,
    }
    schema_kwargs = {
        name: StructType.fromDDL(ddl) for name, ddl in schema_ddls.items() if ddl
    }
    table = evolution.load_evolving_employees(
        spark, options.extracts, options.table, **schema_kwargs, quoting=options.quoting
    )
    print(
        f"{table.path} holds {table.read().count()} rows of {table.schema.simpleString()}"
    )


def _compact_files(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    monthly_stats_df = compaction.merge_assignment_files(
        spark, options.table, options.target_bytes
    )
    monthly_stats_df.show(monthly_stats_df.count())
    for path in compaction.assignments_table(spark, options.table).superseded():
        print(f"no longer needed: {path}")


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_session_parser()])
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", help="a folder to replace with the result, which is not shown"
    )
    parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="of --output"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many to show"
    )
    return parser


def _build_quoting_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_session_parser()])
    parser.add_argument(
        "--quoting",
        choices=ESCAPE_CHARACTERS,
        default=BACKSLASH,
        help="how a quote is written inside a quoted cell",
    )
    return parser


def _build_csv_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_quoting_parser()])
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="take all columns and infer their types",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="with --infer-types: cells may hold line breaks",
    )
    parser.add_argument(
        "--columns",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="TABLE=DDL",
        help="the columns and types to read of a table, in place of the usual; may be repeated",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries, "List the named queries.")
    query_parser = add_command(
        "query", _run_query, "Run a named query.", _build_result_parser()
    )
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME"
    )
    sql_parser = add_command(
        "sql", _run_sql, "Run SQL over the four tables.", _build_result_parser()
    )
    sql_parser.add_argument("statement")
    summary = get_query_description(evolution.load_evolving_employees)
    load_parser = add_command(
        "load-employees", _load_employees, summary, _build_quoting_parser()
    )
    load_parser.add_argument(
        "--extracts", required=True, metavar="PATH", help="file or folder"
    )
    load_parser.add_argument(
        "--table", required=True, metavar="PATH", help="folder to add to"
    )
    load_parser.add_argument(
        "--declared", metavar="DDL", help="the columns that get a type"
    )
    load_parser.add_argument(
        "--profile-schema", metavar="DDL", help="the fields of a profile"
    )
    summary = get_query_description(compaction.merge_assignment_files)
    merge_parser = add_command(
        "merge-files", _compact_files, summary, _build_session_parser()
    )
    merge_parser.add_argument(
        "--table", required=True, metavar="PATH", help="the nightly assignments"
    )
    merge_parser.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    for name, (job, inputs, outputs) in _EXTRACT_JOBS.items():
        job_parser = add_command(
            name, _run_extract_job, get_query_description(job), _build_csv_parser()
        )
        for table in inputs:
            job_parser.add_argument(
                f"--{table}", required=True, metavar="PATH", help="file or folder"
            )
        for output in outputs:
            flag = f"--{output.replace('_', '-')}"
            job_parser.add_argument(
                flag, required=True, metavar="PATH", help="folder to replace"
            )
        if job is extract_jobs.run_typed_profiles:
            job_parser.add_argument(
                "--profile-schema", metavar="DDL", help="the fields of a profile"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on an input, output, configuration or SQL error."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (CrewledgerError, AnalysisException) as error:
        print(f"crewledger: {error}", file=sys.stderr)
        return 1
    return 0
