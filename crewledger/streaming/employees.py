"""Streaming jobs for incoming employee extracts and the employee change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger import schemas
from crewledger.plans.history import latest_updates
from crewledger.plans.profiles import with_parsed_profile, with_phone_array
from crewledger.sinks.delivery_tables import AppendTable, UpsertTable
from crewledger.sources.archive import archived_files
from crewledger.sources.extracts import FILES_PER_BATCH, file_records, parse_records
from crewledger.sources.tables import load_table
from crewledger.streaming.runner import StreamJob, backfill


def extracts_job(files: DataFrame, path: str) -> StreamJob:
    """Append each incoming employee CSV file once, splitting phone lists and parsing profiles.

    ``files`` is a stream of whole files: ``sources.extracts.watch_files``, or new archive rows.
    """
    employees = parse_records(file_records(files), schemas.EXTRACTS["employees"])
    parsed_df = with_parsed_profile(with_phone_array(employees)).select(
        "file_id", "emp_id", "full_name", "phone_array", *schemas.PROFILE.names
    )
    return StreamJob(parsed_df, AppendTable(files.sparkSession, path, parsed_df.schema))


def stream_employee_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each employee CSV file into a Parquet table exactly once and return the table."""
    files = archived_files(load_table(spark, data_dir, "extract_files"), "employees")
    return backfill(files, "arrived_at", extracts_job, batch_rows=FILES_PER_BATCH)


def latest_job(employee_updates: DataFrame, path: str) -> StreamJob:
    """Upsert the latest name, department and phone list for each changed employee.

    Deleted employees are kept as tombstones, so a late-arriving older update cannot restore them.
    """
    latest = latest_updates(employee_updates, "full_name", "dept_id", "phone_numbers")
    latest = with_phone_array(latest).drop("phone_numbers")
    table = UpsertTable(latest.sparkSession, path, latest.schema, key=["emp_id"])

    def drop_tombstones(df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).drop("deleted")

    return StreamJob(latest, table, present=drop_tombstones)


def stream_employee_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest details of each changed employee, maintained from the change stream."""
    updates = load_table(spark, data_dir, "employee_updates")
    return backfill(
        updates.drop("profilejson", "manager_id", "hire_date"), "update_id", latest_job
    )
