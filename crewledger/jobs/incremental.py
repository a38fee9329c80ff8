"""Persisted tables that are updated incrementally, one batch at a time.

Each batch is applied atomically and idempotently, so it is safe to replay all batches after an
interrupted run.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.operators.frames import (
    split_by_bounds,
    split_by_quantiles,
    filter_not_null,
)
from crewledger.plans.effort import hours_per_project
from crewledger.plans.history import latest_updates
from crewledger.sinks.delivery_tables import UpsertTable
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize_and_count, release, scratch_folder

MID_YEAR_CUTOFF = datetime.datetime(2025, 7, 1, tzinfo=datetime.UTC)


class IncrementalEffortTable:
    """The effort report, updated from each batch of assignments without rereading earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        # Wrap the key in a struct so that project names are compared null-safely.
        schema = StructType.fromDDL(
            "project struct<proj_id: bigint, proj_name: string>, "
            "total_hours bigint, hours_before bigint, delivery string"
        )
        self._table = UpsertTable(spark, path, schema, key=["project"])

    def add(self, projects: DataFrame, assignments: DataFrame, batch_id: str) -> bool:
        """Add a batch's hours to the totals. Return False if ``batch_id`` was already applied."""
        if self._table.has_taken(batch_id):
            return False
        hours = col("total_hours")
        previous = col("hours_before")
        project_key = struct("proj_id", "proj_name").alias("project")
        totals = hours_per_project(projects, assignments).select(project_key, hours)
        totals, count = materialize_and_count(totals, "delivery")
        existing = self._table.look_up(totals, count).select(
            "project", hours.alias("hours_before")
        )
        upserts = (
            totals.join(existing, "project", "left")
            .withColumn("total_hours", coalesce(hours + previous, hours, previous))
            .withColumn("delivery", lit(batch_id))
        )
        committed = self._table.take(upserts, batch_id)
        release(totals)
        return committed

    def read(self) -> DataFrame:
        """Return the report, with ``previous_hours`` holding the totals before the last batch."""
        in_last_batch = col("delivery").isin(self._table.deliveries()[-1:])
        previous = when(in_last_batch, col("hours_before")).otherwise(
            col("total_hours")
        )
        return self._table.read().select(
            "project.*", "total_hours", previous.alias("previous_hours")
        )


def project_effort_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours per project incrementally from two batches, replaying the second one."""
    projects = load_table(spark, data_dir, "projects")
    assignments = load_table(spark, data_dir, "assignments")
    first, second = split_by_bounds(assignments, "exported_at", [lit(MID_YEAR_CUTOFF)])
    effort = IncrementalEffortTable(spark, scratch_folder(spark, "stored_effort"))
    effort.add(projects, first, "until-mid-year")
    effort.add(projects, second, "since-mid-year")
    effort.add(projects, second, "since-mid-year")
    return effort.read()


class IncrementalEmployeesTable:
    """The employees table, maintained from a change feed that may arrive out of order.

    Each changed row tracks its latest update, and deletes leave a tombstone, so stale updates that
    arrive late are detected and ignored.
    """

    _COLUMNS = schemas.TABLES["employees"].names

    def __init__(self, spark: SparkSession, path: str):
        cdc_schema = StructType.fromDDL(
            "update_id bigint, changed_at timestamp, deleted boolean"
        )
        schema = StructType(schemas.TABLES["employees"].fields + cdc_schema.fields)
        self._table = UpsertTable(spark, path, schema, key=["emp_id"])

    def start_from(self, employees: DataFrame) -> bool:
        """Load ``employees`` as the initial snapshot. Return False if already initialized."""
        cdc_defaults = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "deleted": lit(False),
        }
        return self._table.replace(employees.withColumns(cdc_defaults), "initial-load")

    def merge(self, employee_updates: DataFrame, batch_id: str) -> bool:
        """Apply employee upserts and deletes. Return False if ``batch_id`` was already applied."""
        if self._table.has_taken(batch_id):
            return False
        version = struct("changed_at", "update_id")
        updates = latest_updates(employee_updates, *self._COLUMNS[1:])
        updates, count = materialize_and_count(updates, "delivery")
        existing = filter_not_null(self._table.look_up(updates, count), "update_id")
        joined = updates.join(
            existing.select("emp_id", version.alias("applied")), "emp_id", "left"
        )
        is_newer = col("applied").isNull() | (version > col("applied"))
        committed = self._table.take(joined.filter(is_newer), batch_id)
        release(updates)
        return committed

    def read(self) -> DataFrame:
        """Return the current employees. ``last_update_id`` is null for rows never updated."""
        current = self._table.read().filter(~col("deleted"))
        return current.select(*self._COLUMNS, col("update_id").alias("last_update_id"))


def employees_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees after merging a feed of late, duplicate and out-of-order changes."""
    table = IncrementalEmployeesTable(spark, scratch_folder(spark, "stored_employees"))
    table.start_from(load_table(spark, data_dir, "employees"))
    updates = load_table(spark, data_dir, "employee_updates")
    for batch_num, batch in enumerate(
        split_by_quantiles(updates, "update_id", parts=2), start=1
    ):
        table.merge(batch, f"updates-{batch_num}")
    return table.read()
