"""Streaming jobs for assignments.

No job drops late rows. All jobs use partial aggregation before the shuffle, so a spike of bookings
for one project, or of duplicates of one booking, reaches the state store as one row per task.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    current_timestamp,
    desc_nulls_first,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from crewledger.functions.basic import sum_or_zero
from crewledger.functions.dates import MICROS_PER_HOUR, week_start
from crewledger.operators.frames import union_all, filter_not_null
from crewledger.operators.ordered import top_per_group
from crewledger.operators.skew import find_hot_keys
from crewledger.plans.effort import booking_totals, name_totals
from crewledger.plans.workload import FULL_WEEK_HOURS
from crewledger.sinks.delivery_tables import AppendTable, UpsertTable
from crewledger.sources.tables import load_table
from crewledger.streaming.runner import StreamJob, backfill

# Deduplication key for a booking. Excludes the export that delivered it.
BOOKING_KEY = ("emp_id", "proj_id", "hours_per_week", "assigned_at")

LATE_AFTER_HOURS = 48


def _replay(
    spark: SparkSession, data_dir: str, build_job: Callable, *columns: str
) -> DataFrame:
    df = load_table(spark, data_dir, "assignments").select(*columns, "exported_at")
    return backfill(df, "exported_at", build_job)


def effort_job(assignments: DataFrame, path: str, projects: DataFrame) -> StreamJob:
    """Maintain total hours per project. Each micro-batch upserts only the totals that changed.

    Totals are keyed by id and joined to names on read, so a renamed or new project needs no replay.
    """
    totals = booking_totals(filter_not_null(assignments, "proj_id"))
    table = UpsertTable(totals.sparkSession, path, totals.schema, key=["proj_id"])
    return StreamJob(totals, table, present=functools.partial(name_totals, projects))


def stream_project_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per project, aggregated incrementally from the assignments stream."""
    build_job = functools.partial(
        effort_job, projects=load_table(spark, data_dir, "projects")
    )
    return _replay(spark, data_dir, build_job, "proj_id", "hours_per_week")


def dedup_job(assignments: DataFrame, path: str) -> StreamJob:
    """Deduplicate bookings, appending each one only in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas an aggregation
    combines them map-side. ``current_timestamp`` is fixed per batch, even on replay, so a booking
    is new if and only if its minimum and maximum batch times are equal.
    """
    new_bookings = (
        assignments.withColumn("batch_time", current_timestamp())
        .groupBy(*BOOKING_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return StreamJob(
        new_bookings, AppendTable(assignments.sparkSession, path, new_bookings.schema)
    )


def stream_assignment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique bookings from the assignments stream, dropping duplicates and re-exports."""
    return _replay(spark, data_dir, dedup_job, *BOOKING_KEY)


def weekly_job(assignments: DataFrame, path: str) -> StreamJob:
    """Maintain totals per project and week. A late row updates its event-time week."""
    delay_micros = unix_micros("exported_at") - unix_micros("assigned_at")
    totals = (
        filter_not_null(assignments, "proj_id", "assigned_at")
        .groupBy("proj_id", week_start("assigned_at").alias("week_start"))
        .agg(
            count("*").alias("assignment_count"),
            sum_or_zero("hours_per_week").alias("total_hours"),
            count_if(delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias(
                "late_count"
            ),
        )
    )
    table = UpsertTable(
        totals.sparkSession, path, totals.schema, key=["proj_id", "week_start"]
    )
    return StreamJob(totals, table)


def stream_weekly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed booking totals per project and event-time week, including late rows."""
    return _replay(
        spark, data_dir, weekly_job, "proj_id", "hours_per_week", "assigned_at"
    )


def _hours_per_export(df: DataFrame) -> DataFrame:
    return df.groupBy("emp_id", "export").agg(F.sum("hours").alias("hours"))


def _total_minus_bookings() -> Column:
    return F.sum(when(isnull("export"), col("hours")).otherwise(-col("hours")))


def _running_hours(df: DataFrame) -> DataFrame:
    """Return ``hours`` per employee and export, with the running total in ``so_far``.

    The running total is computed backwards from the employee's overall total.
    """
    latest_first = Window.partitionBy("emp_id").orderBy(desc_nulls_first("export"))
    running_total = _total_minus_bookings().over(latest_first) + col("hours")
    exports = _hours_per_export(df.repartition("emp_id")).withColumn(
        "so_far", running_total
    )
    return filter_not_null(exports, "export")


def _first_exports(df: DataFrame, limit: int) -> DataFrame:
    """Sum hours for each employee's first ``limit`` exports.

    Avoids shuffling all of an employee's rows to one task. The rows with a null export sum to the
    employee's total as of the last of these exports.
    """
    exports = _hours_per_export(filter_not_null(df, "export"))
    earliest_exports = top_per_group(exports, ["emp_id"], [asc("export")], limit).drop(
        "place"
    )
    prior_totals = df.groupBy("emp_id").agg(_total_minus_bookings().alias("hours"))
    return union_all([earliest_exports, earliest_exports.drop("export"), prior_totals])


def _new_alerts(max_hours: int, alerts: UpsertTable, changes: DataFrame) -> DataFrame:
    """Return the alerts that a micro-batch creates or updates with additional hours.

    ``changes`` holds the batch's bookings and, with a null export, the totals of its employees who
    are over the limit. Exports arrive in order, so only the first may have started in an earlier
    batch. An existing alert for it holds the employee's prior total and is re-added as one booking.
    """
    first_export, row_count = changes.agg(F.min("export"), count("*")).first()
    existing_alerts = (
        alerts.read().filter(col("export") == first_export).drop("alert_at")
    )
    df = changes.unionByName(
        existing_alerts.withColumnRenamed("hours_at_alert", "hours")
    )
    if hot_keys := find_hot_keys(changes, "emp_id", row_count=row_count):
        tagged_df = hot_keys.with_parts(df, "emp_id")
        is_hot = col("_parts") > 1
        # Hours are positive integers, so the limit is exceeded within this many exports.
        hot_key_exports = _first_exports(tagged_df.filter(is_hot), max_hours + 1)
        df = tagged_df.filter(~is_hot).drop("_parts").unionByName(hot_key_exports)
    running_total = col("so_far")
    return (
        _running_hours(df)
        .filter(
            (running_total > max_hours) & (running_total - col("hours") <= max_hours)
        )
        .withColumns(
            {"alert_at": timestamp_micros("export"), "hours_at_alert": running_total}
        )
        .join(existing_alerts, existing_alerts.columns, "left_anti")
    )


def overbooking_job(
    assignments: DataFrame, path: str, max_hours: int = FULL_WEEK_HOURS
) -> StreamJob:
    """Emit one alert per employee, at the export where their positive hours first exceed the limit.

    The stream must be ordered by ``exported_at``. One export may span several micro-batches.
    The state store holds one total per employee; individual bookings bypass it. Alerts store
    ``export`` in microseconds so scans can skip older files, which a timestamp would not allow.
    """
    bookings = (
        filter_not_null(assignments, "emp_id", "exported_at")
        .filter(col("hours_per_week") > 0)
        .select("emp_id", unix_micros("exported_at"), "hours_per_week")
        .toDF("emp_id", "export", "hours")
    )
    totals = bookings.groupBy("emp_id").agg(F.sum("hours").alias("hours"))
    changes = union_all([bookings, totals.filter(col("hours") > max_hours)])
    schema = StructType.fromDDL(
        "emp_id bigint, export bigint, alert_at timestamp, hours_at_alert bigint"
    )
    # An alert's export never changes. Including it in the key enables predicate pushdown on it.
    alerts = UpsertTable(changes.sparkSession, path, schema, key=["emp_id", "export"])
    prepare = functools.partial(_new_alerts, max_hours, alerts)
    return StreamJob(changes, alerts, prepare, present=lambda df: df.drop("export"))


def stream_overbooking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per employee, emitted when their streamed hours exceed 40 per week."""
    return _replay(spark, data_dir, overbooking_job, "emp_id", "hours_per_week")
