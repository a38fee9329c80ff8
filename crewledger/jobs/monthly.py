"""Store assignments as a Parquet table partitioned by month."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit

from crewledger.functions.basic import sum_or_zero
from crewledger.functions.dates import month_start, utc_midnight
from crewledger.sinks.outputs import Output, checked, write_parquet
from crewledger.sources.tables import load_table
from crewledger.workspace import scratch_folder


def write_monthly_partitions(assignments: DataFrame, path: str) -> Output:
    """Overwrite ``path`` with all rows, partitioned by the UTC month of ``assigned_at`` (nullable).

    Rebalancing avoids small files and splits skewed months across several tasks.
    """
    df = assignments.withColumn("month_start", month_start("assigned_at"))
    return write_parquet(
        df.hint("rebalance", "month_start"), path, partition_by=["month_start"]
    )


def overwrite_month_partition(
    assignments: DataFrame, path: str, month: datetime.date
) -> None:
    """Overwrite one month's partition of the table at ``path``, leaving the others untouched.

    Spark stages the new files and swaps them in on commit, so a failed reload loses no data.
    """
    first_day = month.replace(day=1)
    start = utc_midnight(lit(first_day))
    end = utc_midnight(add_months(lit(first_day), 1))
    # A simple range predicate can be pushed down to skip the row groups of other months.
    month_df = assignments.filter(
        (col("assigned_at") >= start) & (col("assigned_at") < end)
    )
    if month_df.isEmpty():
        # Dynamic overwrite only replaces partitions with new rows, so clear this one explicitly.
        write_parquet(month_df.limit(0), f"{path}/month_start={first_day.isoformat()}")
        return
    writer = month_df.withColumn("month_start", lit(first_day)).write.partitionBy(
        "month_start"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def assignments_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write assignments partitioned by month, reload the latest month and return monthly totals."""
    assignments = load_table(spark, data_dir, "assignments")
    output = write_monthly_partitions(assignments, scratch_folder(spark, "assignments"))
    latest_month = output.read().agg(F.max("month_start")).first()[0]
    if latest_month is not None:
        overwrite_month_partition(assignments, output.path, latest_month)
    return (
        checked(output)
        .read()
        .groupBy("month_start")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("hours_per_week").alias("total_hours"),
        )
    )
