"""Load the nightly assignment exports and compact the resulting small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from crewledger import schemas
from crewledger.functions.basic import sum_or_zero
from crewledger.functions.dates import utc_date
from crewledger.operators.frames import literal_rows, union_all
from crewledger.sinks.nightly_table import NightlyTable
from crewledger.sources.tables import load_table
from crewledger.workspace import scratch_folder

TARGET_FILE_BYTES = 128 * 1024 * 1024


def assignments_table(spark: SparkSession, folder: str) -> NightlyTable:
    """Open the table in ``folder``. Rows are batched by export date; null dates form one batch."""
    return NightlyTable(spark, folder, schemas.TABLES["assignments"], "exported_at")


def merge_assignment_files(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each export month's files towards a target size without changing the data.

    Returns ``month_start``, ``files_before``, ``bytes_before`` and ``files_after`` for every month.
    If interrupted, a rerun compacts the remaining months.
    """
    table = assignments_table(spark, folder)
    stats_before = table.files_by_month()
    stats_after = table.files_by_month() if table.merge(target_bytes) else stats_before
    files_after = {stats.month: stats.files for stats in stats_after}
    return literal_rows(
        spark,
        [(*stats, files_after[stats.month]) for stats in stats_before],
        "month_start string, files_before bigint, bytes_before bigint, files_after bigint",
    ).withColumn("month_start", col("month_start").try_cast("date"))


def assignments_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assignments in nightly batches, compact the files, and return monthly totals."""
    table = assignments_table(spark, scratch_folder(spark, "nightly_assignments"))
    table.load(load_table(spark, data_dir, "assignments"), "backfill")
    file_stats_df = merge_assignment_files(spark, table.path)
    daily_stats_df = (
        table.read()
        .groupBy(utc_date("exported_at").alias("day"))
        .agg(
            lit(1).alias("delivery_count"),
            count("*").alias("row_count"),
            sum_or_zero("hours_per_week").alias("total_hours"),
        )
        .select(trunc("day", "month").alias("month_start"), "*")
    )
    metrics_df = union_all([daily_stats_df.drop("day"), file_stats_df])
    agg_exprs = (F.sum(name).alias(name) for name in metrics_df.columns[1:])
    return metrics_df.groupBy("month_start").agg(*agg_exprs)
