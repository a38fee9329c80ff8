"""Exactly-once streaming writes to a table, and backfills from a stored table."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crewledger import settings
from crewledger.filesystem import move_if_present
from crewledger.sinks.delivery_tables import AppendTable, UpsertTable
from crewledger.workspace import scratch_folder, temporary_folder

MIN_BACKFILL_BATCHES = 3
BACKFILL_BATCH_ROWS = 100_000_000

# Rows may arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps the state
# off-heap, and changelog checkpointing keeps each commit proportional to the batch size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report costs an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive under ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or changed rows and its sink table.

    ``prepare`` transforms each micro-batch into table rows, and ``present`` transforms the table
    into the job's result. The checkpoint is stored in the table's folder, so the two cannot be
    mismatched. The table commits each batch id once, so replays after a restart are idempotent.
    """

    changes: DataFrame
    table: AppendTable | UpsertTable
    prepare: Callable[[DataFrame], DataFrame] = _identity
    present: Callable[[DataFrame], DataFrame] = _identity

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self._store)
        )
        with settings.defaults(self.changes.sparkSession, _STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.present(self.table.read())

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.prepare is not _identity:
            # ``prepare`` may read the batch more than once, but state must be updated only once.
            batch_df.persist()
        try:
            if not self.table.take(self.prepare(batch_df), f"batch-{batch_id}"):
                # Force evaluation: Spark commits a batch's state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
        finally:
            batch_df.unpersist()


def backfill(
    rows: DataFrame,
    arrival_col: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    batch_rows: int = BACKFILL_BATCH_ROWS,
) -> DataFrame:
    """Replay all ``rows`` through a streaming job into a new table and return the job's result.

    The rows are copied once, into batches of up to roughly ``batch_rows`` ordered by
    ``arrival_col``, so they should include only the columns that the job reads. The job restarts
    as each batch lands and resumes from its checkpoint, just as a scheduled run would.
    """
    spark = rows.sparkSession
    table_path = scratch_folder(rows.sparkSession, "table")
    num_batches = max(MIN_BACKFILL_BATCHES, math.ceil(rows.count() / batch_rows))
    files_per_batch = spark.sparkContext.defaultParallelism
    partitioned_df = rows.repartitionByRange(
        num_batches * files_per_batch, arrival_col, xxhash64(*rows.columns)
    )
    batched_df = partitioned_df.withColumn(
        "batch", floor(spark_partition_id() / files_per_batch)
    )
    with temporary_folder(spark, "batches") as staging_dir, temporary_folder(
        spark, "inbox"
    ) as input_dir:
        batched_df.write.partitionBy("batch").parquet(staging_dir, mode="append")
        for batch_index in range(num_batches):
            move_if_present(
                spark,
                f"{staging_dir}/batch={batch_index}",
                f"{input_dir}/{batch_index}",
            )
            job = build_job(
                watch_folder(spark, input_dir, rows.schema, files_per_batch), table_path
            )
            job.catch_up()
    return job.read()
