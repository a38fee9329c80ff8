"""A Parquet table of daily loads, with small-file compaction per month.

Files are never modified or moved. Each load and each compaction (merge) writes a new folder::

    loads/<number>-<name>-<token>/_month=2024-01-01/_day=2024-01-31/
    merges/<number>-<target bytes>-<token>/_month=2024-01-01/

A load becomes visible once Spark commits it, and a compaction once its rows are validated. A month
consists of its latest compaction, which covers all loads up to its number, plus any later loads. An
interrupted run therefore leaves each month with either its old or its new files, never a mix. At
most one load and one compaction may run at a time.
"""

import collections
import logging
import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, nvl, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from crewledger import filesystem, settings
from crewledger.errors import OutputError
from crewledger.functions.basic import sum_or_zero
from crewledger.functions.dates import month_start, utc_date
from crewledger.operators.frames import empty_dataframe
from crewledger.operators.skew import repartition_small_input
from crewledger.sinks.delivery_tables import check_delivery_name
from crewledger.workspace import delete_owned_folder, create_owned_folder

logger = logging.getLogger(__name__)

# Month and day partition value for rows with a null timestamp.
UNDATED = "undated"

_MAX_CONCURRENT_MONTHS = 8


class MonthFiles(NamedTuple):
    """Data file count and total size for a month, identified by its first day or ``UNDATED``."""

    month: str
    files: int
    size_in_bytes: int


class _MonthFolder(NamedTuple):
    """A month partition of a load or compaction. Loads have a target of 0 and sort first on ties."""

    number: int
    target_bytes: int
    path: str


def _fingerprint(schema: StructType) -> list[Column]:
    """Build aggregates for a row count and an order-independent checksum.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    row_hash = xxhash64(*schema.names, *map(isnull, schema.names))
    return [
        count("*").alias("rows"),
        sum_or_zero(row_hash.cast("decimal(28,0)")).alias("hashes"),
    ]


class NightlyTable:
    """A table with the given ``schema``, partitioned by the UTC date of ``timestamp_col``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, timestamp_col: str
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.schema = schema
        self.instant = timestamp_col

    def load(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df``, partitioned by day. Returns False if the batch is already loaded."""
        check_delivery_name(batch_name)
        loads_dir = f"{self.path}/loads"
        committed = filesystem.list_committed_subfolders(self.spark, loads_dir)
        if any(
            folder.split("-")[1:-1] == batch_name.split("-") for folder in committed
        ):
            return False
        periods = {"_month": month_start(self.instant), "_day": utc_date(self.instant)}
        partition_cols = {
            key: nvl(day.cast("string"), lit(UNDATED)) for key, day in periods.items()
        }
        output_df = df.to(self.schema).withColumns(partition_cols)
        by_day = repartition_small_input(output_df.hint("rebalance", "_day"), "_day")
        writer = by_day.write.options(**filesystem.COMMIT_MARKER_OPTIONS).partitionBy(
            *partition_cols
        )
        writer.parquet(
            create_owned_folder(
                self.spark, loads_dir, f"{len(committed):010d}-{batch_name}"
            ),
            mode="append",
        )
        return True

    def read(self) -> DataFrame:
        """Read all rows. Call again after compaction, which may delete the underlying files."""
        return self._scan(part for parts in self._current().values() for part in parts)

    def files_by_month(self) -> list[MonthFiles]:
        """Return the current file count and total size for each month."""
        return self._measure(self._current())

    def merge(self, target_bytes: int) -> list[str]:
        """Compact and return the months whose average file size is under half the target.

        A month is skipped if it has had no load since it was compacted to this target or a larger
        one. Superseded files are deleted only if this run wrote them; see ``superseded``.
        """
        if target_bytes < 1:
            raise ValueError(f"the target size must be positive, not {target_bytes}")
        current = self._current()
        to_compact = [
            stats
            for stats in self._measure(current)
            if current[stats.month][-1].target_bytes < target_bytes
            and stats.files > math.ceil(2 * stats.size_in_bytes / target_bytes)
        ]

        @inheritable_thread_target(self.spark)
        def compact_month(stats: MonthFiles) -> None:
            self._rewrite(stats, current[stats.month], target_bytes)
            for part in current[stats.month]:
                delete_owned_folder(self.spark, part.path)

        split_conf = {"spark.sql.files.maxPartitionBytes": str(target_bytes)}
        with settings.defaults(self.spark, split_conf), ThreadPoolExecutor(
            _MAX_CONCURRENT_MONTHS
        ) as pool:
            list(pool.map(compact_month, to_compact))
        for path in self.superseded():
            delete_owned_folder(self.spark, path)
        return [stats.month for stats in to_compact]

    def superseded(self) -> list[str]:
        """List the folders written by earlier runs that compaction has superseded.

        The table never reads them again. Cleanup is left to the table's owner, who knows when all
        readers that may have listed them have finished.
        """
        current = self._current()
        return [
            part.path
            for month, parts in self._parts().items()
            for part in parts
            if month in current and part < current[month][0]
        ]

    def _parts(self) -> dict[str, list[_MonthFolder]]:
        """List each month's committed load and validated compaction folders, oldest first."""
        loads = set(
            filesystem.list_committed_subfolders(self.spark, f"{self.path}/loads")
        )
        compactions = set(
            filesystem.list_validated_subfolders(self.spark, f"{self.path}/merges")
        )
        parts_by_month = collections.defaultdict(list)
        for path in filesystem.glob_paths(self.spark, f"{self.path}/*/*/_month=*"):
            _, folder, month = path.rsplit("/", 2)
            if folder in loads or folder in compactions:
                number, target, _ = folder.split("-", 2)
                part = _MonthFolder(
                    int(number), int(target) if folder in compactions else 0, path
                )
                parts_by_month[month.removeprefix("_month=")].append(part)
        return {month: sorted(parts) for month, parts in sorted(parts_by_month.items())}

    def _current(self) -> dict[str, list[_MonthFolder]]:
        def exclude_superseded(parts: list[_MonthFolder]) -> list[_MonthFolder]:
            compaction_indices = (
                index for index, part in enumerate(parts) if part.target_bytes
            )
            return parts[max(compaction_indices, default=0) :]

        return {
            month: exclude_superseded(parts) for month, parts in self._parts().items()
        }

    def _scan(self, parts: Iterable[_MonthFolder]) -> DataFrame:
        if paths := [part.path for part in parts]:
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return empty_dataframe(self.spark, self.schema)

    def _measure(
        self, parts_by_month: dict[str, list[_MonthFolder]]
    ) -> list[MonthFiles]:
        paths = [part.path for parts in parts_by_month.values() for part in parts]
        if not paths:
            return []
        listing = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        by_month = listing.groupBy(regexp_extract("path", ".*/_month=([^/]+)/", 1))
        return sorted(
            map(MonthFiles._make, by_month.agg(count("*"), F.sum("length")).collect())
        )

    def _rewrite(
        self, stats: MonthFiles, parts: list[_MonthFolder], target_bytes: int
    ) -> None:
        """Coalesce a month into fewer files without a shuffle, then validate and publish them."""
        number = parts[-1].number
        observation = Observation()
        folder = create_owned_folder(
            self.spark, f"{self.path}/merges", f"{number:010d}-{target_bytes}"
        )
        compacted = _MonthFolder(number, target_bytes, f"{folder}/_month={stats.month}")
        df = self._scan(parts).coalesce(math.ceil(stats.size_in_bytes / target_bytes))
        try:
            df.observe(observation, *_fingerprint(self.schema)).write.parquet(
                compacted.path
            )
            if (
                self._scan([compacted]).agg(*_fingerprint(self.schema)).first().asDict()
                != observation.get
            ):
                raise OutputError(
                    compacted.path, "its rows are not those of the files that it merges"
                )
        except Exception:
            delete_owned_folder(self.spark, folder)
            raise
        filesystem.mark_checked(self.spark, folder)
        logger.info(
            "merged the %d files of %s in %s", stats.files, stats.month, self.path
        )
