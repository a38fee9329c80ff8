"""Parquet tables with exactly-once writes for each named batch (delivery) or streaming micro-batch.

Each batch is a regular Spark write to its own numbered folder, and becomes visible only after Spark
has committed that folder. An interrupted write therefore leaves either the old or the new contents,
never a mix, and a replayed batch is detected by its name. Concurrent writers to the same table are
not supported.
"""

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from crewledger.filesystem import COMMIT_MARKER_OPTIONS, list_committed_subfolders
from crewledger.operators.frames import empty_dataframe, union_all
from crewledger.operators.ordered import top_per_group
from crewledger.operators.skew import lookup_join, salted_join

logger = logging.getLogger(__name__)

_DELIVERY_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_CHANGES = "changes"
_FULL = "full"


def check_delivery_name(batch_name: str) -> None:
    """Raise ``ValueError`` unless ``batch_name`` is safe to use in a folder name."""
    if not _DELIVERY_NAME.fullmatch(batch_name):
        raise ValueError(
            f"a delivery name must be usable as a folder name: {batch_name!r}"
        )


class _DeliveryFolder(NamedTuple):
    number: str
    kind: str
    delivery: str


class _DeliveryTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known: list[_DeliveryFolder] = []

    def deliveries(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [folder.delivery for folder in self._folders()]

    def has_taken(self, batch_name: str) -> bool:
        """Return whether ``batch_name`` has already been committed."""
        return batch_name in self.deliveries()

    def _folders(self) -> list[_DeliveryFolder]:
        names = list_committed_subfolders(self.spark, self.path)
        self._known = [_DeliveryFolder(*name.split("-", 2)) for name in names]
        return self._known

    def _next_number(self) -> str:
        return f"{int(self._known[-1].number) + 1 if self._known else 0:010d}"

    def _taken(self) -> list[_DeliveryFolder]:
        """Return the cached folder listing, refreshing it if another writer has added a batch."""
        if not self._known or list_committed_subfolders(
            self.spark, self.path, self._next_number()
        ):
            return self._folders()
        return self._known

    def _path_of(self, folder: _DeliveryFolder) -> str:
        return f"{self.path}/{'-'.join(folder)}"

    def _scan(self, folders: Sequence[_DeliveryFolder]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path_of, folders))

    def _write(self, df: DataFrame, kind: str, batch_name: str) -> bool:
        check_delivery_name(batch_name)
        df = df.select(*self.schema.names)
        if (actual_schema := df.schema.simpleString()) != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {actual_schema}"
            )
        if any(folder.delivery == batch_name for folder in self._taken()):
            logger.info("%s has already taken delivery %s", self.path, batch_name)
            return False
        folder = _DeliveryFolder(self._next_number(), kind, batch_name)
        df.write.options(**COMMIT_MARKER_OPTIONS).mode("overwrite").parquet(
            self._path_of(folder)
        )
        self._known.append(folder)
        return True


class AppendTable(_DeliveryTable):
    """An append-only table with idempotent batch writes."""

    def take(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df``. Returns False without writing if the batch is already committed."""
        return self._write(df, _CHANGES, batch_name)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(self._folders())


class UpsertTable(_DeliveryTable):
    """A merge-on-read table where an incoming row replaces all stored rows with the same key.

    Each batch writes only its own rows, so write cost does not grow with the table. To keep reads
    fast, the table is compacted into a full snapshot after ``compact_after`` such delta batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def replace(self, df: DataFrame, batch_name: str) -> bool:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed."""
        return self._write(df, _FULL, batch_name)

    def take(self, df: DataFrame, batch_name: str) -> bool:
        """Upsert ``df``, whose keys must be unique and non-null.

        Returns False without writing if the batch is already committed.
        """
        recent_kinds = [folder.kind for folder in self._taken()[-self.compact_after :]]
        if recent_kinds.count(_CHANGES) < self.compact_after:
            return self._write(df, _CHANGES, batch_name)
        snapshot, deltas = self._current()
        merged = self._merge(snapshot, [*deltas, df.select(*self.schema.names)])
        return self.replace(merged, batch_name)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Later batches do not affect the result."""
        return self._merge(*self._current())

    def look_up(self, keys_df: DataFrame, key_count: int) -> DataFrame:
        """Return rows matching the ``key_count`` keys in ``keys_df``, filtering before merging."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, keys_df.select(*self.key), key_count, self.key, "left_semi"
            )

        snapshot, deltas = self._current()
        return self._merge(
            None if snapshot is None else filter_by_keys(snapshot),
            list(map(filter_by_keys, deltas)),
        )

    def _current(self) -> tuple[DataFrame | None, list[DataFrame]]:
        """Return the latest full snapshot, if any, and the subsequent deltas, oldest first."""
        deltas: list[DataFrame] = []
        for folder in reversed(self._folders()):
            if folder.kind == _FULL:
                # The row index distinguishes duplicate rows so that salting can distribute them.
                snapshot = self._scan([folder]).withColumn(
                    "_row", col("_metadata.row_index")
                )
                return snapshot, deltas
            deltas.insert(0, self._scan([folder]))
        return None, deltas

    def _merge(self, snapshot: DataFrame | None, deltas: list[DataFrame]) -> DataFrame:
        if not deltas:
            return (
                self._scan([])
                if snapshot is None
                else snapshot.select(*self.schema.names)
            )
        latest = deltas[0]
        if len(deltas) > 1:
            versions = union_all(
                df.withColumn("_version", lit(version))
                for version, df in enumerate(deltas)
            )
            latest = top_per_group(versions, self.key, [desc("_version")], 1, "_place")
        latest = latest.select(*self.schema.names)
        if snapshot is None:
            return latest
        unchanged = salted_join(
            snapshot, latest.select(*self.key), self.key, "left_anti"
        )
        return latest.unionByName(unchanged.drop("_row"))
