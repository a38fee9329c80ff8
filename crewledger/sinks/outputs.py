"""CSV and Parquet outputs that overwrite their directory and are verified by reading them back."""

import itertools
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from crewledger.errors import LoadError, OutputError
from crewledger.filesystem import COMMIT_MARKER_OPTIONS, is_committed, is_within_folder
from crewledger.functions.csv_text import BACKSLASH
from crewledger.sources.csv_files import csv_options, read_csv
from crewledger.sources.guard import loading

logger = logging.getLogger(__name__)

# An explicit line separator keeps Spark from rewriting line breaks inside fields.
_LINE_END = "\n"

# Spark's default format would drop the microseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Contents(NamedTuple):
    """The column names and row count of an output's files."""

    column_names: list[str]
    row_count: int


@dataclass(frozen=True)
class Output:
    """An output directory, with the schema and row count recorded at write time."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    row_count: int
    quoting: str | None = None
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the output with its recorded schema. For CSV, empty strings are read as null."""
        return self._open(self.schema)

    def read_inferred(self) -> DataFrame:
        """Read the output with schema inference. For CSV this costs an extra scan."""
        return self._open(None, infer_types=True)

    def verify(self) -> Contents:
        """Read the output back and return its column names and row count.

        Raises ``OutputError`` if the output is uncommitted or unreadable, or if its schema or
        row count differs from what was written.
        """
        if not is_committed(self.spark, self.path):
            raise OutputError(self.path, "it is missing or its write did not finish")
        try:
            with loading(self.path):
                column_names = self._check_columns()
                row_count = self.read().count()
        except LoadError as error:
            raise OutputError(self.path, "it cannot be read back") from error
        if row_count != self.row_count:
            raise OutputError(
                self.path, f"it has {row_count} rows, not {self.row_count}"
            )
        logger.info("checked %s: %d rows", self.path, row_count)
        return Contents(column_names, row_count)

    def _check_columns(self) -> list[str]:
        if self.row_count == 0 and not self.read().inputFiles():
            # An empty partitioned table has no data files to read the schema from.
            return self.schema.names
        stored_schema = self._open(None).schema
        actual = self._describe(stored_schema)
        expected = self._describe(self.schema)
        if actual != expected:
            raise OutputError(self.path, f"its columns are {actual}, not {expected}")
        return stored_schema.names

    def _describe(self, schema: StructType) -> str:
        """Format ``schema``, omitting types for CSV and partition columns, which store none."""
        untyped_cols = schema.names if self.file_format == "csv" else self.partition_by
        return ", ".join(
            f.name if f.name in untyped_cols else f.simpleString() for f in schema
        )

    def _open(self, schema: StructType | None, infer_types: bool = False) -> DataFrame:
        if self.file_format != "csv":
            return self.spark.read.load(self.path, self.file_format, schema)
        return read_csv(
            self.spark,
            self.path,
            schema,
            quoting=self.quoting,
            multi_line=True,
            inferSchema=infer_types,
            lineSep=_LINE_END,
        )


def check_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Sequence[str]
) -> None:
    """Raise ``OutputError`` if replacing an output would destroy an input or another output."""
    for output, other in (
        *itertools.product(outputs, inputs),
        *itertools.permutations(outputs, 2),
    ):
        if is_within_folder(spark, other, output):
            raise OutputError(output, f"replacing it would destroy {other}")


def _overwrite_folder(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> int:
    """Overwrite ``path`` and return the row count, observed on write to avoid recomputation."""
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write.mode("overwrite")
    writer.options(**COMMIT_MARKER_OPTIONS, **options).partitionBy(*partition_by).save(
        path, file_format
    )
    return observation.get["rows"]


def write_csv(rows: DataFrame, path: str, quoting: str = BACKSLASH) -> Output:
    """Overwrite ``path`` with one CSV per partition, with headers. Nulls become empty fields."""
    options = csv_options(quoting) | {
        "lineSep": _LINE_END,
        "timestampFormat": _TIMESTAMP_FORMAT,
    }
    row_count = _overwrite_folder(rows, path, "csv", **options)
    return Output(rows.sparkSession, path, "csv", rows.schema, row_count, quoting)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Output:
    """Overwrite ``path`` with Parquet files, partitioned by the ``partition_by`` columns."""
    # Force static mode: a session set to dynamic overwrite would leave stale partitions behind.
    row_count = _overwrite_folder(
        rows, path, "parquet", partition_by, partitionOverwriteMode="static"
    )
    data_fields = [field for field in rows.schema if field.name not in partition_by]
    schema = StructType(data_fields + [rows.schema[name] for name in partition_by])
    return Output(
        rows.sparkSession, path, "parquet", schema, row_count, partition_by=partition_by
    )


def checked(output: Output) -> Output:
    """Verify ``output`` and return it."""
    output.verify()
    return output


def partition_for_sorted_write(
    rows: DataFrame, sort_cols: Sequence[Column], files: int | None
) -> DataFrame:
    """Partition ``rows`` so that the output, read in filename order, is sorted by ``sort_cols``.

    ``files`` is the maximum number of files; ``None`` lets Spark size them. A single file is
    written by a single task, so it suits reports rather than tables. Unlike ``coalesce(1)``, the
    shuffle here preserves the parallelism of upstream stages.
    """
    if files is None:
        return rows.orderBy(*sort_cols)
    return rows.repartitionByRange(files, *sort_cols).sortWithinPartitions(*sort_cols)
