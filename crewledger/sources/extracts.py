"""Branch-office extracts: CSV files that each have their own header and quoting style.

Files are split into *records*, which are parsed into typed rows. A files DataFrame has the
``FILE_COLUMNS`` and the full ``csv_text``. A records DataFrame has the ``FILE_COLUMNS`` and:

* ``header``, the file's column names;
* ``record_no``, the position in the file: 0 for the header, with data records starting at 1;
* ``record``, the raw text.

A path refers to a file or a folder, on any file system or in the archive. On a file system, a
parent folder named ``quoting=doubled`` or ``quoting=backslash`` sets a file's quoting style, and
one like ``file_id=17`` sets its ID. Other files get the default style and a hash of their path.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_substr,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from crewledger import settings
from crewledger.functions import csv_text
from crewledger.functions.basic import prevent_filter_pushdown
from crewledger.functions.cell_types import parse_cell
from crewledger.operators.frames import union_all
from crewledger.operators.skew import repartition_small_input
from crewledger.sources.archive import is_archive_path, load_archived
from crewledger.sources.guard import loading
from crewledger.sources.large_files import (
    numbered_lines,
    records_from_lines,
    unnumbered_records,
)

FILE_COLUMNS = ("file_id", "folder", "file_name", "quoting")
FILES_PER_BATCH = 10_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Records are shuffled in chunks of this size, which is far cheaper than shuffling them individually.
_RUN_LENGTH = 1_000


def file_records(files: DataFrame) -> DataFrame:
    """Split whole files into records.

    Splitting is cheap compared with parsing the cells, so if the input is small enough for one file
    to cause skew, its records are repartitioned across all cores. A large input is not shuffled.
    """
    text = col("csv_text")
    quoting = col("quoting")
    offsets = sequence(lit(0), size("records"), lit(_RUN_LENGTH))
    chunks = transform(
        offsets, lambda offset: F.slice("records", offset + 1, _RUN_LENGTH)
    )
    chunks_df = (
        files.withColumn("header", csv_text.header_names(text, quoting))
        .withColumn("records", csv_text.split_records(text, quoting))
        .select(*FILE_COLUMNS, "header", posexplode(chunks).alias("run_no", "run"))
    )
    return (
        repartition_small_input(chunks_df, "file_id", "run_no")
        .select("*", posexplode("run").alias("at", "record"))
        .withColumn("record_no", col("run_no").cast("bigint") * _RUN_LENGTH + col("at"))
        .select(*FILE_COLUMNS, "header", "record_no", "record")
    )


def _file_metadata(default_quoting: str) -> dict[str, Column]:
    """Derive file metadata columns from ``file_name``, which holds the full path."""

    def extract_partition_value(key: str) -> Column:
        return regexp_substr("file_name", lit(f"(?<=/{key}=)[^/]+(?=/)"))

    return {
        "file_id": coalesce(
            extract_partition_value("file_id").try_cast("bigint"), xxhash64("file_name")
        ),
        "folder": regexp_extract(
            "file_name", "/([^/]*)(/(quoting|file_id)=[^/]*)*/[^/]*$", 1
        ),
        "quoting": coalesce(extract_partition_value("quoting"), lit(default_quoting)),
    }


def _scan(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    with loading(path):
        return spark.read.text(path, recursiveFileLookup=True, **options)


def _as_files(whole_text_df: DataFrame, quoting: str) -> DataFrame:
    return (
        whole_text_df.withColumn("file_name", col("_metadata.file_path"))
        .withColumns(_file_metadata(quoting))
        .select(*FILE_COLUMNS, ltrim("value", lit(_BYTE_ORDER_MARK)).alias("csv_text"))
    )


def read_files(
    spark: SparkSession, path: str, quoting: str = csv_text.BACKSLASH
) -> DataFrame:
    """Read each file at ``path`` as one row. Zero-byte files on a file system are skipped."""
    if is_archive_path(path):
        return load_archived(spark, path).select(*FILE_COLUMNS, "csv_text")
    return _as_files(_scan(spark, path, wholetext=True), quoting)


def watch_files(
    spark: SparkSession,
    path: str,
    quoting: str = csv_text.BACKSLASH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream whole files as they arrive under ``path``. Each file must fit in a single task."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    with loading(path):
        return _as_files(
            reader.text(path, wholetext=True, recursiveFileLookup=True), quoting
        )


def read_records(
    spark: SparkSession,
    path: str,
    quoting: str = csv_text.BACKSLASH,
    column_names: Sequence[str] = (),
) -> DataFrame:
    """Read the records of the files at ``path``, regardless of file size.

    Small files are read whole, and large files in parallel blocks. The size filter is applied to
    the file listing, so no file is read both ways. Callers that only use ``record_no`` to identify
    the header (0) can pass the ``column_names`` they need, which avoids shuffling large files.
    """
    if is_archive_path(path):
        return file_records(load_archived(spark, path))
    is_large = col("_metadata.file_size") > settings.WHOLE_FILE_BYTES.value(spark)
    small_df = _scan(spark, path, wholetext=True)
    large_df = _scan(spark, path, lineSep="\n")
    small_df = small_df.filter(~is_large)
    large_df = large_df.filter(is_large)
    if large_df.isEmpty():
        return file_records(_as_files(small_df, quoting))
    record_dfs = (
        [] if small_df.isEmpty() else [file_records(_as_files(small_df, quoting))]
    )
    lines = numbered_lines(large_df)
    metadata_cols = _file_metadata(quoting)
    unnumbered = column_names and unnumbered_records(lines, metadata_cols, column_names)
    return union_all(
        [*record_dfs, *(unnumbered or [records_from_lines(lines, metadata_cols)])]
    )


def _with_cells(records: DataFrame) -> DataFrame:
    all_cells = csv_text.split_cells(col("record"), col("quoting"))
    return records.filter(col("record_no") > 0).withColumn(
        "_cells", prevent_filter_pushdown(all_cells)
    )


def _cell(name: str) -> Column:
    return get("_cells", (array_position("header", name) - 1).cast("int"))


def _typed_columns(schema: StructType) -> dict[str, Column]:
    return {
        f.name: parse_cell(_cell(f.name), f.dataType.simpleString()) for f in schema
    }


def typed_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Like ``parse_records``, but return only ``file_id`` and the values. Allows any column name."""
    typed_cols = (column.alias(name) for name, column in _typed_columns(schema).items())
    return _with_cells(records).select("file_id", *typed_cols)


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into the typed columns of ``schema``, matching them by header name.

    Empty, missing and unparsable cells become null; unknown columns and extra cells are dropped.
    Each row also keeps its file, position and raw text, and gets a ``verdict``: ``short`` or
    ``long`` if it has fewer or more cells than its header, ``bad_value`` if a non-empty cell
    failed to parse, otherwise ``ok``.
    """
    typed_cols = _typed_columns(schema)
    parse_failures = ((_cell(name) != "") & isnull(name) for name in typed_cols)
    parse_status = (
        when(size("_cells") < size("header"), "short")
        .when(size("_cells") > size("header"), "long")
        .when(functools.reduce(operator.or_, parse_failures), "bad_value")
        .otherwise("ok")
    )
    return (
        _with_cells(records)
        .withColumns(typed_cols)
        .select(
            "file_id",
            "file_name",
            "record_no",
            "record",
            parse_status.alias("verdict"),
            *typed_cols,
        )
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    quoting: str = csv_text.BACKSLASH,
) -> DataFrame:
    """Load a CSV file or folder with the given ``schema``, matching columns by header name."""
    records = read_records(spark, path, quoting, schema.names)
    return parse_records(records, schema).select(*schema.names)
