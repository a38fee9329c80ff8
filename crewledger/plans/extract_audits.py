"""Pre-load validation of CSV extracts: folders, headers and column types.

The input has one row per file and comes from either the ``extract_files`` archive or a folder on
disk read by ``sources.extracts.read_files``.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    asc,
    bit_and,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from crewledger.errors import LoadError
from crewledger.functions import csv_text
from crewledger.functions.basic import sum_or_zero
from crewledger.functions.cell_types import compatible_type_mask, narrowest_type
from crewledger.operators.frames import literal_rows, union_all
from crewledger.operators.ordered import top_per_group
from crewledger.operators.skew import salted_join
from crewledger.schemas import CORE_TABLES
from crewledger.sources.archive import archive_path
from crewledger.sources.extracts import file_records, read_files
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize

logger = logging.getLogger(__name__)

REQUIRED_FOLDERS = (*CORE_TABLES, "archive")


def check_folders(
    spark: SparkSession, paths: Mapping[str, str], quoting: str = csv_text.BACKSLASH
) -> DataFrame:
    """Count files, records and duplicate files per folder.

    ``paths`` maps folder names to locations. ``load_state`` is ``missing``, ``empty`` or ``ok``.
    A folder that fails to load is logged and reported as missing without aborting the check.
    """
    text = col("csv_text")
    record_count = greatest(
        size(csv_text.split_records(text, col("quoting"))) - 1, lit(0)
    )
    stats_dfs = [
        literal_rows(spark, zip(paths), "folder string, digest string, records int")
    ]
    for folder, path in paths.items():
        try:
            files = read_files(spark, path, quoting)
        except LoadError as error:
            logger.warning("%s", error)
            continue
        file_stats = files.select(lit(folder), sha2(text, 256), record_count)
        stats_dfs.append(file_stats.toDF("folder", "digest", "records"))
    load_state = (
        when(col("file_count") == 0, "missing")
        .when(col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    return (
        union_all(stats_dfs)
        .groupBy("folder")
        .agg(
            count("digest").alias("file_count"),
            sum_or_zero("records").alias("record_count"),
            (count("digest") - count_distinct("digest")).alias("repeated_files"),
        )
        .withColumn("load_state", load_state)
    )


def extract_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each required folder exists and has records, and count its duplicate files."""
    return check_folders(
        spark, {name: archive_path(data_dir, name) for name in REQUIRED_FOLDERS}
    )


def compare_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the most frequent header in its folder.

    The ``verdict`` is ``empty``, ``same``, ``reordered`` or ``different``. ``missing_names`` and
    ``extra_names`` are only populated for ``different``.
    """
    actual = col("header_names")
    expected = col("usual")
    header = csv_text.header_names(col("csv_text"), col("quoting")).alias(
        "header_names"
    )
    headers = materialize(files.select("file_id", "folder", header), "headers")
    frequencies = (
        headers.filter(size(actual) > 0)
        .groupBy("folder", actual.alias("usual"))
        .agg(count("*").alias("files"), F.min("file_id").alias("first_file"))
    )
    top_headers = top_per_group(
        frequencies, ["folder"], [desc("files"), asc("first_file")], 1
    )
    verdict = (
        when(size(actual) == 0, "empty")
        .when(actual == expected, "same")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("different")
    )

    def diff_headers(left: Column, right: Column) -> Column:
        return when(verdict == "different", array_except(left, right)).otherwise(
            array()
        )

    return salted_join(
        headers, top_headers.select("folder", expected), "folder", "left"
    ).select(
        "file_id",
        "folder",
        actual,
        verdict.alias("verdict"),
        diff_headers(expected, actual).alias("missing_names"),
        diff_headers(actual, expected).alias("extra_names"),
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag header mismatches within a folder that would misalign columns in a positional read."""
    return compare_headers(load_table(spark, data_dir, "extract_files"))


def infer_column_types(records: DataFrame) -> DataFrame:
    """Count files per column and inferred type, and infer each column's common type per folder."""
    quoting = col("quoting")
    type_mask = col("fits")
    # The header row contributes no values, but preserves the columns of header-only files.
    cells = when(col("record_no") > 0, csv_text.split_cells(col("record"), quoting))
    named_cells = arrays_zip("header", coalesce(cells, array()))
    folder_type_mask = bit_and(type_mask).over(
        Window.partitionBy("folder", "column_name")
    )
    return (
        records.select("*", inline(named_cells).alias("column_name", "cell"))
        .filter(col("column_name").isNotNull())
        .withColumn("fits", compatible_type_mask(col("cell")))
        .groupBy("folder", "file_id", "column_name")
        .agg(bit_and(type_mask).alias("fits"))
        .groupBy("folder", "column_name", narrowest_type(type_mask).alias("file_type"))
        .agg(count("*").alias("file_count"), bit_and(type_mask).alias("fits"))
        .withColumn("fits", folder_type_mask)
        .withColumn("folder_type", narrowest_type(type_mask))
        .drop("fits")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inferred column types per file and per folder to expose schema drift."""
    return infer_column_types(
        file_records(load_table(spark, data_dir, "extract_files"))
    )
