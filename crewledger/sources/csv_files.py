"""Spark's built-in CSV reader, for files that share the same header and quoting style."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from crewledger.functions.csv_text import BACKSLASH, ESCAPE_CHARACTERS
from crewledger.operators.skew import lookup_join
from crewledger.sources.guard import loading
from crewledger.workspace import materialize_and_count


def csv_options(quoting: str) -> dict[str, str | bool]:
    """Return the options that the reader and writer must share for text to round-trip."""
    if quoting not in ESCAPE_CHARACTERS:
        raise ValueError(
            f"quoting must be one of {sorted(ESCAPE_CHARACTERS)}, not {quoting!r}"
        )
    return {
        "header": True,
        "escape": ESCAPE_CHARACTERS[quoting],
        # With doubled quoting, this defaults to the NUL character, which the reader then drops.
        "charToEscapeQuoteEscaping": ESCAPE_CHARACTERS[quoting],
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    quoting: str = BACKSLASH,
    multi_line: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file with a header row, or a folder of such files.

    Without ``schema``, types are inferred, which requires an extra scan. ``multi_line`` is needed
    if quoted cells contain line breaks; it prevents Spark from splitting a file across tasks.
    Spark matches columns by position, so a file with a different header fails the read instead of
    misaligning columns. Short records are padded with nulls and extra cells are dropped.
    """
    base_options = csv_options(quoting) | {
        "multiLine": multi_line,
        "inferSchema": schema is None,
        "enforceSchema": False,
    }
    with loading(path):
        return spark.read.options(**base_options | options).csv(path, schema=schema)


def with_file_positions(records: DataFrame) -> DataFrame:
    """Add ``file_name`` and a 1-based, per-file ``record_no`` to a ``multi_line`` CSV scan.

    Such a scan reads each file sequentially in a single task, so a file's records get consecutive
    IDs and no sort is needed.
    """
    row_id = col("record_no")
    with_file_name = records.withColumn("file_name", col("_metadata.file_name"))
    numbered = with_file_name.withColumn("record_no", monotonically_increasing_id())
    materialized, row_count = materialize_and_count(numbered, "records")
    first_ids = materialized.groupBy("file_name").agg(F.min(row_id).alias("_first"))
    return lookup_join(materialized, first_ids, row_count, "file_name").select(
        *records.columns, "file_name", (row_id - col("_first") + 1).alias("record_no")
    )
