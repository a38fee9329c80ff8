"""Detect type drift in CSV exports for consumers that rely on schema inference.

CSV stores no types, so these consumers infer them from the values. Small IDs are read back as
``int``, and a string column that contains only digits loses its leading zeros. This job exports the
tables, reads them back with schema inference and reports what the consumer will see.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64
from pyspark.sql.types import StructField, StructType

from crewledger.functions.basic import sum_or_zero
from crewledger.functions.csv_text import BACKSLASH
from crewledger.operators.frames import union_with_source
from crewledger.schemas import CORE_TABLES
from crewledger.sinks.outputs import write_csv
from crewledger.sources.tables import load_tables
from crewledger.workspace import scratch_folder


def _summarise_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each column's type, non-null count, and checksum after casting to ``schema``."""

    def summarise(field: StructField) -> Column:
        value = col(field.name).try_cast(field.dataType.simpleString())
        return struct(
            lit(field.name).alias("column_name"),
            lit(df.schema[field.name].dataType.simpleString()).alias("type"),
            count(field.name).alias("values"),
            sum_or_zero(xxhash64(value).cast("decimal(28, 0)")).alias("checksum"),
        )

    return df.agg(array(*map(summarise, schema)).alias("columns")).select(
        inline("columns")
    )


def export_and_compare(df: DataFrame, path: str, quoting: str = BACKSLASH) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV, reread it with inferred types and compare columns.

    ``lost_values`` counts the values that are read back as null, such as empty strings.
    ``is_intact`` indicates whether casting to the declared type restores every value.
    """
    inferred_df = write_csv(df, path, quoting).read_inferred()
    sides = {"sent": df, "received": inferred_df}
    summaries = {
        side: _summarise_columns(side_df, df.schema) for side, side_df in sides.items()
    }

    def get_stat(side: str, column: str) -> Column:
        return F.max(when(col("side") == side, col(column)))

    return (
        union_with_source(summaries, "side")
        .groupBy("column_name")
        .agg(
            get_stat("sent", "type").alias("declared_type"),
            get_stat("received", "type").alias("inferred_type"),
            get_stat("sent", "values").alias("value_count"),
            (get_stat("sent", "values") - get_stat("received", "values")).alias(
                "lost_values"
            ),
            (get_stat("sent", "checksum") == get_stat("received", "checksum")).alias(
                "is_intact"
            ),
        )
    )


def csv_export_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four core tables as CSV and report the type drift caused by schema inference."""
    folder = scratch_folder(spark, "handover")
    tables = load_tables(spark, data_dir, *CORE_TABLES)
    drift = {
        name: export_and_compare(df, f"{folder}/{name}") for name, df in tables.items()
    }
    return union_with_source(drift, "table_name")
