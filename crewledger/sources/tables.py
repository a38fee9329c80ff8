"""Load Parquet tables from a data folder and register them as SQL views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crewledger import schemas
from crewledger.sources.guard import loading


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema. Raises ``LoadError`` if it is missing."""
    path = table_path(data_dir, name)
    with loading(path):
        return spark.read.schema(schemas.TABLES[name]).parquet(path)


def load_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Load several tables by name. The result can be passed to a report as keyword arguments."""
    return {name: load_table(spark, data_dir, name) for name in names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any existing view with the same name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
