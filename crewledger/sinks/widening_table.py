"""A Parquet table with additive schema evolution: new columns in a batch are added to the table.

Each batch is written to its own folder with the full schema so far, and becomes visible once it has
been read back and validated. The latest batch therefore holds the table's schema: opening the table
reads one footer instead of merging all of them, and earlier files are never rewritten. Concurrent
writers to the same table are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from crewledger import filesystem
from crewledger.errors import OutputError
from crewledger.operators.frames import empty_dataframe
from crewledger.sinks.outputs import write_parquet
from crewledger.workspace import delete_owned_folder, create_owned_folder


class SchemaEvolvingTable:
    """An append-only table. Columns missing from a batch are null in that batch's rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folders = [
            f"{path}/{name}"
            for name in filesystem.list_validated_subfolders(spark, path)
        ]
        latest = self._folders[-1:]
        self.schema = spark.read.parquet(*latest).schema if latest else StructType()

    def widened(self, incoming_schema: StructType) -> StructType:
        """Return the table's schema with any new columns from ``incoming_schema`` appended.

        Raises ``OutputError`` if a column conflicts with an existing one in type or name casing.
        """
        fields = {field.name.lower(): field for field in self.schema}
        for field in incoming_schema.toNullable():
            existing = fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
            if existing.simpleString() != field.simpleString():
                reason = f"{field.simpleString()} clashes with its column {existing.simpleString()}"
                raise OutputError(self.path, reason)
        return StructType(list(fields.values()))

    def append(self, df: DataFrame, expected_count: int) -> None:
        """Atomically append a batch of ``expected_count`` rows, or raise ``OutputError``."""
        schema = self.widened(df.schema)
        if not expected_count and schema == self.schema:
            return
        folder = create_owned_folder(
            self.spark, self.path, f"{len(self._folders):010d}"
        )
        try:
            actual_count = write_parquet(df.to(schema), folder).verify().row_count
            if actual_count != expected_count:
                raise OutputError(
                    folder, f"it has {actual_count} rows, not {expected_count}"
                )
        except Exception:
            delete_owned_folder(self.spark, folder)
            raise
        filesystem.mark_checked(self.spark, folder)
        self._folders.append(folder)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all validated batches using the latest schema."""
        if not self._folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self._folders)
