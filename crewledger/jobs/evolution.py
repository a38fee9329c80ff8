"""Load employee extracts into a single Parquet table with schema evolution.

Branch offices add columns without notice. Loading with a fixed schema would drop them, so this
job preserves undeclared columns as strings for later use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from crewledger import schemas
from crewledger.errors import LoadError, OutputError
from crewledger.functions.basic import quoted_col, sum_or_zero
from crewledger.functions.csv_text import BACKSLASH
from crewledger.functions.json_text import parse_object
from crewledger.operators.frames import empty_dataframe, split_by_quantiles
from crewledger.operators.skew import lookup_join
from crewledger.sinks.widening_table import SchemaEvolvingTable
from crewledger.sources.archive import archive_path, archived_files
from crewledger.sources.extracts import read_records, typed_rows
from crewledger.sources.guard import loading
from crewledger.sources.tables import load_table
from crewledger.workspace import (
    materialize,
    materialize_and_count,
    release,
    scratch_folder,
)

# Exceeding this many undeclared columns indicates headerless files and fails the load.
MAX_EXTRA_COLUMNS = 10_000

WORK_PROFILE_SCHEMA = (
    StructType().add("experience", IntegerType()).add("remote", BooleanType())
)


def _find_extra_columns(
    files_df: DataFrame, declared: StructType, path: str
) -> list[StructField]:
    names_df = files_df.select(explode("header").alias("name")).distinct()
    extra_names = names_df.filter(~col("name").isin(declared.names)).take(
        MAX_EXTRA_COLUMNS + 1
    )
    if len(extra_names) > MAX_EXTRA_COLUMNS:
        raise LoadError(
            path, f"its headers name over {MAX_EXTRA_COLUMNS} undeclared columns"
        )
    return [StructField(name, StringType()) for (name,) in sorted(extra_names)]


def _build_known_schema(declared: StructType, profile_schema: StructType) -> StructType:
    return StructType(
        [*StructType().add("file_id", "long"), *declared, *profile_schema]
    )


def _validate_unique_columns(fields: list[StructField], path: str) -> None:
    seen = set()
    for field in fields:
        if field.name.lower() in seen:
            raise LoadError(
                path, f"two columns would be named {field.name}, ignoring case"
            )
        seen.add(field.name.lower())


def _with_profile_fields(df: DataFrame, profile_schema: StructType) -> DataFrame:
    if not profile_schema.fields:
        return df
    return df.select(
        "*", inline(array(parse_object(col("profilejson"), profile_schema)))
    )


def load_evolving_employees(
    spark: SparkSession,
    extracts: str,
    output: str,
    declared: StructType = schemas.EXTRACTS["employees"],
    profile_schema: StructType = schemas.PROFILE,
    quoting: str = BACKSLASH,
    deliveries: int = 3,
) -> SchemaEvolvingTable:
    """Incrementally load employee CSV files into a Parquet table with schema evolution.

    Each row contains its ``file_id``, the typed ``declared`` columns, the top-level fields of
    ``profilejson`` in ``profile_schema``, and its file's undeclared columns as untrimmed strings.
    Empty, missing and unparsable cells become null, and cells beyond the header are dropped.

    Files are appended in up to ``deliveries`` validated batches. Previously loaded files are
    skipped by id, so reruns are idempotent. Column name or type conflicts fail the load before
    anything is written.
    """
    table = SchemaEvolvingTable(spark, output)
    known_schema = _build_known_schema(declared, profile_schema)
    loaded_files_df = (
        table.read()
        .to(known_schema[:1])
        .groupBy("file_id")
        .agg(count("*").alias("records"))
    )
    loaded_files_df, loaded_file_count = materialize_and_count(
        loaded_files_df, "stored-files"
    )
    with loading(extracts):
        records_df = read_records(spark, extracts, quoting)
        new_records_df = lookup_join(
            records_df, loaded_files_df, loaded_file_count, "file_id", "left_anti"
        )
        file_stats_df = new_records_df.groupBy("file_id", "header").agg(
            F.max("record_no").alias("records")
        )
        new_files_df = materialize(file_stats_df, "new-files")
    fields = [*known_schema, *_find_extra_columns(new_files_df, declared, extracts)]
    _validate_unique_columns(fields, extracts)
    expected_schema = table.widened(StructType(fields))

    file_id = col("file_id")
    total_records = sum_or_zero("records")
    for batch_files_df in split_by_quantiles(new_files_df, "file_id", deliveries):
        batch_stats_df = batch_files_df.agg(
            count("*"), total_records, F.min(file_id), F.max(file_id)
        )
        file_count, record_count, min_file_id, max_file_id = batch_stats_df.first()
        if file_count:
            # Unlike the join, the range filter is pushed down to the scan.
            in_range_df = records_df.filter(file_id.between(min_file_id, max_file_id))
            batch_df = lookup_join(
                in_range_df,
                batch_files_df.select(file_id),
                file_count,
                "file_id",
                "left_semi",
            )
            extra_fields = _find_extra_columns(batch_files_df, declared, extracts)
            typed_df = typed_rows(batch_df, StructType([*declared, *extra_fields]))
            output_df = _with_profile_fields(typed_df, profile_schema).to(
                StructType([*known_schema, *extra_fields])
            )
            table.append(output_df, record_count)
    # Add newly declared columns to the table schema even if there are no new files.
    table.append(empty_dataframe(spark, expected_schema), 0)

    row_count = (
        loaded_files_df.unionByName(new_files_df.drop("header"))
        .agg(total_records)
        .first()[0]
    )
    release(loaded_files_df, new_files_df)
    reopened_table = SchemaEvolvingTable(spark, output)
    if (
        set(reopened_table.schema) != set(expected_schema)
        or reopened_table.read().count() != row_count
    ):
        raise OutputError(
            output,
            f"it does not hold {row_count} rows of {expected_schema.simpleString()}",
        )
    return reopened_table


def employees_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employee extracts with schema evolution and list each record's undeclared columns."""
    known_schema = _build_known_schema(
        schemas.EXTRACTS["employees"], WORK_PROFILE_SCHEMA
    )
    if archived_files(
        load_table(spark, data_dir, "extract_files"), "employees"
    ).isEmpty():
        employees_df = empty_dataframe(spark, known_schema)
    else:
        paths = archive_path(data_dir, "employees"), scratch_folder(
            spark, "evolving_employees"
        )
        employees_df = load_evolving_employees(
            spark, *paths, profile_schema=WORK_PROFILE_SCHEMA
        ).read()
    extra_names = sorted(set(employees_df.columns) - set(known_schema.names))
    extra_columns = array(
        *(struct(lit(name), quoted_col(name).alias("value")) for name in extra_names)
    )
    return employees_df.select(
        "file_id",
        "emp_id",
        extra_columns.cast("array<struct<name:string,value:string>>").alias(
            "further_columns"
        ),
        *WORK_PROFILE_SCHEMA.names,
    )
