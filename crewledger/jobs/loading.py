"""Load extracts into typed Parquet tables, quarantining invalid rows instead of dropping them.

The loaders take the records of a file or directory, as read by ``sources.extracts.read_records``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_overlap, col, count, lit, when
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.operators.frames import union_all
from crewledger.plans.profiles import profile_states
from crewledger.sinks.outputs import Output, checked, write_parquet
from crewledger.sources.archive import archived_files
from crewledger.sources.extracts import file_records, parse_records
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize, scratch_folder


class LoadResult(NamedTuple):
    """The two outputs of a load. Together they contain every input record exactly once."""

    accepted: Output
    quarantine: Output


def _load_archived_records(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    return file_records(
        archived_files(load_table(spark, data_dir, "extract_files"), folder)
    )


def convert_to_parquet(
    records: DataFrame, schema: StructType, output_path: str
) -> Output:
    """Parse all ``records`` and overwrite ``output_path`` with typed rows, keeping ``file_id``."""
    parsed = parse_records(records, schema).select("file_id", *schema.names)
    return checked(write_parquet(parsed, output_path))


def csv_employees_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employee CSV files with mixed quoting styles and column orders into one typed table."""
    records = _load_archived_records(spark, data_dir, "employees")
    output_path = scratch_folder(spark, "employees")
    return convert_to_parquet(
        records, schemas.EXTRACTS["employees"], output_path
    ).read()


def load_with_quarantine(
    records: DataFrame, schema: StructType, accepted_path: str, quarantine_path: str
) -> LoadResult:
    """Write valid records as typed rows and quarantine the rest with ``verdict`` and raw text.

    Invalid records never fail the load. The text is parsed once into an intermediate table that
    feeds both outputs, because reading Parquet twice is far cheaper than parsing CSV twice.
    """
    is_valid = col("verdict") == "ok"
    parsed = parse_records(records, schema).withColumn(
        "record", when(~is_valid, col("record"))
    )
    parsed = materialize(parsed, "parsed")
    accepted = parsed.filter(is_valid).select("file_id", "record_no", *schema.names)
    return LoadResult(
        checked(write_parquet(accepted, accepted_path)),
        checked(write_parquet(parsed.filter(~is_valid), quarantine_path)),
    )


def csv_assignments_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assignment CSV files, quarantining ragged and unparsable records with a reason."""
    schema = schemas.EXTRACTS["assignments"]
    accepted, quarantine = load_with_quarantine(
        _load_archived_records(spark, data_dir, "assignments"),
        schema,
        scratch_folder(spark, "assignments"),
        scratch_folder(spark, "quarantine"),
    )
    records = union_all(
        [accepted.read().withColumn("verdict", lit("ok")), quarantine.read()]
    )
    return records.select("file_id", "record_no", "verdict", *schema.names)


def quarantine_invalid_profiles(
    employees: DataFrame, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid profiles and count all rows by their ``profile_states``.

    The intermediate table retains the raw JSON only for invalid rows, so profiles are parsed once
    and valid ones are not copied.
    """
    states = ("json_state", "experience_state", "skills_state")
    is_invalid = arrays_overlap(
        array(*states), lit(["malformed", "not_object", "wrong_type"])
    )
    invalid_json = when(is_invalid, col("profilejson"))
    df = materialize(
        profile_states(employees).withColumn("profilejson", invalid_json), "states"
    )
    checked(write_parquet(df.filter(is_invalid), quarantine_path))
    return df.groupBy(*states).agg(count("*").alias("row_count"))


def profile_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles by parse state to explain null results, and quarantine the invalid rows."""
    employees = load_table(spark, data_dir, "employees")
    return quarantine_invalid_profiles(
        employees, scratch_folder(spark, "profile_quarantine")
    )
