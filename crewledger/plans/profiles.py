"""Transformations that split employee phone lists and parse JSON profiles.

These keep every row of ``employees``, including duplicates and null ids. Only the profile key
counts require a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    inline,
    lit,
    map_entries,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from crewledger import schemas
from crewledger.functions import json_text, people
from crewledger.functions.basic import prevent_filter_pushdown, sum_or_zero
from crewledger.sources.tables import load_table
from crewledger.workspace import materialize

PREVIEW_ROWS = 10

PROFILE_PATHS = {
    "degree": ("education", "degree"),
    "first_skill": ("skills", 0),
    "remote": ("remote",),
    "languages": ("languages",),
}

_CERTIFICATIONS = StructType().add("certifications", ArrayType(StringType()))
_CERTIFICATION = StructType().add("name", StringType()).add("year", IntegerType())


def with_phone_array(employees: DataFrame) -> DataFrame:
    """Add ``phone_array`` by splitting ``phone_numbers``, preserving the original formatting."""
    return employees.withColumn("phone_array", people.phone_array())


def with_parsed_profile(
    employees: DataFrame, schema: StructType = schemas.PROFILE
) -> DataFrame:
    """Parse the profile into the ``profile_parsed`` struct and add each field as a column."""
    parsed = employees.withColumn("profile_parsed", people.parse_profile(schema))
    return parsed.withColumns(
        {name: col("profile_parsed")[name] for name in schema.names}
    )


def with_phones_and_experience(employees: DataFrame) -> DataFrame:
    """Add ``phone_array`` and ``experience_years``, the experience extracted as a string."""
    return with_phone_array(employees).withColumn(
        "experience_years", people.extract_experience_text()
    )


def employee_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary employees with split phone lists and raw, untruncated profiles."""
    preview = load_table(spark, data_dir, "employees").limit(PREVIEW_ROWS)
    return with_phone_array(preview).select(
        "emp_id", "full_name", "phone_array", "profilejson"
    )


def find_experience_mismatches(employees: DataFrame) -> DataFrame:
    """Find rows whose typed ``experience``, cast to a string, differs from ``experience_years``."""
    experience_values = struct(
        people.parse_profile_fields("experience")["experience"].alias("experience"),
        people.extract_experience_text().alias("experience_years"),
    )
    return (
        employees.withColumn("readings", prevent_filter_pushdown(experience_values))
        .select("emp_id", "readings.*")
        .filter(~col("experience").cast("string").eqNullSafe(col("experience_years")))
    )


def experience_reading_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees whose experience differs between the typed and string outputs."""
    return find_experience_mismatches(load_table(spark, data_dir, "employees"))


def profile_values(
    employees: DataFrame, paths: Mapping[str, Sequence[str | int]]
) -> DataFrame:
    """Select ``emp_id`` and one string column per named JSON path of keys and array indexes."""
    profile = col("profilejson")
    values = (
        json_text.extract_json_path(profile, *path).alias(name)
        for name, path in paths.items()
    )
    return employees.select("emp_id", *values)


def profile_path_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract degree, first skill, remote flag and languages as strings, without a schema."""
    return profile_values(load_table(spark, data_dir, "employees"), PROFILE_PATHS)


def certifications(employees: DataFrame) -> DataFrame:
    """Return one row per certification, parsing each separately to isolate malformed entries."""
    entries = people.parse_profile(_CERTIFICATIONS)["certifications"]
    return (
        employees.select("emp_id", posexplode(entries).alias("at", "entry"))
        .withColumn("entry", json_text.parse_object(col("entry"), _CERTIFICATION))
        .select(
            "emp_id",
            (col("at") + 1).alias("entry_no"),
            col("entry.name").alias("cert_name"),
            col("entry.year").alias("cert_year"),
        )
    )


def profile_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the certifications nested in the profiles into a table."""
    return certifications(load_table(spark, data_dir, "employees"))


def count_profile_keys(employees: DataFrame) -> DataFrame:
    """Count profiles by top-level key and value type, with their share of all JSON objects."""
    members = map_entries(json_text.member_types(col("profilejson")))
    # Append a null sentinel entry to every object to get the total count in the same pass.
    counts = (
        employees.select(
            inline(array_append(members, None)).alias("json_key", "value_type")
        )
        .groupBy("json_key", "value_type")
        .agg(count("*").alias("row_count"))
    )
    counts = materialize(counts, "census")
    is_total = col("json_key").isNull()
    object_count = counts.filter(is_total).agg(sum_or_zero("row_count")).first()[0]
    share = try_divide("row_count", lit(object_count))
    return counts.filter(~is_total).withColumn("share_of_objects", share)


def profile_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types found in the profiles, to help adjust the declared schema."""
    return count_profile_keys(load_table(spark, data_dir, "employees"))


def profile_states(employees: DataFrame) -> DataFrame:
    """Classify the parse status of each profile and its declared fields.

    ``json_state`` is ``missing``, ``malformed``, ``not_object`` or ``object``. For objects,
    ``experience_state`` and ``skills_state`` are ``absent``, ``null``, ``ok`` or ``wrong_type``.
    """
    text = col("profilejson")
    types = col("member_types")
    json_state = (
        when(types.isNotNull(), "object")
        .when(text.isNull() | ~text.rlike(r"\S"), "missing")
        .when(json_text.is_json(text), "not_object")
        .otherwise("malformed")
    )

    def get_state(name: str) -> Column:
        return (
            when(types.isNull(), None)
            .when(types[name].isNull(), "absent")
            .when(types[name] == "null", "null")
            .when(col(name).isNotNull(), "ok")
            .otherwise("wrong_type")
            .alias(f"{name}_state")
        )

    return (
        with_parsed_profile(employees)
        .withColumn("member_types", json_text.member_types(text))
        .select(
            "emp_id",
            text,
            json_state.alias("json_state"),
            *map(get_state, schemas.PROFILE.names),
        )
    )
