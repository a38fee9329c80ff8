"""Data quality checks: row counts, profiles, foreign keys, duplicate ids, hours reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from crewledger.functions.basic import hash_if_long_text, is_string_field, sum_or_zero
from crewledger.operators.frames import (
    count_rows,
    literal_rows,
    union_with_source,
    union_all,
    filter_not_null,
)
from crewledger.operators.ordered import sample_per_group
from crewledger.plans.entities import distinct_employees
from crewledger.schemas import CORE_TABLES
from crewledger.sources.tables import load_table, load_tables

# The primary key column of each table that should have one row per id.
ID_COLUMNS = {"employees": "emp_id", "projects": "proj_id", "departments": "dept_id"}

# Each entry is (source table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("assignments", "proj_id", "projects"),
    ("assignments", "emp_id", "employees"),
    ("employees", "manager_id", "employees"),
    ("employees", "dept_id", "departments"),
    ("projects", "dept_id", "departments"),
)

BOOKING_OUTCOMES = ("null_project", "unknown_project", "matched", "multiplied")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each core table to verify a load."""
    tables = load_tables(spark, data_dir, *CORE_TABLES)
    return union_with_source(
        {name: count_rows(df) for name, df in tables.items()}, "table_name"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count and max string length per column.

    The table is unpivoted to one row per cell, with one value column per data type, so all columns
    share a single scan and equal values are aggregated before the shuffle.
    """
    slot_types = {
        f"slot_{i}": data_type
        for i, data_type in enumerate(
            dict.fromkeys(field.dataType for field in df.schema)
        )
    }

    def build_cell_struct(column_index: int, field: StructField) -> Column:
        value = hash_if_long_text(field)
        slot_values = (
            (value if field.dataType == slot_type else lit(None).cast(slot_type)).alias(
                slot
            )
            for slot, slot_type in slot_types.items()
        )
        length = (
            F.length(field.name) if is_string_field(field) else lit(None).cast("int")
        )
        return struct(
            lit(column_index).alias("column_no"),
            isnull(field.name).alias("is_null"),
            length.alias("length"),
            *slot_values,
        )

    cells = df.select(
        inline(array(*(build_cell_struct(*entry) for entry in enumerate(df.schema))))
    )
    all_columns = literal_rows(
        df.sparkSession, zip(range(len(df.schema))), "column_no int"
    )
    return (
        union_all([cells.groupBy(*cells.columns).count(), all_columns])
        .groupBy("column_no")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
        .select(lit(df.columns)[col("column_no")].alias("column_name"), "*")
        .drop("column_no")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and max string length for every core table column."""
    tables = load_tables(spark, data_dir, *CORE_TABLES)
    return union_with_source(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def find_missing_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned ids for each of ``FOREIGN_KEYS``, with the number of referencing rows."""

    def find_orphaned_keys(source: str, column: str, target: str) -> DataFrame:
        target_ids = (
            tables[target]
            .select(col(ID_COLUMNS[target]).alias("missing_id"))
            .distinct()
        )
        return (
            filter_not_null(tables[source], column)
            .groupBy(col(column).alias("missing_id"))
            .agg(count("*").alias("row_count"))
            .join(target_ids, "missing_id", "left_anti")
        )

    checks = {
        f"{source}.{column}": find_orphaned_keys(source, column, target)
        for source, column, target in FOREIGN_KEYS
    }
    return union_with_source(checks, "link_name")


def dangling_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values that are missing from the referenced table."""
    return find_missing_ids(load_tables(spark, data_dir, *CORE_TABLES))


def find_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return duplicate ids with their number of distinct versions and the columns that differ."""
    non_key_fields = [field for field in df.schema if field.name != id_col]

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    differing_cols = array_compact(
        array(*(name_if_differing(field.name) for field in non_key_fields))
    )
    return (
        filter_not_null(df, id_col)
        .groupBy(
            id_col,
            *(hash_if_long_text(field).alias(field.name) for field in non_key_fields),
        )
        .agg(count("*").alias("copies"))
        .groupBy(col(id_col).alias("key_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            differing_cols.alias("differing_columns"),
        )
        .filter(col("row_count") > 1)
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates from conflicting versions."""
    tables = load_tables(spark, data_dir, *ID_COLUMNS)
    audits = {
        name: find_duplicate_ids(df, ID_COLUMNS[name]) for name, df in tables.items()
    }
    return union_with_source(audits, "table_name")


def reconcile_hours(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Total the assignments, booked hours and reported hours for each of ``BOOKING_OUTCOMES``."""
    project_row_count = col("copies")
    outcome = (
        when(col("proj_id").isNull(), "null_project")
        .when(project_row_count.isNull(), "unknown_project")
        .when(project_row_count == 1, "matched")
        .otherwise("multiplied")
    )
    per_project = (
        assignments.groupBy("proj_id")
        .agg(
            count("*").alias("assignment_rows"),
            count_if(isnull("hours_per_week")).alias("null_hours_rows"),
            F.sum("hours_per_week").alias("booked_hours"),
        )
        .join(
            projects.groupBy("proj_id").agg(count("*").alias("copies")),
            "proj_id",
            "left",
        )
        .withColumns(
            {
                "outcome": outcome,
                "reported_hours": col("booked_hours") * project_row_count,
            }
        )
    )
    all_outcomes = literal_rows(
        projects.sparkSession, zip(BOOKING_OUTCOMES), "outcome string"
    )
    metric_cols = (
        "assignment_rows",
        "null_hours_rows",
        "booked_hours",
        "reported_hours",
    )
    return (
        union_all([per_project, all_outcomes])
        .groupBy("outcome")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )


def effort_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours the effort report drops for unknown projects or overcounts for duplicate ones."""
    return reconcile_hours(**load_tables(spark, data_dir, "projects", "assignments"))


def department_sample(
    employees: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` employees per department, rounded up. Vary ``seed`` to resample."""
    unique_employees = distinct_employees(employees, "dept_id")
    return sample_per_group(
        unique_employees, "dept_id", "emp_id", one_in, seed, size="dept_size"
    )


def employee_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of each department for manual review of the extracts."""
    return department_sample(load_table(spark, data_dir, "employees"))
