"""Helpers for building test inputs and comparing results."""

import collections
import contextlib
import datetime
import pathlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger import schemas, settings

Record = Sequence | Mapping

# Thresholds low enough that a few rows trigger the large-input code paths.
TINY_LIMITS = {
    settings.HOT_KEY_ROWS.key: 4,
    settings.LONG_LIST_ITEMS.key: 3,
    settings.BROADCAST_ROWS.key: 1,
    settings.WHOLE_FILE_BYTES.key: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def _to_arrow(records: Iterable[Record], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(records, schema), schema)


def table(spark: SparkSession, table_name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the schema of the given table."""
    return create_df(spark, records, schemas.TABLES[table_name])


def write_file(path: pathlib.Path, text: str) -> str:
    """Write ``text``, preserving its line endings, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_tables(folder: pathlib.Path, **tables: Iterable[Record]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            _to_arrow(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _normalize_value(value):
    if isinstance(value, Mapping):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, tuple):
        return tuple(_normalize_value(field) for field in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=datetime.UTC)
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC)
    return value


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving order and normalizing timestamps to UTC."""
    return _arrow_to_tuples(df.toArrow())


def evaluate_expression(
    spark: SparkSession, inputs: Iterable[str | None], expression: Column
) -> dict:
    """Evaluate ``expression`` with ``inputs`` as column ``subject``; return ``{input: result}``."""
    return dict(
        collect_rows(
            create_df(spark, zip(inputs), "subject string").select(
                "subject", expression
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""

    def group_by_non_float_values(
        rows: Iterable[tuple],
    ) -> dict[str, list[list[float]]]:
        groups = collections.defaultdict(list)
        for row in map(_normalize_value, rows):
            group_key = [... if isinstance(value, float) else value for value in row]
            groups[repr(group_key)].append(
                [value for value in row if isinstance(value, float)]
            )
        return groups

    actual_groups = group_by_non_float_values(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_groups = group_by_non_float_values(expected)
    mismatched_keys = [
        key
        for key in actual_groups.keys() | expected_groups.keys()
        if len(actual_groups[key]) != len(expected_groups[key])
    ]
    assert not mismatched_keys, "\n".join(
        f"found {len(actual_groups[key])}, expected {len(expected_groups[key])}: {key:.400}"
        for key in sorted(mismatched_keys)[:10]
    )
    for key, expected_floats in expected_groups.items():
        for left, right in zip(sorted(actual_groups[key]), sorted(expected_floats)):
            assert left == right or left == pytest.approx(
                right, rel=1e-9
            ), f"{key}: {left} != {right}"


def run_in_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = pathlib.Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement).to_arrow_table()
    return result.column_names, _arrow_to_tuples(result)


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``statement``."""
    expected_columns, expected_rows = run_in_duckdb(statement, data_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


@contextlib.contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
