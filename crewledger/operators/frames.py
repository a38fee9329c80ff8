"""Helpers to create, count, union and split DataFrames."""

import functools
import itertools
import json
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import ArrayType, StructType, TimestampType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker.

    Rows shorter than the schema are padded with nulls.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame from ``schema``. Column names may contain special characters."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(functools.reduce(operator.and_, map(isnotnull, columns)))


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame, including duplicates and all-null rows."""
    return df.agg(count("*").alias(alias))


def split_by_bounds(
    df: DataFrame, column: str, bounds: Sequence[Column]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``column``, starting a new range at each bound.

    Every row belongs to exactly one split. Nulls go to the first.
    """
    if not bounds:
        return [df]
    value = col(column)
    inner_ranges = (
        (value >= low) & (value < high) for low, high in itertools.pairwise(bounds)
    )
    ranges = [value.isNull() | (value < bounds[0]), *inner_ranges, value >= bounds[-1]]
    return [df.filter(condition) for condition in ranges]


def split_by_quantiles(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split ``df`` into at most ``parts`` ranges by quantiles of a numeric or timestamp column."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_value = unix_micros(column) if is_timestamp else col(column)
    probabilities = [part / parts for part in range(parts)]
    quantiles = (
        df.agg(percentile_approx(numeric_value, probabilities, 100 * parts)).first()[0]
        or []
    )
    bounds = [lit(quantile) for quantile in quantiles[1:]]
    return split_by_bounds(
        df, column, list(map(timestamp_micros, bounds)) if is_timestamp else bounds
    )
