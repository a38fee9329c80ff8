"""Order-dependent operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crewledger.operators.frames import literal_rows
from crewledger.operators.skew import HotKeys
from crewledger.workspace import materialize

# Sampling splits each group into 2**12 hash buckets that are sorted independently.
_HASH_BUCKET_BITS = 12


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` below 1,000 Spark also applies the limit before the shuffle, so each task emits at
    most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task keeps only its top ``k``."""
    rank = F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str, running_total_col: str
) -> tuple[DataFrame, int | float]:
    """Add each row's global rank as ``place`` and the running total of ``amount_col``.

    ``order_by`` must have no ties and ``amount_col`` no nulls. Also returns the grand total.

    Rows are range-partitioned, then ranked and summed in parallel, with each partition offset by
    the totals of the preceding ones. Only one summary row per partition is collected. Range
    boundaries come from a sample, so the partitions are materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_totals = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.sum(amount_col).alias("_sum")
    )
    offsets, row_offset, total = [], 0, 0
    for partition_id, count, subtotal in sorted(partition_totals.collect()):
        offsets.append((partition_id, row_offset, total))
        row_offset = row_offset + count
        total = total + subtotal
    offsets_df = literal_rows(
        df.sparkSession, offsets, partition_totals.schema.simpleString()
    )

    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = partitioned.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows") + F.count("*").over(running_window)).alias("place"),
        (col("_sum") + F.sum(amount_col).over(running_window)).alias(running_total_col),
    )
    return ranked, total


def with_previous(
    df: DataFrame,
    key_col: str,
    position: Column,
    value: Column,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` at an earlier position for the same key.

    ``position`` is an integer. A row with a value must be the only row for its key and position.
    With updates and events in one DataFrame, this is an as-of join.

    If any key is hot, rows are range-partitioned into evenly sized slices by key and position,
    regardless of skew. The value carried into each slice is computed from one row per slice.
    """
    prepared = df.withColumns({"_position": position, "_value": value})

    def previous_non_null(
        column: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if not hot_keys:
        return prepared.select(
            *df.columns,
            previous_non_null("_value", [key_col], "_position").alias(output_col),
        )

    partitioned = prepared.repartitionByRange(
        key_col, "_position", xxhash64(*df.columns)
    )
    # Wrapping the key in a struct makes the join null-safe.
    slice_key = struct(col(key_col).alias("key"), spark_partition_id().alias("number"))
    sliced = materialize(partitioned.withColumn("_slice", slice_key), "slices")
    value_position = when(col("_value").isNotNull(), col("_position"))
    carried_forward = (
        sliced.groupBy("_slice")
        .agg(max_by("_value", value_position).alias("_closing"))
        .withColumn(
            "_inherited", previous_non_null("_closing", ["_slice.key"], "_slice.number")
        )
        .filter(col("_inherited").isNotNull())
    )
    return (
        sliced.withColumn(
            "_nearby", previous_non_null("_value", ["_slice"], "_position")
        )
        .join(carried_forward, "_slice", "left")
        .select(*df.columns, coalesce("_nearby", "_inherited").alias(output_col))
    )


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, one_in: int, seed: int, size: str
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per group, rounded up, and add the group's ``size``.

    The rows with the lowest seeded hashes of the unique ``id_col`` are selected, so the sample is
    deterministic and independent of input order. Row counts per hash bucket identify the buckets
    that contribute to the sample; only those are sorted, each independently.
    """
    row_hash = xxhash64(lit(seed), id_col)
    # Wrapping the group key in a struct makes the join null-safe.
    bucketed = df.withColumns(
        {
            "_group": struct(group_col),
            "_range": shiftright(row_hash, 64 - _HASH_BUCKET_BITS),
        }
    )
    group_window = Window.partitionBy("_group")
    selected_buckets = (
        bucketed.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows"),
        )
        .withColumn(size, F.sum("_rows").over(group_window))
        .filter(col("_before") * one_in < col(size))
    )
    bucket_window = Window.partitionBy("_group", "_range").orderBy(row_hash, id_col)
    return (
        bucketed.join(selected_buckets, ["_group", "_range"])
        .withColumn("_before", col("_before") + F.row_number().over(bucket_window) - 1)
        .filter(col("_before") * one_in < col(size))
        .select(*df.columns, size)
    )
