"""Hot key detection and skew mitigation.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. Joins
do: adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
which is not the case when one has just been grouped by the join key, as in most reports here.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crewledger import settings
from crewledger.filesystem import is_input_smaller_than
from crewledger.operators.frames import literal_rows
from crewledger.workspace import materialize

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Larger hot key tables are materialized and shuffled rather than inlined in the query plan.
_MAX_INLINE_KEYS = 1_000

_SALTS_PER_PARTITION = 4
_SCAN_TASK_BYTES = 128 * 1024 * 1024
_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(
    df: DataFrame, expanded_row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition by ``key_cols``, sizing partitions for ``expanded_row_count`` output rows.

    Spark sizes tasks by input bytes, which does not account for the rows they will generate.
    """
    num_partitions = math.ceil(
        expanded_row_count / settings.EXPANDED_ROWS.value(df.sparkSession)
    )
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key_cols
    )


def _hash_salt(df: DataFrame, num_salts: Column) -> Column:
    return pmod(xxhash64(*df.columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


@dataclass(frozen=True)
class HotKeys:
    """A table of the keys with too many rows for one task, and the number of salts for each."""

    table: DataFrame | None = None
    is_short: bool = True

    def __bool__(self) -> bool:
        return self.table is not None

    def with_parts(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Add the salt count ``_parts``, which is 1 unless the row's key is hot."""
        hashed = df.withColumn(_HASH, xxhash64(*key_cols))
        if self.is_short:
            joined = hashed.join(broadcast(self.table), _HASH, "left")
        else:
            # This join is itself skewed, so replicate each entry once per shuffle partition.
            num_salts = lit(shuffle_partitions(df))
            joined = hashed.withColumn(_SALT, _hash_salt(df, num_salts)).join(
                self.table.withColumn(_SALT, _explode_salts(num_salts)),
                [_HASH, _SALT],
                "left",
            )
        return joined.select(*df.columns, coalesce(_PARTS, lit(1)).alias(_PARTS))


def find_hot_keys(
    df: DataFrame, *key_cols: str, row_count: int | None = None
) -> HotKeys:
    """Estimate from a sample which values of ``key_cols``, including null, are hot.

    The estimate only affects partitioning, so sampling error cannot change query results.
    Triggers a Spark job unless ``row_count`` is too low for any key to be hot.
    """
    spark = df.sparkSession
    hot_threshold = settings.HOT_KEY_ROWS.value(spark)
    if row_count is not None and row_count < hot_threshold:
        return HotKeys()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    estimated_tasks = count("*") / (hot_threshold * fraction)
    num_salts = _SALTS_PER_PARTITION * least(
        floor(estimated_tasks), lit(shuffle_partitions(df))
    )
    hot_keys_df = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key_cols).alias(_HASH))
        .agg(num_salts.cast("int").alias(_PARTS))
        .filter(col(_PARTS) > 0)
    )
    collected_keys = hot_keys_df.orderBy(_HASH).take(_MAX_INLINE_KEYS + 1)
    if len(collected_keys) > _MAX_INLINE_KEYS:
        return HotKeys(materialize(hot_keys_df, "hot-keys"), is_short=False)
    return HotKeys(
        literal_rows(spark, collected_keys, hot_keys_df.schema.simpleString())
        if collected_keys
        else None
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting the keys that are skewed in ``left``.

    Hot key rows are salted with a hash of their content, so task retries are deterministic. The
    matching rows of ``right`` are replicated once per salt; other keys are not replicated.
    Identical rows get the same salt, so ``left`` should be aggregated first. Pass ``hot`` if the
    hot keys can be found more cheaply than by computing ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies made of the right side")
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = find_hot_keys(left, *join_keys)
    if not hot:
        return left.join(right, join_keys, how)
    # Equal values of different types hash differently.
    cast_keys = [
        col(name).try_cast(left.schema[name].dataType.simpleString())
        for name in join_keys
    ]
    salted = hot.with_parts(left, *join_keys).withColumn(
        _SALT, _hash_salt(left, col(_PARTS))
    )
    replicated = hot.with_parts(right, *cast_keys).withColumn(
        _SALT, _explode_salts(col(_PARTS))
    )
    return (
        salted.drop(_PARTS)
        .join(replicated.drop(_PARTS), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def adaptive_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, but leave skew to adaptive execution and skip sampling.

    A redundant second join key forces a shuffle directly before the join on both sides. This may
    cost ``right`` an extra shuffle, so it works best when that side is aggregated to narrow rows.
    """
    keyed_left, keyed_right = (
        side.withColumn("_no_key", isnull(on)) for side in (left, right)
    )
    return keyed_left.join(keyed_right, [on, "_no_key"], how).drop("_no_key")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast join if it is small and salting otherwise."""
    if lookup_row_count <= settings.BROADCAST_ROWS.value(df.sparkSession):
        return df.join(broadcast(lookup), on if isinstance(on, str) else list(on), how)
    return salted_join(df, lookup, on, how)


def repartition_small_input(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input evenly by ``key_cols`` before expensive per-row work.

    A small input has at most one task per core, so the largest becomes a straggler. Larger inputs
    balance naturally and are not shuffled. Neither are streams, whose size is unknown.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = not df.isStreaming and is_input_smaller_than(
        df, cores * _SCAN_TASK_BYTES
    )
    return df.repartition(cores, *key_cols) if is_small else df
