"""Size thresholds that select between two exact execution strategies.

Each is read from the Spark session (``--conf spark.crewledger.hotKeyRows=1000000``). They affect
how work is distributed across tasks, never the results.
"""

import contextlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crewledger.errors import ConfigurationError


@contextlib.contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the Spark config keys that the session has not set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Limit:
    """A positive integer setting with a default."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        text = spark.conf.get(self.key, str(self.default))
        if not text.isdecimal() or int(text) < 1:
            raise ConfigurationError(
                f"{self.key} must be a positive whole number, not {text!r}"
            )
        return int(text)


# A join or window key with this many rows is treated as a hot key and split across tasks.
HOT_KEY_ROWS = Limit("spark.crewledger.hotKeyRows", 50_000)

# An employee's project or skill list longer than this is split into blocks before generating pairs.
LONG_LIST_ITEMS = Limit("spark.crewledger.longListItems", 256)

# A lookup table with a known row count is broadcast up to this size and shuffled above it.
BROADCAST_ROWS = Limit("spark.crewledger.broadcastRows", 200_000)

# Rows that fan out after a shuffle are partitioned so that each task outputs about this many.
EXPANDED_ROWS = Limit("spark.crewledger.expandedRows", 2_000_000)

# A CSV extract larger than this is read by several tasks.
WHOLE_FILE_BYTES = Limit("spark.crewledger.wholeFileBytes", 16 * 1024 * 1024)
