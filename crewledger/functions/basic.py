"""Common column expressions shared across reports."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sha2,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField

_DIGEST_LENGTH = 64


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def split_literal(text: Column | str, delimiter: str) -> Column:
    """Split ``text`` on a literal ``delimiter``, preserving empty strings."""
    return split(text, re.escape(delimiter))


def is_string_field(field: StructField) -> bool:
    """Return whether the field has a string type."""
    return isinstance(field.dataType, StringType)


def hash_if_long_text(field: StructField) -> Column:
    """Return the column with long strings replaced by their 64-character SHA-256 digest.

    Shuffling the digest instead of the full value is sufficient to count or compare versions.
    """
    column = col(field.name)
    if not is_string_field(field):
        return column
    return when(octet_length(column) < _DIGEST_LENGTH, column).otherwise(
        sha2(column, 256)
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once however often it is used."""
    return transform(array(expr), func)[0]


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive ``expr`` so that it is evaluated before any downstream filter on it.

    Spark pushes a filter below a projection by inlining the column's expression into the
    predicate. It never pushes a filter on an exploded column below the ``explode``.
    """
    return explode(array(expr))
