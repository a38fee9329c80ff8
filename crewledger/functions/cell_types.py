"""Strict parsing and type inference for CSV cells.

A plain cast would accept padding, exponents and partial dates, masking data quality issues.
A cell is valid only if it exactly matches the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# Value formats used in the extracts.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Maps each type, narrowest first, to all the types that can represent its values.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_COMPATIBLE_TYPES)}


def parse_cell(cell: Column, type_name: str) -> Column:
    """Parse a cell as ``type_name``, returning null if it is empty or invalid.

    Timestamps are parsed as UTC. Types without a format pattern fall back to Spark's cast.
    """
    if type_name not in _TYPE_PATTERNS:
        return when(cell != "", cell.try_cast(type_name))
    text = concat(cell, lit("Z")) if type_name == "timestamp" else cell
    return when(
        cell.rlike(rf"^{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with the cell, or null if it is empty.

    Aggregating the masks with ``bit_and`` gives the types compatible with every cell.
    """
    mask = when(cell.isNull() | (cell == ""), None)
    for name, target_types in _COMPATIBLE_TYPES.items():
        mask = mask.when(
            _is_parsable_as(cell, name),
            sum(_TYPE_BITS[target] for target in target_types),
        )
    return mask.otherwise(0)


def _is_parsable_as(cell: Column, type_name: str) -> Column:
    if type_name == "int":
        # Use a range check: most ids overflow an int, and each failed cast incurs a JVM exception.
        return parse_cell(cell, "bigint").between(-(2**31), 2**31 - 1)
    return parse_cell(cell, type_name).isNotNull()


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask``, defaulting to ``string``."""
    candidates = (
        when(mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))
