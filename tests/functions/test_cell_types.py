"""Tests for strict parsing and type inference of CSV cells."""

import datetime

import pytest
from pyspark.sql.functions import bit_and, col, explode, split

from crewledger.functions.cell_types import (
    compatible_type_mask,
    narrowest_type,
    parse_cell,
)
from tests.support import (
    configured,
    evaluate_expression,
    create_df,
    collect_rows,
    parse_utc,
)

VALID_VALUES = {
    "bigint": {"7": 7, "+007": 7, "-9223372036854775808": -(2**63)},
    "double": {"7": 7.0, "-7.50": -7.5},
    "date": {"2024-02-29": datetime.date(2024, 2, 29)},
    "timestamp": {"2024-03-10 02:30:00": parse_utc("2024-03-10 02:30")},
    "string": {" a ": " a "},
}
INVALID_VALUES = {
    "bigint": [" 7", "7\n", "7.0", "1e3", "9223372036854775808", "-", "٧"],
    "double": ["7.", ".5", "1e3", "NaN", "Infinity", "7d", "7,5"],
    "date": ["2025-02-29", "2024-1-1", "2024", "2024-01-01 00:00:00", "0000-01-01"],
    "timestamp": ["2024-03-10", "2024-03-10T02:30:00", "2024-03-10 24:00:00"],
    "string": [],
}


@pytest.mark.parametrize("type_name", VALID_VALUES)
def test_parse_cell_requires_exact_format(spark, subject, type_name):
    expected = VALID_VALUES[type_name] | dict.fromkeys(
        [*INVALID_VALUES[type_name], "", None]
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_expression(spark, expected, parse_cell(subject, type_name))
            == expected
        )


def test_infers_narrowest_common_type(spark):
    expected = {
        "1|-2147483648|": "int",
        "1|2147483648": "bigint",
        "1|9223372036854775808": "double",
        "1|2.5": "double",
        "2024-01-01": "date",
        "2024-01-01|2024-01-01 10:00:00": "timestamp",
        "2024-01-01|1": "string",
        "1| 2": "string",
        "|": "string",
    }
    result_df = (
        create_df(spark, zip(expected), "cells string")
        .withColumn("cell", explode(split("cells", r"\|")))
        .groupBy("cells")
        .agg(narrowest_type(bit_and(compatible_type_mask(col("cell")))))
    )
    assert dict(collect_rows(result_df)) == expected
