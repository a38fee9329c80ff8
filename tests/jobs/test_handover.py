"""Tests for reading an export back with schema inference."""

from datetime import date

from crewledger.jobs.handover import export_and_compare
from tests.support import assert_same_rows, create_df, parse_utc


def test_distinguishes_type_drift_from_value_corruption(spark, tmp_path):
    columns = {
        "small_id bigint": (1, 2, None),
        "large_id bigint": (1, 5_000_000_000, None),
        "phone string": ("007", "12", None),
        "note string": ("", "a", None),
        "name string": (' a,"b"\n', "c", None),
        "hired date": (date(2024, 2, 29), None, None),
        "booked timestamp": (parse_utc("2024-01-01 10:00:00.000001"), None, None),
        "unused int": (None, None, None),
    }
    df = create_df(spark, zip(*columns.values()), ", ".join(columns))
    assert_same_rows(
        export_and_compare(df, str(tmp_path)),
        [
            ("small_id", "bigint", "int", 2, 0, True),
            ("large_id", "bigint", "bigint", 2, 0, True),
            ("phone", "string", "int", 2, 0, False),
            ("note", "string", "string", 2, 1, False),
            ("name", "string", "string", 2, 0, True),
            ("hired", "date", "date", 1, 0, True),
            ("booked", "timestamp", "timestamp", 1, 0, True),
            ("unused", "int", "string", 0, 0, True),
        ],
    )
