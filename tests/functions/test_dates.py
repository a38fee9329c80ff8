"""Tests for truncating timestamps to UTC calendar periods."""

from datetime import date

import pytest

from crewledger.functions.dates import month_start, utc_date, utc_midnight, week_start
from tests.support import configured, create_df, collect_rows, parse_utc


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_date_truncation_ignores_session_time_zone(spark, zone):
    timestamps = [
        parse_utc("2024-03-31 23:59:59.999999"),
        parse_utc("2024-04-01"),
        parse_utc("1969-12-31 12:00"),
        None,
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        periods = create_df(spark, zip(timestamps), "at timestamp").select(
            month_start("at"), week_start("at"), utc_midnight(utc_date("at"))
        )
        assert collect_rows(periods) == [
            (date(2024, 3, 1), date(2024, 3, 25), parse_utc("2024-03-31")),
            (date(2024, 4, 1), date(2024, 4, 1), parse_utc("2024-04-01")),
            (date(1969, 12, 1), date(1969, 12, 29), parse_utc("1969-12-31")),
            (None, None, None),
        ]
