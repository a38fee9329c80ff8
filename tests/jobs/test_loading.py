"""Loads that set faulty rows aside. The faults are made up for the tests."""

from crewledger import schemas
from crewledger.jobs.loading import load_with_quarantine, quarantine_invalid_profiles
from crewledger.sources.extracts import read_records
from tests.support import assert_same_rows, table, parse_utc, write_file


def test_quarantine_stores_raw_records_with_metadata_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    csv_text = 'proj_id,assigned_at\n1,2024-01-01 10:00:00\n\n"2"\n3,2024-02-30 10:00:00\n4,,x\n'
    write_file(tmp_path / "in" / "file_id=7" / "a.csv", csv_text)
    records = read_records(spark, str(tmp_path / "in"))
    for _ in range(2):
        accepted, quarantine = load_with_quarantine(
            records,
            schemas.EXTRACTS["assignments"],
            str(tmp_path / "ok"),
            str(tmp_path / "bad"),
        )
    assert_same_rows(
        accepted.read(), [(7, 1, None, 1, None, parse_utc("2024-01-01 10:00"))]
    )
    assert_same_rows(
        quarantine.read().select(
            "file_id", "record_no", "verdict", "record", "proj_id"
        ),
        [
            (7, 2, "short", '"2"', 2),
            (7, 3, "bad_value", "3,2024-02-30 10:00:00", 3),
            (7, 4, "long", "4,,x", 4),
        ],
    )


def test_quarantines_only_invalid_profiles(spark, tmp_path):
    valid_profiles = [None, " ", "{}", '{"experience": null, "skills": []}']
    invalid_cases = [
        ("{", "malformed", None, None),
        ("[]", "not_object", None, None),
        ('{"experience": 1, "skills": "a"}', "object", "ok", "wrong_type"),
    ]
    profiles = [*valid_profiles, *(row[0] for row in invalid_cases)]
    employees_df = table(
        spark, "employees", [{"emp_id": 1, "profilejson": text} for text in profiles]
    )
    counts_df = quarantine_invalid_profiles(employees_df, str(tmp_path))
    assert sum(row.row_count for row in counts_df.collect()) == len(profiles)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(1, *row) for row in invalid_cases]
    )
