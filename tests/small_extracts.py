"""Four small CSV extracts with one row per edge case, and hand-calculated expected results.

The employees, phone numbers and malformed profiles are synthetic test data.
"""

import pathlib

from tests.csv_writer import csv_file
from tests.support import write_file

EXTRACTS = {
    "projects": [
        ("proj_id", "proj_name"),
        *enumerate(["Apollo", "Borealis", "Cassini", "Dune", "Echo"], start=1),
        (None, "Nameless"),
    ],
    "assignments": [
        ("emp_id", "proj_id", "hours_per_week"),
        (1, 1, 10),
        (2, 1, 20),
        (1, 2, None),
        (3, None, 7),
        (4, 9, 1),
        (2, 4, 5),
        (3, 5, 5),
    ],
    "employees": [
        ("emp_id", "full_name", "phone_numbers", "profilejson"),
        (1, "Ann", "555-1|555-2", '{"experience": 5, "skills": ["sql","spark"]}'),
        (2, "Bob", None, None),
        (3, "Cid", "555-3", '{"experience": "7", "skills": ["x"]}'),
        (4, "Dee", "555-4|", '{"experience": 5.5}'),
        (5, "Eve", "555-5||555-6", "not json"),
        (6, "Fay", "|555-7", '{"Experience": 9, "skills": "one"}'),
    ],
    "departments": [("dept_id", "dept_name"), (1, "Research"), (2, "Ops")],
}

EXPECTED_EFFORT = [
    (1, "Apollo", 30),
    (4, "Dune", 5),
    (5, "Echo", 5),
    (2, "Borealis", None),
]

# Columns: emp_id, profile_parsed, experience, skills.
EXPECTED_PARSED_PROFILES = [
    (1, (5, ["sql", "spark"]), 5, ["sql", "spark"]),
    (2, None, None, None),
    (3, (None, ["x"]), None, ["x"]),
    *((emp_id, (None, None), None, None) for emp_id in (4, 5, 6)),
]

# Columns: emp_id, phone_array, experience_years.
EXPECTED_PHONES_AND_EXPERIENCE = [
    (1, ["555-1", "555-2"], "5"),
    (2, None, None),
    (3, ["555-3"], "7"),
    (4, ["555-4", ""], "5.5"),
    (5, ["555-5", "", "555-6"], None),
    (6, ["", "555-7"], None),
]


def write_extracts(
    base_dir: pathlib.Path, quoting: str = "backslash"
) -> dict[str, str]:
    """Write each extract to its own subdirectory and return the file paths by extract name."""
    return {
        name: write_file(base_dir / name / "export.csv", csv_file(records, quoting))
        for name, records in EXTRACTS.items()
    }
