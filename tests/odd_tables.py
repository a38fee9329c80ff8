"""Generate small test tables with far more data quality issues than real extracts.

All names, phone numbers and malformed profiles are synthetic. The data has nulls in every nullable
column, duplicate rows and IDs, and orphaned foreign keys. Keys are skewed: one employee and one
project each account for about a third of the rows.
"""

import datetime
import json
import random

from crewledger import schemas
from tests.csv_writer import csv_file
from tests.support import parse_utc

_FIRST_ID = 5_000_000_000
_NAMES = (
    "Ann Lee",
    "Lee, Ann",
    ' Bo "B" Ek ',
    "back\\slash",
    "two\nlines",
    "two\r\nlines",
    "Zoë",
    "Zoe\u0308",
    "かな \U0001f600",
    "#1",
    "",
)
_PHONES = (
    "+999-001",
    "999 001",
    "(0) 42",
    "042",
    "",
    " 7 ",
    "ask",
    "555-0100",
    "8",
    "9",
    "10",
)
_SKILLS = (
    "sql",
    " SQL ",
    "python",
    "Python",
    "etl",
    "r",
    "café",
    "cafe",
    "",
    None,
    7,
    ["x"],
)
_MALFORMED_PROFILES = (
    "",
    " \n",
    "no profile given",
    '{"experience": 5, "skills": ["sql", "pyt',
    '["sql", "python"]',
    "12",
    "{}",
    "{'experience': 7, 'skills': ['sql', 'python']}",
    '{"experience": 1, "experience": 12}',
    '{"Experience": 3, "skills": "sql"}',
    '{"experience": null,\n "skills": null}',
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, choices, max_count: int) -> list:
        return self.random.choices(choices, k=self.random.randint(0, max_count))

    def skewed_id(self, max_id: int) -> int:
        return self.pick(
            1, self.random.randint(1, max_id), self.random.randint(1, max_id)
        )

    def instant(self) -> datetime.datetime:
        month_boundary = parse_utc(
            self.pick("2024-01-01", "2024-03-01", "2025-07-01", "2025-10-01")
        )
        return month_boundary + datetime.timedelta(
            hours=self.pick(-1, 0, 0, 1, 48, 49, 800)
        )

    def with_nulls(self, **row) -> dict:
        return {
            name: None if self.random.random() < 0.1 else value
            for name, value in row.items()
        }

    def rows(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 8)

    def profile(self) -> str:
        if self.random.random() < 0.25:
            return self.pick(*_MALFORMED_PROFILES)
        certification = {
            "name": self.pick("first aid", 5, None),
            "year": self.pick(2020, "x", 1.5),
        }
        optional_fields = {
            "remote": self.pick(True, None),
            "education": self.pick({"degree": "master"}, "none"),
            "certifications": self.pick([certification, {}], [], "none"),
        }
        profile = {
            "experience": self.pick(-1, 0, 4, 5, 9, 10, 30, "6", 5.5, 3_000_000_000),
            "skills": self.some(_SKILLS, 8),
        }
        return json.dumps(profile | dict(self.some(list(optional_fields.items()), 2)))

    def department(self) -> dict:
        name = self.pick(*_NAMES)
        site = self.pick("north", "south")
        return self.with_nulls(dept_id=self.skewed_id(5), dept_name=name, site=site)

    def project(self) -> dict:
        name = self.pick(*_NAMES)
        proj_id = self.skewed_id(30)
        return self.with_nulls(
            proj_id=proj_id, proj_name=name, dept_id=self.skewed_id(7)
        )

    def employee(self) -> dict:
        return self.with_nulls(
            emp_id=_FIRST_ID + self.skewed_id(60),
            full_name=self.pick(*_NAMES),
            phone_numbers="|".join(
                self.some(_PHONES + tuple(map(str, range(100, 200))), 3)
            ),
            profilejson=self.profile(),
            dept_id=self.skewed_id(7),
            manager_id=_FIRST_ID + self.random.randint(1, 60),
            hire_date=self.instant().date(),
        )

    def assignment(self) -> dict:
        return self.with_nulls(
            emp_id=_FIRST_ID + self.skewed_id(70),
            proj_id=self.skewed_id(25),
            hours_per_week=self.pick(-5, 0, 1, 5, 5, 10, 20, 40, 2_000_000_000),
            assigned_at=self.instant(),
            exported_at=self.instant(),
        )

    def update(self) -> dict:
        row = self.employee()
        op = self.pick("upsert", "upsert", "delete")
        values = {"emp_id": row["emp_id"]} if op == "delete" else row
        update_id = self.random.getrandbits(40)
        return values | {"update_id": update_id, "op": op, "changed_at": self.instant()}

    def csv_text(self, folder: str, quoting: str) -> str:
        row_factory = getattr(self, folder.removesuffix("s"))
        columns = schemas.EXTRACTS[folder].names
        header = self.pick(
            columns, columns, columns[::-1], columns[1:], [*columns, "note"]
        )
        records = [header]
        for row in self.rows(row_factory, self.pick(0, 8, 16)):
            cells = [self.cell(row.get(name)) for name in header]
            records.append(self.pick(*[cells] * 8, cells[:-1], [*cells, "surplus"], []))
        text = csv_file(records, quoting, self.pick("\n", "\r\n"))
        return self.pick(text, text.rstrip("\r\n"))

    def cell(self, value):
        if isinstance(value, datetime.datetime):
            value = f"{value:%Y-%m-%d %H:%M:%S}"
        return self.pick(*[value] * 20, "n/a", "7.5", "2025-02-30", " 3")

    def extract_files(self) -> list[dict]:
        files = []
        for folder in schemas.CORE_TABLES * 6:
            quoting = self.pick("doubled", "doubled", "backslash", None, "other")
            text = self.csv_text(folder, quoting)
            files.append({"folder": folder, "quoting": quoting, "csv_text": text})
        files += [
            *files[:4],
            files[2] | {"csv_text": ""},
            files[1] | {"folder": "Assignments"},
        ]
        return [
            file
            | {
                "file_id": file_id,
                "file_name": f"{file_id}.csv",
                "arrived_at": self.instant(),
            }
            for file_id, file in enumerate(files, start=-3)
        ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return generated rows for all six tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "departments": generator.rows(generator.department, 8),
        "projects": generator.rows(generator.project, 48),
        "employees": generator.rows(generator.employee, 120),
        "assignments": generator.rows(generator.assignment, 320),
        "employee_updates": generator.rows(generator.update, 120),
        "extract_files": generator.extract_files(),
    }
