"""People entered twice. All names and phone numbers are made up for the tests."""

import json
import random
import re
import string
from datetime import date, timedelta

from crewledger.plans import duplicates
from crewledger.plans.duplicates import find_duplicate_people
from crewledger.workspace import materialize
from tests.support import assert_same_rows, collect_rows, table

SHARED_PHONE = "555 0100"


def test_match_requires_similar_name_and_distinctive_evidence(spark):
    hire_date = date(2020, 1, 1)
    profile_json = '{"skills": ["sql", "ETL"]}'
    employees = [
        (1, "Zoë Lindqvist", "555-0001"),
        (1, "Zoë Lindqvist", "555-0001"),
        (2, "LINDQVIST, ZOE", "(555) 0001|555-0002"),
        (3, "Zoe Lindqivst", "555 0002"),
        (4, "Desk Neighbour", "555-0001"),
        (5, "Zoe Lindqvist", "555-0005"),
        (15, "endless name " * 20_000, "555-0005"),
        (6, "Oskar Brandt", None, profile_json, 1, None, hire_date),
        (7, "Oscar Brandt", "", '{"skills": ["etl", " sql"]}', 2, None, hire_date),
        (8, "Oskar Brandt", "ask", profile_json, 1, None, date(2021, 1, 1)),
        (9, "Al Li", "555-0009"),
        (10, "Al Lu", "555-0009"),
        (11, "Twin Name", SHARED_PHONE),
        (12, "Twin Name", SHARED_PHONE),
        (13, "", "555-0013"),
        (14, " ", "555-0013"),
        (None, "Desk Neighbour", "555-0001"),
        *(
            (100 + i, letter * 9, SHARED_PHONE)
            for i, letter in enumerate(string.ascii_lowercase)
        ),
    ]
    assert_same_rows(
        find_duplicate_people(table(spark, "employees", employees)),
        [
            (1, 1, "Zoë Lindqvist", ["phone"]),
            (1, 2, "LINDQVIST, ZOE", ["phone"]),
            (1, 3, "Zoe Lindqivst", ["phone"]),
            (6, 6, "Oskar Brandt", ["profile"]),
            (6, 7, "Oscar Brandt", ["profile"]),
        ],
    )


def test_finds_injected_duplicates_among_shared_names_and_phones(spark):
    rng = random.Random(0)
    words = ["".join(rng.sample(string.ascii_lowercase, 6)) for _ in range(25)]

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word) - 1)
        typo = rng.choice([word[pos], "x" + word[pos + 1], word[pos + 1] + word[pos]])
        return word[:pos] + typo + word[pos + 2 :]

    employees, expected = [], []
    for emp_id in range(2_000):
        first_name, last_name = rng.sample(words, 2)
        desk_phone = f"777-{words.index(first_name)}"
        employees.append(
            (
                emp_id,
                f"{first_name} {last_name}",
                f"999-{emp_id}|{desk_phone}|{SHARED_PHONE}",
            )
        )
        if rng.random() < 0.1:
            duplicate_id = emp_id + 10_000
            employees.append(
                (
                    duplicate_id,
                    f"{last_name.upper()}, {add_typo(first_name)}",
                    f"+999 {emp_id}",
                )
            )
            expected += [(emp_id, emp_id), (emp_id, duplicate_id)]
    result_df = find_duplicate_people(table(spark, "employees", employees))
    assert_same_rows(result_df.select("person_id", "emp_id"), expected)


def find_duplicate_groups(spark, employees: list[tuple]) -> set[tuple]:
    return {
        row[:2]
        for row in collect_rows(
            find_duplicate_people(table(spark, "employees", employees))
        )
    }


def test_weighs_matching_and_conflicting_attributes(spark):
    def make_profile(*skills: str) -> str:
        return json.dumps({"skills": skills})

    hire_date = date(2020, 1, 1)
    old_hire_date = date(1987, 1, 1)
    similar_names_same_phone = [
        (1, "John Smith", "555-0001|555-0050", make_profile("sql"), 1, None, hire_date),
        (
            2,
            "John Smith",
            "555-0002|555-0050",
            make_profile("welding"),
            2,
            None,
            old_hire_date,
        ),
        (3, "Maria Lopez", "555-0051", make_profile("sql"), 1, None, date(2001, 1, 1)),
        (
            4,
            "Mario Lopez",
            "555-0051",
            make_profile("welding"),
            2,
            None,
            date(2011, 1, 1),
        ),
    ]
    new_phone_and_skill = [
        (5, "Ysolde Quarrington", "555-0005", make_profile("a", "b"), 3, 77, hire_date),
        (
            6,
            "Ysolde Quarrington",
            "555-0006",
            make_profile("a", "b", "c"),
            3,
            77,
            hire_date,
        ),
    ]
    rehired = [
        (7, "Tibor Vashtenko", "555-0007", make_profile("sql"), 1, 77, old_hire_date),
        (8, "Vashtenko, Tibor", "555 0007", make_profile("welding"), 2, 78, hire_date),
    ]
    widely_shared_phone = [
        (emp_id, name, "555-0052", make_profile("x"), 4, None, date(2015, 1, 1))
        for emp_id, name in enumerate(
            ["Li Na", "Li Na", *(c * 9 for c in "abcdefghij")], start=9
        )
    ]
    employees = [
        *similar_names_same_phone,
        *new_phone_and_skill,
        *rehired,
        *widely_shared_phone,
    ]
    assert find_duplicate_groups(spark, employees) == {
        (5, 5),
        (5, 6),
        (7, 7),
        (7, 8),
        (9, 9),
        (9, 10),
    }


def test_groups_thousands_of_duplicates_and_ignores_same_id_matches(spark):
    employees = [(emp_id, "Copy Cat", "555-0001") for emp_id in range(3_000)]
    employees += [(-1, "Only Once", "555-0002"), (-1, "Only Once", "555-0002|555-0003")]
    assert find_duplicate_groups(spark, employees) == {
        (0, emp_id) for emp_id in range(3_000)
    }


def test_finds_duplicates_when_hire_dates_are_skewed(spark, either_way):
    def make_row(
        emp_id,
        name,
        phone=None,
        skills="",
        dept_id=None,
        manager_id=None,
        hire_date=None,
    ):
        return (
            emp_id,
            name,
            phone,
            json.dumps({"skills": list(skills)}),
            dept_id,
            manager_id,
            hire_date,
        )

    rng = random.Random(0)
    common_date = date(2020, 1, 1)
    names = ["".join(rng.sample(string.ascii_lowercase, 12)) for _ in range(1_200)]
    names += [
        "Ana Silva",
        "Wei Zhang",
        "Omar Haddad",
        "Ines Moreau",
        "Jonas Lindgren",
    ] * 3
    names += ["Priya Nair", "Kofi Mensah", "Lena Fischer"] * 3
    employees = [
        make_row(
            100 + i,
            name,
            f"999-{i}|{SHARED_PHONE}",
            hire_date=common_date if i % 3 == 0 else common_date - timedelta(i),
        )
        for i, name in enumerate(names)
    ]
    new_phone = [
        make_row(n, "Ana Silva", f"555-{n}", "ab", 1, 7, common_date) for n in (1, 2)
    ]
    equal_rows = [
        make_row(n, "Wei Zhang", None, "ab", 1, 7, common_date) for n in (3, 4)
    ]
    equal_rows_no_phone_or_date = [
        make_row(n, "Omar Haddad", None, "ab", 1, 7) for n in (5, 6)
    ]
    only_similar_skills = [
        make_row(
            7, "Ines Moreau", skills=string.ascii_lowercase, hire_date=common_date
        ),
        make_row(
            8, "Ines Moreau", skills=string.ascii_lowercase[1:], hire_date=common_date
        ),
    ]
    rare_misspelling = [
        make_row(9, "Jonas Lindgren", None, "ab", 1, None, common_date),
        make_row(10, "Jonas Lindgern", None, "ab", 1, None, common_date),
    ]
    no_skills = [
        make_row(11, "Priya Nair", "555-11", "", 1, 7, common_date),
        make_row(12, "Priya Nair", None, "", 1, 7, common_date),
    ]
    only_shared_phone = [
        make_row(13, "Kofi Mensah", SHARED_PHONE, "ab", 1, 7, common_date),
        make_row(14, "Kofi Mensah", SHARED_PHONE, "ab", 1, 7),
    ]
    non_duplicates = [
        make_row(15, "Lena Fischer", "555-15", "ab", 1, 7, common_date),
        make_row(16, "Lena Fischer", "555-16", "cd", 1, 7, common_date),
    ]
    employees += [
        *new_phone,
        *equal_rows,
        *equal_rows_no_phone_or_date,
        *only_similar_skills,
    ]
    employees += [*rare_misspelling, *no_skills, *only_shared_phone, *non_duplicates]
    assert find_duplicate_groups(spark, employees) == {
        (n, n + offset) for n in range(1, 15, 2) for offset in (0, 1)
    }


def test_common_phone_and_hire_date_together_are_enough_to_match(spark):
    hire_date = date(2020, 1, 1)
    desk_phone = "555-0050"
    employees = [(1, "John Smith", desk_phone, None, None, None, hire_date)]
    employees += [
        (2, "John Smith", f"{desk_phone}|555-0002", None, None, None, hire_date)
    ]
    employees += [(100 + i, "John Smith", f"999-{i}") for i in range(40)]
    employees += [(200 + i, letter * 9, desk_phone) for i, letter in enumerate("abcde")]
    employees += [
        (300 + i, "x" * (3 * i + 1), None, None, None, None, hire_date)
        for i in range(30)
    ]
    assert_same_rows(
        find_duplicate_people(table(spark, "employees", employees)),
        [(1, emp_id, "John Smith", ["phone", "profile"]) for emp_id in (1, 2)],
    )


def test_shuffle_by_spelling_excludes_record_detail_columns(spark, monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    monkeypatch.setattr(duplicates, "materialize", explain_and_materialize)
    employees = [(1, "Zoe Lindqvist", "555-0001"), (2, "Zoe Lindqivst", "555-0001")]
    assert find_duplicate_groups(spark, employees) == {(1, 1), (1, 2)}
    exchange_pattern = r"Exchange\nInput (.*)\nArguments: hashpartitioning\(spelling"
    shuffled_columns = " ".join(re.findall(exchange_pattern, capsys.readouterr().out))
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == {
        "spelling",
        "lead",
        "suffices",
    }
