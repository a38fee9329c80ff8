"""The typed and the text reading of JSON. All broken profiles here are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.functions.json_text import (
    is_json,
    member_types,
    parse_object,
    extract_json_path,
)
from tests.support import evaluate_expression

# Maps each input to its parsed struct and its experience field extracted as a string.
PARSE_CASES = {
    '{"experience": 5, "skills": ["a","b"]}': ((5, ["a", "b"]), "5"),
    '{"experience": "5", "skills": ["a"]}': ((None, ["a"]), "5"),
    '{"experience": 5.5}': ((None, None), "5.5"),
    '{"experience": 2147483647}': ((2147483647, None), "2147483647"),
    '{"experience": 3000000000, "skills": []}': ((None, []), "3000000000"),
    '{"experience": 5, "skills": "a"}': ((5, None), "5"),
    '{"experience": 5, "skills": "[\\"a\\"]"}': ((5, None), "5"),
    '{"skills": [1, null, {"x": 1}]}': ((None, ["1", None, '{"x":1}']), None),
    '{"experience": {"skills": ["in"]}, "skills": ["out"]}': (
        (None, ["out"]),
        '{"skills":["in"]}',
    ),
    '{"experience": null}': ((None, None), None),
    '{"Experience": 7}': ((None, None), None),
    '{"\\u0065xperience": 7}': ((7, None), "7"),
    '{"experience": 1, "experience": 2}': ((2, None), "1"),
    '{"experience": 1, "experience": "x"}': ((None, None), "1"),
    '{"experience": null, "experience": 2}': ((2, None), None),
    "{'experience': 4, 'skills': ['a \"b\"']}": ((4, ['a "b"']), "4"),
    '{"experience": 5, "skills": ["a"': ((None, None), None),
    '{"experience": 5, "bio": "a raw\ttab"}': ((None, None), None),
    '[{"experience": 5}]': ((None, None), None),
    "not json": ((None, None), None),
    "null": ((None, None), None),
    " \n": (None, None),
    "": (None, None),
    None: (None, None),
}


class JsonMembers(list):
    """A JSON object represented as a list of key-value pairs, to allow duplicate keys."""


def random_value(rng: random.Random, depth: int):
    strings = ("", "5", "null", "it's", 'a"b\\', "~é\n", "[1]")
    scalars = (None, True, 0, -7, 2**31, 10**25, 5.5, *strings)
    kind = rng.choice(["scalar", "scalar", "array", "object"]) if depth else "scalar"
    if kind == "scalar":
        return rng.choice(scalars)
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return random_object(rng, depth - 1)


def random_object(rng: random.Random, depth: int) -> JsonMembers:
    keys = ("experience", "skills", "education", "degree", " skills", "~", "")
    size = rng.randint(0, 5)
    return JsonMembers(
        (rng.choice(keys), random_value(rng, depth)) for _ in range(size)
    )


def serialize_json(value, space: str = "", quote: str = '"') -> str:
    if isinstance(value, JsonMembers):
        pairs = (
            f"{serialize_json(k, space, quote)}:{space}{serialize_json(v, space, quote)}"
            for k, v in value
        )
        return "{" + f",{space}".join(pairs) + "}"
    if isinstance(value, list):
        return (
            "["
            + f",{space}".join(
                serialize_json(element, space, quote) for element in value
            )
            + "]"
        )
    text = json.dumps(value, ensure_ascii=False)
    if quote == "'" and isinstance(value, str) and "'" not in value:
        return "'" + text[1:-1].replace('\\"', '"') + "'"
    return text


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else serialize_json(value)


@pytest.fixture(scope="module")
def documents() -> dict[str, JsonMembers]:
    rng = random.Random(1)
    objects = [random_object(rng, 2) for _ in range(4000)]
    return {
        serialize_json(o, rng.choice(["", " ", "\n "]), rng.choice('""\'')): o
        for o in objects
    }


def test_parse_object_and_extract_json_path_edge_cases(spark, subject):
    expr = struct(
        parse_object(subject, schemas.PROFILE), extract_json_path(subject, "experience")
    )
    assert evaluate_expression(spark, PARSE_CASES, expr) == PARSE_CASES


def test_parse_object_parses_last_value_per_key_independently(
    spark, subject, documents
):
    def build_expected_profile(members: JsonMembers) -> tuple:
        years = dict(members).get("experience")
        skills = dict(members).get("skills")
        return (
            years if type(years) is int and -(2**31) <= years < 2**31 else None,
            list(map(as_text, skills)) if type(skills) is list else None,
        )

    actual = evaluate_expression(
        spark, documents, parse_object(subject, schemas.PROFILE)
    )
    assert actual == {
        text: build_expected_profile(members) for text, members in documents.items()
    }


@pytest.mark.parametrize(
    "steps", [("experience",), ("skills", 0), ("education", "degree")]
)
def test_extract_json_path_uses_first_value_per_key(spark, subject, documents, steps):
    def resolve_path(value):
        for step in steps:
            if isinstance(step, str):
                value = (
                    dict(reversed(value)).get(step)
                    if type(value) is JsonMembers
                    else None
                )
            else:
                value = (
                    value[step] if type(value) is list and len(value) > step else None
                )
        return as_text(value)

    actual = evaluate_expression(spark, documents, extract_json_path(subject, *steps))
    assert actual == {
        text: resolve_path(members) for text, members in documents.items()
    }


def test_member_types_uses_last_value_per_key(spark, subject, documents):
    type_names = {
        bool: "boolean",
        int: "integer",
        float: "fraction",
        str: "string",
        list: "array",
    }
    type_names |= {JsonMembers: "object", type(None): "null"}
    actual = evaluate_expression(spark, documents, member_types(subject))
    assert {text: dict(entries) for text, entries in actual.items()} == {
        text: {key: type_names[type(value)] for key, value in members}
        for text, members in documents.items()
    }


def test_truncated_json_is_invalid_and_returns_nulls(spark, subject):
    document = (
        '{"experience": 5, "skills": ["a\\"", null], "education": {"degree": "x"}}'
    )
    prefixes = [document[:length] for length in range(1, len(document))]
    expr = struct(
        parse_object(subject, schemas.PROFILE),
        extract_json_path(subject, "experience"),
        member_types(subject),
        is_json(subject),
    )
    assert set(evaluate_expression(spark, prefixes, expr).values()) == {
        ((None, None), None, None, False)
    }


def test_large_document_is_fully_parsed(spark, subject):
    text = json.dumps({"bio": 'so "long" \\ ' * 50_000, "skills": "x", "experience": 3})
    expr = struct(parse_object(subject, schemas.PROFILE), F.size(member_types(subject)))
    assert evaluate_expression(spark, [text], expr)[text] == ((3, None), 3)


def test_parse_object_supports_custom_schema(spark, subject):
    schema = StructType.fromDDL("remote boolean, education struct<degree: string>")
    expected = {
        '{"remote": true, "education": {"degree": "master"}}': (True, ("master",)),
        '{"remote": "yes", "education": {"degree": "master"}}': (None, ("master",)),
    }
    assert (
        evaluate_expression(spark, expected, parse_object(subject, schema)) == expected
    )


def test_is_json_accepts_single_value_of_any_type(spark, subject):
    expected = dict.fromkeys(["12", "null", '"a"', "'a'", " [1, {}] ", "true"], True)
    expected |= dict.fromkeys(["1, 2", "word", "NaN", "[1,]", "1]", "", None], False)
    assert evaluate_expression(spark, expected, is_json(subject)) == expected
