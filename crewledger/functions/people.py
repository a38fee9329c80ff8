"""Parse and normalize the employee phone number, profile and name columns."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.functions.basic import split_literal
from crewledger.functions.json_text import parse_object, extract_json_path

PHONE_SEPARATOR = "|"

# Accent folding covers the accented Latin letters through the end of the kana blocks.
_FOLDED_CODE_POINTS = range(0xC0, 0x3100)


def phone_array() -> Column:
    """Split ``phone_numbers`` into an array, preserving order, whitespace and empty entries."""
    return split_literal("phone_numbers", PHONE_SEPARATOR)


def phone_digits(piece: Column) -> Column:
    """Strip everything but ASCII digits from a phone number. The result may be empty."""
    return regexp_replace(piece, "[^0-9]+", "")


def parse_profile(schema: StructType = schemas.PROFILE) -> Column:
    """Parse ``profilejson`` into a typed struct."""
    return parse_object(col("profilejson"), schema)


def parse_profile_fields(*field_names: str) -> Column:
    """Parse only the given profile fields, so the parser can skip the rest."""
    return parse_profile(StructType([schemas.PROFILE[name] for name in field_names]))


def extract_experience_text() -> Column:
    """Extract ``experience`` from ``profilejson`` as a string, regardless of its JSON type."""
    return extract_json_path(col("profilejson"), "experience")


def skill_name(element: Column) -> Column:
    """Trim and lowercase a skill name for comparison, returning null if it is blank."""
    return when(trim(element) != "", lower(trim(element)))


def normalize_skills(skills: Column) -> Column:
    """Normalize, deduplicate and sort a profile's skills. Returns null for a null array."""
    return sort_array(array_distinct(array_compact(transform(skills, skill_name))))


@functools.cache
def _build_accent_translation() -> tuple[str, str]:
    accent_map = {}
    for char in map(chr, _FOLDED_CODE_POINTS):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and char.isalpha() and not char.isupper():
            accent_map[char] = base
    return "".join(accent_map), "".join(accent_map.values())


def sort_words(text: Column) -> Column:
    """Sort the space-separated words of ``text`` in ascending order."""
    return array_join(sort_array(array_remove(split(text, " "), "")), " ")


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents, punctuation and extra whitespace, and sort its words."""
    unaccented = translate(lower(name), *_build_accent_translation())
    cleaned = regexp_replace(unaccented, r"[\p{M}'’]", "")
    return sort_words(regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))
