"""Parse CSV text into records and cells when the quoting style varies by row.

Spark's CSV reader supports one quoting style and one column order per scan, and cannot distinguish
a short record from one with empty cells. Branch-office extracts hit all three limits, so they are
parsed with regexes. Every quantifier is possessive: matching takes linear time and constant stack.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from crewledger.functions.basic import evaluate_once

DOUBLED = "doubled"
BACKSLASH = "backslash"

# The character that escapes a quote inside a quoted cell, by quoting style.
ESCAPE_CHARACTERS = {DOUBLED: '"', BACKSLASH: "\\"}

_QUOTED_CONTENT_PATTERNS = {
    DOUBLED: r'(?:[^"]++|"")*+',
    BACKSLASH: r'(?:[^"\\]++|\\["\\]?+)*+',
}


def _dispatch_by_quoting(
    quoting: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per quoting style, so each has a constant pattern that is compiled once.

    Any value other than ``doubled``, including null, selects the backslash style.
    """
    return when(
        quoting == DOUBLED, build_expr(_QUOTED_CONTENT_PATTERNS[DOUBLED])
    ).otherwise(build_expr(_QUOTED_CONTENT_PATTERNS[BACKSLASH]))


def _record_pattern(content_pattern: str) -> str:
    # A quote opens a quoted cell only at the start of a cell; elsewhere it is a literal character.
    return rf'(?:[^"\r\n]++|(?<![^,\n])"{content_pattern}"?+|"|\r(?!\n))++'


def split_records(text: Column, quoting: Column) -> Column:
    """Split a file into raw records, header first, dropping line terminators and empty lines."""
    return _dispatch_by_quoting(
        quoting,
        lambda content_pattern: regexp_extract_all(
            text, lit(_record_pattern(content_pattern)), 0
        ),
    )


def ends_inside_quotes(line: Column, quoting: Column) -> Column:
    """Return whether a record that starts with ``line`` continues on the next line."""

    def has_unclosed_quote(content_pattern: str) -> Column:
        return ~line.rlike(rf'^(?:[^"]++|(?<![^,])"{content_pattern}"|(?<=[^,])")*+\z')

    return line.contains('"') & _dispatch_by_quoting(quoting, has_unclosed_quote)


def _unquote(cell: Column, quoting: Column) -> Column:
    content = substr(cell, lit(2), length(cell) - 2)
    return (
        when(~(cell.startswith('"') & cell.endswith('"')), cell)
        .when(quoting == DOUBLED, replace(content, lit('""'), lit('"')))
        .otherwise(regexp_replace(content, r'\\(["\\])', "$1"))
    )


def split_cells(record: Column, quoting: Column) -> Column:
    """Split a record into cell values, unquoted and unescaped but otherwise unchanged."""

    def extract_raw_cells(content_pattern: str) -> Column:
        cell_pattern = rf',((?:"{content_pattern}"?+)?+[^,]*+)'
        return regexp_extract_all(concat(lit(","), record), lit(cell_pattern), 1)

    unquoted = transform(
        _dispatch_by_quoting(quoting, extract_raw_cells),
        lambda cell: _unquote(cell, quoting),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def header_names(text: Column, quoting: Column) -> Column:
    """Return the column names in the first record of ``text``, or an empty array if it has none."""

    def parse_header(header: Column) -> Column:
        return when(header == "", array()).otherwise(split_cells(header, quoting))

    first_record = _dispatch_by_quoting(
        quoting, lambda pattern: regexp_extract(text, _record_pattern(pattern), 0)
    )
    return evaluate_once(first_record, parse_header)
