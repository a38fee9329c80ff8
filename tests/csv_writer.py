"""CSV serialization in both quoting styles, independent of the library under test."""

from collections.abc import Iterable, Sequence


def _format_cell(value: object, quoting: str) -> str:
    if value is None:
        return ""
    text = str(value)
    if text and not any(char in text for char in ',"\r\n'):
        return text
    if quoting == "doubled":
        return '"' + text.replace('"', '""') + '"'
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def csv_record(cells: Sequence, quoting: str) -> str:
    """Format one CSV record. Null becomes an empty cell, and an empty string a pair of quotes."""
    return ",".join(_format_cell(value, quoting) for value in cells)


def csv_file(
    records: Iterable[Sequence], quoting: str = "backslash", line_sep: str = "\n"
) -> str:
    """Return the contents of a CSV file whose first record is the header."""
    return "".join(csv_record(cells, quoting) + line_sep for cells in records)
