"""DuckDB SQL reference implementations for validating query results without Spark.

Each query's SQL is in ``sql/<query>.sql`` in its package. A first-line directive such as
``-- with: staff, held_skills`` lists shared common table expressions (CTEs), which are loaded from
``sql/steps`` directories and prepended. The statements favor simplicity over scalability, and
handle the data quality issues found in real extracts rather than every possible input.
"""

import pathlib
import re

_PACKAGE_DIR = pathlib.Path(__file__).parent
_CTE_DIRECTIVE_PATTERN = re.compile(r"-- with: (.*)")


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def _resolve_cte_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs that ``sql`` transitively depends on, in topological order."""
    directive = _CTE_DIRECTIVE_PATTERN.match(sql)
    dependencies = []
    for name in directive[1].split(", ") if directive else ():
        dependencies += [*_resolve_cte_dependencies(ctes[name], ctes), name]
    return list(dict.fromkeys(dependencies))


def prepend_ctes(sql: str) -> str:
    """Build a complete statement by prepending the shared CTEs that ``sql`` depends on."""
    ctes = _read_sql_files("*/sql/steps/*.sql")
    cte_sql = ",\n".join(
        f"{name} AS (\n{ctes[name]})" for name in _resolve_cte_dependencies(sql, ctes)
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql


def load_sql_statements() -> dict[str, str]:
    """Return complete SQL statements by query name. They expect views named after the tables."""
    return {
        name: prepend_ctes(sql) for name, sql in _read_sql_files("*/sql/*.sql").items()
    }
