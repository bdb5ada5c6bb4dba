"""Reference SQL definitions for validating the exact queries with DuckDB.

Each ``<package>/sql/<name>.sql`` is written for clarity, not for scale, and shares no code with the
Spark implementation. A file can read the raw tables and the definitions listed in its ``-- uses:`` line,
and call the macros below, such as ``@amount(x)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_MACROS = {
    # Parse a string as a number; null if invalid.
    "amount": r"""CASE WHEN regexp_full_match({0},
            '(?i)[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[\s\v]*')
        THEN TRY_CAST(regexp_replace({0}, '[\s\v]', '', 'g') AS DOUBLE) END""",
    # Parse a string as a UTC timestamp; null if invalid.
    "time": r"""CASE WHEN regexp_full_match({0},
            '\s*\d{{4}}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?\s*')
        THEN TRY_CAST(regexp_replace({0}, '^\s+|(Z|[+-]\d\d:\d\d)?\s*$', '', 'g') AS TIMESTAMP)
            - coalesce(TRY_CAST(ltrim(regexp_extract({0}, '([+-]\d\d:\d\d)\s*$', 1), '+') || ':00' AS INTERVAL),
                       INTERVAL 0 HOUR) END""",
    # Parse a string as an integer; null if invalid.
    "whole": r"CASE WHEN regexp_full_match({0}, '\s*[+-]?\d+\s*') THEN TRY_CAST({0} AS BIGINT) END",
    # Round an amount's decimal representation to two places, half away from zero.
    "cents": "coalesce(round(TRY_CAST(({0})::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, {0})",
    # Split a CSV line into a list of values, and look up one value by its header name.
    "fields": """[nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
        FOR field IN regexp_extract_all({0} || ',', '("[^"]*"|[^,]*),', 1)]""",
    "field": "fields[list_position(names, '{0}')] AS {0}",
}


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, both queries and their shared CTEs."""
    return sorted(_find_sql_files())


def load_definition(name: str) -> str:
    """Build a self-contained SELECT over the raw tables, with macros expanded and dependencies as CTEs."""
    files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = re.sub(
                r"@(\w+)\(([^()]*)\)",
                lambda match: _SQL_MACROS[match[1]].format(match[2]),
                sql,
            )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
