"""Load the queries' DuckDB reference implementations from ``sql/``."""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the statement in ``sql/<name>.sql`` with its ``uses`` dependencies inlined as CTEs."""
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = (
            files(__package__)
            .joinpath("sql", f"{query_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in statements:
                    load_with_dependencies(dependency)
        statements[query_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
