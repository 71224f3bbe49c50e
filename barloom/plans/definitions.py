"""DuckDB SQL reference implementations, used to verify query results and not designed to scale.

Each file in ``sql`` is a single ``SELECT`` over the input tables. It may reference other files as tables,
declaring those dependencies in comments such as ``-- uses: a, b``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def read_sql(name: str) -> str:
    """Return the contents of the named SQL file."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = (
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(read_sql(name)), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs so that it reads only the input tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{read_sql(name)})"
        for name in resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def sql_definition(name: str) -> str:
    """Return the named SQL file as a self-contained statement."""
    return inline_dependencies(read_sql(name))
