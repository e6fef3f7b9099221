"""Reference implementations of the jobs in plain DuckDB SQL, for the tests to compare against.

Each statement is stored in a `sql` directory next to its job and is named for what it computes. It
reads the input tables by name, and may reference another statement as a table with `$name`.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

_STATEMENT_REF_PATTERN = re.compile(r"\$([a-z][a-z_]+)")


def render_statement(name: str) -> str:
    """Render the named statement as a self-contained query."""
    return prepend_ctes(f"SELECT * FROM ${name}")


def prepend_ctes(query: str) -> str:
    """Prepend the statements that a query references as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str) -> str:
        for name in _STATEMENT_REF_PATTERN.findall(sql):
            if name not in ctes:
                ctes[name] = resolve_references(
                    STATEMENTS[name].read_text(encoding="utf-8")
                )
        return _STATEMENT_REF_PATTERN.sub(r"\1", sql)

    ctes["result"] = resolve_references(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
        + "\nFROM result"
    )
