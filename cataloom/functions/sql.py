"""Helpers for expressions that are clearer as SQL strings than as Column objects."""

from __future__ import annotations


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`. Unlike a column, it is never inlined into a lambda's loop."""
    return f"transform(array({value}), {name} -> {body})[0]"
