"""Look up and cast the cells of a parser record.

A record is an array of (name, value) `cells` whose names drift between parser versions and whose
values are all strings. Casts never raise: invalid values become null and are reported by
validation, so a bad value fails only its file rather than the whole job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that parsers emit for a missing number or timestamp, and strings that parse as false.
NULL_STRINGS = ("NaN", "NaT")
FALSE_STRINGS = ("", "0", "0.0", "false")

# A case-insensitive collation supports codegen; lowercasing each name would need an interpreted lambda.
CASE_INSENSITIVE_ARRAY_TYPE = "array<string COLLATE UTF8_LCASE>"

_INTEGER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def cell_index() -> Column:
    """Return a record's cell names as a reversed, case-insensitive array for `pick_cell` lookups."""
    return F.expr(
        f"CAST(reverse(cells.name) AS {CASE_INSENSITIVE_ARRAY_TYPE}) AS cell_index"
    )


def pick_cell(aliases: Iterable[str]) -> Column:
    """Return the cell for the first alias found in the record, or null. Each alias is a SQL expression.

    Matching is by name only, so a missing value doesn't fall through to the next alias.
    If several cells share a name, the last one is used.
    """
    candidates = (
        f"get(cells, size(cells) - int(array_position(cell_index, {alias})))"
        for alias in aliases
    )
    return F.expr(f"coalesce({', '.join(candidates)})")


def present(value: Column) -> Column:
    """Return a cell's value, replacing missing-value markers with null."""
    return F.when(~value.isin(*NULL_STRINGS), value)


def to_flag(text: Column) -> Column:
    return ~F.lower(text).isin(*FALSE_STRINGS)


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction, truncating toward zero; null on 64-bit overflow."""
    return F.when(text.rlike(_INTEGER), F.substring_index(text, ".", 1)).try_cast(
        "bigint"
    )


def to_timestamp(text: Column) -> Column:
    """Parse a valid date and time with up to six fractional digits as a timestamp without time zone."""
    return F.when(text.rlike(_TIMESTAMP), text).try_cast("timestamp_ntz")


CONVERSIONS = {
    "string": lambda text: text,
    "boolean": to_flag,
    "bigint": to_integer,
    "timestamp_ntz": to_timestamp,
}


def deduplicate_cells(cells: Column) -> Column:
    """Drop cells with null names and keep the last cell per name, so the result can form a JSON object."""
    names = cells["name"]

    def is_last_occurrence(cell: Column, index: Column) -> Column:
        return F.array_position(F.reverse(names), cell["name"]) == F.size(cells) - index

    # Fast path: most records have no duplicate or null names and can skip the filter.
    has_valid_names = F.size(F.array_union(names, F.array(F.lit(None)))) > F.size(cells)
    return F.when(has_valid_names, cells).otherwise(F.filter(cells, is_last_occurrence))
