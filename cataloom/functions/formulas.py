"""Parse the formulas of measures and calculated tables.

A formula has three comment styles and three token types: "string", 'table' and [name]. Within a
token, the closing delimiter is escaped by doubling it. An unterminated token or comment extends to
the end of the input and yields no reference.

Each pattern scans the whole formula from left to right and consumes irrelevant tokens, so nothing inside
a string literal or comment can match. Possessive quantifiers keep the scan linear and avoid recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cataloom.functions.text import extract_captures, unquote_token

_COMMENT = r"(?://|--)[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
# Each token pattern ends with its closing delimiter, so appending `?` also matches an unterminated token.
_STRING_LITERAL = r'"[^"]*+(?:""[^"]*+)*+"'
_TABLE = r"'[^']*+(?:''[^']*+)*+'"
_NAME = r"\[[^\]]*+(?:\]\][^\]]*+)*+\]"
_ANY_TOKEN = f"{_STRING_LITERAL}?|{_TABLE}?|{_NAME}?"
_QUALIFIER = rf"(?:{_TABLE}|\w++)?"


def extract_references(formula: Column | str) -> Column:
    """Extract each column or measure reference verbatim, such as `Sales[Units]` or `[Total]`."""
    return extract_captures(
        formula, rf"{_COMMENT}|({_QUALIFIER}{_NAME})|{_ANY_TOKEN}|\w++"
    )


def parse_reference(reference_col: str) -> list[Column]:
    """Split a reference into lowercase `ref_table` (null if unqualified) and `ref_name` columns."""
    table = F.regexp_extract(reference_col, rf"\A{_QUALIFIER}", 0)
    name = F.substr(reference_col, F.length(table) + 1)
    unquoted_table = F.when(
        F.col(reference_col).startswith("'"), unquote_token(table, "'")
    ).when(table != "", table)
    return [
        F.lower(unquoted_table).alias("ref_table"),
        F.lower(unquote_token(name, "]")).alias("ref_name"),
    ]


def extract_function_calls(formula: Column | str) -> Column:
    """Extract the name of each called function verbatim."""
    return extract_captures(
        formula, rf"{_COMMENT}|{_ANY_TOKEN}|([A-Za-z][\w.]*+)(?=[ \t\r\n]*+\()|[\w.]++"
    )


def normalize_formula(formula: Column | str) -> Column:
    """Strip comments and whitespace between tokens, and lowercase everything except string literals."""
    tokens = extract_captures(
        formula, rf"""{_COMMENT}|({_ANY_TOKEN}|[^ \t\r\n"'\[/-]++|[/-])"""
    )
    return F.array_join(
        F.transform(
            tokens, lambda t: F.when(t.startswith('"'), t).otherwise(F.lower(t))
        ),
        "",
    )
