"""Parse the source code of queries and parameters.

Query code has "string" and #"name" tokens, in which quotes are escaped by doubling, unquoted identifiers
of letters, digits, underscores and dots, and two comment styles. An unterminated token or comment extends
to the end of the input and yields no identifier. The patterns scan in the same way as those in `formulas`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cataloom.functions.text import extract_captures, unquote_token

# Functions that read from external data sources. Only server names are case-insensitive.
CONNECTORS = (
    "Sql.Database",
    "Odbc.DataSource",
    "OData.Feed",
    "Web.Contents",
    "File.Contents",
    "Folder.Files",
)
CASE_INSENSITIVE_CONNECTOR = "Sql.Database"

_COMMENT = r"//[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_WHITESPACE_OR_COMMENTS = rf"(?:[ \t\r\n]++|{_COMMENT})*+"
_STRING_LITERAL = r'"[^"]*+(?:""[^"]*+)*+"'
_WORD = r"[\w.]++"
_NAME = f"#{_STRING_LITERAL}|{_WORD}"
_FIELD = rf'\[[ \t\r\n]*+(?:#{_STRING_LITERAL}[ \t\r\n]*+|[^"()\[\]{{}},=]++)\]'
_CONNECTOR = f"(?:{'|'.join(map(re.escape, CONNECTORS))})"


def token_value(token: Column) -> Column:
    """Unquote a "string" or #"name" token, leaving unquoted identifiers unchanged."""
    return (
        F.when(token.startswith('"'), unquote_token(token, '"'))
        .when(token.startswith('#"'), unquote_token(token, '"', opening_length=2))
        .otherwise(token)
    )


def names(code: Column | str) -> Column:
    """Extract the distinct quoted and unquoted identifiers verbatim."""
    return F.array_distinct(
        extract_captures(code, f"{_COMMENT}|({_NAME})|{_STRING_LITERAL}?")
    )


def extract_leading_string(code: Column | str) -> Column:
    """Return the unquoted leading string literal (a parameter's current value), or null if there is none."""
    return token_value(
        F.nullif(
            F.regexp_extract(
                code, rf"\A{_WHITESPACE_OR_COMMENTS}({_STRING_LITERAL})", 1
            ),
            F.lit(""),
        )
    )


def extract_connector_calls(code: Column | str) -> Column:
    """Extract each connector call, including its first argument if that is a single string or identifier."""
    call_pattern = rf"{_CONNECTOR}{_WHITESPACE_OR_COMMENTS}\((?:{_WHITESPACE_OR_COMMENTS}(?:{_STRING_LITERAL}|{_NAME})(?={_WHITESPACE_OR_COMMENTS}[,)]))?"
    return extract_captures(
        code, f"{_COMMENT}|{_STRING_LITERAL}?|({call_pattern})|{_WORD}"
    )


def parse_connector_call(call_col: str) -> list[Column]:
    """Split a call from `extract_connector_calls` into `connector` and its raw `argument` (null if absent)."""
    argument = F.regexp_extract(
        call_col,
        rf"\A{_WORD}{_WHITESPACE_OR_COMMENTS}\({_WHITESPACE_OR_COMMENTS}((?s:.*))",
        1,
    )
    return [
        F.regexp_extract(call_col, _WORD, 0).alias("connector"),
        F.nullif(argument, F.lit("")).alias("argument"),
    ]


def tokenize(code: Column | str) -> Column:
    """Split code into string literals, identifiers, `[fields]`, whitespace runs and single characters.

    Each comment is replaced with a space. The opening quote of an unterminated string is its own token.
    """
    segments = F.regexp_extract_all(
        code, F.lit(f'{_STRING_LITERAL}?|{_COMMENT}|[^"/]++|/'), 0
    )
    stripped_code = F.array_join(
        F.transform(segments, lambda s: F.when(s.rlike(r"\A/[/*]"), " ").otherwise(s)),
        "",
    )
    return F.regexp_extract_all(
        stripped_code,
        F.lit(rf"{_STRING_LITERAL}|{_NAME}|{_FIELD}|[ \t\r\n]++|(?s:.)"),
        0,
    )
