"""String expressions for paths, hashes and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Return the substring after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def path_matches(path: Column | str, pattern: str) -> Column:
    """Check whether a glob such as `*.pbix` or `finance/**/*.pbix` matches the trailing segments of a path.

    A `**` segment matches any number of directories. In other segments, `*` matches any string, `?` one
    character, and `[a-c]` or `[!a-c]` one character in or outside the set. Matching is case-sensitive.
    """
    if re.fullmatch(r"\*[^*?\[/]+", pattern):
        # Unlike a regex, a suffix filter is pushed down to the Parquet scan.
        return F.endswith(path, F.lit(pattern[1:]))
    *folders, name = pattern.split("/")
    dir_regex = "".join(
        "(?:.*/)?" if folder == "**" else f"{_glob_segment_to_regex(folder)}/"
        for folder in folders
    )
    return F.rlike(
        path, F.lit(rf"(?s)(?:\A|/){dir_regex}{_glob_segment_to_regex(name)}\z")
    )


def _glob_segment_to_regex(segment: str) -> str:
    def escape_char(char: str) -> str:
        return rf"\x{{{ord(char):x}}}"

    def translate_match(match: re.Match) -> str:
        negated, char_class = match.groups()
        if char_class is None:
            return {"*": "[^/]*", "?": "[^/]"}.get(match[0][0]) or escape_char(match[0])
        ranges = [
            (first, last or first)
            for first, last in re.findall("(.)(?:-(.))?", char_class, re.DOTALL)
        ]
        escaped_ranges = "".join(
            f"{escape_char(first)}-{escape_char(last)}"
            for first, last in ranges
            if first <= last
        )
        return f"(?{'!' if negated else '='}[/{escaped_ranges}])[^/]"

    return re.sub(
        r"\*+|\[(!?+)(.[^\]]*)\]|.", translate_match, segment, flags=re.DOTALL
    )


def path_hash(path: Column | str) -> Column:
    """Return the fixed-width registry key for a path: the SHA-256 of its UTF-16LE bytes."""
    return F.sha2(F.encode(path, "UTF-16LE"), 256)


def exceeds_utf16_length(text: Column | str, limit: Column | int) -> Column:
    """Check whether a string exceeds `limit` UTF-16 code units, which is how databases measure length."""
    # A string never has more UTF-16 code units than UTF-8 bytes, so short values skip re-encoding.
    return (F.octet_length(text) > limit) & (
        F.octet_length(F.encode(text, "UTF-16LE")) > limit * 2
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove spaces and underscores, so that `Net Amount` matches `net_amount`."""
    return F.translate(F.lower(name), " _", "")


def has_content(text: Column | str) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return F.rlike(text, F.lit(r"[^ \t\r\n]"))


def lowercase_columns(*names: str) -> list[Column]:
    """Lowercase the values of the given columns, preserving the column names."""
    return [F.lower(name).alias(name) for name in names]


def extract_captures(text: Column | str, pattern: str) -> Column:
    """Return all non-empty captures of the pattern's first group. Other matches are consumed and discarded."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def unquote_token(
    token: Column, closing_delimiter: str, opening_length: int = 1
) -> Column:
    """Strip a token's delimiters and unescape doubled closing delimiters."""
    inner = token.substr(
        F.lit(opening_length + 1), F.length(token) - (opening_length + 1)
    )
    return F.replace(inner, F.lit(closing_delimiter * 2), F.lit(closing_delimiter))
