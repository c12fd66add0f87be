"""String helpers shared by parsers and searches (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces_tabs(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.regexp_replace(col_(c), r"^[ \t]+|[ \t]+$", "")


def trim_white(c: str | Column) -> Column:
    """Remove leading and trailing white space: spaces, tabs, newlines."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """Null, or empty after trimming white space."""
    c = col_(c)
    return c.isNull() | (trim_white(c) == "")


def unset(value) -> bool:
    """A search parameter switches its predicate off when null or empty."""
    return value is None or value == ""


def lower_contains(c: str | Column, text: str) -> Column:
    """Literal, Unicode lower-cased substring test."""
    return F.lower(col_(c)).contains(F.lower(F.lit(text)))


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def split_tags(c: str | Column) -> Column:
    """Comma text to a list: pieces trimmed of white space, empty ones dropped,
    order and duplicates kept; null text gives an empty list."""
    pieces = F.split(F.coalesce(col_(c), F.lit("")), ",")
    trimmed = F.transform(pieces, lambda p: trim_white(p))
    return F.filter(trimmed, lambda p: p != "")
