"""Tokenizers as Column expressions (JVM-side, inside whole-stage codegen).

Two tokenizers exist because the jobs use two conventions:

* whitespace words – maximal runs of characters other than space, tab, line
  feed, carriage return and form feed; blank text gives no words.
* single-space tokens – the text cut at every U+0020 (and at line feeds, since
  lines are split first), so doubled, leading and trailing spaces yield empty
  tokens ``''`` that are counted like any other token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five whitespace characters that separate words (space, tab, LF, CR, FF).
WORD_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_words(text: str | Column) -> Column:
    """Array of whitespace-separated words, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def space_tokens(text: str | Column) -> Column:
    """Array of tokens cut at every single space, empty tokens kept."""
    return F.split(_col(text), " ", -1)


def line_space_tokens(text: str | Column) -> Column:
    """Tokens of a multi-line text: split into lines at LF, then at single spaces.

    Cutting at each LF and then at each space is the same as cutting once at
    every character of the set {LF, space}, so one split does both.
    """
    return F.split(_col(text), "[ \n]", -1)


def field_split(text: str | Column, sep: str) -> Column:
    """Split at a literal one-character separator, keeping every empty field."""
    import re
    return F.split(_col(text), re.escape(sep), -1)


def drop_trailing_empty(fields: Column) -> Column:
    """Remove empty strings at the end of an array (Java ``String.split`` rule).

    Implemented with array functions only: the kept length is the position of
    the last non-empty field.
    """
    positions = F.transform(fields, lambda x, i: F.when(x != "", i + 1).otherwise(0))
    keep = F.array_max(positions)
    return F.when(F.size(fields) == 0, fields).otherwise(
        F.slice(fields, 1, F.coalesce(keep, F.lit(0))))


def split_fields(text: str | Column, sep: str, positions: list[int]) -> list[Column]:
    """Fields at 0-based ``positions`` of a ``sep``-split line (NULL when the line is short)."""
    fields = field_split(text, sep)
    return [F.get(fields, p).alias(f"f{p}") for p in positions]
