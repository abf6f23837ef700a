"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between query and passage in the combined pair text.
PAIR_SEPARATOR = " [SEP] "

# Identifiers of the raw files are decimal digit strings.  \A and \z anchor
# at the very ends (Java's $ would also match before a final newline).
DIGITS_PATTERN = r"\A[0-9]+\z"
# A text is blank when it holds only spaces, tabs, CR and LF (or nothing).
BLANK_PATTERN = r"\A[ \t\r\n]*\z"


def pair_text(query: Column, passage: Column, sep: str = PAIR_SEPARATOR) -> Column:
    """``query + sep + passage``, skipping null parts and their separator.

    Both parts null give the empty string, never null.
    """
    return F.concat_ws(sep, query, passage)


def trim_spaces(text: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and newlines stay."""
    return F.trim(text)


def char_length(text: Column) -> Column:
    """Length in characters (code points), spaces included; null stays null."""
    return F.length(text)


def is_digit_id(value: Column) -> Column:
    """True when the value is a non-empty run of ASCII digits."""
    return value.rlike(DIGITS_PATTERN)


def is_blank(value: Column) -> Column:
    """True for an empty text or one made only of spaces, tabs, CR and LF."""
    return value.rlike(BLANK_PATTERN)
