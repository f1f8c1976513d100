"""Column expressions for cleaning narrative text. All run inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from narrata.grammar import LEADING_NUMBER, RECORD_TERMINATOR

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"\s+"


def normalize_whitespace(col: Column) -> Column:
    """Replace each run of whitespace by one space (no trimming)."""
    return F.regexp_replace(col, WHITESPACE_RUN, " ")


def cut_pattern(terminator: str = RECORD_TERMINATOR) -> str:
    """Regex matching the single space after each terminator, for ``split``.

    Applied to whitespace-normalized text, so the space is the whole gap; the
    terminator stays with the record before it.
    """
    return "(?<=" + re.escape(terminator).replace("\\ ", " ") + ") "


def split_at_terminator(col: Column, terminator: str = RECORD_TERMINATOR) -> Column:
    """Split normalized text after every ``terminator`` followed by a space.

    Keeps empty leading or trailing pieces (limit -1) so callers can tell a
    text that ends exactly at a cut from one that runs on.
    """
    return F.split(col, cut_pattern(terminator), -1)


def strip_leading_number(col: Column) -> Column:
    """Remove one leading record number such as ``"12. "``."""
    return F.regexp_replace(col, LEADING_NUMBER, "")


def non_empty_trimmed(arr: Column) -> Column:
    """Trim spaces from each array element and drop the empty ones."""
    return F.filter(F.transform(arr, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def title_case(col: Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(col)
