"""Text predicates and clean-ups used by the screening rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """NULL or exactly ''. A value of spaces counts as present."""
    return c.isNull() | (c == F.lit(""))


def is_blank(c: Column) -> Column:
    """NULL, '' or made only of U+0020 spaces; tabs and other white space are not blank."""
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest ('aNN mARIE' -> 'Ann marie').

    Unlike ``initcap`` only the first character of the whole value is raised.
    NULL stays NULL and '' stays ''.
    """
    return F.concat(F.upper(F.left(c, F.lit(1))), F.lower(F.substring(c, 2, 2147483647)))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")
