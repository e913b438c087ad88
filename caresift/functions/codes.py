"""Diagnosis code sets as arrays.

A code set is kept as a sorted array of distinct codes inside a plan and only
formatted as text (joined with ', ') on output. Cleaning a text of codes means:
split on commas, delete every U+0020 space, drop empty pieces. Codes compare
exactly: case, dots and tabs are significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_SEPARATOR = ", "


def code_pieces(text: Column) -> Column:
    """The non-empty, space-free pieces of a comma list, in order; NULL for NULL."""
    return F.array_remove(F.split(F.replace(text, F.lit(" "), F.lit("")), ","), "")


def code_set(text: Column) -> Column:
    """Distinct cleaned codes of a text, sorted by code point."""
    return F.array_sort(F.array_distinct(code_pieces(text)))


def wide_code_set(*cols: Column) -> Column:
    """Code set of several code columns; NULL columns add nothing, the result is never NULL."""
    return code_set(F.concat_ws(",", *cols))


def format_codes(codes: Column) -> Column:
    """Join a code array with ', '; NULL when the array is NULL or empty."""
    return F.when(F.size(codes) > 0, F.array_join(codes, CODE_SEPARATOR))


def parse_codes(text: Column) -> Column:
    """The codes of a formatted code set: the pieces between ', '."""
    return F.when(text.isNotNull(), F.split(text, CODE_SEPARATOR))
