"""Column expressions for comma-separated, space-padded text records.

Everything here is a native Spark expression: it runs inside whole-stage
codegen, never throws under ANSI mode and returns NULL where a value is
missing or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional white space, optional sign, digits, an optional
# fraction that is cut off, optional white space.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, pieces: int = -1) -> Column:
    """Split on every comma, with no quoting; empty pieces are kept. With
    ``pieces`` > 0 the split stops there: the last piece holds the rest of
    the line, so fields before it are exact and long tails are not split."""
    return F.split(_col(c), ",", pieces)


def field_count(c: Column | str) -> Column:
    """Number of comma-separated pieces of a line."""
    return F.size(split_fields(c))


def strip_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces at both ends; tabs and CR are kept."""
    return F.trim(_col(c))


def field_at(fields: Column | str, index: int) -> Column:
    """0-based field, stripped of spaces; NULL past the end of the line."""
    return strip_spaces(F.get(_col(fields), index))


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit integer: the fraction is truncated, anything else
    (empty, exponent, words, out of range) is NULL."""
    digits = F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("int")


def basename(c: Column | str) -> Column:
    """Last '/'-separated segment of a path, unchanged (spaces kept)."""
    return F.substring_index(_col(c), "/", -1)


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)
