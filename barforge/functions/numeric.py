"""Strict number parsing and NULL-safe arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal literal: optional sign, digits with an optional fraction
#: (or a bare fraction), optional exponent. ``NaN``, ``inf``, ``1d`` and hex
#: forms, which ``try_cast`` would accept, are excluded.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: An unsigned integer literal.
UNSIGNED_INTEGER = r"^[0-9]+$"

#: White space removed around fields: space, tab, CR, LF, vertical tab, form feed.
WHITE_SPACE = " \t\r\n\x0b\x0c"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def finite_or_null(c: Column) -> Column:
    """Replace NaN and +/-infinity by NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(text: Column) -> Column:
    """Parse text as a double only when, trimmed, it is a plain decimal literal.

    Anything else (blank, ``NaN``, ``inf``, ``oops``, ``-``) is NULL, and so is
    a literal whose value overflows a double.
    """
    t = strip_space(text)
    v = t.try_cast("double")
    # The pattern already excludes NaN and infinity text; only overflow is left.
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_unsigned_long(text: Column) -> Column:
    """Parse trimmed text as a long only when it is an unsigned integer."""
    t = strip_space(text)
    return F.when(t.rlike(UNSIGNED_INTEGER), t.try_cast("long"))


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor and for non-finite results."""
    return finite_or_null(F.try_divide(num, den))
