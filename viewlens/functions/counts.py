"""Parsing statistics counts stored as text.

Counts reach the collection as JSON numbers or strings, padded, empty, or as
words such as ``nan`` and ``None``.  A count is readable when its text, with
surrounding white space removed, is a finite decimal number; sign, fraction
and exponent are allowed.  Everything else reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
NEGATIVE_INTEGER_PATTERN = r"^-[0-9]+$"

_INF = float("inf")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_count(c: Column) -> Column:
    """Count text to DOUBLE: the value of a finite decimal number, else NULL."""
    text = strip_ws(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def parse_integer_count(c: Column) -> Column:
    """Count text to BIGINT when it is an optionally signed integer, else NULL."""
    text = strip_ws(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def truncated_count(c: Column) -> Column:
    """A readable count truncated toward zero, as BIGINT."""
    value = parse_count(c)
    return F.when(F.abs(value) < F.lit(9.2e18), value.cast("bigint"))


def count_kind(c: Column) -> Column:
    """Classify a raw count text for cleaning reports.

    ``null``; ``empty`` when blank after trimming; ``integer`` when digits only
    and unpadded; ``padded_integer`` when digits only after trimming;
    ``negative`` for a minus sign then digits; ``decimal`` for any other finite
    decimal number; ``other`` for the rest (nan, None, inf, words).
    """
    text = strip_ws(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(text.rlike(DIGITS_PATTERN) & (text == c), F.lit("integer"))
        .when(text.rlike(DIGITS_PATTERN), F.lit("padded_integer"))
        .when(text.rlike(NEGATIVE_INTEGER_PATTERN), F.lit("negative"))
        .when(parse_count(c).isNotNull(), F.lit("decimal"))
        .otherwise(F.lit("other"))
    )


def per_view(numerator: Column, views: Column) -> Column:
    """``numerator / views`` when views is positive and numerator known, else 0.0."""
    return F.when((views > 0) & numerator.isNotNull(), numerator / views).otherwise(F.lit(0.0))


def per_view_or_null(numerator: Column, views: Column) -> Column:
    """Like ``per_view`` but NULL when views is positive and the numerator unknown."""
    return F.when(views > 0, numerator / views).otherwise(F.lit(0.0))
