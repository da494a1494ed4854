"""Column expressions for rendering and parsing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent; nothing else, no surrounding spaces.
DECIMAL_TEXT = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A whole number as text.
WHOLE_TEXT = r"\A[+-]?\d+\z"
# Exactly four digits, a dash, two digits, a dash, two digits.
ISO_DATE_SHAPE = r"\A\d{4}-\d{2}-\d{2}\z"


def jvm_double_text(c: Column) -> Column:
    """A double as the JVM prints it: 145.0, 0.5, 1.0E7, NaN; null stays null."""
    return c.cast("double").cast("string")


def text_or_null(c: Column) -> Column:
    """A value as interpolated text, with null written as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def parse_decimal(c: Column) -> Column:
    """Text read as a decimal number; null when it is not one."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_whole(c: Column) -> Column:
    """Text read as a whole number (bigint); null when it is not one or overflows."""
    return F.when(c.rlike(WHOLE_TEXT), c.try_cast("bigint"))


def parse_iso_date(c: Column) -> Column:
    """Text read as a calendar date written exactly ``YYYY-MM-DD``; null otherwise."""
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(ISO_DATE_SHAPE) & (F.date_format(parsed, "yyyy-MM-dd") == c), parsed)
