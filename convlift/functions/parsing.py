"""Strict number parsing. Spark's built-in casts also accept ``nan``, ``1d`` and tab-padded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when
from pyspark.sql.types import DataType

from convlift.functions.scores import is_finite

# Possessive quantifiers prevent backtracking, so matching stays linear on very long fields.
INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unpadded(text: Column) -> Column:
    """Trim leading and trailing spaces and carriage returns."""
    return btrim(text, lit(" \r"))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an optionally signed ASCII integer. Return null if it is malformed or overflows the type."""
    return when(matches(text, INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal (optional sign, point and exponent) as a double; null if malformed or not finite."""
    number = text.try_cast("double")
    return when(matches(text, DECIMAL) & is_finite(number), number)
