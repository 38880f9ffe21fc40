"""Strict numeric parsing. Invalid input returns null instead of raising an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally space-padded: optional sign, digits with at most one decimal point, optional exponent.
# A plain cast would also accept NaN, 1d and hexadecimal forms.
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every other double."""
    return F.abs(number) <= sys.float_info.max


def parse_small_integer(text: Column) -> Column:
    """Parse one to three ASCII digits as an integer."""
    return F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int"))


def score(text: Column) -> Column:
    """Parse a course score: an integer from 0 to 100."""
    value = parse_small_integer(text)
    return F.when(value <= 100, value)
