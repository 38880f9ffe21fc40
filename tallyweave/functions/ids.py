"""Helpers for person ids and id lists. Ids are compared as exact strings: case and leading zeros are significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter and padding characters for ids: space and U+0009 to U+000D.
WHITESPACE = " \t\n\x0b\x0c\r"


def trim_id(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def split_ids(text: Column) -> Column:
    """Split text on whitespace. Leading or trailing whitespace produces an empty element."""
    return F.split(text, f"[{WHITESPACE}]+")


def clean_id_list(ids: Column | str) -> Column:
    """Remove nulls, empty strings and duplicates from an id array, and sort it in ascending byte order."""
    return F.sort_array(F.array_except(ids, F.array(F.lit(""), F.lit(None))))
