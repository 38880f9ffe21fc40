"""Text tokenization and normalization."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters. Vertical tabs and no-break spaces do not split tokens.
SEPARATORS = r" \t\n\r\f"

# Characters removed by cleaning: ASCII digits and Unicode punctuation. Symbols such as $ and + are not punctuation.
DIGITS = "0-9"
PUNCTUATION = r"\p{P}"


def tokens(text: Column | str) -> Column:
    """Split text on separators into an array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+"), 0)


def has_separator(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(f"[{SEPARATORS}]"))


def fold_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules."""
    return F.lower(text)


def strip_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, f"[{DIGITS}]+", "")


def strip_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(text, f"[{PUNCTUATION}]+", "")


def clean(text: Column | str, lowercase: bool = True) -> Column:
    """Optionally lowercase, then remove digits and punctuation in one pass: ``Well-known`` becomes ``wellknown``."""
    return F.regexp_replace(
        fold_case(text) if lowercase else text, f"[{DIGITS}{PUNCTUATION}]+", ""
    )


def remove_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Remove all matches of each regex in order, applying each pattern to the output of the previous one."""
    # (?d) makes LF the only line terminator for '.', '^' and '$', as in Perl.
    return reduce(
        lambda acc, pattern: F.regexp_replace(acc, f"(?d){pattern}", ""), patterns, text
    )


def get_top_level_dir(path: Column | str) -> Column:
    """Return the part of a path before its first slash, or the whole path if it has none."""
    return F.substring_index(path, "/", 1)
