"""Text statistics computed using only built-in Spark functions.

A word is a run of characters other than ASCII whitespace. Lines are delimited by line feeds and are counted only
if they contain a word. Lengths are in code points. Null text is treated as empty, so all of its counts are 0.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.llm.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that for it with as was on be by at this have from are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class _TextParts:
    text: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]

    def matches(self, pattern: str) -> Column:
        return F.regexp_count(self.text, F.lit(pattern))

    def lines_like(self, pattern: str) -> Column:
        return F.size(F.filter(self.lines, lambda line: line.rlike(pattern)))


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements."""
    n_pairs = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), func)


def _count_consecutive_duplicates(parts: _TextParts) -> Column:
    """Count the words that are identical to the preceding word."""
    return F.size(
        F.array_remove(_map_adjacent_pairs(parts.words, lambda a, b: a == b), False)
    )


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted, distinct ``start`` values of the structs whose ``key`` occurs more than once."""

    def get_starts_if_duplicate(a: Column, b: Column) -> Column:
        return F.when(a["key"] == b["key"], F.array(a["start"], b["start"]))

    pairs = let(
        F.sort_array(windows),
        lambda ordered: _map_adjacent_pairs(ordered, get_starts_if_duplicate),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))


def _count_repeated_ngram_words(parts: _TextParts) -> Column:
    """Count the words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    Windows are prefiltered by a hash of their first two and last two words. The full n-gram is built only for
    windows with a duplicate hash.
    """
    n_windows = F.size(parts.words) - (REPEAT_WINDOW - 1)

    def hash_windows(bigram_hashes: Column) -> Column:
        heads = F.slice(bigram_hashes, 1, n_windows)
        tails = F.slice(bigram_hashes, REPEAT_WINDOW - 1, n_windows)
        return F.zip_with(heads, tails, lambda head, tail: F.xxhash64(head, tail))

    def make_window(key: Column, start: Column) -> Column:
        return F.struct(key.alias("key"), start.alias("start"))

    def make_ngram_window(start: Column) -> Column:
        return make_window(
            F.concat_ws(" ", F.slice(parts.words, start + 1, REPEAT_WINDOW)), start
        )

    def count_covered_words(starts: Column) -> Column:
        increments = _map_adjacent_pairs(
            starts, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW))
        )
        initial = F.when(F.size(starts) > 0, REPEAT_WINDOW).otherwise(0)
        return F.aggregate(increments, initial, lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _find_duplicate_window_starts(F.transform(hashes, make_window))
        n_covered = let(
            _find_duplicate_window_starts(F.transform(candidates, make_ngram_window)),
            count_covered_words,
        )
        # Most texts have no duplicate hashes, and array_distinct detects that faster than sorting.
        return F.when(
            F.size(F.array_distinct(hashes)) < n_windows, n_covered
        ).otherwise(0)

    hashes = let(
        _map_adjacent_pairs(parts.words, lambda a, b: F.xxhash64(a, b)), hash_windows
    )
    return F.when(n_windows > 1, let(hashes, count_repeated_words)).otherwise(0)


_COUNT_FUNCTIONS: dict[str, Callable[[_TextParts], Column]] = {
    "n_words": lambda parts: F.size(parts.words),
    "word_chars": lambda parts: F.length(F.concat_ws("", parts.words)),
    "n_echo_words": _count_consecutive_duplicates,
    "n_stop_words": lambda parts: F.size(
        F.filter(parts.words, lambda word: F.lower(word).isin(*parts.stop_words))
    ),
    "n_repeat_words": _count_repeated_ngram_words,
    "n_symbols": lambda parts: parts.matches(SYMBOL_PATTERN),
    "n_capitals": lambda parts: parts.matches(r"\p{Lu}"),
    "n_non_letters": lambda parts: parts.matches(r"[^\p{L}\s\p{M}]"),
    "n_lines": lambda parts: F.size(parts.lines),
    "n_dup_lines": lambda parts: F.size(parts.lines)
    - F.size(F.array_distinct(parts.lines)),
    "n_bullet_lines": lambda parts: parts.lines_like(r"^\s*+[-*•]\s"),
    "n_ellipsis_lines": lambda parts: parts.lines_like(r"(\.\.\.|…)\s*+\z"),
}

COUNT_NAMES = tuple(_COUNT_FUNCTIONS)


@dataclass(frozen=True)
class Ratio:
    """The ratio of two counts from ``COUNT_NAMES``, or a single count. A denominator of 0 is treated as 1."""

    numerator: str
    denominator: str | None = None

    def __post_init__(self):
        if unknown := set(self.counts) - set(COUNT_NAMES):
            raise ValueError(
                f"unknown counts {sorted(unknown)}; choose from {COUNT_NAMES}"
            )

    def __str__(self) -> str:
        return " / ".join(self.counts)

    @property
    def counts(self) -> list[str]:
        return (
            [self.numerator, self.denominator] if self.denominator else [self.numerator]
        )

    def of(self, counts: Column) -> Column:
        return counts[self.numerator] / (
            F.greatest(counts[self.denominator], F.lit(1)) if self.denominator else 1
        )


def compute_text_counts(
    text: Column,
    names: Iterable[str] = COUNT_NAMES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the requested counts, splitting the text only once. Stop words must be lowercase."""
    full_text = F.coalesce(text, F.lit(""))
    all_words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(
        F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(parts: _TextParts) -> Column:
        return F.struct(
            *(
                _COUNT_FUNCTIONS[name](parts).cast("bigint").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    return let(
        all_words,
        lambda words: let(
            all_lines,
            lambda lines: build_counts(_TextParts(full_text, words, lines, stop_words)),
        ),
    )
