"""Filter documents with threshold-based quality rules, compiled into a single projection with no UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.columns import let, with_struct_fields
from tallyweave.llm.text_statistics import STOP_WORDS, Ratio, compute_text_counts


@dataclass(frozen=True)
class Threshold:
    """A rule that a document passes if its ratio is within the inclusive bounds."""

    name: str
    ratio: Ratio
    at_least: float = 0.0
    at_most: float = float("inf")

    def is_failed(self, counts: Column) -> Column:
        return ~self.ratio.of(counts).between(self.at_least, self.at_most)


# Based on the web-text filters of Rae et al. (2021), relaxed for languages with long words.
THRESHOLDS = (
    Threshold("too_short", Ratio("n_words"), at_least=20),
    Threshold("word_length", Ratio("word_chars", "n_words"), at_least=3, at_most=12),
    Threshold("symbols", Ratio("n_symbols", "n_words"), at_most=0.1),
    Threshold("capitals", Ratio("n_capitals", "word_chars"), at_most=0.4),
    Threshold("non_letters", Ratio("n_non_letters", "word_chars"), at_most=0.3),
    Threshold("few_stop_words", Ratio("n_stop_words", "n_words"), at_least=0.02),
    Threshold("repeated_words", Ratio("n_repeat_words", "n_words"), at_most=0.3),
    Threshold("repeated_lines", Ratio("n_dup_lines", "n_lines"), at_most=0.3),
    Threshold("bullet_lines", Ratio("n_bullet_lines", "n_lines"), at_most=0.9),
    Threshold("ellipsis_lines", Ratio("n_ellipsis_lines", "n_lines"), at_most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the counts used by the thresholds, the names of the ``failed_rules``, and ``kept`` (true if none failed).

    Each row is evaluated independently on its full text, with no shuffle. Null and empty texts have counts and ratios
    of 0, so the default thresholds reject them. A ratio equal to a bound passes.
    """
    return with_struct_fields(
        documents, evaluate_quality_rules(F.col(text_column), thresholds, stop_words)
    )


def evaluate_quality_rules(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return the columns of :func:`apply_quality_rules` as one struct, for use in any batch or streaming query."""
    if not thresholds:
        raise ValueError("at least one threshold is needed")
    count_names = list(
        dict.fromkeys(
            name for threshold in thresholds for name in threshold.ratio.counts
        )
    )

    def build_result(counts: Column) -> Column:
        failed_rules = F.array_compact(
            F.array(*(F.when(rule.is_failed(counts), rule.name) for rule in thresholds))
        )
        count_columns = (counts[name].alias(name) for name in count_names)
        return F.struct(
            *count_columns,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept")
        )

    return let(compute_text_counts(text, count_names, stop_words), build_result)
