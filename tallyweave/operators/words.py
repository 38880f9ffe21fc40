"""Word counting and ranking. Input lines are read from the ``line_text`` column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.text import clean, remove_patterns, tokens
from tallyweave.operators.ordering import add_running_sums, top_k
from tallyweave.operators.sizing import is_small, estimate_shuffle_tasks
from tallyweave.operators.skew import find_hot_keys, salted_join
from tallyweave.workspace import materialize

# Nesting regex expressions more deeply causes a stack overflow in Spark's analyzer.
_PATTERNS_PER_STEP = 40

# Counts by file and word are several times the size of the stored text.
_COUNT_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class WordRules:
    """Token cleaning and filtering rules. A word is a cleaned token that meets ``min_length`` and is not a stop word.

    ``stop_words`` has a ``word`` column. Its entries are not normalized, so one with an uppercase letter or an
    apostrophe never matches a cleaned token. Length is measured in code points.
    """

    stop_words: DataFrame | None = None
    lowercase: bool = True
    min_length: int = 3

    def clean(self, text: Column | str) -> Column:
        return clean(text, self.lowercase)

    def long_enough(self, word: Column | str) -> Column:
        return F.length(word) >= max(1, self.min_length)

    def without_stop_words(self, df: DataFrame) -> DataFrame:
        """Drop the rows whose ``word`` is on the stop list.

        Apply this after counting. If the list is small enough to broadcast, Spark pushes the join below the
        aggregation; otherwise it is joined with one row per word, so frequent words cause no skew.
        """
        if self.stop_words is None:
            return df
        return df.join(self.stop_words.select("word"), "word", "left_anti").select(
            *df.columns
        )


def frequency_order() -> list[Column]:
    """Return the sort order for all word rankings: count descending, then word in ascending byte order."""
    return [F.desc("n"), F.asc("word")]


def tokenize(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and ``word`` for each raw token, preserving case and punctuation."""
    return lines.select(*keep, F.explode(tokens("line_text")).alias("word"))


def extract_clean_tokens(
    lines: DataFrame, rules: WordRules, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cleaned token that meets the minimum length. Stop words are not removed."""
    cleaned = lines.select(
        *keep, F.explode(tokens(rules.clean("line_text"))).alias("word")
    )
    return cleaned.filter(rules.long_enough("word"))


def words(lines: DataFrame, rules: WordRules, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per word occurrence. Uses a salted join if the stop list is too large to broadcast."""
    occurrences = extract_clean_tokens(lines, rules, keep)
    if rules.stop_words is None:
        return occurrences
    stop_words = rules.stop_words.select("word")
    if is_small(stop_words):
        filtered = occurrences.join(F.broadcast(stop_words), "word", "left_anti")
    else:
        filtered = salted_join(
            occurrences, stop_words.distinct(), ["word"], "left_anti"
        )
    return filtered.select(*occurrences.columns)


def count_tokens(lines: DataFrame) -> DataFrame:
    """Return ``word`` and its count ``n`` for each distinct raw token."""
    return tokenize(lines).groupBy("word").agg(F.count("*").alias("n"))


def count_within_files(
    lines: DataFrame, count_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``count_fn``, an aggregation whose grouping keys all include ``file_path``.

    Lines are repartitioned by file so that words can be counted without a further shuffle. Files too large
    for a single task skip the repartition and rely on the shuffles in ``count_fn`` instead.
    """
    hot_keys = find_hot_keys(lines, ["file_path"])
    hot_lines, other_lines = hot_keys.split(lines) if hot_keys else (None, lines)
    counts = count_fn(
        other_lines.repartition(
            estimate_shuffle_tasks(lines, _COUNT_GROWTH_FACTOR), "file_path"
        )
    )
    return counts.unionByName(count_fn(hot_lines)) if hot_keys else counts


def count_words(
    lines: DataFrame, rules: WordRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``word`` and its count ``n`` for each distinct word, optionally grouped by the ``by`` columns."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        counts = (
            extract_clean_tokens(df, rules, by)
            .groupBy(*by, "word")
            .agg(F.count("*").alias("n"))
        )
        return rules.without_stop_words(counts)

    if "file_path" in by:
        return count_within_files(
            lines, lambda df: aggregate_counts(df.sortWithinPartitions("file_path"))
        )
    return aggregate_counts(lines)


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n``, grouping by all other columns."""
    group_keys = [name for name in counts.columns if name != "n"]
    return counts.groupBy(*group_keys).agg(F.sum("n").alias("n"))


def merge_count_files(counts: DataFrame) -> DataFrame:
    """Return the total count ``n`` and the number of distinct source files ``n_files`` for each ``word``."""
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.count_distinct("file_path").alias("n_files")
    )


def get_top_words(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``rank``, ``word`` and ``n`` for the ``k`` most frequent words, overall or per group."""
    return top_k(counts, frequency_order(), k, by).select(*by, "rank", "word", "n")


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency and add ``coverage``, the cumulative share of the text up to each rank."""
    counts = materialize(counts)
    ranked = add_running_sums(
        counts, frequency_order(), {"rank": F.lit(1), "covered": F.col("n")}
    )
    total = counts.agg(F.sum("n")).scalar()
    return ranked.select(
        "rank", "n", "word", (F.col("covered") / total).alias("coverage")
    )


def strip_patterns(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Remove the matches of each pattern in order, adding ``cleaned`` text and ``n_removed`` (in code points).

    Patterns are validated eagerly: an invalid one raises ``ValueError`` before any row is read.
    """
    _validate_patterns(lines.sparkSession, patterns)
    stripped = lines.withColumn("cleaned", F.col("line_text"))
    for start in range(0, len(patterns), _PATTERNS_PER_STEP):
        remaining_text = remove_patterns(
            F.col("cleaned"), patterns[start : start + _PATTERNS_PER_STEP]
        )
        # Exploding a one-element array stops the optimizer from collapsing the projections into one expression.
        stripped = stripped.withColumn("cleaned", F.explode(F.array(remaining_text)))
    return stripped.withColumn(
        "n_removed", (F.length("line_text") - F.length("cleaned")).cast("bigint")
    )


def _validate_patterns(spark: SparkSession, patterns: Sequence[str]) -> None:
    java_pattern_class = getattr(spark._jvm, "java.util.regex.Pattern")
    for pattern in patterns:
        try:
            java_pattern_class.compile(pattern)
        except IllegalArgumentException as error:
            raise ValueError(f"invalid pattern {pattern!r}: {error}") from None


@dataclass(frozen=True)
class TokenAudit:
    """Word counts after filtering, and a single row of totals that breaks down the dropped tokens by reason."""

    counts: DataFrame
    totals: DataFrame


def audit_tokens(lines: DataFrame, rules: WordRules) -> TokenAudit:
    """Count words and the tokens dropped by each rule in a single pass over the text.

    The totals are ``n_lines``, ``n_tokens``, ``n_emptied``, ``n_short``, ``n_stopped`` and ``n_kept``. They are
    aggregated alongside the word counts because accumulators would double-count recomputed tasks.
    """
    exploded = lines.select(
        F.array_size(tokens("line_text")).alias("n_raw"), "line_text"
    ).select(
        "n_raw",
        F.posexplode_outer(tokens(rules.clean("line_text"))).alias("position", "word"),
    )
    is_line_start = F.coalesce("position", F.lit(0)) == 0
    token_stats = materialize(
        exploded.groupBy("word").agg(
            F.count("word").alias("n"),
            F.count_if(is_line_start).alias("n_lines"),
            F.sum(F.when(is_line_start, F.col("n_raw"))).alias("n_tokens"),
        )
    )
    word_counts = rules.without_stop_words(
        token_stats.filter(rules.long_enough("word")).select("word", "n")
    )

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    n_long_tokens = sum_or_zero(F.when(rules.long_enough("word"), F.col("n")))
    totals = token_stats.unionByName(
        word_counts.select(F.col("n").alias("n_kept")), allowMissingColumns=True
    ).agg(
        sum_or_zero("n_lines").alias("n_lines"),
        sum_or_zero("n_tokens").alias("n_tokens"),
        (sum_or_zero("n_tokens") - sum_or_zero("n")).alias("n_emptied"),
        (sum_or_zero("n") - n_long_tokens).alias("n_short"),
        (n_long_tokens - sum_or_zero("n_kept")).alias("n_stopped"),
        sum_or_zero("n_kept").alias("n_kept"),
    )
    return TokenAudit(word_counts, totals)
