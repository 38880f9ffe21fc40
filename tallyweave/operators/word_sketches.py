"""Approximate word statistics from fixed-size, mergeable sketches, for vocabularies too large to shuffle."""

import datetime
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.sizing import merge_group
from tallyweave.operators.words import WordRules, words


def build_daily_vocabulary_sketches(
    lines: DataFrame, rules: WordRules, precision: int = 14
) -> DataFrame:
    """Return the exact ``n_words`` and a HyperLogLog ``sketch`` of the distinct words for each arrival ``day``.

    A sketch has ``2 ** precision`` registers. The default uses 16 KB and has a relative error of about 0.8%.
    """
    dated_lines = lines.withColumn("day", F.to_date("arrived_at"))
    return (
        words(dated_lines, rules, keep=["day"])
        .groupBy("day", merge_group())
        .agg(
            F.count("*").alias("n"), F.hll_sketch_agg("word", precision).alias("sketch")
        )
        .groupBy("day")
        .agg(F.sum("n").alias("n_words"), F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the daily (``distinct_day``) and cumulative (``distinct_so_far``) vocabulary size."""
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of corpus size.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return sketches.select(
        "day",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("distinct_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def estimate_vocabulary_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return a single row with ``n_words`` and the estimated ``n_distinct`` for an inclusive date range."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
    )


def estimate_frequent_words(
    lines: DataFrame, rules: WordRules, min_share: float = 0.001
) -> DataFrame:
    """Return ``word``, ``n_estimate`` and ``n_total`` for words that make up at least ``min_share`` of the text.

    Runs in a single pass with a Misra-Gries sketch of about ``10 / min_share`` counters per task. Counts are never
    underestimated, and are overestimated by less than ``n_total * min_share / 2``. There are therefore no false
    negatives, and no word with a share below ``min_share / 2`` is reported.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.00001 and 1, got {min_share}")
    n_counters = math.ceil(10 / min_share)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(n_counters)
    )
    summary = (
        words(lines, rules)
        .groupBy(merge_group())
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), F.lit(n_counters)
            ).alias("sketch"),
        )
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit(True))
        .agg(F.sum("n").alias("n_total"), merged_sketch.alias("sketch"))
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    estimates = summary.select(
        F.inline(top_words).alias("word", "n_estimate"), "n_total"
    )
    return estimates.filter(F.col("n_estimate") >= F.col("n_total") * min_share)
