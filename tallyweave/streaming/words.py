"""Word counts over a stream of lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.words import (
    WordRules,
    count_tokens,
    count_words,
    get_top_words,
    sum_counts,
)
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.word_files import COUNTS_SCHEMA
from tallyweave.streaming.runner import RunningStream, create_dead_letter_table, start

_DAILY_COUNTS_SCHEMA = "day date, word string, n bigint"


def start_word_count_stream(
    lines: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> RunningStream:
    """Maintain raw token counts in ``table``, deduplicating by ``line_id`` no matter how late a duplicate arrives.

    Seen IDs must never expire, so ``<table>_seen`` stores them as bitmasks of 64 consecutive IDs. This takes
    about one bit per line instead of one state store key per line, and each batch reads only the bitmasks that
    cover its ID range.
    """
    spark = lines.sparkSession
    counts_table = BatchTable(spark, table, COUNTS_SCHEMA, merge=sum_counts)
    seen_table = BatchTable(
        spark, f"{table}_seen", "block bigint, mask bigint", merge=_merge_bitmasks
    )
    block = F.shiftright("line_id", 6)
    bit = F.expr("shiftleft(1L, int(line_id & 63))")

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_lines = batch_df.select("line_id", "line_text").distinct()
        if not seen_table.is_new():
            min_block, max_block = batch_df.agg(F.min(block), F.max(block)).first()
            masks = seen_table.rows().filter(
                F.col("block").between(min_block, max_block)
            )
            is_duplicate = (F.col("block") == block) & (
                F.col("mask").bitwiseAND(bit) != 0
            )
            new_lines = new_lines.join(masks, is_duplicate, "left_anti")
        # Write counts before marking IDs as seen, or a replayed batch could drop its own lines as duplicates.
        counts_table.append(batch_name, count_tokens(new_lines))
        seen_table.append(
            batch_name,
            _merge_bitmasks(batch_df.select(block.alias("block"), bit.alias("mask"))),
        )

    return RunningStream(
        start(lines, write_batch, [counts_table, seen_table], checkpoint, interval),
        counts_table.read,
    )


def _merge_bitmasks(masks: DataFrame) -> DataFrame:
    return (
        masks.groupBy("block")
        .agg(F.bit_or("mask").alias("mask"))
        .sortWithinPartitions("block")
    )


def start_daily_top_words_stream(
    lines: DataFrame,
    rules: WordRules,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    *,
    k: int = 10,
    max_delay_seconds: int = 3600,
) -> RunningStream:
    """Maintain the ``k`` most frequent words per ``written_at`` day in ``table``.

    Lines with no event time, or delayed by more than ``max_delay_seconds``, go to ``<table>_set_aside``.
    Lateness is evaluated per line because a watermark would make it depend on batch boundaries.
    Full counts are stored in ``<table>_counts``, and each batch re-ranks only the days it updates.
    """
    spark = lines.sparkSession

    def merge_rankings(candidates: DataFrame) -> DataFrame:
        # Counts never decrease, so a word's maximum count is its latest and stale entries drop out of the top k.
        latest_counts = candidates.groupBy("day", "word").agg(F.max("n").alias("n"))
        return get_top_words(latest_counts, k, by=["day"])

    ranking_table = BatchTable(
        spark,
        table,
        "day date, rank bigint, word string, n bigint",
        merge=merge_rankings,
    )
    counts_table = BatchTable(
        spark,
        f"{table}_counts",
        _DAILY_COUNTS_SCHEMA,
        merge=lambda df: _sort_by_day(sum_counts(df)),
    )
    rejected_table = create_dead_letter_table(lines, f"{table}_set_aside", "reason")
    deadline = F.col("written_at") + F.make_dt_interval(secs=F.lit(max_delay_seconds))
    reason = F.when(F.col("written_at").isNull(), "undated").when(
        F.col("arrived_at") > deadline, "late"
    )

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        rejected_table.append(
            batch_name, batch_df.withColumn("reason", reason).filter(reason.isNotNull())
        )
        on_time_df = batch_df.filter(reason.isNull()).withColumn(
            "day", F.to_date("written_at")
        )
        counts_table.append(
            batch_name, _sort_by_day(count_words(on_time_df, rules, by=["day"]))
        )
        if not ranking_table.has_batch(batch_name):
            batch_days = [
                row.day
                for row in counts_table.rows_of(batch_name)
                .select("day")
                .distinct()
                .collect()
            ]
            totals = sum_counts(
                counts_table.rows().filter(F.col("day").isin(batch_days))
            )
            ranking_table.append(batch_name, get_top_words(totals, k, by=["day"]))

    return RunningStream(
        start(
            lines,
            write_batch,
            [ranking_table, counts_table, rejected_table],
            checkpoint,
            interval,
        ),
        ranking_table.read,
    )


def _sort_by_day(counts: DataFrame) -> DataFrame:
    """Sort each partition by day to enable data skipping without writing a small file per day per batch."""
    return counts.sortWithinPartitions("day")
