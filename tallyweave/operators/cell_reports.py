"""Profiling reports for a wide-column table: column statistics and the distribution of writes across row keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ordering import add_running_sums
from tallyweave.workspace import materialize


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute ``n_cells``, ``fill_rate``, ``n_distinct``, ``n_integer`` and ``max_length`` per family and qualifier."""
    cells = materialize(cells)
    row_count = cells.agg(F.count_distinct("row_key")).scalar()
    value_counts = cells.groupBy("col_family", "qualifier", "cell_value").agg(
        F.count("*").alias("n")
    )
    is_integer = F.col("cell_value").rlike(r"\A[0-9]+\z")
    column_stats = value_counts.groupBy("col_family", "qualifier").agg(
        F.sum("n").alias("n_cells"),
        F.count("*").alias("n_distinct"),
        F.sum(F.when(is_integer, F.col("n")).otherwise(0)).alias("n_integer"),
        F.max(F.length("cell_value")).cast("bigint").alias("max_length"),
    )
    fill_rate = (F.col("n_cells") / row_count).alias("fill_rate")
    return column_stats.select(
        "col_family",
        "qualifier",
        "n_cells",
        fill_rate,
        "n_distinct",
        "n_integer",
        "max_length",
    )


def find_hot_rows(
    log: DataFrame, requests: DataFrame, factor: float = 5.0
) -> DataFrame:
    """Return rows with over ``factor`` times the mean traffic, with their ``n_writes``, ``n_reads`` and ``share``."""
    traffic = (
        log.selectExpr("row_key", "true AS writes")
        .union(requests.selectExpr("row_key", "false"))
        .dropna()
    )
    count_exprs = (
        F.count_if("writes").alias("n_writes"),
        F.count_if(~F.col("writes")).alias("n_reads"),
    )
    row_traffic = materialize(traffic.groupBy("row_key").agg(*count_exprs))
    load = F.col("n_writes") + F.col("n_reads")
    hot_rows = row_traffic.filter(load > factor * row_traffic.agg(F.avg(load)).scalar())
    return hot_rows.withColumn("share", load / row_traffic.agg(F.sum(load)).scalar())


def compute_row_key_splits(
    writes: DataFrame, ranges: int = 16, resolution: int = 1000
) -> DataFrame:
    """Compute split points (``split_no``, ``split_key``) that partition writes into ranges of roughly equal load.

    Spark's quantile sketches only support numeric values, so each task downsamples its keys to ``resolution``
    weighted keys, and only those summaries are shuffled. Every write is read, and a split's rank error is at most
    ``2 / resolution`` of the total. A hot key may appear as several split points.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        samples = [
            _downsample_keys(
                batch.append_column("weight", pa.repeat(1, len(batch))), resolution
            )
            for batch in batches
        ]
        if samples:
            yield from _downsample_keys(
                pa.Table.from_batches(samples), resolution
            ).to_batches()

    summaries = writes.select("row_key").mapInArrow(
        summarize_partition, "row_key string, weight bigint"
    )
    weights = materialize(
        summaries.groupBy("row_key").agg(F.sum("weight").alias("weight"))
    )
    cumulative_weights = add_running_sums(
        weights, ["row_key"], {"up_to": F.col("weight")}
    )
    # A key is split point s if s / ranges of the total weight falls within its cumulative weight interval.
    split_bounds = cumulative_weights.withColumn(
        "total", weights.agg(F.sum("weight")).scalar()
    ).selectExpr(
        "row_key",
        f"(up_to - weight) * {ranges:d} div total + 1 AS lowest",
        f"least(up_to * {ranges:d} div total, {ranges - 1}) AS highest",
    )
    split_no_expr = "explode(sequence(int(lowest), int(highest))) AS split_no"
    return split_bounds.filter("lowest <= highest").selectExpr(
        split_no_expr, "row_key AS split_key"
    )


def _downsample_keys(
    keys: pa.RecordBatch | pa.Table, size: int
) -> pa.RecordBatch | pa.Table:
    """Sample up to ``size`` keys at even weight intervals, adding each dropped key's weight to the next sampled key."""
    keys = keys.sort_by("row_key")
    cumulative_weights = np.cumsum(keys["weight"].to_numpy())
    indices = np.unique(
        np.searchsorted(
            cumulative_weights, np.arange(1, size + 1) * cumulative_weights[-1] // size
        )
    )
    return keys.take(indices).set_column(
        1, "weight", pa.array(np.diff(cumulative_weights[indices], prepend=0))
    )
