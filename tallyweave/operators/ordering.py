"""Ranking, running totals and sorted lists that never sort a whole table or a hot key's rows in one task.

Large groups are range-partitioned into consecutive slices. Each slice is processed independently, and the results
are combined using only one summary row per slice.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.sizing import is_small
from tallyweave.operators.skew import HotKeys, find_hot_keys
from tallyweave.workspace import materialize

Order = Sequence[Column | str]

# Up to this many rows per group, Spark applies the window group limit to each map partition before the shuffle.
_PARTIAL_LIMIT = 1000


def top_k(df: DataFrame, order: Order, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows in ``order``, overall or per group, with a 1-based ``rank`` column.

    Each task keeps only its local top ``k`` per group before shuffling, so a hot key costs no more than any
    other. For a large ``k``, all rows are numbered in range partitions instead.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    if k > _PARTIAL_LIMIT:
        return add_row_numbers(df, order, "rank", keys).filter(F.col("rank") <= k)
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def add_row_numbers(
    df: DataFrame, order: Order, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a column of 1-based row numbers in ``order``, overall or per group."""
    return add_running_sums(df, order, {name: F.lit(1)}, keys)


def add_running_sums(
    df: DataFrame, order: Order, values: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in ``values``. Values must be non-null."""
    return _add_running_aggregates(
        df,
        keys,
        order,
        values,
        F.sum,
        lambda carry, local: F.coalesce(carry, F.lit(0)) + local,
    )


def add_running_maxima(
    df: DataFrame, order: Order, values: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running maximum, including the current row, for each entry in ``values``. Nulls are ignored."""
    return _add_running_aggregates(df, keys, order, values, F.max, F.greatest)


def range_partition_by_sample(
    df: DataFrame, column: str, sample: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition by a string column, given a sample of its values, and add the partition index as ``range``.

    This avoids the extra pass over the input that Spark's built-in range partitioning makes to sample it.
    """
    sorted_sample = sorted(sample)
    bounds = (
        sorted(
            {
                sorted_sample[len(sorted_sample) * i // n_partitions]
                for i in range(1, n_partitions)
            }
        )
        if sorted_sample
        else []
    )
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    range_id = F.col("range")
    bucketed = df.withColumn("range", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        reaches_bound = F.get(bounds_array, range_id + (step - 1)) <= F.col(column)
        bucketed = bucketed.withColumn(
            "range", F.when(reaches_bound, range_id + step).otherwise(range_id)
        )
    return (
        bucketed.repartitionById(len(bounds) + 1, "range")
        if bounds
        else bucketed.repartition(1)
    )


def _prepare_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys | None]:
    """Find the hot keys of a large input, materializing it first because detection and splitting read it repeatedly."""
    if is_small(df):
        return df, None
    materialized = materialize(df)
    return materialized, find_hot_keys(materialized, keys)


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_running_columns(*partition_keys: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: aggregate(value).over(window) for name, value in values.items()}

    def aggregate_slices(partitioned: DataFrame) -> DataFrame:
        # Range bounds are resampled on each evaluation, so materialize the slices before reading them twice.
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = sliced.groupBy(*keys, "_slice").agg(
            *(
                aggregate(aggregate(value)).over(preceding_slices).alias(f"_{name}")
                for name, value in values.items()
            )
        )
        # Safe to broadcast: there is at most one carry row per slice plus one per hot key.
        joined = sliced.withColumns(build_running_columns(*keys, "_slice")).join(
            F.broadcast(carries), [*keys, "_slice"]
        )
        totals = (
            combine(F.col(f"_{name}"), F.col(name)).alias(name) for name in values
        )
        return joined.select(*df.columns, *totals)

    if not keys:
        return aggregate_slices(df.repartitionByRange(*order))
    df, hot_keys = _prepare_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumns(build_running_columns(*keys))
    hot_df, regular_df = hot_keys.split(df)
    sliced = aggregate_slices(
        hot_df.repartitionByRange(hot_keys.total_shards, *keys, *order)
    )
    return regular_df.withColumns(build_running_columns(*keys)).unionByName(sliced)


def build_sorted_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: Column,
    separator: str,
) -> DataFrame:
    """Concatenate each group's items, sorted by ``order``, into strings of bounded size.

    Returns the keys, ``run``, ``items`` and ``n_items``. A regular key produces one row with a null ``run``.
    A hot key produces several rows, whose order is given by ``run``.
    """
    sorted_items = F.sort_array(F.collect_list(F.struct(*order, item.alias("_item"))))[
        "_item"
    ]
    aggregates = [
        F.array_join(sorted_items, separator).alias("items"),
        F.count("*").alias("n_items"),
    ]

    def build_single_runs(input_df: DataFrame) -> DataFrame:
        # Repartition first: partial aggregation does not shrink collected lists, so it would only add a sort.
        aggregated = input_df.repartition(*keys).groupBy(*keys).agg(*aggregates)
        return aggregated.selectExpr(*keys, "int(NULL) AS run", "items", "n_items")

    df, hot_keys = _prepare_hot_keys(df, keys)
    if hot_keys is None:
        return build_single_runs(df)
    hot_df, regular_df = hot_keys.split(df)
    partitioned = hot_df.repartitionByRange(hot_keys.total_shards, *keys, *order)
    sliced = materialize(partitioned.withColumn("run", F.spark_partition_id()))
    return build_single_runs(regular_df).unionByName(
        sliced.groupBy(*keys, "run").agg(*aggregates)
    )


def concat_runs(runs: DataFrame, keys: Sequence[str], separator: str) -> DataFrame:
    """Concatenate the output of :func:`build_sorted_runs` into one row per group.

    This only copies bytes that are already sorted. Use it when the result must be a single value, which Spark
    limits to 2 GB; the runs themselves have no such limit.
    """
    sorted_items = F.sort_array(F.collect_list(F.struct("run", "items")))["items"]
    hot_groups = runs.filter(F.col("run").isNotNull()).groupBy(*keys)
    merged = hot_groups.agg(
        F.array_join(sorted_items, separator).alias("items"),
        F.sum("n_items").alias("n_items"),
    )
    return runs.filter(F.col("run").isNull()).drop("run").unionByName(merged)
