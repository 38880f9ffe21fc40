"""Skew-resistant joins, for data in which one key holds a large share of the rows.

Hot keys are detected first and salted into shards. At most ``MAX_HOT_KEYS`` are collected and broadcast. In a
lookup join, any remaining key holds less than ``1 / MAX_HOT_KEYS`` of the rows and is left to adaptive query
execution (AQE). AQE cannot predict the output size of a many-to-many join, so there the remaining hot keys are
also tiled, using a materialized table.

The salt is a hash of the row's content, so it is deterministic across task retries. Duplicate rows therefore
land in the same shard: aggregate or deduplicate them first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyweave.operators.sizing import MAX_TASKS, is_small
from tallyweave.settings import FREQUENT_KEY_BYTES, HOT_KEY_ROWS, TILE_ROWS
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import materialize

MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_PER_SHARD = 200
_TILES_PER_TASK = 16

# Estimated size of a broadcast row with a few numeric columns, excluding its key.
_ROW_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table. ``table`` has the key columns and ``_shards``, ready to broadcast."""

    keys: list[str]
    table: DataFrame
    total_shards: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and the rest."""
        return rows.join(self.table, self.keys, "left_semi"), rows.join(
            self.table, self.keys, "left_anti"
        )


def _build_broadcast_key_table(
    like: DataFrame, keys: Sequence[str], rows: list[tuple], *count_cols: str
) -> DataFrame:
    fields = [like.schema[key] for key in keys] + [
        StructField(name, IntegerType()) for name in count_cols
    ]
    return F.broadcast(create_local_df(like.sparkSession, rows, StructType(fields)))


def _shard_count(rows: float, rows_per_shard: float) -> int:
    return min(MAX_TASKS, math.ceil(rows / rows_per_shard))


def _assign_shard(rows: DataFrame, shard_count_col: str) -> Column:
    return F.pmod(
        F.xxhash64(*rows.columns), F.coalesce(shard_count_col, F.lit(1))
    ).cast("int")


def _explode_shards(shard_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(shard_count_col, F.lit(1)) - 1))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with too many rows for one task, or None if there are none.

    Row counts are estimated from a sample. They only affect partitioning, never the results.
    """
    if is_small(rows):
        return None
    threshold = HOT_KEY_ROWS.get(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_SHARD / threshold)
    samples_per_shard = threshold * fraction
    key_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
    )
    top_keys = (
        key_counts.where(F.col("_n") > samples_per_shard)
        .orderBy(F.desc("_n"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not top_keys:
        return None
    shard_counts = [(*key, _shard_count(n, samples_per_shard)) for *key, n in top_keys]
    total_shards = min(MAX_TASKS, sum(row[-1] for row in shard_counts))
    return HotKeys(
        list(keys),
        _build_broadcast_key_table(rows, keys, shard_counts, "_shards"),
        total_shards,
    )


class SaltedRows:
    """The large, skewed side of a lookup join, with its hot keys salted into shards.

    If given, ``like`` is sampled for hot keys instead of ``rows``. It should have the same keys and be cheaper to read.

    When used as a context manager, it caches the rows partitioned by the join key, so an iterative job only
    shuffles the lookup side on each iteration.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ):
        self._hot = find_hot_keys(rows if like is None else like, keys)
        self._rows = rows
        self._on = list(keys)
        if self._hot:
            with_shard_counts = rows.join(self._hot.table, self._hot.keys, "left")
            self._rows = with_shard_counts.select(
                *rows.columns, _assign_shard(rows, "_shards").alias("_shard")
            )
            self._on.append("_shard")

    def __enter__(self) -> "SaltedRows":
        self._rows = self.partitioned().sortWithinPartitions(*self._on).persist()
        # Populate the cache eagerly. Until then Spark does not know its partitioning and would shuffle it again.
        self._rows.write.format("noop").mode("append").save()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def partitioned(self) -> DataFrame:
        """Repartition the rows so that each regular key, and each shard of a hot key, is in a single partition."""
        return self._rows.repartition(estimate_join_tasks(self._rows), *self._on)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key, replicating its hot key rows to every shard."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be a {how} join")
        if self._hot:
            with_shard_counts = lookup.join(self._hot.table, self._hot.keys, "left")
            lookup = with_shard_counts.select(
                *lookup.columns, _explode_shards("_shards").alias("_shard")
            )
        return self._rows.join(lookup, self._on, how).drop("_shard")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` table with few rows per key. See :class:`SaltedRows`."""
    return SaltedRows(rows, keys, like).join(lookup, how)


def join_by_frequency(
    rows: DataFrame, lookup: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup``, broadcasting the most frequent keys and shuffling only the rare ones.

    Both inputs should be materialized. ``lookup`` must have one row per string ``key``, with that key's row count in
    ``frequency_col``. One size is collected per distinct frequency, and n rows have fewer than sqrt(2n) of those.
    """
    bytes_by_frequency = lookup.groupBy(frequency_col).agg(
        F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + _ROW_BYTES)
    )
    broadcast_budget = FREQUENT_KEY_BYTES.get(rows.sparkSession)
    for n_rows, size_bytes in sorted(bytes_by_frequency.collect(), reverse=True):
        broadcast_budget -= size_bytes
        if broadcast_budget < 0:
            frequent = F.broadcast(lookup.where(F.col(frequency_col) > n_rows))
            is_rare = F.col(frequency_col) <= n_rows
            rare_matches = rows.join(frequent, key, "left_anti").join(
                lookup.where(is_rare), key
            )
            return rows.join(frequent, key).unionByName(rare_matches)
    return rows.join(F.broadcast(lookup), key)


def estimate_join_tasks(*dfs: DataFrame) -> int:
    """Return the task count for a stage that does far more work than its input size suggests to AQE."""
    spark = dfs[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    if all(is_small(df) for df in dfs):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size. Both sides are read twice.

    The cross product of each hot key is split into tiles of about ``tileRows`` rows per side.
    The partition count is set explicitly, since AQE would coalesce tiles based on their small input size.
    """
    left, right, join_keys = _partition_into_tiles(left, right, list(keys))
    return left.join(right, join_keys).drop("_tile_row", "_tile_column")


def tiled_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup by the tiles of :func:`tiled_join`, so a function can reduce each tile without emitting all its pairs."""
    left, right, join_keys = _partition_into_tiles(left, right, list(keys))
    return left.groupBy(*join_keys).cogroup(right.groupBy(*join_keys))


def estimate_tasks_for_matches(n_matches: float, *dfs: DataFrame) -> int:
    """Return a task count that limits each task's join output to a few tiles."""
    tile_size = TILE_ROWS.get(dfs[0].sparkSession)
    return max(
        estimate_join_tasks(*dfs),
        _shard_count(n_matches, _TILES_PER_TASK * tile_size * tile_size),
    )


def _partition_into_tiles(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    tile_size = TILE_ROWS.get(left.sparkSession)
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    # Clamp counts to at least 1: a key present on only one side has no matches, but its rows are still shuffled.
    count_exprs = map(
        F.expr,
        [
            "greatest(count_if(_left), 1) AS _n",
            "greatest(count_if(NOT _left), 1) AS _m",
        ],
    )
    key_counts = tagged_keys.dropna().groupBy(*keys).agg(*count_exprs)
    grid_dim_exprs = (
        f"int(least(ceil({count_col} / {tile_size}), {MAX_TASKS}))"
        for count_col in ("_n", "_m")
    )
    hot_keys = key_counts.where(
        f"double(_n) * _m > {tile_size * tile_size}"
    ).selectExpr(*keys, *grid_dim_exprs)
    grid, tiles_per_key = hot_keys.toDF(*keys, "_tile_rows", "_tile_columns"), F.expr(
        "double(_tile_rows) * _tile_columns"
    )
    top_keys = grid.orderBy(tiles_per_key.desc()).limit(MAX_HOT_KEYS).collect()
    if not top_keys:
        n_tasks = estimate_join_tasks(left, right)
        return left.repartition(n_tasks, *keys), right.repartition(n_tasks, *keys), keys

    if can_broadcast := len(top_keys) < MAX_HOT_KEYS:
        grid = _build_broadcast_key_table(
            left, keys, top_keys, "_tile_rows", "_tile_columns"
        )
        n_tiles = sum(n_rows * n_columns for *_, n_rows, n_columns in top_keys)
    else:
        grid = materialize(grid)
        (n_tiles,) = grid.agg(F.sum(tiles_per_key)).first()
    n_tasks = estimate_tasks_for_matches(n_tiles * tile_size * tile_size, left, right)
    join_keys = [*keys, "_tile_row", "_tile_column"]

    def assign_tiles(rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each row to one position on ``hash_axis`` of its key's grid and replicate it along ``replica_axis``."""
        if n_tiles > _TILES_PER_TASK * tile_size:
            # If the input is partitioned by key, a few tasks would otherwise do all the replication for a hot key.
            rows = rows.repartition(n_tasks, *rows.columns)
        with_grid = (
            rows.join(grid, keys, "left")
            if can_broadcast
            else salted_join(rows, grid, keys, "left")
        )
        tile_cols = _assign_shard(rows, f"{hash_axis}s").alias(
            hash_axis
        ), _explode_shards(f"{replica_axis}s").alias(replica_axis)
        return with_grid.select(*rows.columns, *tile_cols).repartition(
            n_tasks, *join_keys
        )

    return (
        assign_tiles(left, "_tile_row", "_tile_column"),
        assign_tiles(right, "_tile_column", "_tile_row"),
        join_keys,
    )
