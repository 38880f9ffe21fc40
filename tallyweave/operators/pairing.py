"""Generate every pair of members within a group exactly once, in tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.sizing import is_small
from tallyweave.operators.skew import salted_join, estimate_tasks_for_matches
from tallyweave.settings import TILE_ROWS
from tallyweave.workspace import materialize


class Pairs:
    """The pairs ``a`` < ``b`` of distinct members that share a ``key``. The input should be cheap to re-read.

    Each group is hash-partitioned into blocks of about ``tileRows`` members, regardless of how many groups need
    splitting. A tile is one block, or two different blocks of a group, so the tiles form a triangular matrix and no
    redundant pairs are generated. ``count`` is the number of pairs, and ``tasks`` is the task count derived from it.
    """

    def __init__(self, rows: DataFrame, key: str, member: Column):
        self._key = key
        members = rows.select(key, member.alias("member"))
        block_size = TILE_ROWS.get(rows.sparkSession)
        sizes = (
            (members.coalesce(1) if is_small(rows) else members)
            .groupBy(key)
            .agg(F.count("*").alias("n"))
        )
        max_size, self.count = (
            value or 0
            for value in sizes.selectExpr("max(n)", "sum(n / 2 * (n - 1))").collect()[0]
        )
        self.tasks = estimate_tasks_for_matches(self.count, rows)

        member_list = F.collect_list("member").alias("own")
        if max_size <= block_size:
            blocks = members.repartition(self.tasks, key).groupBy(key).agg(member_list)
            self._tiles = blocks.withColumn(
                "across", F.when(F.lit(False), F.col("own"))
            )
            return
        large_groups = materialize(
            sizes.filter(F.col("n") > block_size).select(
                key, F.ceil(F.col("n") / block_size).alias("n_blocks")
            )
        )
        with_block_counts = salted_join(members, large_groups, [key], "left").fillna(
            {"n_blocks": 1}
        )
        bucketed = with_block_counts.withColumn(
            "block", F.pmod(F.xxhash64("member"), "n_blocks")
        )
        blocks = materialize(
            bucketed.repartition(key, "block")
            .groupBy(key, "block", "n_blocks")
            .agg(member_list)
        )
        self._tiles = self._triangle(blocks.repartition(self.tasks, key, "block"))

    def _triangle(self, blocks: DataFrame) -> DataFrame:
        join_keys = [self._key, "row", "column"]
        row_exprs = (
            "block AS row",
            "explode(sequence(block + 1, n_blocks - 1)) AS column",
        )
        column_exprs = "explode(sequence(0, block - 1)) AS row", "block AS column"
        left = blocks.filter("block < n_blocks - 1").selectExpr(
            self._key, "own", *row_exprs
        )
        right = blocks.filter("block > 0").selectExpr(
            self._key, "own AS across", *column_exprs
        )
        joined = left.repartition(self.tasks, *join_keys).join(
            right.repartition(self.tasks, *join_keys), join_keys
        )
        return joined.drop("row", "column").unionByName(
            blocks.select(self._key, "own"), allowMissingColumns=True
        )

    def all(self) -> DataFrame:
        exploded = self._tiles.selectExpr("*", "posexplode(own) AS (place, one)")
        other_sql = "explode(coalesce(across, slice(own, 1, place))) AS other"
        return self._ordered(exploded.selectExpr(self._key, "one", other_sql))

    def sample(self, size: int) -> DataFrame:
        """Sample about ``size`` pairs uniformly by indexing into the tiles, without generating all pairs."""
        n_pairs = F.expr(
            "size(own) * coalesce(array_size(across), (size(own) - 1) / 2)"
        )
        seeded = self._tiles.withColumn("seed", F.xxhash64(self._key, "own", "across"))
        n_draws = F.floor(
            n_pairs * (size / max(self.count, size)) + F.col("seed") / 2.0**64 + 0.5
        )
        draws = seeded.withColumn(
            "draw", F.explode(F.when(n_draws > 0, F.sequence(F.lit(1), n_draws)))
        )

        def sample_member(block: Column, name: str) -> Column:
            return block[
                F.pmod(F.hash("seed", "draw", F.lit(name)), F.size(block))
            ].alias(name)

        pair_columns = sample_member(F.col("own"), "one"), sample_member(
            F.coalesce("across", "own"), "other"
        )
        return self._ordered(
            draws.select(self._key, *pair_columns).filter("one != other")
        )

    def _ordered(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(
            self._key,
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
        )
