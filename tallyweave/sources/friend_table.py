"""A persistent table of common friends, updated incrementally as edges are added and removed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.friends import (
    EDGE_COLUMNS,
    PAIR_COLUMNS,
    find_pairs_involving,
)
from tallyweave.operators.sizing import (
    estimate_shuffle_tasks,
    scale_shuffle_partitions,
    widened,
)
from tallyweave.operators.skew import salted_join
from tallyweave.sources.batch_table import BatchTable
from tallyweave.workspace import materialize

# Expansion factor: in-memory pairs are many times larger than the stored pairs or edges they are derived from.
_PAIR_GROWTH = 16


class CommonFriendsTable:
    """Stores common friends in the table ``name`` and their source edges in ``<name>_edges``.

    Each batch stores only deltas, with a ``sign`` of 1 or -1: the edges added or removed, and the friends that
    each pair gains or loses as a result. Pairs formed by two unchanged edges are never recomputed.
    """

    def __init__(self, spark: SparkSession, name: str):
        schema = "person_a string, person_b string, sign int, friends array<string>"
        self.pairs = BatchTable(spark, name, schema, merge=_net_lists)
        self.edges = BatchTable(
            spark,
            f"{name}_edges",
            "person string, friend string, sign int",
            merge=_compute_net_changes,
        )
        self.rejected = BatchTable(
            spark,
            f"{name}_rejected_removals",
            "person string, friend string, reason string",
        )

    def create(self) -> None:
        """Create the pair and edge tables if they do not exist."""
        self.pairs.create()
        self.edges.create()

    def add(self, batch: str, edges: DataFrame) -> None:
        """Add a named batch of edges. Existing edges are ignored, regardless of the batch name."""
        if not self.edges.has_batch(batch):
            incoming_edges = edges.select(*EDGE_COLUMNS).distinct()
            existing_edges = _compute_net_changes(
                self.edges.rows().join(incoming_edges, EDGE_COLUMNS, "left_semi")
            )
            self.edges.append(
                batch,
                incoming_edges.join(
                    existing_edges, EDGE_COLUMNS, "left_anti"
                ).withColumn("sign", F.lit(1)),
            )
        self._update_pairs()

    def remove(self, batch: str, removals: DataFrame) -> None:
        """Remove a named batch of edges. A null ``friend`` matches every edge from or to the ``person``.

        Unmatched removals are ignored. Those with a null ``person`` are written to ``<name>_rejected_removals``.
        """
        if not self.edges.has_batch(batch):
            self.rejected.create()
            self.rejected.append(
                batch,
                removals.filter("person IS NULL").withColumn(
                    "reason", F.lit("no_person")
                ),
            )
            edge_log = self.edges.rows()
            removed_people = (
                removals.filter("friend IS NULL").select("person").distinct()
            )
            matches = [
                salted_join(
                    edge_log, removed_people.toDF(join_key), [join_key], "left_semi"
                )
                for join_key in EDGE_COLUMNS
            ]
            matches.append(
                edge_log.join(
                    removals.select(*EDGE_COLUMNS).distinct(), EDGE_COLUMNS, "left_semi"
                )
            )
            removed_edges = reduce(
                DataFrame.unionByName, map(_compute_net_changes, matches)
            ).distinct()
            self.edges.append(batch, removed_edges.withColumn("sign", F.lit(-1)))
        self._update_pairs()

    def _update_pairs(self) -> None:
        """Compute pair deltas for every unprocessed edge batch. This also recovers from an interrupted call."""
        for batch in self.edges.recent_batches():
            if not self.pairs.has_batch(batch):
                changed_edges = self.edges.rows_of(batch)
                affected_friends = changed_edges.select("friend").distinct()
                prior_edges = _compute_net_changes(
                    salted_join(
                        self.edges.rows(before=batch),
                        affected_friends,
                        ["friend"],
                        "left_semi",
                    )
                )
                pairs = find_pairs_involving(
                    changed_edges,
                    materialize(
                        prior_edges.join(changed_edges, EDGE_COLUMNS, "left_anti")
                    ),
                )
                with scale_shuffle_partitions(changed_edges, _PAIR_GROWTH):
                    self.pairs.append(
                        batch,
                        _collect_friend_lists(
                            pairs.withColumnRenamed("sign_x", "sign").repartition(
                                *PAIR_COLUMNS
                            )
                        ),
                    )

    def read(self) -> DataFrame:
        """Return the sorted array ``friends`` and ``n_common`` for each pair with a common friend."""
        return self.pairs.read().select(
            *PAIR_COLUMNS, "friends", _count("friends").alias("n_common")
        )

    def changes(self, batch: str) -> DataFrame:
        """Return the pairs that gained friends in a batch, with ``n_before``, ``n_common`` and the array ``added``."""
        additions = self.pairs.rows_of(batch).filter("sign > 0")
        prior_deltas = self.pairs.rows(before=batch).join(
            additions, PAIR_COLUMNS, "left_semi"
        )
        prior_counts = prior_deltas.groupBy(*PAIR_COLUMNS).agg(
            F.sum(F.col("sign") * _count("friends")).alias("n_before")
        )
        joined_df = additions.join(prior_counts, PAIR_COLUMNS, "left").fillna(
            {"n_before": 0}
        )
        return joined_df.selectExpr(
            *PAIR_COLUMNS,
            "n_before",
            "n_before + size(friends) AS n_common",
            "friends AS added",
        )

    def losses(self) -> DataFrame:
        """Return the pairs that lost friends since the last compaction, with the arrays ``removed`` and ``friends``.

        ``n_common`` counts the remaining friends; ``n_before`` counts both remaining and removed friends.
        """
        rows = self.pairs.rows()
        changes = _filter_by_pairs(rows, rows.filter("sign < 0"), "left_semi")
        by_friend = changes.select(
            *PAIR_COLUMNS, "sign", F.explode("friends").alias("friend")
        ).groupBy(*PAIR_COLUMNS, "friend")
        status_df = by_friend.agg(
            F.expr("min(sign) < 0 AS was_lost"), F.expr("sum(sign) != 0 AS is_left")
        )
        removed, remaining = (
            F.sort_array(F.collect_list(F.when(status_df[flag], status_df.friend)))
            for flag in ("was_lost", "is_left")
        )
        counts = F.count("*").alias("n_before"), F.count_if("is_left").alias("n_common")
        return status_df.groupBy(*PAIR_COLUMNS).agg(
            *counts, removed.alias("removed"), remaining.alias("friends")
        )

    def compact(self, losses: DataFrame | None = None) -> None:
        """Rewrite both tables, dropping removed edges and pairs with no remaining common friends.

        Pass a materialized copy of :meth:`losses`, taken after the last batch, to avoid recomputing those lists.
        """
        self._update_pairs()
        self.pairs.compact(
            None if losses is None else lambda rows: self._merged_with(losses, rows)
        )
        self.edges.compact()

    def _merged_with(self, losses: DataFrame, rows: DataFrame) -> DataFrame:
        unaffected_pairs = _filter_by_pairs(
            rows.filter("sign > 0"), losses, "left_anti"
        )
        # A batch has one row per pair, so there is nothing to merge unless a later batch added friends.
        if not self.pairs.later_rows().filter("sign > 0").isEmpty():
            unaffected_pairs = _net_lists(unaffected_pairs)
        return unaffected_pairs.unionByName(
            losses.filter("n_common > 0").selectExpr(
                *PAIR_COLUMNS, "1 AS sign", "friends"
            )
        )


def _filter_by_pairs(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` to ``pairs``, with partitions sized for a shuffle hash join to avoid a sort."""
    pair_keys = widened(
        pairs.select(*PAIR_COLUMNS),
        estimate_shuffle_tasks(rows, _PAIR_GROWTH),
        *PAIR_COLUMNS,
    )
    return rows.join(pair_keys.hint("shuffle_hash"), PAIR_COLUMNS, how)


def _count(ids: Column | str) -> Column:
    return F.size(ids).cast("bigint")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    net_df = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_df.filter("sign != 0")


def _collect_friend_lists(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS, "sign").agg(
        F.sort_array(F.collect_list("friend")).alias("friends")
    )


def _net_lists(changes: DataFrame) -> DataFrame:
    return _collect_friend_lists(
        _compute_net_changes(
            changes.repartition(*PAIR_COLUMNS).select(
                *PAIR_COLUMNS, "sign", F.explode("friends").alias("friend")
            )
        )
    )
