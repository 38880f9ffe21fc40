"""Find groups of people who all list the same friends: the closed frequent itemsets of the friend lists.

Friends are the items, numbered by ascending support. Every group is reached by exactly one ascending *path* of
items, each of which shrinks the set of supporting people (prefix-preserving closure extension; Uno et al., 2004).
A path's *entries* are its conditional database: the frequent items listed by the people who support it.

Spark extends all paths by one item per iteration. A path with few entries is then mined within a single task, and
only the others go through another distributed iteration, so no task receives all the in-neighbours of a hub. Hubs
are ordered last, which leaves their paths few extensions, and pairs of people are never generated.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.ordering import (
    concat_runs,
    add_row_numbers,
    build_sorted_runs,
    top_k,
)
from tallyweave.operators.skew import estimate_join_tasks, salted_join, tiled_join
from tallyweave.settings import HOT_KEY_ROWS, TILE_ROWS
from tallyweave.workspace import IterationCheckpoints, materialize

_GROUP_SCHEMA = "friends string, persons string, n_friends bigint, n_persons bigint"
_LAST_PATH_ITEM_SQL = "coalesce(try_element_at(path, -1), 0)"
_GROUPS_PER_BATCH = 1000

# A friend's item number and id, and whether everyone who supports the path lists that friend.
_ITEM_COLUMNS = ["item", "friend", "is_shared"]


def find_shared_friend_groups(
    raw_edges: DataFrame, min_persons: int = 3, min_friends: int = 3
) -> DataFrame:
    """Find every maximal group of at least ``min_persons`` people who share at least ``min_friends`` friends.

    Returns ``friends`` and ``persons``, each sorted and comma-joined, with ``n_friends`` and ``n_persons``.
    Neither set can be extended by another id. Groups may overlap, and their members need not list each other.
    """
    if min_persons < 1 or min_friends < 1:
        raise ValueError("a group needs at least one person and one friend")
    edges = friends.build_edge_table(raw_edges)
    frequent_friends = friends.compute_in_degrees(edges).filter(
        F.col("n_listed_by") >= min_persons
    )
    numbered_edges = salted_join(
        edges,
        add_row_numbers(frequent_friends, ["n_listed_by", "friend"], "item"),
        ["friend"],
    )
    initial_columns = (
        "cast(array() AS array<bigint>) AS path",
        "person",
        "item",
        "friend",
        "false AS is_shared",
    )
    entries = materialize(numbered_edges.selectExpr(*initial_columns))
    group_dfs = []
    checkpoints = IterationCheckpoints()
    while True:
        extended = materialize(
            _prune_paths(
                checkpoints.store(_extend_paths(entries, min_persons)),
                min_persons,
                min_friends,
            )
        )
        is_hot_path = F.col("n_entries") > HOT_KEY_ROWS.get(edges.sparkSession)
        local_entries = extended.filter(~is_hot_path).select(
            "path", "person", "item", "friend"
        )
        partitioned = local_entries.repartition(
            estimate_join_tasks(local_entries), "path"
        ).sortWithinPartitions("path", "person")
        group_dfs.append(
            partitioned.mapInArrow(
                partial(_mine_groups_locally, min_persons, min_friends), _GROUP_SCHEMA
            )
        )
        entries = extended.filter(is_hot_path).drop("n_entries")
        if entries.isEmpty():
            return reduce(DataFrame.union, group_dfs)
        group_dfs.append(
            _paths_to_groups(entries).filter(F.col("n_friends") >= min_friends)
        )


def _extend_paths(entries: DataFrame, min_persons: int) -> DataFrame:
    """Extend each path by one item and return the new entries, which may still include infrequent items.

    Every frequent item appears in some list other than the ``min_persons - 1`` longest. When those lists are very
    long, they are therefore not expanded, only probed for the items found in the other lists.
    """
    list_keys = ["path", "person"]
    lengths = entries.groupBy(*list_keys).agg(F.count("*").alias("length"))
    candidates = entries.filter(
        f"NOT is_shared AND item > {_LAST_PATH_ITEM_SQL}"
    ).selectExpr(*list_keys, "item AS step")
    extensions = materialize(salted_join(candidates, lengths, list_keys))
    long_lists = extensions.filter(
        F.col("length") > TILE_ROWS.get(entries.sparkSession)
    )
    probed_lists = top_k(
        long_lists, [F.desc("length"), "person"], min_persons - 1, ["path", "step"]
    ).select(*candidates.columns)
    expanded = tiled_join(
        extensions.drop("length").join(probed_lists, candidates.columns, "left_anti"),
        entries,
        list_keys,
    )
    probe_keys = (
        expanded.select("path", "step", "item")
        .join(probed_lists, ["path", "step"])
        .distinct()
    )
    combined = expanded.unionByName(probe_keys.join(entries, [*list_keys, "item"]))
    return combined.selectExpr(
        "array_append(path, step) AS path", "person", *_ITEM_COLUMNS
    )


def _prune_paths(extended: DataFrame, min_persons: int, min_friends: int) -> DataFrame:
    """Keep the frequent entries of paths that can yield a group no other path yields, adding ``n_entries`` per path."""
    item_counts = extended.groupBy("path", "item", "is_shared").agg(
        F.count("*").alias("n")
    )
    frequent_items = materialize(item_counts.filter(F.col("n") >= min_persons))
    is_eligible = f"is_shared OR item >= {_LAST_PATH_ITEM_SQL}"
    path_stats = frequent_items.groupBy("path").agg(
        F.expr("max(n) AS n_persons"),
        F.expr("sum(n) AS n_entries"),
        F.expr(f"count_if({is_eligible}) AS n_open"),
        F.expr(f"max(if({is_eligible}, 0, n)) AS n_earlier"),
    )
    # If everyone who supports a path lists an item that it skipped, another path yields the same groups.
    viable_paths = path_stats.filter(
        f"n_earlier < n_persons AND n_open >= {min_friends}"
    )
    viable_items = salted_join(frequent_items, viable_paths, ["path"])
    items = viable_items.selectExpr(
        "path", "item", "n = n_persons AS is_shared", "n_entries"
    )
    return salted_join(extended.drop("is_shared"), items, ["path", "item"])


def _paths_to_groups(entries: DataFrame) -> DataFrame:
    """Aggregate the entries of each path into its group of shared friends and people."""

    def concat_ids(df: DataFrame, column: str) -> DataFrame:
        ids = df.select("path", column).distinct()
        runs = build_sorted_runs(
            ids, ["path"], [column], F.col(column).cast("string"), ","
        )
        return concat_runs(runs, ["path"], ",").toDF(
            "path", f"{column}s", f"n_{column}s"
        )

    groups = concat_ids(entries.filter("is_shared"), "friend").join(
        concat_ids(entries, "person"), "path"
    )
    return groups.select("friends", "persons", "n_friends", "n_persons")


def _mine_groups_locally(
    min_persons: int, min_friends: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    groups = (
        (
            ",".join(map(str, shared_friends)),
            ",".join(map(str, persons)),
            len(shared_friends),
            len(persons),
        )
        for path, entries in groupby(rows, itemgetter(0))
        for shared_friends, persons in _enumerate_groups(path[-1], entries, min_persons)
        if len(shared_friends) >= min_friends
    )
    while batch := list(islice(groups, _GROUPS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch))),
            names=["friends", "persons", "n_friends", "n_persons"],
        )


def _enumerate_groups(
    last_item: int, entries: Iterable[tuple], min_persons: int
) -> Iterator[tuple[list, list]]:
    """Yield the shared friends and people of one path and all its extensions. Sets of people are bitmasks."""
    person_bits, item_masks = {}, {}
    for _, person, item, friend in entries:
        item_masks[item, friend] = item_masks.get(
            (item, friend), 0
        ) | 1 << person_bits.setdefault(person, len(person_bits))
    stack = [(2 ** len(person_bits) - 1, last_item, item_masks)]
    while stack:
        group_mask, last_item, parent_masks = stack.pop()
        item_masks = {
            key: mask & group_mask
            for key, mask in parent_masks.items()
            if (mask & group_mask).bit_count() >= min_persons
        }
        shared_friends = sorted(
            friend for (_, friend), mask in item_masks.items() if mask == group_mask
        )
        yield shared_friends, [
            person for person, bit in person_bits.items() if group_mask >> bit & 1
        ]
        seen_masks = set()
        for (item, _), mask in sorted(item_masks.items()):
            if mask != group_mask:
                if item > last_item and all(
                    mask & ~seen_mask for seen_mask in seen_masks
                ):
                    stack.append((mask, item, item_masks))
                seen_masks.add(mask)
