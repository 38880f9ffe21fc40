"""Exact top-k friend suggestions that avoid expanding hubs into all pairs of their followers.

Counting common friends pairwise is quadratic in a hub's in-degree, although each person needs only a few
candidates. Each person's hubs are therefore stored in a short array, and a pair's count is the sum of two parts:
common non-hub friends, which are expanded into pairs and counted, and the size of the two arrays' intersection.

This scores every pair with a common non-hub friend. All other pairs are scored on hubs alone, so people with
the same hubs (a *hub group*, identified by the ``circle`` column) have the same candidate ranking. The top of that
ranking is computed once per group, and each member takes the first few candidates not already in their friend list.

The cost is linear for up to six hubs per person. Beyond six, groups that share one of the remaining hubs are
compared in tiles, using matrix multiplication within each task. That step is quadratic in the number of such
groups, but only the top few matches for each row of a tile are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.friends import EDGE_COLUMNS, PAIR_COLUMNS
from tallyweave.operators.ordering import top_k
from tallyweave.operators.skew import estimate_join_tasks, salted_join, tiled_cogroup
from tallyweave.settings import HUB_IN_DEGREE
from tallyweave.workspace import materialize, materialize_and_count

# Maximum length of a person's hub array, most popular first. Any further hubs are expanded like non-hub friends.
_HUBS_PER_PERSON = 256

# A hub group is indexed by every non-empty subset of its leading hubs, giving at most 2**6 - 1 index entries.
_LEADING_HUBS = 6

_MATRIX_CELLS = 1 << 22


def suggest_friends(raw_edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each person's top ``k`` candidates, excluding existing friends: ``rank``, ``candidate`` and ``n_common``.

    Candidates are ranked by number of common friends, with ties broken by id.
    """
    edges = friends.build_edge_table(raw_edges)
    pair_counts = friends.edges_to_flagged_pairs(edges).withColumns(
        {"n_ordinary": F.lit(0), "n_hubs": F.lit(0)}
    )
    for candidate_pairs in _generate_candidates(edges, k):
        pair_counts = pair_counts.unionByName(candidate_pairs, allowMissingColumns=True)
    n_common = (F.sum("n_ordinary") + F.max("n_hubs")).alias("n_common")
    scored = (
        pair_counts.fillna(0)
        .groupBy(*PAIR_COLUMNS)
        .agg(n_common, *friends.link_direction_aggregates())
    )
    candidates = friends.symmetrize_links(scored.filter("n_common > 0")).filter(
        "NOT lists"
    )
    top_candidates = top_k(candidates, [F.desc("n_common"), "other"], k, ["person"])
    return top_candidates.select(
        "person", "rank", F.col("other").alias("candidate"), "n_common"
    )


def _generate_candidates(edges: DataFrame, k: int) -> Iterator[DataFrame]:
    unit_count = F.lit(1).alias("n_ordinary")
    hubs = friends.hubs(edges, HUB_IN_DEGREE.get(edges.sparkSession))
    if hubs.isEmpty():
        yield friends.friend_pairs(edges).select(*PAIR_COLUMNS, unit_count)
        return

    by_popularity = [F.desc("n_listed_by"), "friend"]
    top_hubs = top_k(
        salted_join(edges, hubs, ["friend"]),
        by_popularity,
        _HUBS_PER_PERSON,
        ["person"],
    )
    sorted_hubs = F.sort_array(F.collect_list(F.struct("rank", "friend")))["friend"]
    followers = materialize(top_hubs.groupBy("person").agg(sorted_hubs.alias("hubs")))

    edges_with_hubs = materialize(salted_join(edges, followers, ["person"], "left"))
    in_hub_array = F.array_contains("hubs", F.col("friend")).eqNullSafe(True)
    pairs = friends.find_pairs_involving(
        edges_with_hubs.filter(~in_hub_array), edges_with_hubs.filter(in_hub_array)
    )
    yield pairs.select(
        *PAIR_COLUMNS,
        unit_count,
        F.array_size(F.array_intersect("hubs_x", "hubs_y")).alias("n_hubs"),
    )
    yield from _generate_hub_only_candidates(followers, edges, k)


def _generate_hub_only_candidates(
    followers: DataFrame, edges: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Pair each hub follower with their hub group's top-ranked candidates until ``k`` of them are eligible.

    People with too few eligible candidates are retried with a larger ``depth``, so truncation loses no results.
    """
    groups = materialize(followers.groupBy("hubs").agg(F.min("person").alias("circle")))
    members = materialize(salted_join(followers, groups, ["hubs"]).drop("hubs"))
    existing_edges = edges.withColumn("listed", F.lit(True))
    is_eligible = F.col("listed").isNull() & (F.col("friend") != F.col("person"))
    pending = members
    pending_groups = groups
    depth = 2 * k + 2
    while True:
        first_members = top_k(members, ["person"], depth, ["circle"]).selectExpr(
            "circle AS other", "person AS friend"
        )
        group_candidates = salted_join(
            _find_closest_hub_groups(pending_groups, groups, depth),
            first_members,
            ["other"],
        )
        top_candidates = top_k(
            group_candidates.drop("other"),
            [F.desc("n_hubs"), "friend"],
            depth,
            ["circle"],
        ).drop("rank")
        candidates = materialize(
            salted_join(pending, top_candidates, ["circle"]).join(
                existing_edges, EDGE_COLUMNS, "left"
            )
        )
        yield candidates.filter(is_eligible).select(
            *friends.canonical_pair(*EDGE_COLUMNS), "n_hubs"
        )

        needs_retry = (F.count("*") == depth) & (F.count_if(is_eligible) < k)
        unresolved = (
            candidates.groupBy("person", "circle")
            .agg(needs_retry.alias("too_short"))
            .filter("too_short")
        )
        pending, n_pending = materialize_and_count(unresolved.drop("too_short"))
        if not n_pending:
            return
        pending_groups = materialize(
            groups.join(pending.select("circle").distinct(), "circle")
        )
        depth *= 16


def _find_closest_hub_groups(
    query_groups: DataFrame, groups: DataFrame, depth: int
) -> DataFrame:
    """For each query group (``circle``), return the ``depth`` groups (``other``) with the most common hubs (``n_hubs``).

    A group's id is its lowest member id and ties go to the lowest id, so these groups contain the top ``depth``
    candidates. A pair may match several times. Its count is never overestimated and is exact in at least one match.
    """
    # Truncating the index is safe: a group sharing only leading hubs ranks below every lower id with the same subset.
    index_entries = top_k(_explode_hub_subsets(groups), ["circle"], depth, ["subset"])
    inverted_index = index_entries.groupBy("subset").agg(
        F.collect_list("circle").alias("others")
    )
    hits = salted_join(
        _explode_hub_subsets(query_groups), inverted_index, ["subset"]
    ).selectExpr("circle", "size(subset) AS n_hubs", "others")
    lower_bound = F.max(
        F.when(F.size("others") == depth, F.col("n_hubs")).otherwise(1)
    ).over(Window.partitionBy("circle"))
    pruned_hits = materialize(
        hits.withColumn("floor", lower_bound).filter("n_hubs >= floor")
    )
    matches = pruned_hits.select("circle", F.explode("others").alias("other"), "n_hubs")

    if not groups.filter(F.size("hubs") > _LEADING_HUBS).isEmpty():
        with_lower_bound = query_groups.join(
            pruned_hits.select("circle", "floor").distinct(), "circle"
        )
        matches = matches.union(
            _match_on_remaining_hubs(with_lower_bound, groups, depth)
        )
    overlap_counts = matches.groupBy("circle", "other").agg(
        F.max("n_hubs").alias("n_hubs")
    )
    return materialize(
        top_k(overlap_counts, [F.desc("n_hubs"), "other"], depth, ["circle"]).drop(
            "rank"
        )
    )


def _explode_hub_subsets(groups: DataFrame) -> DataFrame:
    """Return one row per hub group (``circle``) and non-empty ``subset`` of its leading hubs."""
    leading_hubs = f"slice(hubs, 1, {_LEADING_HUBS})"
    repartitioned = groups.repartition(estimate_join_tasks(groups), "circle")
    masks = repartitioned.selectExpr(
        "*", f"explode(sequence(1, shiftleft(1, size({leading_hubs})) - 1)) AS mask"
    )
    return masks.selectExpr(
        "circle",
        f"filter({leading_hubs}, (hub, place) -> bit_get(mask, place) = 1) AS subset",
    )


def _match_on_remaining_hubs(
    query_groups: DataFrame, groups: DataFrame, depth: int
) -> DataFrame:
    """Return the top pairs whose least popular common hub is outside the leading hubs of at least one of the groups.

    When matching on that hub, only the array prefix ending at it can overlap. A query group is pruned if that prefix
    is shorter than its ``floor``, the overlap that ``depth`` other groups are already known to reach.
    """

    def explode_hub_prefixes(df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.posexplode("hubs").alias("place", "hub"))
        return exploded.withColumn("hubs", F.slice("hubs", 1, F.col("place") + 1))

    is_non_leading = F.col("place") >= _LEADING_HUBS
    queries = (
        explode_hub_prefixes(query_groups)
        .filter("place + 1 >= floor")
        .withColumn("is_further", is_non_leading)
    )
    match_flags = F.explode(
        F.when(is_non_leading, F.lit([True, False])).otherwise(F.lit([True]))
    )
    candidates = explode_hub_prefixes(
        groups.withColumnRenamed("circle", "other")
    ).withColumn("is_further", match_flags)
    id_type = groups.schema["circle"].dataType.simpleString()
    return tiled_cogroup(queries, candidates, ["hub", "is_further"]).applyInArrow(
        lambda left, right: _top_matches_in_tile(left, right, depth),
        f"circle {id_type}, other {id_type}, n_hubs int",
    )


def _top_matches_in_tile(
    queries: pa.Table, candidates: pa.Table, depth: int
) -> pa.Table:
    candidates = candidates.sort_by("other")
    overlaps = _count_overlaps(queries["hubs"], candidates["hubs"])
    scores = overlaps.astype(np.int64) * len(candidates) - np.arange(len(candidates))
    top_indices = (
        np.argpartition(-scores, depth - 1)[:, :depth]
        if len(candidates) > depth
        else np.indices(scores.shape)[1]
    )
    rows, positions = np.nonzero(
        np.take_along_axis(overlaps, top_indices, axis=1)
        >= queries["floor"].to_numpy()[:, None]
    )
    columns = top_indices[rows, positions]
    arrays = [
        queries["circle"].take(rows),
        candidates["other"].take(columns),
        overlaps[rows, columns],
    ]
    return pa.table(arrays, ["circle", "other", "n_hubs"])


def _count_overlaps(
    row_lists: pa.ChunkedArray, column_lists: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes between two arrays of id lists by multiplying indicator matrices."""
    ids = pc.unique(pc.list_flatten(row_lists))
    ids = ids.filter(pc.is_in(ids, pc.unique(pc.list_flatten(column_lists))))
    chunk_size = max(1, _MATRIX_CELLS // (len(row_lists) + len(column_lists)))

    def build_indicator_matrix(
        lists: pa.ChunkedArray, id_chunk: pa.Array
    ) -> np.ndarray:
        indices = pc.index_in(pc.list_flatten(lists), id_chunk).fill_null(-1).to_numpy()
        matrix = np.zeros((len(lists), len(id_chunk) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
            indices,
        ] = 1
        return matrix[:, :-1]

    overlaps = np.zeros((len(row_lists), len(column_lists)), np.float32)
    for id_chunk in (
        ids[start : start + chunk_size] for start in range(0, len(ids), chunk_size)
    ):
        overlaps += (
            build_indicator_matrix(row_lists, id_chunk)
            @ build_indicator_matrix(column_lists, id_chunk).T
        )
    return overlaps.astype(np.int32)
