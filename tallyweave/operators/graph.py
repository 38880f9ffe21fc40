"""Algorithms on the whole friend graph: triangles, connected components, shortest paths, PageRank and communities.

Every function takes ``person``, ``friend`` rows, duplicates allowed. Most return one row per vertex. Adjacency
lists are never collected: hubs are salted in joins and pre-aggregated in counts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.friends import PAIR_COLUMNS
from tallyweave.operators.sizing import is_small
from tallyweave.operators.skew import SaltedRows, salted_join
from tallyweave.workspace import (
    IterationCheckpoints,
    materialize,
    materialize_and_count,
)

# Number of iterations of a fixed-length loop that run as one query plan between checkpoints.
_PASSES_PER_CHECKPOINT = 5

# BFS prunes edges to visited vertices once the visited count exceeds the frontier size by this factor.
_TRICKLE = 50

# Maximum number of BFS levels expanded in one query plan while the frontier is not growing.
_LONGEST_STRIDE = 8

# Completed BFS levels are compacted into one table whenever a tier holds this many tables.
_LEVELS_PER_FOLD = 8


def _symmetrize_edges(raw_edges: DataFrame) -> DataFrame:
    return raw_edges.selectExpr(
        "stack(2, person, friend, friend, person) AS (person, other)"
    )


def count_triangles(raw_edges: DataFrame) -> DataFrame:
    """Return ``n_neighbors``, ``n_triangles`` and the ``clustering`` coefficient, ignoring direction and self-loops."""
    degrees, triangles = find_degrees_and_triangles(raw_edges)
    triangle_vertices = triangles.select(
        F.explode(F.array(*triangles.columns)).alias("person")
    )
    triangle_counts = triangle_vertices.groupBy("person").agg(
        F.count("*").alias("n_triangles")
    )

    degree = F.col("n_neighbors")
    clustering = F.when(
        degree >= 2, F.col("n_triangles") / (degree / 2 * (degree - 1))
    ).otherwise(0.0)
    vertex_stats = degrees.join(triangle_counts, "person", "left").fillna(
        {"n_triangles": 0}
    )
    return vertex_stats.withColumn("clustering", clustering)


def find_degrees_and_triangles(raw_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two tables: each ``person`` with ``n_neighbors``, and the three vertices of each triangle.

    Each undirected edge is oriented towards its higher-degree endpoint. Every triangle then appears once, and with
    m edges no vertex has more than sqrt(2m) outgoing edges to expand, regardless of its degree.
    """
    pairs = materialize(
        raw_edges.select(*friends.canonical_pair(*friends.EDGE_COLUMNS)).distinct()
    )
    not_self_loop = F.col("person_a") != F.col("person_b")
    endpoints = pairs.select(
        F.explode(F.array(*PAIR_COLUMNS)).alias("person"), not_self_loop.alias("apart")
    )
    degrees = materialize(
        endpoints.groupBy("person").agg(F.count_if("apart").alias("n_neighbors"))
    )
    oriented_edges = materialize(
        friends.orient_by_weight(pairs.where(not_self_loop), degrees).select(
            "lighter", "heavier"
        )
    )
    return degrees, friends.find_shared_friends(
        oriented_edges, oriented_edges.toDF(*friends.EDGE_COLUMNS)
    )


def components(raw_edges: DataFrame) -> DataFrame:
    """Return each person's weakly connected ``component``, labelled with its lowest id, and its ``n_members``.

    Uses randomized contraction (Boegeholz et al., "In-database connected component analysis", 2020): each vertex
    is merged into the nearby vertex with the lowest hash. An iteration removes at least a quarter of the vertices
    on average, so the iteration count is logarithmic even for long chains, and each is smaller than the last.
    """
    checkpoints = IterationCheckpoints()
    root_mappings = []
    pairs, n_pairs = checkpoints.store_and_count(
        raw_edges.select(*friends.canonical_pair(*friends.EDGE_COLUMNS)).distinct()
    )
    while n_pairs or not root_mappings:
        root_mappings.append(materialize(_assign_roots(pairs, seed=len(root_mappings))))
        relabelled = friends.join_endpoint_values(pairs, root_mappings[-1], "root")
        contracted = relabelled.select(
            *friends.canonical_pair("root_a", "root_b")
        ).where("person_a != person_b")
        pairs, n_pairs = checkpoints.store_and_count(contracted.distinct())

    # Compose the mappings from smallest to largest so that the full vertex set is joined only once.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        composed = salted_join(
            mapping, roots.toDF("root", "last_root"), ["root"], "left"
        )
        roots = checkpoints.store(
            composed.select("person", F.coalesce("last_root", "root").alias("root"))
        )
    labels = roots.groupBy("root").agg(
        F.min("person").alias("component"), F.count("*").alias("n_members")
    )
    return salted_join(roots, labels, ["root"]).select(
        "person", "component", "n_members"
    )


def _assign_roots(pairs: DataFrame, seed: int) -> DataFrame:
    """Map each ``person`` to a ``root``: the id with the lowest hash connected to them within any one batch."""
    id_type = pairs.schema["person_a"].dataType.simpleString()
    hashed = pairs.select(
        *PAIR_COLUMNS,
        *(F.xxhash64(name, F.lit(seed)).alias(f"hash_{name}") for name in PAIR_COLUMNS),
    )
    local_roots = hashed.mapInPandas(
        _find_local_roots, f"person {id_type}, hash bigint, root {id_type}"
    )
    return local_roots.groupBy("person").agg(
        F.min(F.struct("hash", "root"))["root"].alias("root")
    )


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Resolve roots transitively within each batch, rather than for just one hop, as a map-side combiner."""
    for batch in batches:
        endpoints = np.concatenate([batch.person_a, batch.person_b])
        hashes = np.concatenate([batch.hash_person_a, batch.hash_person_b])
        sorted_by_hash = (
            pd.DataFrame({"id": endpoints, "hash": hashes})
            .drop_duplicates("id")
            .sort_values("hash")
        )
        ids = sorted_by_hash["id"].to_numpy()
        root = label_local_components(
            len(ids), *pd.Index(ids).get_indexer(endpoints).reshape(2, -1)
        )
        yield pd.DataFrame(
            {
                "person": ids,
                "hash": sorted_by_hash["hash"].to_numpy()[root],
                "root": ids[root],
            }
        )


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node of a batch, indexed from 0, with the lowest node connected to it by edges ``(a[i], b[i])``."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def hops(raw_edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return ``hops``, the undirected distance to the nearest source, and ``via``, the lowest id one hop closer.

    ``sources`` has one column of ids and defaults to the id with the highest in-degree. Both results are null for
    unreachable ids. There is no depth limit; each level shuffles only the latest levels and their neighbours.
    """
    edges = friends.build_edge_table(raw_edges)
    if sources is None:
        sources = (
            friends.compute_in_degrees(edges)
            .orderBy(F.desc("n_listed_by"), "friend")
            .limit(1)
            .select("friend")
        )
    null_id = F.lit(None).cast(edges.schema["person"].dataType)
    start = (
        sources.toDF("person")
        .distinct()
        .withColumns({"hops": F.lit(0), "via": null_id})
    )
    vertices = materialize(_symmetrize_edges(edges).select("person").distinct())
    search_edges = (
        _symmetrize_edges(edges)
        .where("person != other")
        .union(vertices.select("person", "person"))
    )
    return vertices.join(
        _breadth_first_search(search_edges, materialize(start)), "person", "left"
    )


def _breadth_first_search(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Run BFS along edges from ``person`` to ``other``, which must include a self-loop for every vertex."""
    tiers = [[start]]
    recent_levels = [start]
    depth = 0
    stride = 1
    frontier_size = start.count()
    checkpoints = IterationCheckpoints()

    def get_visited() -> DataFrame:
        return reduce(DataFrame.union, (levels for tier in tiers for levels in tier))

    while frontier_size:
        n_visited, may_prune = 0, not is_small(edges)
        with SaltedRows(edges, ["person"]) as salted_edges:
            while frontier_size and not (
                may_prune and n_visited > _TRICKLE * frontier_size
            ):
                expanded = _expand_frontier(
                    salted_edges, reduce(DataFrame.union, recent_levels), depth, stride
                )
                levels, n_new = materialize_and_count(expanded)
                _append_and_compact_tiers(tiers, levels)
                recent_levels, depth, n_visited = (
                    [recent_levels[-1], levels],
                    depth + stride,
                    n_visited + n_new,
                )
                # Fewer new vertices than levels means that the last level is empty.
                is_growing, frontier_size = (
                    n_new > frontier_size * stride,
                    n_new // stride,
                )
                stride = 1 if is_growing else min(2 * stride, _LONGEST_STRIDE)
        if frontier_size:
            # Only narrow chains remain. Prune edges to visited vertices to avoid a full graph scan per hop.
            edges = checkpoints.store(
                salted_join(
                    edges,
                    get_visited().selectExpr("person AS other"),
                    ["other"],
                    "left_anti",
                )
            )
    return get_visited()


def _expand_frontier(
    salted_edges: SaltedRows, recent_levels: DataFrame, depth: int, stride: int
) -> DataFrame:
    """Return the next ``stride`` levels after ``depth``. A level's neighbours are new unless in it or the previous one."""
    visited = recent_levels.where(F.col("hops") >= depth - 1)
    candidate_path = F.expr(
        "if(other = person, struct(hops, via), struct(hops + 1 AS hops, person AS via))"
    )
    for level in range(depth, depth + stride):
        traversed = salted_edges.join(visited).where(
            (F.col("hops") == level) | (F.col("other") == F.col("person"))
        )
        visited = (
            traversed.groupBy("other")
            .agg(F.min(candidate_path).alias("best"))
            .selectExpr("other AS person", "best.*")
        )
    return visited.where(F.col("hops") > depth)


def _append_and_compact_tiers(tiers: list[list[DataFrame]], levels: DataFrame) -> None:
    """Append completed levels to the lowest tier, and compact each full tier into one table of the next."""
    for tier in tiers:
        tier.append(levels)
        if len(tier) < _LEVELS_PER_FOLD:
            return
        levels = materialize(reduce(DataFrame.union, tier))
        tier.clear()
    tiers.append([levels])


def compute_pagerank(
    raw_edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of every id after a fixed number of iterations from uniform scores.

    Dangling nodes distribute their score evenly to all nodes. Their total is tracked in one virtual node, which
    is credited with every contribution they receive. An iteration is then a single join and sum, with no second
    pass over the scores. Ids must be non-empty strings, since the empty string identifies the virtual node.
    """
    edges = friends.build_edge_table(raw_edges)
    endpoints = edges.selectExpr("stack(2, person, 1, friend, 0) AS (person, lists)")
    vertices = materialize(
        endpoints.groupBy("person").agg(F.sum("lists").alias("n_friends"))
    )
    uniform_score = 1 / max(1, vertices.count())
    virtual_node = F.lit("")

    def explode_recipients(target_col: str):
        with_virtual_node = F.array(target_col, virtual_node)
        return F.explode(
            F.when(F.col("n_friends") == 0, with_virtual_node).otherwise(
                F.array(target_col)
            )
        ).alias(target_col)

    weights = vertices.select(
        "person", F.try_divide(F.lit(damping), "n_friends").alias("weight")
    )
    weighted_edges = salted_join(edges, weights, ["person"])
    edge_transitions = salted_join(
        weighted_edges, vertices.toDF("friend", "n_friends"), ["friend"], like=edges
    )
    virtual_transitions = vertices.toDF("friend", "n_friends").withColumns(
        {
            "person": virtual_node,
            "weight": F.lit(damping * uniform_score),
            "base": F.lit((1 - damping) * uniform_score),
        }
    )
    transitions = edge_transitions.withColumn("base", F.lit(0.0)).unionByName(
        virtual_transitions
    )
    transitions = materialize(
        transitions.select("person", explode_recipients("friend"), "weight", "base")
    )

    scores = (
        vertices.select(explode_recipients("person"))
        .groupBy("person")
        .agg((F.count("*") * uniform_score).alias("score"))
    )
    updated_score = F.expr("sum(base + weight * score) AS score")
    checkpoints = IterationCheckpoints()
    with SaltedRows(transitions, ["person"]) as salted_transitions:
        for iteration in range(1, iterations + 1):
            scores = (
                salted_transitions.join(scores)
                .groupBy(F.col("friend").alias("person"))
                .agg(updated_score)
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoints.store(scores)
    return scores.where(F.col("person") != virtual_node)


def detect_communities(raw_edges: DataFrame, iterations: int = 8) -> DataFrame:
    """Return each id's ``community`` and its ``n_members``, using synchronous label propagation.

    Every id starts as its own label, then takes the most frequent label among itself and its neighbours. Ties go
    to the lowest label.
    """
    adjacency_sql = "stack(4, person, friend, friend, person, person, person, friend, friend) AS (voter, person)"
    adjacency = materialize(raw_edges.selectExpr(adjacency_sql).distinct())
    labels = adjacency.where(F.col("voter") == F.col("person")).toDF(
        "person", "community"
    )
    most_frequent_label = F.expr(
        "min(struct(-votes, community)).community AS community"
    )
    checkpoints = IterationCheckpoints()
    with SaltedRows(adjacency, ["voter"]) as salted_adjacency:
        for iteration in range(1, iterations + 1):
            neighbour_labels = salted_adjacency.join(labels.toDF("voter", "community"))
            label_counts = neighbour_labels.groupBy("person", "community").agg(
                F.count("*").alias("votes")
            )
            labels = label_counts.groupBy("person").agg(most_frequent_label)
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = checkpoints.store(labels)
    sizes = labels.groupBy("community").agg(F.count("*").alias("n_members"))
    return salted_join(labels, sizes, ["community"]).select(
        "person", "community", "n_members"
    )


def compute_community_quality(raw_edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Score a community assignment, given as ``person`` and ``community``, ignoring direction and self-loops.

    For each community with an edge, returns the edge counts ``n_inside`` and ``n_leaving``; ``conductance``, its
    outgoing edges as a fraction of its volume (total degree); and ``modularity``, its term in Newman's modularity.
    """
    links = friends.links_with_groups(
        raw_edges, membership.select("person", "community")
    )
    endpoints = links.selectExpr(
        "explode(array(group_a, group_b)) AS community", "group_a = group_b AS inside"
    )
    count_exprs = (
        F.expr("count_if(inside) div 2 AS n_inside"),
        F.expr("count_if(NOT inside) AS n_leaving"),
    )
    counts = materialize(endpoints.groupBy("community").agg(*count_exprs))
    volume = 2 * F.col("n_inside") + F.col("n_leaving")
    total_volume = counts.agg(F.sum(volume)).scalar()
    modularity = 2 * F.col("n_inside") / total_volume - (volume / total_volume) ** 2
    return counts.withColumns(
        {"conductance": F.col("n_leaving") / volume, "modularity": modularity}
    )
