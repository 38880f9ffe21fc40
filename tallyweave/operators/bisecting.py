"""Hierarchical clustering with bisecting k-means, splitting every cluster at each level."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyweave.operators.nearest import sql_double
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import cached

# Each level's centers are embedded in the query plan, and their number doubles with each level.
MAX_DEPTH = 10


def fit_bisecting_kmeans(
    points: DataFrame, depth: int = 3, updates_per_split: int = 5
) -> DataFrame:
    """Fit a cluster tree and return one row per non-empty ``node``, with ``n``, ``center_x`` and ``center_y``.

    Node 1 contains all points. Node i is split into 2i and 2i+1 by running k-means on its points, initialized one
    standard deviation below and above their mean on each axis. Each pass updates all splits of a level at once.
    """
    if not 0 <= depth <= MAX_DEPTH or updates_per_split < 1:
        raise ValueError(
            f"depth must be from 0 to {MAX_DEPTH}, and a split needs at least one update"
        )
    with cached(points.select("x", "y")) as coordinates:
        assignments = coordinates.withColumn("node", F.lit(1))
        level_nodes = _summarize_nodes(assignments)
        tree_nodes = list(level_nodes)
        for level_width in (2**level for level in range(depth)):
            # Row i holds the center of node 2 * level_width + i.
            centers = np.zeros((2 * level_width, 2))
            for parent in level_nodes:
                left_index = 2 * (parent.node - level_width)
                centers[left_index] = np.subtract(parent.mean, parent.deviation)
                centers[left_index + 1] = np.add(parent.mean, parent.deviation)
            for _ in range(updates_per_split):
                child_assignments = _assign_to_children(assignments, centers)
                level_nodes = _summarize_nodes(child_assignments)
                for child in level_nodes:
                    centers[child.node - 2 * level_width] = child.mean
            assignments = child_assignments
            tree_nodes += level_nodes
    rows = [(node.node, node.n, *node.mean) for node in tree_nodes]
    return create_local_df(
        points.sparkSession,
        rows,
        "node int, n bigint, center_x double, center_y double",
    )


def _summarize_nodes(assignments: DataFrame) -> list[Row]:
    agg_exprs = [
        "count(*) AS n",
        "array(avg(x), avg(y)) AS mean",
        "array(stddev_pop(x), stddev_pop(y)) AS deviation",
    ]
    return assignments.groupBy("node").agg(*map(F.expr, agg_exprs)).collect()


def _assign_to_children(assignments: DataFrame, centers: np.ndarray) -> DataFrame:
    """Reassign each point to the nearer of its current node's two children."""
    splits = [
        f"struct({', '.join(map(sql_double, pair))})" for pair in centers.reshape(-1, 4)
    ]
    node_split = f"array({', '.join(splits)})[node - {len(splits)}]"
    sq_dist_low, sq_dist_high = (
        f"(x - {c}_x) * (x - {c}_x) + (y - {c}_y) * (y - {c}_y)"
        for c in ("low", "high")
    )
    return assignments.selectExpr(
        "*", f"inline(array({node_split})) AS (low_x, low_y, high_x, high_y)"
    ).selectExpr("x", "y", f"2 * node + int({sq_dist_high} < {sq_dist_low}) AS node")
