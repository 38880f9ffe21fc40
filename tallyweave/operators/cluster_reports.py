"""Reports and quality metrics for a clustering of points with ``x`` and ``y`` coordinates.

Cluster sizes can be heavily skewed, so points are never shuffled by cluster. Only partial aggregates are shuffled,
and the few per-cluster statistics needed by a second pass are embedded in its query plan.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.kmeans import cluster_totals
from tallyweave.operators.nearest import (
    XY,
    iter_distance_blocks,
    label,
    sql_double,
    sum_over_points,
)
from tallyweave.operators.sizing import merge_group
from tallyweave.sources.tables import create_local_df


def lookup_by_cluster(values: Sequence[float]) -> Column:
    """Return the element of ``values`` indexed by the row's ``cluster``."""
    return F.expr(f"array({', '.join(map(sql_double, values))})[cluster]")


def with_centers(labelled: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``center_x`` and ``center_y`` of each row's cluster."""
    return labelled.withColumns(
        {
            "center_x": lookup_by_cluster(centers[:, 0]),
            "center_y": lookup_by_cluster(centers[:, 1]),
        }
    )


def profile_clusters(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Compute ``n``, ``mean_x``, ``mean_y``, ``cost`` and ``radius`` for each cluster, including empty ones."""
    all_clusters = points.sparkSession.range(len(centers), numPartitions=1).selectExpr(
        "int(id) AS cluster"
    )
    return (
        label(points, centers)
        .unionByName(all_clusters, allowMissingColumns=True)
        .groupBy("cluster")
        .agg(
            F.count("x").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.coalesce(F.sum("squared_distance"), F.lit(0.0)).alias("cost"),
            F.sqrt(F.max("squared_distance")).alias("radius"),
        )
    )


def members(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Run one k-means update and return ``member``, ``copies`` and the new center per cluster and distinct line."""
    updated_centers = cluster_totals(points, [centers])[0].move(centers).centers
    labelled = label(points, centers).select(
        "cluster", F.col("line_text").alias("member")
    )
    return with_centers(
        labelled.groupBy("cluster", "member").agg(F.count("*").alias("copies")),
        updated_centers,
    )


def find_outliers(
    points: DataFrame, centers: np.ndarray, factor: float = 9.0
) -> DataFrame:
    """Return points whose squared distance exceeds ``factor`` times the mean for their cluster, with that ``ratio``."""
    totals = cluster_totals(points, [centers])[0]
    mean_sq_dist = lookup_by_cluster(totals.costs / np.maximum(totals.sizes, 1))
    sq_dist = F.col("squared_distance")
    ratio = F.when(
        (mean_sq_dist > 0) & (sq_dist > factor * mean_sq_dist),
        F.array(sq_dist / mean_sq_dist),
    )
    # A filter would be pushed down below the labelling and recompute it for each reference to the cluster or distance.
    return label(points, centers).withColumn("ratio", F.explode(ratio))


def compute_silhouette(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Compute ``n`` and the exact mean ``silhouette`` per non-empty cluster, using squared Euclidean distance.

    A point's mean squared distance to a cluster is its squared distance to that cluster's mean plus the
    cluster's variance, so two passes are enough and no pairwise distances are needed.
    """
    centers = np.asarray(centers, dtype=float)
    sizes = np.zeros(len(centers))
    means = np.zeros(centers.shape)
    variances = np.full(len(centers), np.inf)
    moments = map(
        F.expr, ["count(*)", "array(avg(x), avg(y))", "var_pop(x) + var_pop(y)"]
    )
    for cluster, n, mean, variance in (
        label(points, centers).groupBy("cluster").agg(*moments).collect()
    ):
        sizes[cluster], means[cluster], variances[cluster] = n, mean, variance

    def sum_scores(block: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(centers))
        for center_dists, mean_dists in zip(
            iter_distance_blocks(block, centers), iter_distance_blocks(block, means)
        ):
            labels = center_dists.argmin(axis=1)
            row_indices = np.arange(len(labels))
            cluster_dists = mean_dists + variances
            intra_dist = (
                cluster_dists[row_indices, labels]
                * sizes[labels]
                / np.maximum(sizes[labels] - 1, 1)
            )
            cluster_dists[row_indices, labels] = np.inf
            inter_dist = cluster_dists.min(axis=1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_valid = (sizes[labels] > 1) & np.isfinite(max_dist) & (max_dist > 0)
            sums += np.bincount(
                labels[is_valid],
                (inter_dist[is_valid] - intra_dist[is_valid]) / max_dist[is_valid],
                len(centers),
            )
        return sums

    score_sums = sum_over_points(points, XY, sum_scores, sizes.shape)
    rows = [
        (cluster, int(n), score_sums[cluster] / n)
        for cluster, n in enumerate(sizes)
        if n
    ]
    return create_local_df(
        points.sparkSession, rows, "cluster int, n bigint, silhouette double"
    )


def compute_radius_quantiles(
    points: DataFrame, centers: np.ndarray, sketch_size: int = 2000
) -> DataFrame:
    """Compute ``n`` and the distance-to-center percentiles ``r50``, ``r90`` and ``r99`` per non-empty cluster.

    Uses a KLL quantile sketch. The default size is exact up to 2000 points, and beyond that the rank error is almost
    always within 0.15%.
    """
    sketch = F.kll_sketch_agg_double(F.sqrt("squared_distance"), sketch_size).alias(
        "sketch"
    )
    partial_sketches = (
        label(points, centers)
        .groupBy("cluster", merge_group())
        .agg(F.count("*").alias("n"), sketch)
    )
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    quantiles = (
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(q / 100)).alias(f"r{q}")
        for q in (50, 90, 99)
    )
    return partial_sketches.groupBy("cluster").agg(F.sum("n").alias("n"), *quantiles)


def build_density_grid(
    labelled: DataFrame, lower_bound: int = -1, upper_bound: int = 101
) -> DataFrame:
    """Compute ``n``, ``n_clusters`` and ``top_cluster`` per non-empty unit square, clamping points to the bounds."""

    def bin_coordinate(axis: str) -> Column:
        clamped = F.least(F.greatest(axis, F.lit(lower_bound)), F.lit(upper_bound))
        return F.floor(clamped).cast("int").alias(f"grid_{axis}")

    counts = labelled.groupBy(bin_coordinate("x"), bin_coordinate("y"), "cluster").agg(
        F.count("*").alias("n")
    )
    return counts.groupBy("grid_x", "grid_y").agg(
        F.sum("n").alias("n"),
        F.count("*").cast("int").alias("n_clusters"),
        F.expr("min(struct(-n, cluster)).cluster AS top_cluster"),
    )


def cross_tabulate(
    points: DataFrame, centers_a: np.ndarray, centers_b: np.ndarray
) -> DataFrame:
    """Cross-tabulate two clusterings, returning ``n`` per label pair and ``share_of_a``, its share of ``cluster_a``."""
    labelled_a = label(points.select(*XY), centers_a).withColumnRenamed(
        "cluster", "cluster_a"
    )
    labelled_ab = label(labelled_a, centers_b).withColumnRenamed("cluster", "cluster_b")
    counts = labelled_ab.groupBy("cluster_a", "cluster_b").agg(F.count("*").alias("n"))
    # Each window partition has at most one row per cluster of the second clustering.
    return counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY cluster_a) AS share_of_a"
    )
