"""K-means with automatic center initialization and selection of the number of clusters."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.kmeans import (
    PointSet,
    KMeansResult,
    compute_block_totals,
    evaluate_centers,
)
from tallyweave.operators.nearest import XY, Features, label, nearest
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import cached

_SAMPLING_ROUNDS = 5
_DRAWS_PER_CENTER = 16
_N_RESTARTS = 12


def sample_candidate_centers(
    points: PointSet, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidates for ``k`` initial centers, and return them with the number of points nearest to each.

    Implements k-means|| (Bahmani et al., "Scalable K-Means++", 2012). Each round scans all points and samples some,
    weighted by squared distance to the nearest existing candidate. Sampling keys are derived from a hash of the
    coordinates, so the sample does not depend on how the rows are partitioned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    columns = points.coordinates.columns
    candidates: list[np.ndarray] = []
    with cached(
        points.coordinates.groupBy(*columns).agg(F.count("*").alias("copies"))
    ) as distinct_points:
        for round_index in range(_SAMPLING_ROUNDS):
            df, weight = distinct_points, F.col("copies")
            if candidates:
                df, weight = label(
                    distinct_points, candidates, points.features
                ), weight * F.col("squared_distance")
            exp_variate = -F.log(
                (
                    F.shiftrightunsigned(
                        F.xxhash64(F.lit(seed), F.lit(round_index), *columns), 12
                    )
                    + 0.5
                )
                / 2**52
            )
            ranked = df.select((weight / exp_variate).alias("speed"), *columns).orderBy(
                F.desc("speed"), *columns
            )
            candidates += [
                np.ravel(point)
                for key, *point in ranked.limit(_DRAWS_PER_CENTER * k).collect()
                if key
            ]
            if not candidates:
                raise ValueError("there are no points to learn from")
    return np.array(candidates), points.totals(np.array(candidates))[0].sizes.astype(
        float
    )


def choose_initial_centers(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centers from several k-means++ restarts.

    Each restart runs to convergence on the weighted sample from :func:`sample_candidate_centers`.
    """
    rng = np.random.default_rng(seed)

    def run_kmeans() -> np.ndarray:
        centers = np.empty((0, sample.shape[1]))
        sampling_weights = weights
        while len(centers) < k:
            sampling_weights = (
                sampling_weights if sampling_weights.sum() > 0 else weights
            )
            centers = np.vstack(
                [
                    centers,
                    sample[
                        rng.choice(
                            len(sample), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * nearest(sample, centers)[1]
        cost = math.inf
        while True:
            sizes, costs, *sums = compute_block_totals(sample, centers, weights).T
            if not costs.sum() < cost:
                return centers
            cost = costs.sum()
            centers = np.divide(sums, sizes, out=centers.T.copy(), where=sizes > 0).T

    return min(
        (run_kmeans() for _ in range(_N_RESTARTS)),
        key=lambda centers: weights @ nearest(sample, centers)[1],
    )


def fit_kmeans_auto_init(
    points: DataFrame,
    k: int,
    features: Features = XY,
    seed: int = 0,
    tolerance: float = 0.1,
) -> KMeansResult:
    """Fit k-means and return the ``k`` centers, sorted by their coordinates, with cluster sizes and costs.

    Centers are initialized with k-means|| and updated on all points until none moves more than ``tolerance``.
    """
    with PointSet(points, features) as point_set:
        converged, _, _ = point_set.converge(
            choose_initial_centers(
                *sample_candidate_centers(point_set, k, seed), k, seed
            ),
            tolerance,
        )
        return evaluate_centers(
            point_set.coordinates,
            np.array(sorted(converged.centers.tolist())),
            features,
        )


def compare_cluster_counts(
    points: DataFrame, k_values: Sequence[int], tolerance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Fit k-means for each ``k`` in ``k_values`` and return its ``cost`` and ``variance_ratio``.

    The variance ratio (Calinski and Harabasz, 1974) compares between-cluster to within-cluster dispersion, and the
    ``k`` with the highest ratio is marked ``recommended``. The fits share each pass over the points, and each runs
    until none of its centers moves more than ``tolerance``.
    """
    if not k_values or min(k_values) < 2:
        raise ValueError("expected one or more cluster counts of at least 2")
    with PointSet(points) as point_set:
        candidates, weights = sample_candidate_centers(point_set, max(k_values), seed)
        runs = [
            (choose_initial_centers(candidates, weights, k, seed), math.inf)
            for k in (1, *k_values)
        ]
        baseline, *clusterings = point_set.totals(*point_set.fit_many(runs, tolerance))

    n = int(baseline.sizes[0])
    total_sse = float(baseline.costs[0])
    costs = [float(clustering.costs.sum()) for clustering in clusterings]
    ratios = [
        (total_sse - cost) / (k - 1) * (n - k) / cost if cost else np.inf
        for k, cost in zip(k_values, costs)
    ]
    rows = zip(k_values, costs, ratios, np.arange(len(k_values)) == np.argmax(ratios))
    return create_local_df(
        points.sparkSession,
        rows,
        "k int, cost double, variance_ratio double, recommended boolean",
    )
