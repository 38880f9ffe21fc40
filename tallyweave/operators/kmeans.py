"""Lloyd's k-means from given initial centres.

An *update* is one iteration: it assigns every point to its nearest centre and moves each centre to the mean of its
points. Cluster IDs are stable, and an empty cluster keeps its centre. Each update is one pass over the cached
coordinates that shuffles only per-task sums, and it starts from the cache, so lineage does not grow.

The loop is implemented here because MLlib's DataFrame k-means accepts no initial centres and keeps no history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import is_finite
from tallyweave.operators.nearest import (
    XY,
    Features,
    iter_distance_blocks,
    feature_columns,
    should_unroll,
    label,
    near_a_border,
    nearest,
    sum_over_points,
)
from tallyweave.settings import BOUNDARY_POINTS

# Maximum centre drift, as a fraction of the median centre spacing, before the boundary points are recomputed.
_REACH = 0.1


@dataclass(frozen=True)
class KMeansResult:
    """Cluster centres, with each cluster's point count and sum of squared distances at assignment time."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    def rows(self) -> list[tuple]:
        """Return ``(cluster, *center, n, cost)`` for each cluster."""
        cluster_stats = zip(
            self.centers.tolist(), self.sizes.tolist(), self.costs.tolist()
        )
        return [
            (cluster, *center, n, cost)
            for cluster, (center, n, cost) in enumerate(cluster_stats)
        ]


@dataclass(frozen=True)
class ClusterTotals:
    """Per-cluster aggregates: point count, sum of squared distances and coordinate sums."""

    sizes: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @classmethod
    def from_table(cls, table: np.ndarray) -> ClusterTotals:
        return cls(table[:, 0].astype(np.int64), table[:, 1], table[:, 2:])

    def __add__(self, other: ClusterTotals) -> ClusterTotals:
        return ClusterTotals(
            self.sizes + other.sizes, self.costs + other.costs, self.sums + other.sums
        )

    def move(self, centers: np.ndarray) -> KMeansResult:
        """Move the centre of each non-empty cluster to the mean of its points."""
        sizes = self.sizes[:, None]
        return KMeansResult(
            np.where(sizes > 0, self.sums / np.maximum(sizes, 1), centers),
            self.sizes,
            self.costs,
        )


def cluster_totals(
    points: DataFrame, models: Sequence[np.ndarray], features: Features = XY
) -> list[ClusterTotals]:
    """Compute the cluster totals for each set of centres in a single pass over the points."""
    models = [np.asarray(centers, dtype=float) for centers in models]
    end_offsets = list(accumulate(map(len, models)))
    shape = (end_offsets[-1], 2 + models[0].shape[1])
    if len(models) == 1 and should_unroll(features, models[0]):
        sums = (F.sum(name) for name in ("squared_distance", *features))
        by_cluster = (
            label(points, models[0], features)
            .groupBy("cluster")
            .agg(F.count("*"), *sums)
        )
        table = np.zeros(shape)
        for cluster, *values in by_cluster.collect():
            table[cluster] = values
    else:
        table = sum_over_points(
            points,
            features,
            lambda block: np.vstack(
                [compute_block_totals(block, centers) for centers in models]
            ),
            shape,
        )
    return [
        ClusterTotals.from_table(model_table)
        for model_table in np.split(table, end_offsets[:-1])
    ]


def compute_block_totals(
    block: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute the :class:`ClusterTotals` table for one in-memory block of points."""
    clusters, distances = nearest(block, centers)
    columns = [np.ones(len(block)), distances, *block.T]
    return np.column_stack(
        [np.bincount(clusters, column * weights, len(centers)) for column in columns]
    )


class PointSet:
    """Context manager that caches point coordinates, unless ``are_cached`` indicates they already are."""

    def __init__(
        self, points: DataFrame, features: Features = XY, are_cached: bool = False
    ):
        self.features = features
        self.coordinates = points.select(*feature_columns(features))
        self._caches = not are_cached
        self._narrowed = ExitStack()

    def __enter__(self) -> PointSet:
        if self._caches:
            self.coordinates.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._narrowed.close()
        if self._caches:
            self.coordinates.unpersist()

    def totals(self, *models: np.ndarray) -> list[ClusterTotals]:
        return cluster_totals(self.coordinates, models, self.features)

    def updates(self, start: np.ndarray) -> Iterator[KMeansResult]:
        """Yield k-means updates indefinitely.

        Once the centres move slowly, a large dataset is pruned to the points near a cluster boundary. Once they
        stop moving, the last update is repeated without reading the data again.
        """
        centers = np.asarray(start, dtype=float)
        boundary = None
        pruning_threshold = BOUNDARY_POINTS.get(self.coordinates.sparkSession)
        while True:
            totals = boundary.totals(centers) if boundary else self.totals(centers)[0]
            update = totals.move(centers)
            if np.array_equal(update.centers, centers):
                yield from repeat(update)
            yield update

            if (
                boundary
                and _max_center_shift(boundary.anchor, update.centers) > boundary.reach
            ):
                self._narrowed.close()
                boundary = None
            elif not boundary and totals.sizes.sum() >= pruning_threshold:
                boundary = self._narrow(centers, totals)
                if boundary and boundary.inland.sizes.sum() < totals.sizes.sum() / 2:
                    # In high dimensions most points are near a boundary, so pruning again is not worth the cost.
                    pruning_threshold = math.inf
            centers = update.centers

    def _narrow(
        self, centers: np.ndarray, totals: ClusterTotals
    ) -> _BoundaryPoints | None:
        """Cache the boundary points, or return None if the centres move too fast to reuse them for two updates."""
        max_drift = _REACH * _median_center_spacing(centers)
        if 2 * _max_center_shift(centers, totals.move(centers).centers) > max_drift:
            return None
        # The margin is slightly over twice the maximum drift to allow for floating-point error in the distances.
        boundary_df = near_a_border(
            self.coordinates, centers, 2.01 * max_drift, self.features
        )
        return _BoundaryPoints(
            self._narrowed.enter_context(PointSet(boundary_df, self.features)),
            centers,
            max_drift,
            totals,
        )

    def fit(self, start: np.ndarray, n_updates: int) -> KMeansResult:
        """Run ``n_updates`` updates and return the final result."""
        if n_updates < 1:
            raise ValueError(f"at least one update is needed, got {n_updates}")
        return next(islice(self.updates(start), n_updates - 1, None))

    def converge(
        self, start: np.ndarray, tolerance: float, max_updates: float = math.inf
    ) -> tuple[KMeansResult, int, bool]:
        """Iterate until no centre moves further than ``tolerance``, or ``max_updates`` is reached.

        Returns the final result, the number of updates, and whether the run converged.
        """
        previous_centers = np.asarray(start, dtype=float)
        for iteration, update in enumerate(self.updates(previous_centers), start=1):
            converged = _max_center_shift(previous_centers, update.centers) <= tolerance
            if converged or iteration >= max_updates:
                return update, iteration, converged
            previous_centers = update.centers

    def fit_many(
        self, runs: Sequence[tuple[np.ndarray, float]], tolerance: float = 0.0
    ) -> list[np.ndarray]:
        """Return the final centres of independent ``(start, n_updates)`` runs that share each pass over the points.

        A run stops early once no centre moves further than ``tolerance``, so ``n_updates`` may be infinite.
        """
        centers = [np.asarray(start, dtype=float) for start, _ in runs]
        remaining = [n_updates for _, n_updates in runs]
        while active_runs := [
            run for run, n_remaining in enumerate(remaining) if n_remaining > 0
        ]:
            for run, totals in zip(
                active_runs, self.totals(*(centers[run] for run in active_runs))
            ):
                new_centers = totals.move(centers[run]).centers
                remaining[run] = (
                    0
                    if _max_center_shift(centers[run], new_centers) <= tolerance
                    else remaining[run] - 1
                )
                centers[run] = new_centers
        return centers


class _BoundaryPoints:
    """The points that could change cluster while every centre stays within ``reach`` of its ``anchor`` position.

    By the triangle inequality, the remaining interior points keep their cluster (Hamerly, "Making k-means even
    faster", 2010). Their totals are stored in ``inland``, so an update reads only boundary points and is still exact.
    """

    def __init__(
        self,
        points: PointSet,
        anchor: np.ndarray,
        max_drift: float,
        overall: ClusterTotals,
    ):
        self.points = points
        self.anchor = anchor
        self.reach = max_drift
        (boundary,) = points.totals(anchor)
        self.inland = ClusterTotals(
            overall.sizes - boundary.sizes,
            overall.costs - boundary.costs,
            overall.sums - boundary.sums,
        )

    def totals(self, centers: np.ndarray) -> ClusterTotals:
        """Return the cluster totals over both boundary and interior points."""
        sizes = self.inland.sizes[:, None]
        sums = self.inland.sums
        drift = centers - self.anchor
        cost_delta = (drift * (sizes * drift - 2 * (sums - sizes * self.anchor))).sum(
            axis=1
        )
        interior = ClusterTotals(
            self.inland.sizes, np.maximum(self.inland.costs + cost_delta, 0.0), sums
        )
        return interior + self.points.totals(centers)[0]


def _max_center_shift(before: np.ndarray, after: np.ndarray) -> float:
    return float(np.linalg.norm(after - before, axis=1).max())


def _median_center_spacing(centers: np.ndarray) -> float:
    """Return the median distance from a centre to its nearest other centre."""
    if len(centers) < 2:
        return 0.0
    neighbour_distances = [
        np.partition(block, 1)[:, 1] for block in iter_distance_blocks(centers, centers)
    ]
    return float(np.sqrt(np.median(np.concatenate(neighbour_distances))))


def evaluate_centers(
    points: DataFrame, centers: np.ndarray, features: Features = XY
) -> KMeansResult:
    """Compute the size and cost of each cluster without updating the centres."""
    totals = cluster_totals(points, [centers], features)[0]
    return KMeansResult(np.asarray(centers, dtype=float), totals.sizes, totals.costs)


def take_first_points(
    points: DataFrame, k: int, order: str, features: Features = XY
) -> np.ndarray:
    """Return the coordinates of the first ``k`` points sorted by ``order``, for use as initial centres."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rows = points.orderBy(order).limit(k).select(*feature_columns(features)).collect()
    if len(rows) < k:
        raise ValueError(
            f"{k} starting centres need {k} points, but there are only {len(rows)}"
        )
    return np.array(rows, dtype=float).reshape(k, -1)


def filter_valid_vectors(rows: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Keep the rows whose array has exactly ``dimensions`` values, none of them null, NaN or infinite."""
    return rows.filter(
        (F.array_size(column) == dimensions) & F.forall(column, is_finite)
    )


def sample_by_hash(
    points: DataFrame, key: str, fraction: float, at_least: int, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the points, or about ``at_least`` points if that is more.

    Rows are selected by a hash of the unique ``key``, so the sample is deterministic across partitionings and retries.
    """
    effective_fraction = max(fraction, at_least / max(1, points.count()))
    return points.filter(
        F.xxhash64(key, F.lit(seed)) / 2.0**64 + 0.5 <= effective_fraction
    )
