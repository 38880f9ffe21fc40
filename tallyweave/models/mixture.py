"""A 2-D Gaussian mixture model with full covariances, fitted by expectation-maximization (EM).

Real datasets contain thousands of duplicates of a single point, which can collapse a component's covariance to zero.
MLlib's implementation does not guard against this and does not accept an initial model, so EM is implemented here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyweave.models.seeding import sample_candidate_centers, choose_initial_centers
from tallyweave.operators.kmeans import PointSet
from tallyweave.operators.nearest import XY, sum_over_points
from tallyweave.sources.tables import create_local_df

_SCHEMA = "component int, weight double, mean_x double, mean_y double, var_x double, var_y double, cov_xy double"
_N_MOMENTS = 7


@dataclass(frozen=True)
class GaussianMixture:
    """Per-component weights, means and covariances. Each row of ``spreads`` is ``var_x``, ``var_y``, ``cov_xy``."""

    weights: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def moments(self, block: np.ndarray) -> np.ndarray:
        """E-step: return each component's responsibility-weighted sums of 1, dx, dy, dx^2, dy^2, dx*dy and log-density.

        Offsets are relative to the component's mean, which keeps the sums numerically stable far from the origin.
        """
        dx = block[:, 0] - self.means[:, :1]
        dy = block[:, 1] - self.means[:, 1:]
        var_x, var_y, cov_xy = self.spreads.T[:, :, None]
        determinant = var_x * var_y - cov_xy**2
        mahalanobis_sq = (
            var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy
        ) / determinant
        log_joint = (
            np.log(self.weights[:, None] / (2 * np.pi * np.sqrt(determinant)))
            - mahalanobis_sq / 2
        )
        max_log_joint = log_joint.max(axis=0)
        responsibilities = np.exp(log_joint - max_log_joint)
        scaled_density = responsibilities.sum(axis=0)
        responsibilities /= scaled_density
        terms = [
            1.0,
            dx,
            dy,
            dx * dx,
            dy * dy,
            dx * dy,
            max_log_joint + np.log(scaled_density),
        ]
        return np.column_stack(
            [(responsibilities * term).sum(axis=1) for term in terms]
        )

    def refit(self, moments: np.ndarray, min_variance: float) -> GaussianMixture:
        """M-step: return the mixture re-estimated from the summed :meth:`moments`."""
        soft_counts = np.maximum(moments[:, 0], 1e-100)
        dx, dy, xx, yy, xy = moments[:, 1:6].T / soft_counts
        # The second term keeps a near-singular covariance matrix invertible despite floating-point error.
        variance_floor = min_variance + 1e-9 * (xx + yy)
        covariances = np.column_stack(
            [xx - dx * dx + variance_floor, yy - dy * dy + variance_floor, xy - dx * dy]
        )
        return GaussianMixture(
            soft_counts / soft_counts.sum(),
            self.means + np.column_stack([dx, dy]),
            covariances,
        )


def fit_mixture(
    points: DataFrame,
    k: int,
    seed: int = 0,
    min_variance: float = 0.01,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit a ``k``-component Gaussian mixture and return one row per component, numbered in order of their means.

    Components are initialized from k-means|| clusters. Each iteration is one pass over all points, and fitting stops
    when the mean log-density improves by at most ``tolerance``. ``min_variance`` is added to both variances of every
    component.
    """
    with PointSet(points) as point_set:
        means = choose_initial_centers(
            *sample_candidate_centers(point_set, k, seed), k, seed
        )
        (clusters,) = point_set.totals(means)
        variances = clusters.costs / np.maximum(clusters.sizes, 1) / 2 + min_variance
        mixture = GaussianMixture(
            np.full(k, 1 / k),
            means,
            np.column_stack([variances, variances, np.zeros(k)]),
        )

        prev_log_density = -np.inf
        while True:
            moments = sum_over_points(
                point_set.coordinates, XY, mixture.moments, (k, _N_MOMENTS)
            )
            mixture = mixture.refit(moments, min_variance)
            mean_log_density = moments[:, -1].sum() / moments[:, 0].sum()
            if not mean_log_density - prev_log_density > tolerance:
                break
            prev_log_density = mean_log_density

    components = sorted(
        zip(mixture.means.tolist(), mixture.weights.tolist(), mixture.spreads.tolist())
    )
    rows = [
        (index, weight, *mean, *covariance)
        for index, (mean, weight, covariance) in enumerate(components)
    ]
    return create_local_df(points.sparkSession, rows, _SCHEMA)
