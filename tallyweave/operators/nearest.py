"""Assign each point to its nearest centre without a join or shuffle.

``features`` names the coordinate columns: several numeric columns, or one array column. Values must be finite.
``centers`` is a k-by-d array whose row indices are the cluster IDs. Distances are squared Euclidean, summed axis by
axis in double precision, and ties go to the lowest cluster ID.

Small models are unrolled into Spark's generated code. Larger ones use NumPy over Arrow batches, which is faster.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.statistics import sum_over_batches

Features = str | Sequence[str]
XY = ("x", "y")

# Limits on unrolled centre coordinates, per step and in total. The JVM does not JIT-compile oversized methods.
_VALUES_PER_STEP = 24
_MAX_UNROLLED_VALUES = 96

# Point-to-centre distances held in memory at once by the NumPy kernel.
_DISTANCES_PER_BLOCK = 1 << 16


def feature_columns(features: Features) -> list[Column]:
    """Return the feature columns cast to double, preserving their names."""
    if isinstance(features, str):
        return [F.col(features).cast("array<double>")]
    return [F.col(name).cast("double") for name in features]


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"{float(value)!r}D" if np.isfinite(value) else f"double('{value}')"


def should_unroll(features: Features, centers: np.ndarray) -> bool:
    return not isinstance(features, str) and centers.size <= _MAX_UNROLLED_VALUES


def label(points: DataFrame, centers: np.ndarray, features: Features = XY) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre, and the ``squared_distance`` to it."""
    centers = np.asarray(centers, dtype=float)
    if centers.ndim != 2 or not centers.size:
        raise ValueError(
            "expected one or more centres with the same number of coordinates"
        )
    if not isinstance(features, str) and centers.shape[1] != len(features):
        raise ValueError(
            f"points have {len(features)} coordinates, but centres have {centers.shape[1]}"
        )
    points = points.drop("cluster", "squared_distance")
    if should_unroll(features, centers):
        return _assign_clusters_unrolled(points, centers, features)

    @F.arrow_udf("cluster int, squared_distance double")
    def find_nearest(*columns: pa.Array) -> pa.Array:
        clusters, distances = nearest(to_matrix(columns), centers)
        return pa.StructArray.from_arrays(
            [clusters, distances], ["cluster", "squared_distance"]
        )

    return points.withColumn(
        "_nearest", find_nearest(*feature_columns(features))
    ).select(*points.columns, "_nearest.*")


def _with_distances(
    points: DataFrame, centers: np.ndarray, axes: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the points with centre coordinate columns added, and comma-separated SQL for the squared distances.

    The centres come from a single-row generator, so they are data rather than literals in the generated code. Later
    iterations therefore reuse the code compiled for the first.
    """
    names = [
        [f"_c{row}_{axis}" for axis in range(len(axes))] for row in range(len(centers))
    ]
    centers_sql = f"inline(array(struct({', '.join(map(sql_double, centers.flat))}))) AS ({', '.join(sum(names, []))})"
    distance_exprs = (
        " + ".join(f"(`{a}` - {c}) * (`{a}` - {c})" for a, c in zip(axes, row))
        for row in names
    )
    return points.selectExpr("*", centers_sql), ", ".join(distance_exprs)


def _assign_clusters_unrolled(
    points: DataFrame, centers: np.ndarray, axes: Sequence[str]
) -> DataFrame:
    input_columns = [f"`{name}`" for name in points.columns]
    centers_per_step = max(1, _VALUES_PER_STEP // len(axes))
    best_cluster, best_distance = "0", "double('inf')"
    for offset in range(0, len(centers), centers_per_step):
        joined, distances_sql = _with_distances(
            points, centers[offset : offset + centers_per_step], axes
        )
        compared = joined.selectExpr(
            *input_columns,
            f"array({best_distance}, {distances_sql}) AS _distances",
            "array_min(_distances) AS _least",
            "int(array_position(_distances, _least)) AS _place",
            f"if(_place = 1, {best_cluster}, _place + {offset - 2}) AS _best",
        )
        points = compared.selectExpr(
            *input_columns, "_best AS cluster", "_least AS squared_distance"
        )
        best_cluster = "cluster"
        best_distance = "squared_distance"
    return points


def near_a_border(
    points: DataFrame, centers: np.ndarray, margin: float, features: Features = XY
) -> DataFrame:
    """Keep points whose distances to their two nearest centres differ by at most ``margin``. Requires k >= 2."""
    if should_unroll(features, centers) and centers.size <= _VALUES_PER_STEP:
        joined, distances_sql = _with_distances(points, centers, features)
        ranked = joined.selectExpr(
            "*", f"explode(array(sort_array(array({distances_sql})))) AS _distances"
        )
        gap = F.expr("sqrt(_distances[1]) - sqrt(_distances[0])")
    else:

        @F.arrow_udf("double")
        def compute_gap(*columns: pa.Array) -> pa.Array:
            nearest_two = [
                np.partition(block, 1)[:, :2]
                for block in iter_distance_blocks(to_matrix(columns), centers)
            ]
            return pa.array(np.diff(np.sqrt(np.vstack(nearest_two))).ravel())

        ranked = points
        gap = compute_gap(*feature_columns(features))
    return ranked.filter(F.nanvl(gap, F.lit(0.0)) <= margin).select(*points.columns)


def sum_over_points(
    points: DataFrame,
    features: Features,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic`` to each n-by-d block of points and sum the results, which must have the given ``shape``."""
    coordinates = points.select(*feature_columns(features))
    return sum_over_batches(
        coordinates, lambda batch: statistic(to_matrix(batch.columns)), shape
    )


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow coordinate columns, or a single list column, to an n-by-d array."""
    if pa.types.is_list(columns[0].type):
        return np.asarray(columns[0].flatten()).reshape(len(columns[0]), -1)
    return np.array([np.asarray(column) for column in columns]).T


def iter_distance_blocks(
    matrix: np.ndarray, centers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distances from points to centres in points-by-k blocks of bounded size."""
    if matrix.shape[1] != centers.shape[1]:
        raise ValueError(
            f"points have {matrix.shape[1]} coordinates, but centres have {centers.shape[1]}"
        )
    rows_per_block = max(1, _DISTANCES_PER_BLOCK // len(centers))
    for start in range(0, len(matrix), rows_per_block):
        block = matrix[start : start + rows_per_block]
        distances = np.zeros((len(centers), len(block)))
        with np.errstate(over="ignore"):
            for axis in range(centers.shape[1]):
                distances += np.square(block[:, axis] - centers[:, axis, None])
        yield distances.T


def nearest(matrix: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest cluster and its squared distance for each row of a non-empty matrix."""
    block_results = [
        (block.argmin(axis=1), block.min(axis=1))
        for block in iter_distance_blocks(matrix, centers)
    ]
    clusters, distances = map(np.concatenate, zip(*block_results))
    return clusters.astype(np.int32), distances
