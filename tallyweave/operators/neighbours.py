"""Exact k-nearest-neighbour search for 2-D points using a packed R-tree (Roussopoulos et al., 1995).

Points with identical coordinates share a *location*, which is queried once and indexes only its few lowest keys.
Indexed points are sorted along a Z-order curve and split into equal-sized leaves, so tasks stay balanced regardless
of density or scale. A location's own leaf gives an upper bound on the distance to its neighbours. One join per tree
level then prunes the bounding boxes beyond that bound and tightens it, so even an outlier visits only a few leaves.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.nearest import XY
from tallyweave.operators.ordering import add_row_numbers, top_k
from tallyweave.operators.skew import estimate_join_tasks, salted_join
from tallyweave.workspace import materialize, materialize_and_count

_LEAF_POINTS = 32
_FAN_OUT = 32
_BROADCAST_BOXES = 100_000

# The curve covers about exp(_CURVE_REACH) times the semi-interquartile range on each side of the median.
_CURVE_REACH = 32.0
_CURVE_BITS = 31

# Shifts and masks for Morton encoding. Applied in order, they insert a zero between adjacent bits of an integer.
_SPREAD_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def find_nearest_neighbours(
    points: DataFrame, k: int, key: str = "line_id"
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``key``, ``rank``, ``neighbour_id`` and ``squared_distance``.

    Keys must be unique and coordinates finite. Ranks start at 1, ties go to the lowest key, and duplicate points are
    neighbours at distance 0. If there are at most ``k`` points, each is paired with all the others.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries = materialize(points.select(F.col(key).alias("id"), *XY))
    # A location's results include its own points, so search for k + 1 and drop the self-match afterwards.
    indexed, n_indexed = materialize_and_count(top_k(queries, ["id"], k + 1, XY))
    matches = top_k(
        _candidates(indexed, n_indexed, k + 1),
        ["squared_distance", "neighbour_id"],
        k + 1,
        XY,
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("squared_distance", "neighbour_id"))
    ).alias("nearest")
    joined = salted_join(queries, matches.groupBy(*XY).agg(sorted_matches), XY)
    neighbours = F.slice(
        F.filter("nearest", lambda other: other["neighbour_id"] != F.col("id")), 1, k
    )
    ranked = joined.select("id", F.posexplode(neighbours).alias("place", "other"))
    rank = (F.col("place") + 1).cast("bigint").alias("rank")
    return ranked.select(
        F.col("id").alias(key), rank, "other.neighbour_id", "other.squared_distance"
    )


def _squared_norm(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _squared_distance_to(other: Column) -> Column:
    return _squared_norm(*(other[axis] - F.col(axis) for axis in XY))


def _candidates(points: DataFrame, n_points: int, n_neighbours: int) -> DataFrame:
    """Return a small superset of each location's ``n_neighbours`` nearest points.

    Box and point distances use the same floating-point operations, so rounding never prunes a true neighbour.
    """
    leaf_size = max(_LEAF_POINTS, 2 * n_neighbours)
    n_leaves = max(1, n_points // leaf_size)
    numbered = add_row_numbers(_with_curve_index(points), ["curve", *XY, "id"], "place")
    leaf_sql = f"least((place - 1) div {leaf_size}, {n_leaves - 1}) AS node"
    leaves = materialize(numbered.selectExpr(leaf_sql, "id", *XY, "rank"))

    levels = _levels(leaves, n_leaves)
    root = F.expr(f"node div {_FAN_OUT ** len(levels)}")
    frontier = (
        _compute_initial_bounds(leaves, n_neighbours)
        .withColumn("node", root)
        .repartition(estimate_join_tasks(leaves), *XY)
    )
    min_dist = _squared_norm(
        *(
            F.expr(f"greatest(0, min_{axis} - {axis}, {axis} - max_{axis})")
            for axis in XY
        )
    )
    max_dist = _squared_norm(
        *(F.expr(f"greatest(max_{axis} - {axis}, {axis} - min_{axis})") for axis in XY)
    )
    for boxes in levels:
        joined = (
            frontier.withColumnRenamed("node", "parent")
            .join(boxes, "parent")
            .filter(min_dist <= F.col("bound"))
        )
        # Every box holds at least n_neighbours points, so the distance to its farthest corner is an upper bound.
        tightened = joined.withColumn(
            "bound", F.least("bound", F.min(max_dist).over(Window.partitionBy(*XY)))
        )
        frontier = tightened.filter(min_dist <= F.col("bound")).select(
            *XY, "bound", "node"
        )

    joined = frontier.join(
        leaves.select("node", F.struct("id", *XY).alias("other")), "node"
    )
    candidates = joined.withColumn(
        "squared_distance", _squared_distance_to(F.col("other"))
    ).filter("squared_distance <= bound")
    return candidates.select(
        *XY, F.col("other.id").alias("neighbour_id"), "squared_distance"
    )


def _with_curve_index(points: DataFrame) -> DataFrame:
    """Add each point's Z-order index as ``curve``, using a log scale so that outliers do not reduce resolution."""
    quartiles = [
        values or [0.0] * 3
        for values in points.approxQuantile(XY, [0.25, 0.5, 0.75], 0.01)
    ]
    half_iqr = max(q3 / 2 - q1 / 2 for q1, _, q3 in quartiles) or 1.0
    for axis, (_, median, _) in zip(XY, quartiles):
        offset = (F.col(axis) - median) / half_iqr
        scaled = F.signum(offset) * F.least(
            F.log1p(F.abs(offset)) / _CURVE_REACH, F.lit(1.0)
        )
        bits = F.col(f"{axis}_bits")
        points = points.withColumn(
            f"{axis}_bits", F.floor((scaled + 1) / 2 * (2**_CURVE_BITS - 1))
        )
        for shift, mask in _SPREAD_MASKS.items():
            points = points.withColumn(
                f"{axis}_bits",
                bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask),
            )
    return points.withColumn("curve", F.expr("shiftleft(x_bits, 1) | y_bits")).drop(
        "x_bits", "y_bits"
    )


def _compute_initial_bounds(leaves: DataFrame, n_neighbours: int) -> DataFrame:
    """Return each location's leaf ``node`` and ``bound``, the squared radius covering ``n_neighbours`` leaf points."""
    by_leaf = leaves.repartition(estimate_join_tasks(leaves), "node").groupBy("node")
    members = by_leaf.agg(F.collect_list(F.struct(*XY, "rank")).alias("members"))
    locations = members.select("*", F.inline("members")).filter("rank = 1")
    bound = F.get(
        F.sort_array(F.transform("members", _squared_distance_to)), n_neighbours - 1
    )
    return locations.select(
        *XY, "node", F.coalesce(bound, F.lit(math.inf)).alias("bound")
    )


def _levels(leaves: DataFrame, n_leaves: int) -> list[DataFrame]:
    """Build the tree levels from the root's children to the leaves, with each node's bounding box and ``parent``."""
    box_fields = [(agg, axis) for agg in ("min", "max") for axis in XY]
    boxes = leaves.selectExpr(
        "node AS parent", *(f"{axis} AS {agg}_{axis}" for agg, axis in box_fields)
    )
    extent = [
        F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}") for agg, axis in box_fields
    ]
    levels, n_boxes = [], n_leaves
    while n_boxes > 1:
        merged = boxes.groupBy(F.col("parent").alias("node")).agg(*extent)
        boxes = materialize(merged.withColumn("parent", F.expr(f"node div {_FAN_OUT}")))
        levels.insert(0, F.broadcast(boxes) if n_boxes <= _BROADCAST_BOXES else boxes)
        n_boxes = math.ceil(n_boxes / _FAN_OUT)
    return levels
