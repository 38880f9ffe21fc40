"""Tests comparing k-nearest-neighbour search with brute force. The small inputs are synthetic."""

import random

import pytest

from tallyweave.operators import neighbours
from tallyweave.operators.neighbours import find_nearest_neighbours
from tallyweave.plans import points as plans
from tallyweave.plans import points_sql
from tallyweave.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_rows, run_sql, get_executed_plan

POINTS_SCHEMA = "line_id bigint, x double, y double"


def numbered(coords):
    line_ids = random.Random(0).sample(range(-len(coords), len(coords)), len(coords))
    return [(line_id, float(x), float(y)) for line_id, (x, y) in zip(line_ids, coords)]


def test_neighbours_match_brute_force(spark, folder):
    points = run_sql(folder, f"SELECT line_id, x, y FROM ({points_sql.POINTS})")
    result_df = plans.point_neighbours(spark, folder)
    assert result_df.columns == ["line_id", "rank", "neighbour_id", "squared_distance"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
    ]
    assert_rows(result_df, brute_force.k_nearest_neighbours(points, 5))
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_deep_tree_handles_ties_duplicates_outliers_and_distance_overflow(
    spark, hot, monkeypatch
):
    for name, value in {
        "_LEAF_POINTS": 1,
        "_FAN_OUT": 3,
        "_BROADCAST_BOXES": 4,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    grid = [(x, y) for x in range(-7, 8) for y in range(12)]
    extreme_coords = [
        (9000, -4000),
        (1e300, 0),
        (1e300, 1),
        (-1.7e308, 1.7e308),
        (1e-200, 0),
        (2e-200, 0),
    ]
    points = numbered(
        grid + grid[::7] + [(0.0, 0.0), (-0.0, 0.0)] * 50 + extreme_coords
    )
    assert_rows(
        find_nearest_neighbours(create_local_df(spark, points, POINTS_SCHEMA), 3),
        brute_force.k_nearest_neighbours(points, 3),
    )


def test_candidate_count_is_bounded_for_outliers_and_dense_clusters(spark):
    rng = random.Random(1)
    blobs = [
        (rng.gauss(1e6, stddev), rng.gauss(0, stddev))
        for stddev in (0.01, 5)
        for _ in range(15_000)
    ]
    points = numbered(
        blobs + [(1e6 + 10**exponent, (-10) ** exponent) for exponent in range(2, 9)]
    )
    points_df = create_local_df(
        spark, points, "id bigint, x double, y double"
    ).selectExpr("*", "1 AS rank")
    candidate_counts_df = (
        neighbours._candidates(points_df, len(points), 6).groupBy("x", "y").count()
    )
    mean_count, max_count = candidate_counts_df.selectExpr(
        "avg(count)", "max(count)"
    ).first()
    assert 6 <= mean_count < 15 and max_count < 1000


@pytest.mark.parametrize("size", [1, 3])
def test_returns_all_other_points_when_fewer_than_k(spark, size):
    points = numbered([(x, 0) for x in range(size)])
    assert_rows(
        find_nearest_neighbours(create_local_df(spark, points, POINTS_SCHEMA), 5),
        brute_force.k_nearest_neighbours(points, 5),
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert plans.point_neighbours(spark, empty_dir).isEmpty()
