"""Tests for density-based clustering (DBSCAN). The small inputs are synthetic."""

import math
import random
from unittest import mock

import pytest

from tallyweave.operators import density, graph
from tallyweave.operators.density import cluster_by_density
from tallyweave.plans import points as plans
from tallyweave.plans import points_sql
from tallyweave.session import session_settings
from tallyweave.settings import HOT_KEY_ROWS, TILE_ROWS
from tallyweave.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_rows, counting_rows, run_sql

POINTS_SCHEMA = "line_id bigint, x double, y double"


def test_clusters_match_brute_force(spark, folder):
    points = run_sql(folder, f"SELECT line_id, x, y FROM ({points_sql.POINTS})")
    expected = brute_force.dbscan(points, 20_000 / len(points), 20)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows(plans.point_density_clusters(spark, folder), expected)


def test_handles_chains_exact_radius_shared_border_points_and_extreme_coordinates(
    spark, hot
):
    chain_points = [(3.0 * step, 4.0 * step) for step in range(-9, 9)] * 2
    shared_border_case = [
        (100.0, 0.0),
        (95.0, 0.0),
        (105.0, 0.0),
        *[(91.0, 0.0), (109.0, 0.0)] * 3,
    ]
    extreme_points = [
        (1e300, -0.0),
        (1e300, 0.0),
        (1e300, 4.0),
        (1e300, 5.0),
        (1.1e300, 0.0),
        (-1e17, 1e17),
    ] * 2
    points = [
        (-i, *point)
        for i, point in enumerate(chain_points + shared_border_case + extreme_points)
    ]
    result_df = cluster_by_density(
        create_local_df(spark, points, POINTS_SCHEMA), squared_radius=25, min_points=5
    )
    assert_rows(result_df, brute_force.dbscan(points, 25, 5))


@pytest.mark.parametrize(
    "bridge, n_clusters", [([], 2), ([(0.02, 0.64), (0.72, 1.34)], 1)]
)
def test_dense_lines_just_beyond_radius_merge_only_with_bridging_pair(
    spark, hot, bridge, n_clusters
):
    line_points = [
        (step / 100 + offset, 0.65 - step / 100 + offset)
        for step in range(1, 65)
        for offset in (0, 0.712)
    ]
    points = [(i, *point) for i, point in enumerate(line_points + bridge)]
    expected = brute_force.dbscan(points, 1, 5)
    assert len({cluster for *_, cluster in expected}) == n_clusters
    assert_rows(
        cluster_by_density(create_local_df(spark, points, POINTS_SCHEMA), 1, 5),
        expected,
    )


def make_concentric_arcs(points_per_arc, gap):
    """Build two concentric arcs ``gap`` apart, whose grid cells have bounding boxes within the clustering radius."""
    angles = [0.3 + step / points_per_arc for step in range(points_per_arc)]
    return [
        (radius * math.cos(angle), radius * math.sin(angle))
        for radius in (0.6, 0.6 + gap)
        for angle in angles
    ]


def test_finds_single_bridging_pair_between_dense_arcs_after_splits(spark):
    arcs = make_concentric_arcs(300, 1.0005)
    arcs[41] = tuple(coord * 0.601 / 0.6 for coord in arcs[41])
    points = [(i, *point) for i, point in enumerate(arcs)]
    expected = brute_force.dbscan(points, 1, 5)
    assert {cluster for *_, cluster in expected} == {0}
    with session_settings(spark, {TILE_ROWS.key: 20}):
        assert_rows(
            cluster_by_density(create_local_df(spark, points, POINTS_SCHEMA), 1, 5),
            expected,
        )


def test_dense_arcs_just_beyond_radius_need_fewer_comparisons_than_points(
    spark, monkeypatch
):
    points_per_arc = 50_000
    compare_spy = mock.Mock(wraps=density._compared)
    split_spy = mock.Mock(wraps=density._split)
    monkeypatch.setattr(density, "_compared", compare_spy)
    monkeypatch.setattr(density, "_split", split_spy)
    points = [
        (i, *point)
        for i, point in enumerate(make_concentric_arcs(points_per_arc, 1.02))
    ]
    result_df = cluster_by_density(create_local_df(spark, points, POINTS_SCHEMA), 1, 5)
    assert_rows(
        result_df.groupBy("role", "cluster").count(),
        [("core", 0, points_per_arc), ("core", points_per_arc, points_per_arc)],
    )
    pair_counts = (
        call.args[1].selectExpr("sum(n_a * n_b)").first()[0]
        for call in compare_spy.call_args_list
    )
    assert split_spy.called and sum(pair_counts) < points_per_arc


def test_row_count_scales_linearly_with_density_and_edge_count_stays_bounded(
    spark, monkeypatch
):
    rng = random.Random(1)
    edge_counts = []
    row_totals = []
    monkeypatch.setattr(
        density,
        "components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or graph.components(edges_df),
    )
    for n_points in (4000, 8000):
        points = [(i, rng.uniform(0, 2), rng.uniform(0, 2)) for i in range(n_points)]
        with counting_rows(spark) as row_counts:
            result_df = cluster_by_density(
                create_local_df(spark, points, POINTS_SCHEMA), 1, 20
            )
            assert_rows(
                result_df.groupBy("role", "cluster").count(), [("core", 0, n_points)]
            )
        row_totals.append(row_counts.total())
    # The points cover 9 grid cells, giving 36 cell pairs.
    assert max(edge_counts) <= 36 and row_totals[1] < 2.2 * row_totals[0]


def test_sparse_points_are_not_shuffled_once_per_neighbor_cell(spark):
    n_points = 10_000
    grid_df = create_local_df(
        spark,
        [(i, 2.0 * (i % 100), 2.0 * (i // 100)) for i in range(n_points)],
        POINTS_SCHEMA,
    )
    with counting_rows(spark) as row_counts:
        assert_rows(
            cluster_by_density(grid_df, 1, 5).groupBy("role").count(),
            [("noise", n_points)],
        )
    assert row_counts["shuffled"] < 15 * n_points


@pytest.mark.parametrize("limit", [HOT_KEY_ROWS.default, 150])
def test_clusters_span_sparse_and_dense_block_boundaries(spark, limit):
    rng = random.Random(2)
    points = [(i, rng.uniform(-13, 13), rng.uniform(-4, 13)) for i in range(700)]
    with session_settings(spark, {HOT_KEY_ROWS.key: limit}):
        assert_rows(
            cluster_by_density(create_local_df(spark, points, POINTS_SCHEMA), 1, 5),
            brute_force.dbscan(points, 1, 5),
        )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert plans.point_density_clusters(spark, empty_dir).isEmpty()


def test_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        cluster_by_density(create_local_df(spark, [], POINTS_SCHEMA), 0, 5)
