"""Tests for k-means clustering jobs and operators."""

import math
from itertools import islice
from statistics import fmean, pstdev
from unittest import mock

import numpy as np
import pytest

from tallyweave.jobs import kmeans as jobs
from tallyweave.operators import cluster_reports, kmeans
from tallyweave.operators.kmeans import PointSet
from tallyweave.operators.nearest import label
from tallyweave.plans import inputs, points_sql
from tallyweave.plans import points as plans
from tallyweave.session import session_settings
from tallyweave.settings import BOUNDARY_POINTS
from tallyweave.sources import point_files
from tallyweave.sources.tables import create_local_df
from tallyweave.sources.text import MalformedInputError
from tests import brute_force
from tests.support import (
    Stopped,
    assert_rows,
    data_dir,
    run_sql,
    get_executed_plan,
    rows_of,
    stopping_before,
    read_output_lines,
    write_lines,
)

# Reference example: 100 points, followed by the expected centres for two runs over them.
SAMPLE_POINTS_TEXT = """
86,43 5,36 16,58 66,47 20,37 89,27 56,68 21,42 96,22 72,80 99,10 20,74 59,19 70,23 81,86 53,14 72,60 2,80 10,77
81,76 44,86 3,58 7,32 89,6 61,50 31,74 96,47 100,60 96,66 0,82 17,1 2,43 8,80 15,62 81,28 45,78 48,42 61,82 24,33
23,39 37,20 99,54 5,76 45,74 87,75 61,36 46,94 58,74 73,93 37,53 41,25 88,98 79,43 19,44 60,68 93,46 76,94 20,47
17,70 55,22 12,43 100,87 5,42 54,67 13,93 61,37 99,52 6,18 23,15 93,47 70,12 49,40 42,82 85,74 93,3 2,44 39,29
29,60 13,68 62,69 37,17 83,33 7,86 80,99 7,83 74,35 75,7 41,57 20,97 57,93 23,95 57,74 37,78 55,98 34,30 23,38
38,31 43,54 39,54 6,73
""".split()
FIRST_ITERATION_CENTERS = [
    [77.2, 50.8],
    [20.789473684210527, 30.157894736842106],
    [26.055555555555557, 71.91666666666667],
]
FINAL_CENTERS = [
    [78.85714285714286, 53.76190476190476],
    [28.35483870967742, 34.225806451612904],
    [22.814814814814813, 78.85185185185185],
]
ALT_FIRST_ITERATION_CENTERS = [
    [79.07317073170732, 48.48780487804878],
    [20.789473684210527, 30.157894736842106],
    [29.25, 72.175],
]
ALT_FINAL_CENTERS = [
    [81.78378378378379, 51.16216216216216],
    [26.62962962962963, 31.22222222222222],
    [29.5, 75.33333333333333],
]


def make_points_df(spark, *points):
    return create_local_df(spark, points, "x double, y double")


def spy_on_cluster_totals():
    return mock.patch.object(kmeans, "cluster_totals", wraps=kmeans.cluster_totals)


@pytest.fixture
def sample(tmp_path):
    return write_lines(tmp_path / "in" / "points.txt", SAMPLE_POINTS_TEXT)


@pytest.fixture(scope="module")
def odd_points(odd_dir):
    return run_sql(odd_dir, f"SELECT x, y FROM ({points_sql.POINTS}) ORDER BY line_id")


def test_kmeans_matches_reference_output(spark, sample, tmp_path):
    with spy_on_cluster_totals() as totals_spy:
        run = jobs.cluster(spark, sample, tmp_path / "out")
    assert totals_spy.call_count == 6, "no pass is needed once the centres stand still"
    assert (
        point_files.read_centers(spark, tmp_path / "out" / "Data0").tolist()
        == FIRST_ITERATION_CENTERS
    )
    assert (
        point_files.read_centers(spark, tmp_path / "out" / "Data20").tolist()
        == FINAL_CENTERS
    )
    assert [run.updates[iteration].sizes.tolist() for iteration in (0, 20)] == [
        [45, 19, 36],
        [42, 31, 27],
    ]
    expected = [
        f"{brute_force.nearest([*map(int, line.split(','))], FINAL_CENTERS)}\t{line}"
        for line in SAMPLE_POINTS_TEXT
    ]
    assert sorted(read_output_lines(tmp_path / "out" / "FinalRank")) == sorted(expected)


def test_resume_from_snapshot_matches_reference_output(spark, sample, tmp_path):
    snapshot_path = write_lines(
        tmp_path / "snapshot",
        [f"{x},{y}\t1,2#3,4#" for x, y in ALT_FIRST_ITERATION_CENTERS],
    )
    run = jobs.continue_from(
        spark, sample, snapshot_path, tmp_path / "out", saved_iteration=0
    )
    assert run.centers.tolist() == ALT_FINAL_CENTERS
    assert list(run.updates) == list(range(1, 21))


def test_resume_reuses_complete_iterations_and_recomputes_partial_one(
    spark, sample, tmp_path
):
    with stopping_before("Data2/_SUCCESS"), pytest.raises(Stopped):
        jobs.cluster(spark, sample, tmp_path / "out", times=4)
    with pytest.raises(FileExistsError):
        jobs.cluster(spark, sample, tmp_path / "out", times=4)
    with pytest.raises(FileExistsError):
        jobs.cluster(
            spark,
            sample,
            tmp_path / "out",
            times=4,
            k=1,
            start_centers="0,0",
            resume=True,
        )
    with spy_on_cluster_totals() as totals_spy:
        run = jobs.cluster(spark, sample, tmp_path / "out", times=4, resume=True)
    assert totals_spy.call_count == 3
    assert (
        run.updates[0].centers.tolist() == FIRST_ITERATION_CENTERS
        and run.centers.tolist() == FINAL_CENTERS
    )


def test_overwrite_removes_previous_run_output(spark, sample, tmp_path):
    jobs.cluster(spark, sample, tmp_path / "out", times=2)
    run = jobs.cluster(
        spark,
        sample,
        tmp_path / "out",
        times=0,
        k=1,
        start_centers="9,9",
        overwrite=True,
    )
    assert [path.name for path in (tmp_path / "out").glob("Data*")] == ["Data0"]
    assert_rows(run.labelled.select("cluster").distinct(), [(0,)])


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["1,2,kept\tas is", "x,y"])
    with pytest.raises(MalformedInputError):
        jobs.cluster(spark, input_path, tmp_path / "out", times=0, strict=True)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "Rejected")).drop("file_path"),
        [("x,y", "bad_number")],
    )
    run = jobs.cluster(spark, input_path, tmp_path / "out", times=0, resume=True)
    assert_rows(run.labelled, [(1, "1,2,kept\tas is", 1.0, 2.0)])


@pytest.mark.parametrize(
    "arguments",
    [
        (-1, 1, "0,0"),
        (0, 0, ""),
        (0, 2, "1,2,3"),
        (0, 1, "1,2,3,4"),
        (0, 1, "nan,0"),
        (0, 1, "1e999,0"),
    ],
)
def test_invalid_arguments_raise_before_writing_output(
    spark, sample, tmp_path, arguments
):
    with pytest.raises(ValueError):
        jobs.cluster(spark, sample, tmp_path / "out", *arguments)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "lines", [[], ["1,2\t", "oops\t"], ["1,2,3\t"], ["1,2\t", "", "3,4\t"]]
)
def test_read_centers_rejects_malformed_snapshot(spark, tmp_path, lines):
    with pytest.raises(MalformedInputError):
        point_files.read_centers(spark, write_lines(tmp_path / "snapshot", lines))


def test_read_centers_preserves_line_order_across_file_splits(spark, tmp_path):
    centers = [[float(i), 0.0] for i in range(30)]
    snapshot_path = write_lines(
        tmp_path / "snapshot", [f"{x},{y}\t" + "1,2#" * int(x) for x, y in centers]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        assert point_files.read_centers(spark, snapshot_path).tolist() == centers


def test_save_members_writes_one_line_per_nonempty_cluster(spark, tmp_path):
    lines_df = create_local_df(
        spark, zip(["9,9", "0,2", "0,0", "0,2", "0,0"]), "line_text string"
    )
    centers = np.array([[0.0, 0], [50, 50], [9, 9]])
    jobs.save_members(
        point_files.points(lines_df),
        centers,
        tmp_path / "table",
        text_output=tmp_path / "text",
    )
    assert read_output_lines(tmp_path / "text") == [
        "0.0,1.0\t0,0#0,0#0,2#0,2#",
        "9.0,9.0\t9,9#",
    ]


@pytest.mark.parametrize("k", [1, 3, 13, 41, 200])
def test_all_labelling_strategies_break_ties_by_lowest_cluster_id(spark, k):
    # Integer coordinates on a small grid produce many exact ties and duplicate centres.
    centers = np.random.default_rng(k).integers(0, 6, (k, 2)).tolist()
    points = [(x / 2, y / 2) for x in range(12) for y in range(12)] + [(1e9, -1e9)]
    labelled_df = label(make_points_df(spark, *points), centers)
    clusters = [brute_force.nearest(point, centers) for point in points]
    assert_rows(
        labelled_df,
        [
            (*p, c, brute_force.distance(p, centers[c]))
            for p, c in zip(points, clusters)
        ],
    )
    assert "Exchange" not in get_executed_plan(
        labelled_df
    ) and "Join" not in get_executed_plan(labelled_df)


def test_empty_cluster_keeps_its_center_and_id(spark):
    with PointSet(make_points_df(spark, (0, 0), (2, 0))) as point_set:
        assert point_set.fit([(50, 50), (9, 9)], 1).rows() == [
            (0, 50, 50, 0, 0),
            (1, 1, 0, 2, 162 + 130),
        ]


@pytest.mark.parametrize(
    ("k", "features"), [(4, ["x", "y"]), (14, ["x", "y"]), (4, "vector")]
)
def test_updates_from_boundary_points_match_brute_force(spark, k, features):
    points = np.random.default_rng(0).uniform(0, 100, (2000, 2)).tolist()
    df = make_points_df(spark, *points).selectExpr("*", "array(x, y) AS vector")
    boundary_patch = mock.patch.object(
        kmeans, "near_a_border", wraps=kmeans.near_a_border
    )
    with session_settings(spark, {BOUNDARY_POINTS.key: 0}), PointSet(
        df, features
    ) as point_set, boundary_patch as spy:
        updates = list(islice(point_set.updates(points[:k]), 16))
    assert spy.called

    centers = points[:k]
    for update in updates:
        new_centers, groups = brute_force.update(points, centers)
        assert update.sizes.tolist() == [len(group) for group in groups]
        assert update.centers == pytest.approx(np.array(new_centers), rel=1e-12)
        assert update.costs == pytest.approx(
            [brute_force.cost(group, centers) for group in groups], rel=1e-10
        )
        centers = new_centers


def test_seeding_raises_with_fewer_than_k_points(spark):
    with pytest.raises(ValueError, match="only 1"):
        kmeans.take_first_points(make_points_df(spark, (0, 0)), 2, order="x")


def test_converge_matches_brute_force(spark, odd_dir, odd_points):
    centers, max_shift, n_updates = plans.GRID_OF_9, math.inf, 0
    while max_shift > 0.001:
        new_centers, groups = brute_force.update(odd_points, centers)
        centers, max_shift, n_updates = (
            new_centers,
            max(map(math.dist, centers, new_centers)),
            n_updates + 1,
        )
    expected = [
        (cluster, *centers[cluster], len(group), n_updates, True)
        for cluster, group in enumerate(groups)
    ]
    assert_rows(plans.kmeans_converge(spark, odd_dir), expected)
    with PointSet(inputs.points(spark, odd_dir)) as point_set:
        assert point_set.converge(plans.GRID_OF_9, 0.001, max_updates=2)[1:] == (
            2,
            False,
        )


def test_sweep_matches_brute_force(spark, odd_dir, odd_points):
    runs = {
        1: ([(10, 10), (90, 90)], 3),
        2: ([(0, 0)], 1),
        3: ([(5, 5), (5, 5), (-900, -900)], 5),
    }
    expected = [(run_id, False, None, None) for run_id in range(4, 11)]
    for run_id, (initial_centers, n_updates) in runs.items():
        centers, _ = brute_force.update(odd_points, initial_centers, n_updates)
        n_empty = brute_force.assign_to_centers(odd_points, centers).count([])
        expected.append((run_id, True, brute_force.cost(odd_points, centers), n_empty))
    assert_rows(plans.kmeans_sweep(spark, odd_dir), expected)
    with mock.patch.object(jobs, "_RUNS_PER_PASS", 2):
        assert_rows(plans.kmeans_sweep(spark, odd_dir), expected)


def test_vector_kmeans_matches_brute_force(spark, folder):
    vectors = {
        vec_id: vector
        for vec_id, vector in run_sql(
            folder, "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id"
        )
        if vector
        and len(vector) == 64
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    centers, _ = brute_force.update(
        list(vectors.values()), list(vectors.values())[:4], 3
    )
    expected = [
        (key, brute_force.nearest(v, centers), brute_force.cost([v], centers))
        for key, v in vectors.items()
    ]
    assert_rows(plans.kmeans_vectors(spark, folder), expected)


def test_bisecting_kmeans_matches_brute_force(spark, folder):
    nodes = {1: run_sql(folder, f"SELECT x, y FROM ({points_sql.POINTS})")}
    for node in range(1, 8):
        if points := nodes.get(node):
            mean = np.array(brute_force.mean(points))
            stddev = [pstdev(axis) for axis in zip(*points)]
            initial_centers = [(mean - stddev).tolist(), (mean + stddev).tolist()]
            nodes[2 * node], nodes[2 * node + 1] = brute_force.update(
                points, initial_centers, 5
            )[1]
    expected = [
        (node, len(points), *brute_force.mean(points))
        for node, points in nodes.items()
        if points
    ]
    assert_rows(plans.kmeans_bisecting(spark, folder), expected)


def test_silhouette_matches_pairwise_computation(spark, odd_dir, odd_points):
    centers = [(10, 10), (10, 10), (80, 20), (50, 90), (4000, -3000)]
    groups = dict(
        filter(
            lambda entry: entry[1],
            enumerate(brute_force.assign_to_centers(odd_points, centers)),
        )
    )

    def silhouette_score(point, own_cluster):
        if len(groups[own_cluster]) == 1:
            return 0.0
        sums = {
            cluster: sum(
                brute_force.distance(point, other) for other in groups[cluster]
            )
            for cluster in groups
        }
        intra_distance = sums.pop(own_cluster) / (len(groups[own_cluster]) - 1)
        inter_distance = min(
            total / len(groups[cluster]) for cluster, total in sums.items()
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    expected = [
        (c, len(group), fmean(silhouette_score(point, c) for point in group))
        for c, group in groups.items()
    ]
    assert_rows(
        cluster_reports.compute_silhouette(inputs.points(spark, odd_dir), centers),
        expected,
    )
    assert_rows(
        cluster_reports.compute_silhouette(
            make_points_df(spark, (0, 0), (1, 1)), [(0, 0)]
        ),
        [(0, 2, 0.0)],
    )


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_approx_radii_rank_error_is_within_half_a_percent(spark, odd_dir, scale):
    folder = data_dir(scale) if scale else odd_dir
    sql = f"SELECT cluster, list_sort(list(sqrt(squared_distance))) FROM ({points_sql.LABELLED_POINTS}) GROUP BY ALL"
    distances = dict(run_sql(folder, sql))
    rows = rows_of(plans.approx_cluster_radii(spark, folder))
    assert {cluster: n for cluster, n, *_ in rows} == {
        cluster: len(values) for cluster, values in distances.items()
    }
    for cluster, n, *radii in rows:
        for quantile, radius in zip([0.5, 0.9, 0.99], radii):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert (
                distances[cluster][min_rank - 1]
                <= radius
                <= distances[cluster][max_rank - 1]
            )


def test_clustering_handles_empty_input(spark, empty_dir):
    for query in (
        plans.approx_cluster_radii,
        plans.kmeans_bisecting,
        plans.stream_kmeans,
    ):
        assert_rows(query(spark, empty_dir), [])
    initial_rows = [
        (cluster, *center, 0) for cluster, center in enumerate(plans.GRID_OF_9)
    ]
    assert_rows(
        plans.kmeans_converge(spark, empty_dir),
        [(*row, 1, True) for row in initial_rows],
    )
    assert_rows(
        plans.kmeans_sampled(spark, empty_dir), [(*row, 0) for row in initial_rows]
    )


@pytest.mark.parametrize(
    ("query", "allowed"),
    [(plans.kmeans_sampled, 1.05), (plans.kmeans_auto_start, 1.25)],
)
def test_approx_fit_cost_is_within_tolerance_of_full_fit(spark, folder, query, allowed):
    points = run_sql(folder, f"SELECT x, y FROM ({points_sql.POINTS})")
    rows = rows_of(query(spark, folder))
    centers = [row[1:3] for row in rows]
    groups = brute_force.assign_to_centers(points, centers)
    assert [row[3] for row in rows] == [len(group) for group in groups]
    assert sum(row[4] for row in rows) == pytest.approx(
        brute_force.cost(points, centers)
    )
    full_fit_centers, _ = brute_force.update(points, plans.GRID_OF_9, 21)
    assert brute_force.cost(points, centers) <= allowed * brute_force.cost(
        points, full_fit_centers
    )
    if query is plans.kmeans_auto_start:
        assert centers == sorted(centers)
        assert all(
            math.dist(center, brute_force.mean(group)) <= 0.5
            for center, group in zip(centers, groups)
            if group
        )


def test_resume_rejects_changed_input(spark, tmp_path):
    write_lines(tmp_path / "in" / "first", ["1,1", "3,3"])
    jobs.cluster(spark, tmp_path / "in", tmp_path / "out", times=0)
    write_lines(tmp_path / "in" / "second", ["8,8"])
    with pytest.raises(FileExistsError):
        jobs.cluster(spark, tmp_path / "in", tmp_path / "out", times=0, resume=True)
