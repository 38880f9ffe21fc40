"""Clustering queries over ``point_lines``, ``center_lines``, ``kmeans_runs`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.jobs import kmeans as jobs
from tallyweave.models.mixture import fit_mixture
from tallyweave.models.seeding import compare_cluster_counts, fit_kmeans_auto_init
from tallyweave.operators import cluster_reports, kmeans
from tallyweave.operators.bisecting import fit_bisecting_kmeans
from tallyweave.operators.density import cluster_by_density
from tallyweave.operators.kmeans import PointSet
from tallyweave.operators.nearest import label
from tallyweave.operators.neighbours import find_nearest_neighbours
from tallyweave.plans import inputs
from tallyweave.sources import point_files, replay
from tallyweave.sources.files import Location
from tallyweave.sources.tables import create_local_df
from tallyweave.sources.text import split_by_status
from tallyweave.streaming import points as streams
from tallyweave.workspace import new_scratch_path, new_scratch_table_name

BUILT_IN_START = point_files.parse_initial_centers(jobs.DEFAULT_K, jobs.DEFAULT_START)
BUILT_IN_UPDATES = jobs.DEFAULT_TIMES + 1

# Initial centers evenly spaced over [0, 100] x [0, 100], which contains most of the points.
GRID_OF_4 = [(x, y) for x in (25, 75) for y in (25, 75)]
GRID_OF_9 = [(x, y) for x in (20, 50, 80) for y in (20, 50, 80)]
GRID_OF_12 = [(x, y) for x in (10, 35, 60, 85) for y in (20, 50, 80)]


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``x,y`` lines, writing valid rows to a typed table and rejected rows with a reason."""
    parsed = point_files.parse_points(inputs.table(spark, data_dir, "point_lines"))
    stored = split_by_status(
        parsed, new_scratch_path(spark, "points"), new_scratch_path(spark, "rejected")
    )
    return stored.select("line_id", "status", "x", "y", "extra")


def kmeans_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on text input from the three default centers, saving all 21 iterations and the labels."""
    input_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "point_lines"))
    return jobs.cluster(
        spark, input_dir, new_scratch_path(spark, "clustering")
    ).labelled


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on text input with custom parameters: 11 iterations from a grid of 12 initial centers."""
    input_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "point_lines"))
    initial_centers = ",".join(f"{x},{y}" for x, y in GRID_OF_12)
    run = jobs.cluster(
        spark,
        input_dir,
        new_scratch_path(spark, "clustering"),
        times=10,
        k=12,
        start_centers=initial_centers,
    )
    return cluster_reports.with_centers(run.labelled, run.centers).drop("x", "y")


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume k-means from a text snapshot of iteration 15 and run through iteration 20."""
    input_dir = replay.stage_text_folder(inputs.table(spark, data_dir, "point_lines"))
    snapshot_path = replay.stage_ordered_text(
        inputs.table(spark, data_dir, "center_lines")
    )
    run = jobs.continue_from(
        spark, input_dir, snapshot_path, new_scratch_path(spark, "clustering"), 15, 20
    )
    return jobs.build_history_df(spark, run.updates).drop("cost")


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each iteration's centers, cluster sizes and cost, to track convergence."""
    output_path = new_scratch_path(spark, "iterations")
    with PointSet(inputs.points(spark, data_dir)) as point_set:
        updates = jobs.save_iterations(
            point_set, BUILT_IN_START, range(BUILT_IN_UPDATES), output_path
        )
    return jobs.build_history_df(spark, updates)


def kmeans_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six k-means iterations using the first eight points as initial centers."""
    points = inputs.points(spark, data_dir)
    initial_centers = kmeans.take_first_points(points, 8, order="line_id")
    with PointSet(points) as point_set:
        final_update = point_set.fit(initial_centers, 6)
    rows = [
        (cluster, *initial_centers[cluster], x, y, n)
        for cluster, x, y, n, _ in final_update.rows()
    ]
    schema = "cluster int, start_x double, start_y double, center_x double, center_y double, n bigint"
    return create_local_df(spark, rows, schema)


def kmeans_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with k=9 until no center moves more than 0.001, for at most 100 iterations."""
    with PointSet(inputs.points(spark, data_dir)) as point_set:
        final_update, n_updates, converged = point_set.converge(
            GRID_OF_9, tolerance=0.001, max_updates=100
        )
    clusters = create_local_df(spark, final_update.rows(), jobs.UPDATE_SCHEMA).drop(
        "cost"
    )
    return clusters.withColumns(
        {"n_updates": F.lit(n_updates), "converged": F.lit(converged)}
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameter sweep over ``kmeans_runs``, sharing data scans across runs, and compare their costs."""
    runs = inputs.table(spark, data_dir, "kmeans_runs")
    results = jobs.sweep(
        inputs.points(spark, data_dir), runs, new_scratch_path(spark, "sweep")
    )
    return results.select("run_id", "valid", "cost", "n_empty")


def kmeans_compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the cluster assignments of the default run and a run with k=4."""
    points = inputs.points(spark, data_dir)
    with PointSet(points) as point_set:
        default_fit, grid_fit = point_set.fit_many(
            [(BUILT_IN_START, BUILT_IN_UPDATES), (GRID_OF_4, BUILT_IN_UPDATES)]
        )
    return cluster_reports.cross_tabulate(points, default_fit, grid_fit)


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations on the 64-dimensional embeddings, using the first four as initial centers."""
    vectors = kmeans.filter_valid_vectors(
        inputs.table(spark, data_dir, "embeddings"), "embedding", 64
    )
    initial_centers = kmeans.take_first_points(
        vectors, 4, order="vec_id", features="embedding"
    )
    with PointSet(vectors, "embedding") as point_set:
        centers = point_set.fit(initial_centers, 3).centers
    return label(vectors, centers, "embedding").drop("embedding")


def kmeans_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-level cluster hierarchy using bisecting k-means."""
    return fit_bisecting_kmeans(
        inputs.points(spark, data_dir), depth=3, updates_per_split=5
    )


def kmeans_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine centers on a 10% sample, then assign labels and compute the cost on the full dataset."""
    points = inputs.points(spark, data_dir)
    with PointSet(
        kmeans.sample_by_hash(points, "line_id", fraction=0.1, at_least=1000)
    ) as sample:
        centers = sample.fit(GRID_OF_9, BUILT_IN_UPDATES).centers
    jobs.save_labels(points, centers, new_scratch_path(spark, "labels"))
    return create_local_df(
        spark, kmeans.evaluate_centers(points, centers).rows(), jobs.UPDATE_SCHEMA
    )


def kmeans_auto_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine centers with automatic initialization and save them for labelling new points."""
    fitted = fit_kmeans_auto_init(inputs.points(spark, data_dir), k=9)
    point_files.write_update(
        Location(spark, new_scratch_path(spark, "centers")), fitted
    )
    return create_local_df(spark, fitted.rows(), jobs.UPDATE_SCHEMA)


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k = 3, 6, ..., 21 together and recommend a value of k."""
    return compare_cluster_counts(inputs.points(spark, data_dir), range(3, 22, 3))


def point_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nine-component Gaussian mixture to model clusters that overlap and differ in shape."""
    return fit_mixture(inputs.points(spark, data_dir), k=9)


def point_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters and noise points, using a radius that decreases with the point count."""
    points = inputs.points(spark, data_dir)
    return cluster_by_density(
        points, squared_radius=20_000 / max(1, points.count()), min_points=20
    )


def point_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's five nearest neighbours, with no distance limit."""
    return find_nearest_neighbours(inputs.points(spark, data_dir), k=5)


def kmeans_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest saved center without updating the centers."""
    points = inputs.points(spark, data_dir)
    centers = inputs.load_saved_centers(spark, data_dir)
    labelled = jobs.save_labels(points, centers, new_scratch_path(spark, "labels"))
    return labelled.select("line_id", "cluster", "squared_distance")


def read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled points as text, then read them back as typed columns for analysis."""
    labels_path = new_scratch_path(spark, "labels")
    point_files.write_labels(
        label(
            inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
        ),
        labels_path,
    )
    return point_files.read_labels(spark, labels_path).toDF(
        "center", "original", "x_axis", "y_axis"
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration from the saved centers and save the points that produced each new center."""
    points = inputs.points(spark, data_dir)
    centers = inputs.load_saved_centers(spark, data_dir)
    return jobs.save_members(points, centers, new_scratch_path(spark, "members"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved cluster's size, mean, cost and radius on the current points."""
    return cluster_reports.profile_clusters(
        inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose distance to their center exceeds three times the cluster's RMS distance."""
    outliers = cluster_reports.find_outliers(
        inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
    )
    return outliers.select("line_id", "cluster", "squared_distance", "ratio")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved cluster's mean silhouette score using all points."""
    return cluster_reports.compute_silhouette(
        inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
    )


def cluster_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the labelled points into a grid of counts small enough to plot."""
    labelled = label(
        inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
    )
    return cluster_reports.build_density_grid(labelled)


def approx_cluster_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of distance to the center for each cluster."""
    return cluster_reports.compute_radius_quantiles(
        inputs.points(spark, data_dir), inputs.load_saved_centers(spark, data_dir)
    )


def stream_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streaming points to the saved centers, tracking each cluster's daily size and drift."""
    lines = replay.as_stream(inputs.table(spark, data_dir, "point_lines"))
    table_name = new_scratch_table_name(spark, "daily")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    return streams.label_points(
        lines, inputs.load_saved_centers(spark, data_dir), table_name, checkpoint_path
    ).finish()


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means with daily updates, starting from the three default centers."""
    table_name = new_scratch_table_name(spark, "centers")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    for lines in replay.replay_weekly(inputs.table(spark, data_dir, "point_lines")):
        daily_centers = streams.start_daily_kmeans_stream(
            lines, BUILT_IN_START, table_name, checkpoint_path, strict=True
        ).finish()
    return daily_centers
