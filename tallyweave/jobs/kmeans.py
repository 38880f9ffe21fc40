"""K-means clustering jobs. Each run writes to a single output directory:

* ``part-*.json``: the run's arguments and input file fingerprint, used to identify the run on resume
* ``Rejected``: malformed lines, with the rejection reason
* ``Data0``, ``Data1``, ...: self-contained snapshots of the centers, sizes and costs after each update
* ``FinalRank``: ``cluster<TAB>original line`` for every point

A job fails if the directory exists, unless ``overwrite`` is set, or ``resume`` is set and it contains the same run.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import cluster_reports
from tallyweave.operators.kmeans import PointSet, KMeansResult
from tallyweave.operators.nearest import XY, label
from tallyweave.sources import point_files
from tallyweave.sources.files import (
    Location,
    Paths,
    normalize_paths,
    validate_output_path,
    fingerprint_inputs,
    escape_glob,
)
from tallyweave.sources.tables import create_local_df, write_table
from tallyweave.sources.text import (
    STATUS_OK,
    quarantine,
    read_lines,
    require_empty_quarantine,
)
from tallyweave.workspace import cached

# Defaults: three initial centers as x,y pairs, and the number of updates after the first.
DEFAULT_START = "86,43,5,36,16,58"
DEFAULT_K = 3
DEFAULT_TIMES = 20

LABELS = "FinalRank"
REJECTED = "Rejected"
UPDATE_SCHEMA = "cluster int, center_x double, center_y double, n bigint, cost double"

_SWEEP_SCHEMA = "run_id bigint, valid boolean, cost double, n_empty int, centers array<array<double>>, problem string"
_RUNS_PER_PASS = 256


@dataclass(frozen=True)
class ClusteringResult:
    """Result of a completed run: updates keyed by iteration number, and the labelled points as written."""

    updates: dict[int, KMeansResult]
    labelled: DataFrame

    @property
    def centers(self) -> np.ndarray:
        return self.updates[max(self.updates)].centers


def build_history_df(
    spark: SparkSession, updates: dict[int, KMeansResult]
) -> DataFrame:
    """Build a DataFrame with one row per iteration and cluster."""
    rows = [
        (iteration, *row)
        for iteration, update in updates.items()
        for row in update.rows()
    ]
    return create_local_df(spark, rows, f"iteration int, {UPDATE_SCHEMA}")


def validate_arguments(
    times: int | None, k: int | None, start_centers: str | None
) -> np.ndarray:
    """Validate a run's arguments and return its initial centers. Raises ``ValueError`` for invalid arguments."""
    if times is None or k is None or start_centers is None:
        raise ValueError("times, k and the starting centres are all needed")
    if times < 0:
        raise ValueError(f"times must not be negative, got {times}")
    return point_files.parse_initial_centers(k, start_centers)


def cluster(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    times: int = DEFAULT_TIMES,
    k: int = DEFAULT_K,
    start_centers: str = DEFAULT_START,
    *,
    strict: bool = False,
    resume: bool = False,
    overwrite: bool = False,
) -> ClusteringResult:
    """Run ``times + 1`` k-means iterations, numbered from 0, on text files of ``x,y`` points, and label the points.

    ``start_centers`` has the format ``x1,y1,x2,y2,...``. With ``strict``, any malformed line fails the run.
    """
    initial_centers = validate_arguments(times, k, start_centers)
    return _run_clustering(
        spark,
        normalize_paths(inputs),
        output,
        initial_centers,
        range(times + 1),
        strict,
        resume,
        overwrite,
    )


def continue_from(
    spark: SparkSession,
    inputs: Paths,
    snapshot: str,
    output: str,
    saved_iteration: int,
    last_iteration: int = DEFAULT_TIMES,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> ClusteringResult:
    """Load the centers in ``snapshot`` as iteration ``saved_iteration`` and run the remaining iterations.

    If this run is also interrupted, the same call resumes it.
    """
    if not 0 <= saved_iteration < last_iteration:
        raise ValueError(
            f"nothing to do between iterations {saved_iteration} and {last_iteration}"
        )
    if overwrite:
        validate_output_path(spark, output, overwrite, [snapshot])
    initial_centers = point_files.read_centers(spark, snapshot)
    iterations = range(saved_iteration + 1, last_iteration + 1)
    return _run_clustering(
        spark,
        normalize_paths(inputs),
        output,
        initial_centers,
        iterations,
        strict,
        not overwrite,
        overwrite,
    )


def _run_clustering(
    spark: SparkSession,
    paths: list[str],
    output: str,
    start: np.ndarray,
    iterations: range,
    strict: bool,
    resume: bool,
    overwrite: bool,
) -> ClusteringResult:
    output_dir = Location(spark, output)
    lines = read_lines(spark, paths)
    input_fingerprint = fingerprint_inputs(spark, paths)
    run_args = {
        "inputs": input_fingerprint,
        "start": start.tolist(),
        "first": iterations[0],
        "last": iterations[-1],
    }
    if not (resume and _load_arguments(output_dir) == run_args):
        _save_arguments(
            output_dir, run_args, validate_output_path(spark, output, overwrite, paths)
        )

    # The output directory now belongs to this run, so partially written steps are safe to overwrite.
    rejected_dir = output_dir / REJECTED
    labels_dir = output_dir / LABELS
    # Parse once and cache for both the quarantine and the iterations. Only malformed rows keep their raw text.
    error_cols = (
        F.when(F.col("status") != STATUS_OK, F.col(name)).alias(name)
        for name in ("file_path", "line_text", "status")
    )
    with cached(point_files.parse_points(lines).select(*XY, *error_cols)) as parsed_df:
        if not rejected_dir.is_complete():
            quarantine(parsed_df, str(rejected_dir), "overwrite")
        if strict:
            require_empty_quarantine(spark, str(rejected_dir))
        with PointSet(
            parsed_df.filter(F.col("x").isNotNull()), are_cached=True
        ) as point_set:
            updates = save_iterations(point_set, start, iterations, output)
    if not labels_dir.is_complete():
        labelled_df = label(point_files.points(lines), updates[iterations[-1]].centers)
        point_files.write_labels(labelled_df, str(labels_dir), "overwrite")
    return ClusteringResult(
        updates, point_files.read_labels(spark, escape_glob(labels_dir))
    )


def _save_arguments(folder: Location, run_args: dict, mode: str) -> None:
    schema = "inputs array<string>, start array<array<double>>, first int, last int"
    writer = create_local_df(folder.spark, [run_args.values()], schema).write.mode(mode)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(
        str(folder)
    )


def _load_arguments(folder: Location) -> dict | None:
    part_files = [
        name
        for name in folder.names()
        if name.startswith("part-") and name.endswith(".json")
    ]
    return (
        json.loads((folder / part_files[0]).read_text())
        if len(part_files) == 1
        else None
    )


def _get_iteration_dir(spark: SparkSession, output: str, iteration: int) -> Location:
    return Location(spark, output) / f"Data{iteration}"


def read_iterations(
    spark: SparkSession, output: str, iterations: range
) -> dict[int, KMeansResult]:
    """Read a run's saved updates, stopping at the first missing or partially written iteration."""
    iteration_dirs = (
        (iteration, _get_iteration_dir(spark, output, iteration))
        for iteration in iterations
    )
    completed_dirs = takewhile(lambda entry: entry[1].is_complete(), iteration_dirs)
    return {
        iteration: point_files.read_update(folder)
        for iteration, folder in completed_dirs
    }


def save_iterations(
    point_set: PointSet, start: np.ndarray, iterations: range, output: str
) -> dict[int, KMeansResult]:
    """Run one update per iteration, checkpointing each to ``Data<number>`` as soon as it completes.

    Leading iterations that already have a complete checkpoint are loaded instead of recomputed.
    """
    spark = point_set.coordinates.sparkSession
    updates = read_iterations(spark, output, iterations)
    centers = updates[max(updates)].centers if updates else start
    for iteration, update in zip(
        iterations[len(updates) :], point_set.updates(centers)
    ):
        point_files.write_update(_get_iteration_dir(spark, output, iteration), update)
        updates[iteration] = update
    return updates


def save_labels(
    points: DataFrame, centers: np.ndarray, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Assign points to fixed centers, write them to ``<output>/FinalRank``, and return the labelled points."""
    labels_path = str(Location(points.sparkSession, output) / LABELS)
    labelled_df = label(points, centers)
    point_files.write_labels(
        labelled_df,
        labels_path,
        validate_output_path(points.sparkSession, labels_path, overwrite),
    )
    return labelled_df


def save_members(
    points: DataFrame,
    centers: np.ndarray,
    output: str,
    *,
    text_output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run one update and write the new centers with their members, one row per distinct member.

    With ``text_output``, also write them as one ``cx,cy<TAB>member#member#`` line per cluster.
    """
    spark = points.sparkSession
    mode = validate_output_path(spark, output, overwrite)
    if text_output is not None:
        validate_output_path(spark, text_output, overwrite, [output])
    members = write_table(cluster_reports.members(points, centers), output, mode)
    if text_output is not None:
        point_files.write_member_lines(members, text_output, mode)
    return members


def sweep(
    points: DataFrame, run_configs: DataFrame, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Run k-means for each row of ``run_id``, ``times``, ``k`` and ``start_centers``, and write the results.

    Each result has a ``valid`` flag, and either ``cost``, ``n_empty`` and the final ``centers``, or a validation error
    in ``problem``. Runs are processed in batches of a few hundred that share each pass over the points, so a batch
    needs only as many passes as its longest run.
    """
    spark = points.sparkSession
    mode = validate_output_path(spark, output, overwrite)
    pending_runs = run_configs.select(
        "run_id", "times", "k", "start_centers"
    ).toLocalIterator()
    with PointSet(points) as point_set:
        while True:
            batch = list(islice(pending_runs, _RUNS_PER_PASS))
            results_df = create_local_df(
                spark, _run_sweep_group(point_set, batch), _SWEEP_SCHEMA
            )
            output_df = write_table(results_df.coalesce(1), output, mode)
            if len(batch) < _RUNS_PER_PASS:
                return output_df
            mode = "append"


def _run_sweep_group(point_set: PointSet, batch: list[Row]) -> Iterator[tuple]:
    valid_runs = []
    for run_id, times, k, start_centers in batch:
        try:
            valid_runs.append(
                (run_id, validate_arguments(times, k, start_centers), times + 1)
            )
        except ValueError as error:
            yield run_id, False, None, None, None, str(error)
    if valid_runs:
        fitted_centers = point_set.fit_many(
            [
                (initial_centers, n_updates)
                for _, initial_centers, n_updates in valid_runs
            ]
        )
        for (run_id, *_), centers, totals in zip(
            valid_runs, fitted_centers, point_set.totals(*fitted_centers)
        ):
            yield run_id, True, float(totals.costs.sum()), int(
                (totals.sizes == 0).sum()
            ), centers.tolist(), None
