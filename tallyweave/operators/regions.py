"""Split each column family of a wide-column table into *regions*: row key ranges with similar cell counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ordering import add_running_sums
from tallyweave.operators.sizing import MAX_TASKS
from tallyweave.operators.skew import salted_join
from tallyweave.workspace import materialize

# Capped because the bounds of all regions are stored in one small file and broadcast.
MAX_REGIONS = 10_000

# A region with more cells than this is stored as several files.
FILE_CELLS = 2_000_000

BOUNDS_SCHEMA = "col_family string, region int, first_key string, last_key string, n_rows bigint, n_cells bigint"


def partition_by_region(log: DataFrame, n_regions: int) -> DataFrame:
    """Add each cell's ``region`` to a compacted log, and repartition so each task has at most one region per family.

    A row's region is ``n_regions * preceding_cells // total_cells``, using exact counts within its family. A region
    can be empty when a wide row holds several regions' worth of cells. Such a row is still distributed across tasks
    by qualifier. Deletes have no family and are partitioned as if they were an additional one.
    """
    if not 1 <= n_regions <= MAX_REGIONS:
        raise ValueError(
            f"the number of regions must be from 1 to {MAX_REGIONS}, got {n_regions}"
        )
    cells = materialize(log.withColumn("scope", F.coalesce("col_family", F.lit(""))))
    row_widths = materialize(
        cells.groupBy("scope", "row_key").agg(F.count("*").alias("width"))
    )
    family_sizes = dict(row_widths.groupBy("scope").agg(F.sum("width")).collect()) or {
        "": 1
    }
    total = F.map_from_arrays(
        F.lit(list(family_sizes)), F.lit(list(family_sizes.values()))
    )[F.col("scope")]
    cumulative = add_running_sums(
        row_widths, ["row_key"], {"reached": F.col("width")}, ["scope"]
    ).withColumn("total", total)
    row_regions = cumulative.selectExpr(
        "*", f"int({n_regions} * (reached - width) div total) AS region"
    )

    # Both terms of the partition ID are non-decreasing in key order, so their sum changes whenever either does.
    cells_per_file = max(FILE_CELLS, max(family_sizes.values()) // MAX_TASKS)
    partition_id = F.expr(
        f"int(region + (reached - 1 - pmod(xxhash64(qualifier), width)) div {cells_per_file})"
    )
    joined = salted_join(cells, row_regions, ["scope", "row_key"])
    return joined.repartitionById(
        n_regions + max(family_sizes.values()) // cells_per_file, partition_id
    ).select(*log.columns, "region")


def bounds(cells: DataFrame) -> DataFrame:
    """Compute the ``BOUNDS_SCHEMA`` columns for every non-empty region."""
    key_bounds = F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key")
    counts = F.count_distinct("row_key").alias("n_rows"), F.count("*").alias("n_cells")
    return cells.groupBy("col_family", "region").agg(*key_bounds, *counts)


def assign_request_regions(requests: DataFrame, region_bounds: DataFrame) -> DataFrame:
    """Add the ``region`` of each request's ``col_family`` that contains its ``row_key``. Drop unmatched requests."""
    key_ranges = F.broadcast(
        region_bounds.select("col_family", "region", "first_key", "last_key")
    )
    matched = requests.join(key_ranges, "col_family").filter(
        "row_key BETWEEN first_key AND last_key"
    )
    return matched.select(*requests.columns, "region")


def prune_files_for_requests(file_bounds: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each ``file`` whose range from ``first_key`` to ``last_key`` contains a request for its ``col_family``.

    Delete files have no family and apply to all families. A sweep line avoids a range join: file bounds are sorted
    together with the requested keys, and a file matches if the running key count increases between its two bounds.
    """
    valid_requests = requests.select("row_key", "col_family").dropna()
    keys = valid_requests.selectExpr(
        "explode(array(col_family, '')) AS scope", "row_key", "0 AS side"
    ).distinct()
    bound_exprs = (
        "coalesce(col_family, '') AS scope",
        "stack(2, first_key, -1, last_key, 1) AS (row_key, side)",
        "file",
    )
    events = materialize(
        file_bounds.selectExpr(*bound_exprs).unionByName(keys, allowMissingColumns=True)
    )
    cumulative = add_running_sums(
        events, ["scope", "row_key", "side"], {"n_asked": F.expr("int(side = 0)")}
    )
    match_counts = (
        cumulative.filter("side != 0")
        .groupBy("file")
        .agg(F.expr("sum(side * n_asked) AS n"))
    )
    return match_counts.filter("n > 0").select("file")


def prune_files_for_scans(
    file_bounds: DataFrame, scans: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Return each ``file`` whose key range overlaps a scan of ``[start_key, stop_key)`` in its ``col_family``.

    A scan without a family reads all ``families``, and a null or empty bound means unbounded. As in
    :func:`prune_files_for_requests`, a sweep line avoids a range join: a file matches if more scans have started by
    its last key than have stopped by its first.
    """
    ranges = scans.selectExpr(
        "col_family", "coalesce(start_key, '') AS start", "nullif(stop_key, '') AS stop"
    )
    scan_families = F.when(
        F.col("col_family").isNull(), F.lit(list(families))
    ).otherwise(F.array("col_family"))
    scoped = ranges.filter("stop IS NULL OR start < stop").withColumn(
        "scope", F.explode(F.array_append(scan_families, ""))
    )
    endpoints = scoped.selectExpr(
        "scope", "stack(2, start, 1, 0, stop, 0, 1) AS (row_key, starts, stops)"
    )
    scan_events = endpoints.groupBy("scope", "row_key").agg(
        F.sum("starts").alias("starts"), F.sum("stops").alias("stops")
    )
    bound_exprs = (
        "coalesce(col_family, '') AS scope",
        "stack(2, first_key, false, last_key, true) AS (row_key, is_last)",
    )
    file_events = file_bounds.selectExpr(
        *bound_exprs, "file", "0 AS starts", "0 AS stops"
    )
    events = materialize(file_events.unionByName(scan_events, allowMissingColumns=True))
    counters = {"n_started": F.col("starts"), "n_stopped": F.col("stops")}
    cumulative = add_running_sums(
        events,
        ["scope", F.asc_nulls_last("row_key"), F.asc_nulls_first("file")],
        counters,
    )
    match_counts = (
        cumulative.dropna(subset="file")
        .groupBy("file")
        .agg(F.expr("sum(if(is_last, n_started, -n_stopped)) AS n"))
    )
    return match_counts.filter("n > 0").select("file")
