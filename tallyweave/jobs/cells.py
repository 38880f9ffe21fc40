"""Jobs that operate on a persisted wide-column student table."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import cells, regions, rekeying, students
from tallyweave.operators.kmeans import PointSet
from tallyweave.operators.nearest import label
from tallyweave.sources.cell_table import CellTable
from tallyweave.sources.files import validate_output_path
from tallyweave.sources.tables import create_local_df, write_table
from tallyweave.workspace import materialize


def import_students(
    table: CellTable, records: DataFrame, reports_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Build the student table from records, evolving its schema in steps, and return its cells.

    Loads the first six fields, then writes all cells in row-key order to ``<reports_dir>/scan`` and the ``Home``
    column family to ``<reports_dir>/homes``. Next, adds English to an existing family, which needs no schema change,
    and email to a new family, which must be declared first. The job is idempotent: a rerun leaves cell values
    unchanged and compacts the table so that it does not grow.
    """
    spark = records.sparkSession
    scan_path = f"{reports_dir}/scan"
    homes_path = f"{reports_dir}/homes"
    mode = validate_output_path(spark, scan_path, overwrite)
    validate_output_path(spark, homes_path, overwrite)
    run_id = uuid.uuid4().hex

    is_new = table.create(students.INITIAL_FAMILIES)
    table.apply(
        f"records-{run_id}",
        students.student_records_to_puts(records, students.INITIAL_FIELDS),
    )
    # A table's first batch of puts already has one row per cell, so it needs no deduplication.
    current_cells = (
        cells.puts(table.log.rows()) if is_new else materialize(table.cells())
    )
    write_table(current_cells.orderBy(*cells.CELL), scan_path, mode)
    write_table(current_cells.filter(F.col("col_family") == "Home"), homes_path, mode)

    table.apply(
        f"english-{run_id}", students.student_records_to_puts(records, ["english"])
    )
    if "Contact" not in table.families():
        table.add_family("Contact")
    table.apply(f"email-{run_id}", students.student_records_to_puts(records, ["email"]))
    if not is_new:
        table.compact()
    return table.cells()


def load_students(
    table: CellTable, records: DataFrame, families: Sequence[str], fields: list[str]
) -> bool:
    """Create the table if needed, and load the latest values of ``fields`` as its baseline unless it has one."""
    table.create(families)
    return table.load(
        "baseline",
        cells.deduplicate_log(students.student_records_to_puts(records, fields)),
    )


def apply_batches(
    table: CellTable, batches: Iterable[tuple[str, DataFrame]]
) -> list[str]:
    """Merge named batches of mutations, and return the names of the newly applied batches.

    If interrupted, the same call resumes from the first incomplete batch.
    """
    applied_batches = []
    for batch_name, mutations in batches:
        if table.apply(batch_name, mutations):
            applied_batches.append(batch_name)
            table.log.compact_if_fragmented()
            table.rejected.compact_if_fragmented()
    return applied_batches


def compute_family_usage(table: CellTable) -> DataFrame:
    """Return ``declared``, ``n_accepted``, ``n_rejected`` and ``n_cells`` for each family declared or written to.

    ``n_accepted`` counts the puts still in the log, which is all accepted puts if applied with ``keep_history``.
    """
    sources = {
        "declared": create_local_df(
            table.log.spark, zip(table.families()), "col_family string"
        ),
        "n_accepted": cells.puts(table.log.rows()),
        "n_rejected": table.rejected.read().filter(
            F.col("reason") == "undeclared_family"
        ),
        "n_cells": table.cells(),
    }
    tagged_dfs = (
        df.select("col_family", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    count_exprs = (F.count_if(F.col("source") == name).alias(name) for name in sources)
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("col_family").agg(*count_exprs)
    return counts.withColumn("declared", F.col("declared") > 0)


def serve_from_regions(table: CellTable, requests: DataFrame) -> DataFrame:
    """Run get requests against a table split into regions, and return each region with its load metrics.

    ``n_gets`` counts the requests in the region's key range, and ``n_found`` counts the cells they returned.
    """
    region_bounds = table.regions()
    region_keys = ["col_family", "region"]
    request_counts = requests.groupBy("row_key", "col_family").agg(
        F.count("*").alias("n")
    )
    routed_requests = materialize(
        regions.assign_request_regions(request_counts, region_bounds)
    )
    get_counts = routed_requests.groupBy(*region_keys).agg(F.sum("n").alias("n_gets"))
    found_counts = (
        table.get_many(routed_requests)
        .groupBy(*region_keys)
        .agg(F.sum("n").alias("n_found"))
    )
    return (
        region_bounds.join(get_counts, region_keys, "left")
        .join(found_counts, region_keys, "left")
        .fillna(0, ["n_gets", "n_found"])
    )


def rekey_table(
    source: CellTable,
    target: CellTable,
    new_key: Column,
    reports_dir: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Copy the current cells of ``source`` into ``target`` under new row keys, leaving ``source`` unchanged.

    Key collisions are resolved by last-write-wins. ``<reports_dir>/keys`` maps each ``old_key`` to its ``row_key``,
    and ``<reports_dir>/set_aside`` contains the overwritten cells. The job fails unless the overwritten and stored
    cell counts sum to the source count. Returns the target's cells, each with its ``old_key`` and ``n_merged``.

    Tombstones are not copied, because one row's tombstone would mask the cells of any row merged with it. To finish
    an interrupted migration, repeat the call with ``overwrite``.
    """
    spark = source.log.spark
    batch_name = f"rekeyed-from-{source.log.name}"
    key_map_path = f"{reports_dir}/keys"
    overwritten_path = f"{reports_dir}/set_aside"
    for path in (key_map_path, overwritten_path):
        mode = validate_output_path(spark, path, overwrite, [source.log.folder.path])
    if not target.create(source.families()):
        if target.families() != source.families() or not (
            target.log.is_new() or target.log.has_batch(batch_name)
        ):
            raise ValueError(f"table {target.log.name} is in use already")

    rekeyed_cells = rekeying.rekey_cells(materialize(source.cells()), new_key)
    resolved_cells = materialize(rekeying.resolve_collisions(rekeyed_cells))
    write_table(
        rekeyed_cells.select("old_key", "row_key").distinct(), key_map_path, mode
    )
    n_overwritten = write_table(
        rekeying.find_overwritten_cells(rekeyed_cells, resolved_cells),
        overwritten_path,
        mode,
    ).count()
    target.apply(
        batch_name, resolved_cells.withColumn("op", F.lit(cells.PUT)), keep_history=True
    )

    stored_cells = target.cells()
    if (n_stored := stored_cells.count()) + n_overwritten != (
        n_source := rekeyed_cells.count()
    ):
        raise ValueError(
            f"{n_stored} stored and {n_overwritten} set-aside cells do not add up to the {n_source} old ones"
        )
    return stored_cells.join(
        resolved_cells.select(*cells.CELL, "old_key", "n_merged"), cells.CELL
    )


def export_records(
    mutation_log: DataFrame, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the student table as typed records, and return them."""
    return write_table(
        students.build_typed_records(mutation_log),
        output,
        validate_output_path(mutation_log.sparkSession, output, overwrite),
    )


def cluster_students(
    table: CellTable, initial_centers: np.ndarray, n_updates: int
) -> DataFrame:
    """Cluster students with scores in all three initial courses, and store each label as ``Description:Cluster``."""
    courses = students.INITIAL_COURSES
    points = materialize(students.scores(table.log.rows(), courses).dropna())
    with PointSet(points, courses) as point_set:
        centers = point_set.fit(initial_centers, n_updates).centers
    labelled_df = label(points, centers, courses).drop("squared_distance")
    cell_exprs = [
        "'Description' AS col_family",
        "'Cluster' AS qualifier",
        "string(cluster) AS cell_value",
    ]
    table.put(
        f"clusters-{uuid.uuid4().hex}", labelled_df.selectExpr("row_key", *cell_exprs)
    )
    return labelled_df
