"""Wide-column queries over ``student_records``, ``cell_mutations``, ``cell_gets`` and ``cell_scans``."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.jobs import cells as jobs
from tallyweave.models.scores import fit_score_model
from tallyweave.operators import cell_history, cell_reports, cells, rekeying, students
from tallyweave.operators.cell_history import RetentionPolicy
from tallyweave.operators.students import (
    FAMILIES,
    INITIAL_COURSES,
    INITIAL_FAMILIES,
    INITIAL_FIELDS,
)
from tallyweave.plans import inputs
from tallyweave.sources import replay
from tallyweave.sources.cell_table import CellTable, VersionedCellTable
from tallyweave.sources.tables import create_local_df
from tallyweave.streaming.cells import upsert_cells
from tallyweave.workspace import materialize, new_scratch_path, new_scratch_table_name

# Initial cluster centers, as (Chinese, Math, Physics) scores.
SCORE_PROFILES = [(50, 50, 50), (80, 60, 60), (60, 80, 80), (90, 90, 90)]

RETENTION = {
    "Description": RetentionPolicy(2, days=14),
    "Courses": RetentionPolicy(3),
    "Contact": RetentionPolicy(None, days=7),
}
EXPIRY_DAY = datetime.date(2025, 3, 31)


def _create_scratch_table(spark: SparkSession) -> CellTable:
    return CellTable(spark, new_scratch_table_name(spark, "students"))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "student_records")


def _read_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "cell_mutations")


def _create_loaded_table(spark: SparkSession, data_dir: str) -> CellTable:
    table = _create_scratch_table(spark)
    table.create(FAMILIES)
    table.apply("log", _read_mutations(spark, data_dir))
    return table


def _read_timestamped_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.filter_valid_mutations(
        _read_mutations(spark, data_dir), FAMILIES, keep=["arrived_at"]
    )


def cells_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the student table, load and read it, then add a column and a column family."""
    reports_path = new_scratch_path(spark, "reports")
    return jobs.import_students(
        _create_scratch_table(spark), _read_records(spark, data_dir), reports_path
    ).drop("seq")


def cells_apply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the mutation log into a stored table in weekly batches, quarantining invalid mutations."""
    table = _create_scratch_table(spark)
    table.create(FAMILIES)
    jobs.apply_batches(
        table, replay.split_into_weekly_batches(_read_mutations(spark, data_dir))
    )
    return table.cells()


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's puts into a table loaded from the student records, and report each cell's outcome."""
    table = _create_scratch_table(spark)
    jobs.load_students(table, _read_records(spark, data_dir), FAMILIES, INITIAL_FIELDS)
    table.apply(
        "puts", _read_mutations(spark, data_dir).filter(F.col("op") == cells.PUT)
    )
    return cell_history.classify_put_outcomes(
        table.log.rows(before="puts"), table.log.rows_of("puts")
    )


def cells_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table from the student records, then delete every row that has a delete in the mutation log."""
    table = _create_scratch_table(spark)
    jobs.load_students(
        table, _read_records(spark, data_dir), INITIAL_FAMILIES, INITIAL_FIELDS
    )
    table.delete_rows("deletes", cells.deletes(_read_mutations(spark, data_dir)))
    return table.cells().drop("seq")


def cells_delete_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows from a stored table by key range, using the scan requests that have no column family filter."""
    table = _create_loaded_table(spark, data_dir)
    table.delete_ranges(
        "ranges",
        inputs.table(spark, data_dir, "cell_scans").filter(
            F.col("col_family").isNull()
        ),
    )
    return table.cells()


def cells_add_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``Contact`` column family after two weeks of puts, and count accepted and rejected puts per family."""
    mutations = _read_mutations(spark, data_dir)
    is_before_cutoff = inputs.arrived_before(inputs.THIRD_WEEK_START)
    puts = mutations.filter(F.col("op") == cells.PUT).dropna(
        subset=[*cells.CELL, "cell_value"]
    )
    table = _create_scratch_table(spark)
    table.create(INITIAL_FAMILIES)
    table.apply("before-contact", puts.filter(is_before_cutoff), keep_history=True)
    table.add_family("Contact")
    table.apply("after-contact", puts.filter(~is_before_cutoff), keep_history=True)
    return jobs.compute_family_usage(table)


def cells_drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequence of load, create and drop operations, recording the outcome and table state after each."""
    table = _create_scratch_table(spark)
    states = []

    def run_step(action: Callable[[], bool]) -> None:
        try:
            outcome = "done" if action() else "skipped"
        except LookupError:
            outcome = "error"
        exists = table.exists()
        states.append(
            (
                len(states) + 1,
                outcome,
                exists,
                table.cells().count() if exists else None,
            )
        )

    run_step(
        lambda: jobs.load_students(
            table, _read_records(spark, data_dir), INITIAL_FAMILIES, INITIAL_FIELDS
        )
    )
    run_step(lambda: table.create(INITIAL_FAMILIES))
    run_step(table.drop)
    run_step(table.drop)
    run_step(lambda: table.drop(if_exists=True))
    run_step(lambda: table.create(INITIAL_FAMILIES))
    return create_local_df(
        spark, states, "step int, outcome string, table_exists boolean, n_cells bigint"
    )


def cells_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full mutation log, then compact it to remove overwritten and deleted values."""
    table = _create_scratch_table(spark)
    table.create(FAMILIES)
    table.apply("log", _read_mutations(spark, data_dir), keep_history=True)
    table.compact()
    return table.log.rows()


def cells_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full mutation log, then apply each column family's retention policy (max versions and TTL)."""
    table = VersionedCellTable(spark, new_scratch_table_name(spark, "students"))
    table.create(FAMILIES)
    table.apply("log", _read_mutations(spark, data_dir))
    table.expire(EXPIRY_DAY, RETENTION)
    return cells.puts(table.log.rows())


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all get requests, each a lookup by row key and column family."""
    return cells.get(
        inputs.load_student_mutations(spark, data_dir),
        inputs.table(spark, data_dir, "cell_gets").drop("asked_at"),
    )


def cells_serve_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each column family into 32 balanced regions, serve all get requests, and report the load per region."""
    table = _create_loaded_table(spark, data_dir)
    table.split(32)
    return jobs.serve_from_regions(table, inputs.table(spark, data_dir, "cell_gets"))


def cells_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the table to zero-padded 12-digit row keys, merging rows whose keys differ only in padding."""
    source_table = _create_loaded_table(spark, data_dir)
    reports_path = new_scratch_path(spark, "migration")
    return jobs.rekey_table(
        source_table,
        _create_scratch_table(spark),
        rekeying.zero_pad_row_key(12),
        reports_path,
    )


def cells_get_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each get request as a point-in-time lookup at its ``asked_at`` timestamp."""
    return cell_history.get_as_of(
        _read_timestamped_log(spark, data_dir),
        inputs.table(spark, data_dir, "cell_gets"),
    )


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full table in row key order, concatenating each row's cells into a string."""
    return cells.scan_as_text(
        cells.get_current_cells(inputs.load_student_mutations(spark, data_dir))
    )


def cells_scan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all range scans, each from a start key to an exclusive stop key, with an optional column family filter."""
    current_cells = cells.get_current_cells(
        inputs.load_student_mutations(spark, data_dir)
    )
    return cells.scan_ranges(current_cells, inputs.table(spark, data_dir, "cell_scans"))


def cells_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three latest versions of each cell, to audit overwrites."""
    return cell_history.get_latest_versions(
        inputs.load_student_mutations(spark, data_dir)
    )


def cells_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells inserted, updated or deleted by the last week's mutations."""
    return cell_history.changes(
        _read_timestamped_log(spark, data_dir),
        is_old=inputs.arrived_before(inputs.LAST_WEEK_START),
    )


def cells_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting writes that share a sequence number, and how each conflict is resolved."""
    return cell_history.find_write_conflicts(
        inputs.load_student_mutations(spark, data_dir)
    )


def cells_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row keys that receive more than five times the mean number of writes and reads."""
    return cell_reports.find_hot_rows(
        inputs.load_student_mutations(spark, data_dir),
        inputs.table(spark, data_dir, "cell_gets"),
    )


def cells_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that differ between the imported student records and the live table."""
    imported_cells = cells.deduplicate_log(
        students.student_records_to_puts(_read_records(spark, data_dir), INITIAL_FIELDS)
    )
    return cell_history.reconcile(
        imported_cells,
        students.get_field_cells(
            inputs.load_student_mutations(spark, data_dir), INITIAL_FIELDS
        ),
    )


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as typed student records."""
    return jobs.export_records(
        inputs.load_student_mutations(spark, data_dir),
        new_scratch_path(spark, "records"),
    )


def cells_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column present in the table, reporting its fill rate and value statistics."""
    return cell_reports.profile_columns(
        cells.get_current_cells(inputs.load_student_mutations(spark, data_dir))
    )


def approx_row_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split points that divide the table into 16 row key ranges with roughly equal write load."""
    return cell_reports.compute_row_key_splits(
        cells.puts(inputs.load_student_mutations(spark, data_dir))
    )


def course_stats_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scores of every course by home province."""
    return students.course_stats_by_province(
        inputs.load_student_mutations(spark, data_dir)
    )


def student_score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students by course scores and write the cluster assignments back to the stored table."""
    table = _create_scratch_table(spark)
    jobs.load_students(
        table, _read_records(spark, data_dir), INITIAL_FAMILIES, INITIAL_COURSES
    )
    return jobs.cluster_students(table, SCORE_PROFILES, n_updates=6)


def english_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the English score from the initial courses, holding out row keys that end in 0 or 5."""
    scores = students.scores(
        inputs.load_student_mutations(spark, data_dir), [*INITIAL_COURSES, "english"]
    )
    dataset = scores.dropna(subset=INITIAL_COURSES).withColumn(
        "held_out", F.col("row_key").rlike(r"[05]\z")
    )
    dataset = materialize(dataset)
    prediction = fit_score_model(
        dataset.filter(~F.col("held_out")), INITIAL_COURSES, "english"
    )
    return dataset.select(
        "row_key", "english", "held_out", prediction.alias("predicted")
    )


def stream_cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mutation log as a stream and upsert it into a stored table."""
    mutations = replay.as_stream(_read_mutations(spark, data_dir))
    table_name = new_scratch_table_name(spark, "students")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    return upsert_cells(mutations, FAMILIES, table_name, checkpoint_path).finish()
