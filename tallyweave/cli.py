"""Command-line interface: ``python -m tallyweave <command> ...``. Exits with a non-zero status on failure."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyweave.jobs import friends, kmeans, words
from tallyweave.jobs.cells import rekey_table
from tallyweave.operators import cells
from tallyweave.operators.rekeying import zero_pad_row_key
from tallyweave.plans.catalog import all_queries
from tallyweave.session import build_session
from tallyweave.sources import point_files
from tallyweave.sources.cell_table import CellTable
from tallyweave.sources.files import validate_output_path
from tallyweave.sources.text import quarantine, read_lines


def _run_merge_counts(
    spark: SparkSession, inputs: list[str], output: str, rejected: str, overwrite: bool
) -> None:
    """Merge directories of word<TAB>count files into one count table."""
    for path in (output, rejected):
        validate_output_path(spark, path, overwrite, inputs)
    words.merge_counts(read_lines(spark, inputs), output, rejected, overwrite=overwrite)


def _run_friend_pairs(
    spark: SparkSession, inputs: list[str], output: str, overwrite: bool
) -> None:
    """Expand saved inverted lists into a Parquet table of the pairs of people who list each friend."""
    mode = validate_output_path(spark, output, overwrite, inputs)
    friends.build_pairs_from_inverted_lists(spark, inputs).write.mode(mode).parquet(
        output
    )


def _run_label_points(
    spark: SparkSession,
    inputs: list[str],
    output: str,
    centers: str,
    strict: bool,
    overwrite: bool,
) -> None:
    """Assign x,y points to the nearest centers of a saved iteration, without updating the centers."""
    for subdir in (kmeans.LABELS, kmeans.REJECTED):
        mode = validate_output_path(
            spark, f"{output}/{subdir}", overwrite, [*inputs, centers]
        )
    lines = read_lines(spark, inputs)
    saved_centers = point_files.read_centers(spark, centers)
    quarantine(
        point_files.parse_points(lines), f"{output}/{kmeans.REJECTED}", mode, strict
    )
    kmeans.save_labels(
        point_files.points(lines), saved_centers, output, overwrite=overwrite
    )


def _run_create_table(spark: SparkSession, table: str, families: list[str]) -> None:
    """Create a wide-column table if it does not exist."""
    print("created" if CellTable(spark, table).create(families) else "already exists")


def _run_add_family(spark: SparkSession, table: str, family: str) -> None:
    """Add a column family to a wide-column table."""
    CellTable(spark, table).add_family(family)


def _run_apply_mutations(
    spark: SparkSession, table: str, mutations: str, batch: str
) -> None:
    """Merge a Parquet table of puts and row deletes into a wide-column table (idempotent per batch name)."""
    print(
        "applied"
        if CellTable(spark, table).apply(batch, spark.read.parquet(mutations))
        else "already applied"
    )


def _put(spark: SparkSession, table: str, values: str, batch: str) -> None:
    """Upsert a Parquet table of cells, overriding any stored values (idempotent per batch name)."""
    print(
        "applied"
        if CellTable(spark, table).put(batch, spark.read.parquet(values))
        else "already applied"
    )


def _delete(spark: SparkSession, table: str, keys: str, batch: str) -> None:
    """Delete the rows listed in the row_key column of a Parquet table (idempotent per batch name)."""
    print(
        "applied"
        if CellTable(spark, table).delete_rows(batch, spark.read.parquet(keys))
        else "already applied"
    )


def _run_get_rows(
    spark: SparkSession, table: str, requests: str, output: str, overwrite: bool
) -> None:
    """Run a batch lookup from a Parquet table of row_key and col_family requests."""
    mode = validate_output_path(spark, output, overwrite, [requests])
    CellTable(spark, table).get_many(spark.read.parquet(requests)).write.mode(
        mode
    ).parquet(output)


def _scan(
    spark: SparkSession,
    table: str,
    output: str,
    start: str | None,
    stop: str | None,
    by_cell: bool,
    overwrite: bool,
) -> None:
    """Export the rows of a wide-column table as JSON Lines, sorted by row key."""
    mode = validate_output_path(spark, output, overwrite)
    cell_table = CellTable(spark, table)
    scan_df = (
        cell_table.cells(start=start, stop=stop).orderBy(*cells.CELL)
        if by_cell
        else cell_table.scan(start, stop)
    )
    scan_df.write.mode(mode).json(output)


def _run_scan_ranges(
    spark: SparkSession, table: str, scans: str, output: str, overwrite: bool
) -> None:
    """Run range scans from a Parquet table of scan_id, start_key, stop_key and col_family requests."""
    mode = validate_output_path(spark, output, overwrite, [scans])
    CellTable(spark, table).scan_many(spark.read.parquet(scans)).write.mode(
        mode
    ).parquet(output)


def _split(spark: SparkSession, table: str, regions: int) -> None:
    """Compact a wide-column table into balanced key ranges."""
    CellTable(spark, table).split(regions)


def _run_rekey(
    spark: SparkSession,
    table: str,
    new_table: str,
    reports: str,
    width: int,
    overwrite: bool,
) -> None:
    """Copy a wide-column table into a new table, zero-padding numeric row keys to a fixed width."""
    rekey_table(
        CellTable(spark, table),
        CellTable(spark, new_table),
        zero_pad_row_key(width),
        reports,
        overwrite=overwrite,
    )


def _run_compact(spark: SparkSession, table: str) -> None:
    """Compact a wide-column table, removing overwritten and deleted values."""
    CellTable(spark, table).compact()


def _run_drop_table(spark: SparkSession, table: str, if_exists: bool) -> None:
    """Drop a wide-column table and its data."""
    cell_table = CellTable(spark, table)
    print("dropped" if cell_table.drop(if_exists) else "no such table")
    for orphaned_dir in filter(
        None, (cell_table.log.leftovers(), cell_table.rejected.leftovers())
    ):
        print(f"nothing uses {orphaned_dir} any more; remove it to free its space")


def _run_named_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, overwrite: bool
) -> None:
    """Run a predefined query on a directory of Parquet tables, and write or show the result."""
    query = all_queries()[name]
    if output is None:
        query(spark, data_dir).show(truncate=60)
    else:
        mode = validate_output_path(spark, output, overwrite, [data_dir])
        query(spark, data_dir).write.mode(mode).parquet(output)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's argument names must match its handler's parameter names."""
    parser = argparse.ArgumentParser(prog="tallyweave")
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    flag_help = {
        "--overwrite": "replace existing output",
        "--strict": "fail on malformed lines instead of only setting them aside",
        "--resume": "keep the complete steps of a stopped run with the same arguments and input files",
        "--continued-lines": "let a very long inverted list take several lines",
        "--by-cell": "write a line per cell, so that a very wide row is spread over tasks",
        "--if-exists": "do not fail if there is no such table",
    }

    def add_command(
        name: str, handler: Callable, *arg_specs: str
    ) -> Callable[..., argparse.Action]:
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for spec in arg_specs:
            if spec in flag_help:
                subparser.add_argument(spec, action="store_true", help=flag_help[spec])
            else:
                subparser.add_argument(
                    spec.rstrip("+"), nargs="+" if spec.endswith("+") else None
                )
        return subparser.add_argument

    add_command("word-count", words.word_count, "inputs+", "output", "--overwrite")
    add_arg = add_command(
        "top-words", words.top_words, "inputs+", "output", "--overwrite"
    )
    add_arg("--stop-list", help="file of words to leave out, one per line")
    add_arg(
        "--pattern-list",
        help="file of regular expressions whose matches are deleted first",
    )
    add_arg(
        "--keep-case",
        dest="lowercase",
        action="store_false",
        help="do not lower-case the text",
    )
    add_arg(
        "--min-length", type=int, default=3, help="shortest word to count (default 3)"
    )
    add_arg("-k", type=int, default=100, help="number of words to report (default 100)")
    add_arg = add_command(
        "merge-counts", _run_merge_counts, "inputs+", "output", "--overwrite"
    )
    add_arg("--rejected", required=True, help="folder for malformed lines")

    resumable_job_flags = ["--strict", "--resume", "--overwrite"]
    path_args = ["inputs+", "intermediate", "output"]
    add_arg = add_command(
        "common-friends",
        friends.common_friends,
        *path_args,
        "--continued-lines",
        *resumable_job_flags,
    )
    add_arg(
        "--rejected",
        help="folder for malformed lines (default <intermediate>-rejected)",
    )
    add_command("friend-pairs", _run_friend_pairs, "inputs+", "output", "--overwrite")

    add_arg = add_command(
        "kmeans", kmeans.cluster, "inputs+", "output", *resumable_job_flags
    )
    add_arg(
        "--times",
        type=int,
        default=kmeans.DEFAULT_TIMES,
        help="updates after the first (default %(default)s)",
    )
    add_arg(
        "-k",
        type=int,
        default=kmeans.DEFAULT_K,
        help="number of clusters (default %(default)s)",
    )
    add_arg(
        "--start",
        dest="start_centers",
        default=kmeans.DEFAULT_START,
        help="x1,y1,x2,y2,... (default %(default)s)",
    )
    add_arg = add_command(
        "kmeans-continue",
        kmeans.continue_from,
        "inputs+",
        "output",
        "--strict",
        "--overwrite",
    )
    add_arg("--snapshot", required=True, help="file or folder of cx,cy<TAB>... lines")
    add_arg(
        "--saved-iteration",
        type=int,
        required=True,
        help="the iteration that the snapshot holds",
    )
    add_arg(
        "--last-iteration",
        type=int,
        default=kmeans.DEFAULT_TIMES,
        help="where to end (default %(default)s)",
    )
    add_arg = add_command(
        "label-points",
        _run_label_points,
        "inputs+",
        "output",
        "--strict",
        "--overwrite",
    )
    add_arg("--centers", required=True, help="file or folder of cx,cy<TAB>... lines")

    add_command("table-create", _run_create_table, "table", "families+")
    add_command("table-add-family", _run_add_family, "table", "family")
    for name, handler, input_arg in [
        ("apply", _run_apply_mutations, "mutations"),
        ("put", _put, "values"),
        ("delete", _delete, "keys"),
    ]:
        add_arg = add_command(f"table-{name}", handler, "table", input_arg)
        add_arg(
            "--batch", required=True, help="name under which the batch is remembered"
        )
    add_command(
        "table-get", _run_get_rows, "table", "requests", "output", "--overwrite"
    )
    add_arg = add_command(
        "table-scan", _scan, "table", "output", "--by-cell", "--overwrite"
    )
    add_arg("--start", help="first row key")
    add_arg("--stop", help="row key to stop before")
    add_command(
        "table-scan-ranges", _run_scan_ranges, "table", "scans", "output", "--overwrite"
    )
    add_arg = add_command("table-split", _split, "table")
    add_arg(
        "--regions",
        type=int,
        default=32,
        help="key ranges per family (default %(default)s)",
    )
    add_arg = add_command(
        "table-rekey", _run_rekey, "table", "new_table", "reports", "--overwrite"
    )
    add_arg(
        "--width",
        type=int,
        default=12,
        help="digits of a new key (default %(default)s)",
    )
    add_command("table-compact", _run_compact, "table")
    add_command("table-drop", _run_drop_table, "table", "--if-exists")

    add_arg = add_command("query", _run_named_query, "--overwrite")
    add_arg(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("data_dir")
    add_arg(
        "--output",
        help="Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("run")
    conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.pop("conf"))
    }
    spark = build_session(master=args.pop("master"), conf=conf)
    try:
        handler(spark, **args)
    except (ValueError, LookupError, OSError, AnalysisException) as error:
        print(f"tallyweave: {error}", file=sys.stderr)
        return 1
    return 0
