"""Friend-list jobs. Each job writes its result, raises if any step fails, and returns the rows it wrote.

Jobs fail fast if an output directory already exists, unless ``overwrite`` is set.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import friends
from tallyweave.operators.sizing import is_small
from tallyweave.session import HASH_JOIN_CONF, session_settings
from tallyweave.sources import friend_files
from tallyweave.sources.files import (
    Location,
    Paths,
    normalize_paths,
    validate_output_path,
    fingerprint_inputs,
    escape_glob,
)
from tallyweave.sources.friend_table import CommonFriendsTable
from tallyweave.sources.tables import write_table
from tallyweave.sources.text import (
    quarantine,
    read_lines,
    require_empty_quarantine,
    split_by_status,
)
from tallyweave.workspace import materialize

# Run manifest, stored alongside the intermediate lists. Readers skip file names that start with an underscore.
_INPUTS_FILE = "_inputs.json"


def load_adjacency(
    lines: DataFrame, output: str, rejected: str, *, overwrite: bool = False
) -> DataFrame:
    """Write friend-list lines as a typed table of ``person`` and ``friends``, quarantining malformed lines."""
    return split_by_status(
        friend_files.parse_adjacency(lines), output, rejected, overwrite
    )


def save_inverted_lists(
    raw_edges: DataFrame, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the people who list each friend as text. Returns ``friend``, ``persons`` and ``n_persons``."""
    mode = validate_output_path(raw_edges.sparkSession, output, overwrite)
    inverted_lists = materialize(friends.build_inverted_lists(raw_edges))
    friend_files.write_inverted_lists(inverted_lists, output, mode)
    return inverted_lists


def build_pairs_from_inverted_lists(spark: SparkSession, paths: Paths) -> DataFrame:
    """Build ``person_a``, ``person_b``, ``friend`` rows using only the saved inverted lists."""
    return friends.friend_pairs(
        friends.build_edge_table(_read_saved_listings(spark, paths))
    )


def _read_saved_listings(spark: SparkSession, paths: Paths) -> DataFrame:
    inverted_lists = friend_files.read_inverted_lists(spark, paths)
    return inverted_lists.select(F.explode("persons").alias("person"), "friend")


def common_friends(
    spark: SparkSession,
    inputs: Paths,
    intermediate: str,
    output: str,
    *,
    rejected: str | None = None,
    strict: bool = False,
    continued_lines: bool = False,
    resume: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Find the common friends of each pair of people, from any number of friend-list directories.

    Step one writes inverted lists to ``intermediate`` and quarantines malformed lines in ``rejected`` (default
    ``<intermediate>-rejected``); with ``strict``, any malformed line fails the job. Step two converts the lists to
    ``[a,b]<TAB>[f1,f2]`` lines in ``output``. With ``continued_lines``, a hub's list is split across multiple lines.

    With ``resume``, completed lists are reused if the input files are unchanged, and an interrupted step two is
    rerun. Replacing any output committed by an interrupted run requires ``overwrite``.
    """
    paths = normalize_paths(inputs)
    rejected = rejected or f"{str(intermediate).rstrip('/')}-rejected"
    input_fingerprint = fingerprint_inputs(spark, paths)
    output_dir = Location(spark, output)
    manifest_file = Location(spark, intermediate) / _INPUTS_FILE
    previous_manifest = (resume and manifest_file.read_json()) or {}
    can_reuse_lists = previous_manifest.get("inputs") == input_fingerprint
    output_matches_manifest = (
        can_reuse_lists and previous_manifest["output"] == output_dir.uri
    )

    if can_reuse_lists and strict:
        require_empty_quarantine(spark, rejected)
    if output_matches_manifest and not overwrite and output_dir.is_complete():
        return friend_files.read_common_friends(spark, escape_glob(output))
    if output_matches_manifest and set(output_dir.names()) <= {"_temporary"}:
        mode = "append"
    else:
        mode = validate_output_path(
            spark, output, overwrite, [*paths, intermediate, rejected]
        )

    if not can_reuse_lists:
        validate_output_path(spark, intermediate, overwrite, [*paths, output, rejected])
        validate_output_path(spark, rejected, overwrite, [*paths, output, intermediate])
        parsed_df = friend_files.parse_adjacency(read_lines(spark, paths))
        quarantine(parsed_df, rejected, mode, strict)
        raw_edges = friend_files.explode_friends(parsed_df)
        if continued_lines:
            friend_files.write_chunked_inverted_lists(
                friends.build_inverted_runs(raw_edges), intermediate, mode
            )
        else:
            friend_files.write_inverted_lists(
                friends.build_inverted_lists(raw_edges), intermediate, mode
            )
    # Stale output that has not been overwritten yet must not be mistaken for this run's output on resume.
    manifest_file.write_json(
        {
            "inputs": input_fingerprint,
            "output": None if output_dir.is_complete() else output_dir.uri,
        }
    )

    # This job's lists are already deduplicated. Materialize large edge sets so that a hub's line is parsed only once.
    edges = _read_saved_listings(spark, escape_glob(intermediate))
    friend_files.write_common_friends(
        edges if is_small(edges) else materialize(edges), output, mode
    )
    return friend_files.read_common_friends(spark, escape_glob(output))


def apply_removals(
    table: CommonFriendsTable, batches: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply named batches of removals, compact the table, and return the pairs that lost common friends.

    If interrupted while applying batches, the same call resumes from the first incomplete batch.
    """
    with session_settings(table.edges.spark, HASH_JOIN_CONF):
        for batch_name, removals in batches:
            table.remove(batch_name, removals)
    affected_pairs = materialize(table.losses())
    table.compact(affected_pairs)
    return affected_pairs


def find_common_friends_excluding_hubs(
    raw_edges: DataFrame,
    max_in_degree: int,
    hubs_output: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Find common friends, excluding hubs listed by over ``max_in_degree`` people. Writes hubs to ``hubs_output``."""
    mode = validate_output_path(raw_edges.sparkSession, hubs_output, overwrite)
    edges = friends.build_edge_table(raw_edges)
    hubs = write_table(friends.hubs(edges, max_in_degree), hubs_output, mode)
    return friends.collect_common_friends(
        friends.friend_pairs(friends.exclude_friends(edges, hubs))
    )
