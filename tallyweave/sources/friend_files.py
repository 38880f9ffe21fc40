"""File formats for the friend graph: adjacency lists, inverted lists and common friends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.ids import clean_id_list, split_ids, trim_id
from tallyweave.operators.ordering import range_partition_by_sample
from tallyweave.operators.pairing import Pairs
from tallyweave.sources.files import Paths
from tallyweave.sources.text import STATUS_OK, read_lines, write_key_values

_SAMPLED_PAIRS_PER_TASK = 20


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``person, friend friend ...`` lines, adding ``status``, ``person`` and the array ``friends``.

    The status is the first match among ``blank``, ``no_comma``, ``extra_comma``, ``no_person`` and ``ok``.
    An empty friend list is valid. The other two columns are null for invalid lines.
    """
    text = F.col("line_text")
    person = trim_id(F.substring_index(text, ",", 1))
    friends = clean_id_list(split_ids(F.substring_index(text, ",", -1)))
    status = (
        F.when(text.isNull() | (trim_id(text) == ""), "blank")
        .when(~text.contains(","), "no_comma")
        .when(F.substring_index(text, ",", 2) != text, "extra_comma")
        .when(person == "", "no_person")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    return lines.withColumn("status", status).withColumns(
        {"person": F.when(is_valid, person), "friends": F.when(is_valid, friends)}
    )


def explode_friends(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one ``person``, ``friend`` row per friend on each valid line. Edges are not deduplicated across lines."""
    # With a plain explode, the optimizer adds a filter on the array size that parses every line again.
    return parsed_df.select(
        "person", F.explode_outer("friends").alias("friend"), *keep
    ).dropna(subset="friend")


def write_inverted_lists(
    inverted_lists: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write one ``friend<TAB>p1,p2`` line per friend, in ascending byte order of the friend."""
    write_key_values(inverted_lists, "friend", "persons", path, mode, order=["friend"])


def write_chunked_inverted_lists(
    runs: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Like :func:`write_inverted_lists`, but split a high-degree friend's list across lines with the same key.

    Use this for lists that exceed Spark's 2 GB limit per line.
    """
    write_key_values(runs, "friend", "items", path, mode, order=["friend", "run"])


def read_inverted_lists(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``friend<TAB>p1,p2`` lines as ``friend`` and the array ``persons``."""
    # Split on the first tab only: a person id may contain tabs, but a friend id cannot.
    fields = F.split("line_text", "\t", 2)
    return read_lines(spark, paths).select(
        fields[0].alias("friend"), F.split(fields[1], ",").alias("persons")
    )


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def write_common_friends(
    edges: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write each pair's common friends as ``[a,b]<TAB>[f1,f2]`` lines sorted by key.

    The pairs dominate the cost of the job, so they are generated once, and a single range shuffle both groups
    the friends by pair and sorts the pairs.
    """
    pairs = Pairs(edges, "friend", F.col("person"))
    pair_key = _wrap_in_brackets(F.concat_ws(",", "a", "b")).alias("pair")
    sampled_keys = [
        pair
        for (pair,) in pairs.sample(_SAMPLED_PAIRS_PER_TASK * pairs.tasks)
        .select(pair_key)
        .collect()
    ]
    partitioned_df = range_partition_by_sample(
        pairs.all().select(pair_key, "friend"), "pair", sampled_keys, pairs.tasks
    )
    friends = F.array_join(F.sort_array(F.collect_list("friend")), ",")
    lines = (
        partitioned_df.groupBy("range", "pair")
        .agg(_wrap_in_brackets(friends).alias("friends"))
        .sortWithinPartitions("pair")
    )
    write_key_values(lines, "pair", "friends", path, mode)


def read_common_friends(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``[a,b]<TAB>[f1,f2]`` lines as ``person_a``, ``person_b``, the array ``friends`` and ``n_common``."""
    # Ids may contain brackets and person ids may contain tabs, so split at the first comma and the last tab.
    offsets_df = read_lines(spark, paths).selectExpr(
        "line_text",
        "instr(line_text, ',') AS comma",
        "length(line_text) AS last",
        "last - length(substring_index(line_text, '\t', -1)) AS tab",
    )
    pairs = offsets_df.selectExpr(
        "substr(line_text, 2, comma - 2) AS person_a",
        "substr(line_text, comma + 1, tab - comma - 2) AS person_b",
        "split(substr(line_text, tab + 2, last - tab - 2), ',') AS friends",
    )
    return pairs.withColumn("n_common", F.size("friends").cast("bigint"))
