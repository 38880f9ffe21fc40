"""Common friends and mutual links over streaming adjacency lists. Edges never expire and late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.friends import PAIR_COLUMNS, canonical_pair
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.friend_files import explode_friends, parse_adjacency
from tallyweave.sources.friend_table import CommonFriendsTable
from tallyweave.sources.text import STATUS_OK
from tallyweave.streaming.runner import (
    RunningStream,
    create_dead_letter_table,
    start,
    state_store,
)


def start_common_friends_stream(
    lines: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> RunningStream:
    """Maintain each pair's common friends in ``table``. Malformed lines go to ``<table>_rejected``."""
    friends_table = CommonFriendsTable(lines.sparkSession, table)
    rejected_table = create_dead_letter_table(lines, f"{table}_rejected", "status")

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        parsed_df = parse_adjacency(batch_df)
        rejected_table.append(
            batch_name, parsed_df.filter(F.col("status") != STATUS_OK)
        )
        friends_table.add(batch_name, explode_friends(parsed_df))

    tables = [friends_table.pairs, friends_table.edges, rejected_table]
    return RunningStream(
        start(lines, write_batch, tables, checkpoint, interval), friends_table.read
    )


def start_mutual_links_stream(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    *,
    state_partitions: int | None = None,
) -> RunningStream:
    """Maintain the pairs who list each other in ``table``. The result has ``first_at`` and ``mutual_at`` per pair.

    The state store holds two timestamps per linked pair: the earliest arrival of the edge in each direction.
    Each batch updates only the pairs it contains, and writes those that have both timestamps.
    """
    schema = "person_a string, person_b string, a_listed_at timestamp_ntz, b_listed_at timestamp_ntz"
    links_table = BatchTable(
        lines.sparkSession, table, schema, merge=_merge_earliest_link_times
    )
    person = F.col("person")
    friend = F.col("friend")
    arrived_at = F.col("arrived_at")
    edges = explode_friends(parse_adjacency(lines), keep=["arrived_at"]).filter(
        person != friend
    )
    link_times = edges.select(
        *canonical_pair(person, friend),
        F.when(person < friend, arrived_at).alias("a_listed_at"),
        F.when(person > friend, arrived_at).alias("b_listed_at"),
    )

    def write_batch(batch_name: str, updates_df: DataFrame) -> None:
        if not links_table.append(batch_name, updates_df.dropna()):
            # The state store commits only if the rows are consumed, so force evaluation of an already written batch.
            updates_df.write.format("noop").mode("append").save()

    def read_result() -> DataFrame:
        time_columns = "a_listed_at", "b_listed_at"
        return links_table.read().select(
            *PAIR_COLUMNS,
            F.least(*time_columns).alias("first_at"),
            F.greatest(*time_columns).alias("mutual_at"),
        )

    with state_store(lines.sparkSession, state_partitions):
        query = start(
            _merge_earliest_link_times(link_times),
            write_batch,
            [links_table],
            checkpoint,
            interval,
            output_mode="update",
        )
    return RunningStream(query, read_result)


def _merge_earliest_link_times(times: DataFrame) -> DataFrame:
    return times.groupBy(*PAIR_COLUMNS).agg(
        *(F.min(name).alias(name) for name in ("a_listed_at", "b_listed_at"))
    )
