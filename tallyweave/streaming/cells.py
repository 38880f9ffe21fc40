"""Maintain a wide-column table from a stream of mutations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyweave.sources.cell_table import CellTable
from tallyweave.streaming.runner import RunningStream, start


def upsert_cells(
    mutations: DataFrame,
    families: Sequence[str],
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> RunningStream:
    """Apply incoming puts and row deletes to ``table``, creating it with ``families`` if it does not exist.

    Conflicts are resolved by ``seq`` alone and deletes are retained as tombstones, so late, duplicate and
    out-of-order mutations are safe. Invalid mutations go to ``<table>_rejected``. A column family added while
    the stream is running takes effect in the next batch.
    """
    cell_table = CellTable(mutations.sparkSession, table)
    cell_table.create(families)
    query = start(
        mutations,
        cell_table.apply,
        [cell_table.log, cell_table.rejected],
        checkpoint,
        interval,
    )
    return RunningStream(query, cell_table.cells)
