"""Run streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.session import session_settings
from tallyweave.sources.batch_table import BatchTable
from tallyweave.workspace import temporary_steps

# State never expires, so keep it on disk in RocksDB and upload only the changelog after each batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming query. ``read()`` returns its result as of the last completed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result, or raise its exception if it failed."""
        self.query.awaitTermination()
        return self.read()


def create_dead_letter_table(
    stream_df: DataFrame, name: str, reason_column: str
) -> BatchTable:
    """Return a dead-letter table with the stream's columns plus a column for the rejection reason."""
    return BatchTable(
        stream_df.sparkSession,
        name,
        f"{stream_df.schema.toNullable().toDDL()}, {reason_column} string",
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[str, DataFrame], None],
    tables: Sequence[BatchTable],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_name, batch_df)`` for each micro-batch.

    The callback appends to ``tables`` under the batch name, which makes writes idempotent: after a restart,
    Spark replays the incomplete batch with the same rows and name, and tables that already contain it skip it.
    The name includes the checkpoint's query ID, so a new stream into existing tables is not treated as a replay.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps(batch_df.sparkSession):
            write_batch(f"stream-{query_id}-{batch_id}", batch_df)
        for table in tables:
            table.compact_if_fragmented()

    for table in tables:
        table.create()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", str(checkpoint)).start()


@contextmanager
def state_store(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Configure the state store for a query started in this context, and restore the session config on exit.

    Uses RocksDB unless the session already sets a provider. ``partitions`` defaults to the session's shuffle
    partition count and cannot be changed after the query's first run.
    """
    overrides = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    with session_settings(spark, overrides):
        yield
