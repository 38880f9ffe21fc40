"""Scratch space on shared storage for intermediate results that must survive executor loss.

Each Spark application creates its own directory under ``spark.checkpoint.dir``, which is deleted when the
application exits. Before then, :class:`IterationCheckpoints` deletes its expired checkpoints and
:func:`temporary_steps` deletes the data materialized in its scope. Nothing else is ever deleted.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweave.session import session_settings
from tallyweave.sources.files import Location, TemporaryFolder
from tallyweave.sources.tables import write_table

_folders: dict[str, Location] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[Location | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweave-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folders:
            parent = Location(spark, get_shared_folder(spark))
            _folders[app_id] = TemporaryFolder(parent, "tallyweave_")
        return _folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this application's scratch directory."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_table_name(spark: SparkSession, prefix: str) -> str:
    """Return a unique table name in a database located in this application's scratch directory."""
    folder = _get_application_folder(spark)
    database = folder.name
    with _lock:
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {{path}}", path=f"{folder}/tables"
            )
            atexit.register(_drop_database, spark, database)
    return f"{database}.{prefix}_{uuid.uuid4().hex[:12]}"


def _drop_database(spark: SparkSession, database: str) -> None:
    if SparkContext._active_spark_context is spark.sparkContext:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and return a DataFrame that reads the written files.

    This truncates lineage and survives executor loss. Unlike an RDD checkpoint, the output is compressed,
    supports column pruning, and has accurate size statistics, which Spark uses to choose a join strategy.
    """
    folder = _scoped_folder.get() or _get_application_folder(rows.sparkSession)
    return write_table(rows, f"{folder}/step-{uuid.uuid4().hex[:12]}")


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count without running an extra Spark job."""
    return _store_and_count(materialize, rows)


def _store_and_count(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = write_fn(rows.observe(observation, F.count("*").alias("n")))
    return materialized_df, observation.get["n"]


class IterationCheckpoints:
    """Checkpoints of an iterative job, written as in :func:`materialize`. Only the latest ``keep`` are retained.

    Storage therefore does not grow with the number of iterations. A checkpoint is deleted only after the next
    one is fully written, so the job can always recover from executor loss.
    """

    def __init__(self, keep: int = 1):
        if keep < 1:
            raise ValueError(f"keep must be at least 1, got {keep}")
        self._keep = keep
        self._block = _scoped_folder.get()
        self._folders: list[TemporaryFolder] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint and read it back. DataFrames backed by expired checkpoints must not be reused."""
        folder = TemporaryFolder(
            self._block or _get_application_folder(rows.sparkSession), "generation-"
        )
        materialized_df = write_table(rows, str(folder / "rows"))
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return materialized_df

    def store_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return the row count."""
        return _store_and_count(self.store, rows)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the current thread materialized in this context.

    Results needed afterwards must be written to a table, or through an :class:`IterationCheckpoints` created
    before entering the context.
    """
    folder = TemporaryFolder(_get_application_folder(spark), "block-")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as the write completes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk, and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
