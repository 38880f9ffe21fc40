"""Helpers for sizing shuffle partitions and input splits."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.session import session_settings
from tallyweave.settings import SHUFFLE_TASK_BYTES, SMALL_INPUT_BYTES

MAX_TASKS = 100_000

# Below MIN_TASK_BYTES, task startup overhead dominates. FULL_TASK_BYTES is Spark's default scan split size.
MIN_TASK_BYTES = 128 << 10
FULL_TASK_BYTES = 128 << 20

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_MERGE_GROUPS = 256

# The size Spark reports for a source with no statistics.
_UNKNOWN_SIZE = 2**63 - 1

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _get_source_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and cached tables that ``df`` reads, without triggering a job."""
    return sum(_get_source_sizes(df))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size is at most ``SMALL_INPUT_BYTES``."""
    return estimate_input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def compute_task_count(size_bytes: int, cores: int) -> int:
    """Return a task count for ``size_bytes`` that uses the available cores without tiny or oversized tasks."""
    return max(
        1, min(cores, size_bytes // MIN_TASK_BYTES), size_bytes // FULL_TASK_BYTES
    )


def estimate_shuffle_tasks(df: DataFrame, growth: float = 1.0) -> int:
    """Estimate the tasks needed to shuffle ``growth`` times the input size of ``df`` while keeping task size bounded.

    If any source has an unknown size, the result is at least the session's shuffle partition count.
    """
    spark = df.sparkSession
    sizes = _get_source_sizes(df)
    known_bytes = int(growth * sum(size for size in sizes if size < _UNKNOWN_SIZE))
    n_tasks = max(
        compute_task_count(known_bytes, spark.sparkContext.defaultParallelism),
        known_bytes // SHUFFLE_TASK_BYTES.get(spark),
    )
    return max(
        min(n_tasks, MAX_TASKS),
        _get_shuffle_partitions(df) if max(sizes) >= _UNKNOWN_SIZE else 1,
    )


def widened(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a group-by or join if ``n_tasks`` exceeds the session's shuffle partitions."""
    return (
        df.repartition(n_tasks, *keys) if n_tasks > _get_shuffle_partitions(df) else df
    )


def scale_shuffle_partitions(
    df: DataFrame, growth: float = 1.0
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to :func:`estimate_shuffle_tasks` if it is currently lower.

    Unlike :func:`widened`, this preserves map-side partial aggregation, which hot keys require.
    """
    n_tasks = estimate_shuffle_tasks(df, growth)
    return session_settings(
        df.sparkSession,
        (
            {_SHUFFLE_PARTITIONS_KEY: n_tasks}
            if n_tasks > _get_shuffle_partitions(df)
            else {}
        ),
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file split size at the target size of a shuffle task."""
    current_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(
        current_split_bytes, max(SHUFFLE_TASK_BYTES.get(spark), _MIN_SPLIT_BYTES)
    )
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes across all cores before expensive per-row work.

    A table that already has enough files or bytes to use half the cores is returned unchanged, so large inputs
    never incur this shuffle.
    """
    size_bytes = estimate_input_bytes(scan)
    n_tasks = compute_task_count(
        size_bytes, scan.sparkSession.sparkContext.defaultParallelism
    )
    if (
        2 * size_bytes >= n_tasks * _MIN_SPLIT_BYTES
        or 2 * len(scan.inputFiles()) >= n_tasks
    ):
        return scan
    return scan.repartition(n_tasks)


def merge_group() -> Column:
    """Return a grouping key for two-stage sketch aggregation, so no single task merges every partition's sketch."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
