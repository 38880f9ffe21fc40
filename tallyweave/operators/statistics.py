"""Single-pass summation of a NumPy statistic over a DataFrame, the basis of most model fitting steps."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic_fn`` to each Arrow batch of ``df`` and sum the resulting arrays of the given ``shape``.

    Each task computes a partial sum and Spark aggregates those, so only the final array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(statistic_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"slot": indices, "value": partial_sum[indices]})

    summed = (
        df.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    total = np.zeros(shape)
    total.flat[indices] = values
    return total
