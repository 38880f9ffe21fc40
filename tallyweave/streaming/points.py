"""Cluster assignment and incremental k-means over a stream of ``x,y`` lines."""

import datetime
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.kmeans import ClusterTotals, cluster_totals
from tallyweave.operators.nearest import label
from tallyweave.sources import point_files
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.tables import create_local_df
from tallyweave.sources.text import STATUS_OK
from tallyweave.streaming.runner import RunningStream, create_dead_letter_table, start
from tallyweave.workspace import cached

_SUM_COLUMNS = ["n", "cost", "sum_x", "sum_y"]
_DAILY_SUMS_SCHEMA = (
    "day date, cluster int, n bigint, cost double, sum_x double, sum_y double"
)
_DAILY_MODEL_SCHEMA = f"{_DAILY_SUMS_SCHEMA}, center_x double, center_y double"
_LABELLED_SCHEMA = "line_id bigint, line_text string, day date, x double, y double, cluster int, squared_distance double"


def label_points(
    lines: DataFrame,
    centers: np.ndarray,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> RunningStream:
    """Assign incoming points to the nearest fixed center, and track each cluster's daily size, mean and cost.

    Each point is written to ``<table>_points`` exactly once. Malformed lines go to ``<table>_rejected`` and
    daily sums to ``table``. A point's day comes from ``written_at``, falling back to ``arrived_at``, no matter
    how late it arrives.
    """
    spark = lines.sparkSession
    sums_table = BatchTable(spark, table, _DAILY_SUMS_SCHEMA, merge=_merge_daily_sums)
    points_table = BatchTable(spark, f"{table}_points", _LABELLED_SCHEMA)
    rejected_table = create_dead_letter_table(lines, f"{table}_rejected", "status")

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        rejected_table.append(
            batch_name,
            point_files.parse_points(batch_df).filter(F.col("status") != STATUS_OK),
        )
        points = point_files.points(batch_df).withColumn(
            "day", F.to_date(F.coalesce("written_at", "arrived_at"))
        )
        points_table.append(batch_name, label(points, centers))
        point_stats = points_table.rows_of(batch_name).selectExpr(
            "day", "cluster", "1", "squared_distance", "x", "y"
        )
        sums_table.append(
            batch_name, _merge_daily_sums(point_stats.toDF(*sums_table.columns))
        )

    def read_result() -> DataFrame:
        return sums_table.read().selectExpr(
            "day", "cluster", "n", "sum_x / n AS mean_x", "sum_y / n AS mean_y", "cost"
        )

    return RunningStream(
        start(
            lines,
            write_batch,
            [sums_table, points_table, rejected_table],
            checkpoint,
            interval,
        ),
        read_result,
    )


def _merge_daily_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("day", "cluster").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


@dataclass(frozen=True)
class _DayEnd:
    """End-of-day model state: cumulative cluster totals and the centers computed from them."""

    day: datetime.date
    totals: ClusterTotals
    centers: np.ndarray

    def plus(self, day: datetime.date, batch_totals: ClusterTotals) -> "_DayEnd":
        totals = self.totals + batch_totals
        return _DayEnd(day, totals, totals.move(self.centers).centers)

    def rows(self) -> list[tuple]:
        stats = np.column_stack(
            [self.totals.costs, self.totals.sums, self.centers]
        ).tolist()
        return [
            (self.day, cluster, n, *stats[cluster])
            for cluster, n in enumerate(self.totals.sizes.tolist())
        ]


def start_daily_kmeans_stream(
    lines: DataFrame,
    initial_centers: np.ndarray,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    strict: bool = False,
) -> RunningStream:
    """Update centers once per arrival day without reprocessing old points, and store each day's model in ``table``.

    Each day's points are assigned to the nearest center as of the start of that day. Each center then becomes
    the mean of all points ever assigned to it. A day may span several batches, and a batch may span several
    days. Days must arrive in order: points for a finalized day go to ``<table>_late``, or fail the stream if
    ``strict`` is set.
    """
    spark = lines.sparkSession
    centers = np.asarray(initial_centers, dtype=float)
    initial_state = _DayEnd(
        datetime.date.min,
        ClusterTotals.from_table(np.zeros((len(centers), len(_SUM_COLUMNS)))),
        centers,
    )
    model_table = BatchTable(
        spark, table, _DAILY_MODEL_SCHEMA, merge=_get_latest_daily_models
    )
    late_table = create_dead_letter_table(lines, f"{table}_late", "reason")

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        if model_table.has_batch(batch_name):
            return
        previous, current = [
            initial_state,
            initial_state,
            *_get_last_two_day_states(model_table, len(centers)),
        ][-2:]
        points = point_files.points(batch_df).withColumn("day", F.to_date("arrived_at"))
        model_rows = []
        # Sort by day before caching so each day's scan can skip the cached blocks of other days.
        with cached(
            points.select("day", "x", "y").sortWithinPartitions("day")
        ) as coordinates:
            batch_days = sorted(
                row.day for row in coordinates.select("day").distinct().collect()
            )
            if batch_days and batch_days[0] < current.day:
                if strict:
                    raise ValueError(
                        f"points of {batch_days[0]} arrived after those of {current.day}"
                    )
                late_table.append(
                    batch_name,
                    points.filter(F.col("day") < current.day).withColumn(
                        "reason", F.lit("closed_day")
                    ),
                )
            for day in (day for day in batch_days if day >= current.day):
                if day > current.day:
                    previous = current
                (batch_totals,) = cluster_totals(
                    coordinates.filter(F.col("day") == day), [previous.centers]
                )
                current = current.plus(day, batch_totals)
                model_rows += current.rows()
        model_table.append(
            batch_name,
            create_local_df(spark, model_rows, _DAILY_MODEL_SCHEMA).coalesce(1),
        )

    def read_result() -> DataFrame:
        return model_table.read().select("day", "cluster", "center_x", "center_y", "n")

    return RunningStream(
        start(lines, write_batch, [model_table, late_table], checkpoint, interval),
        read_result,
    )


def _get_latest_daily_models(models: DataFrame) -> DataFrame:
    # A day is written once per batch it spans. Cluster sizes never decrease, so the largest is the latest.
    latest = F.max(F.struct(*_SUM_COLUMNS, "center_x", "center_y")).alias("latest")
    return (
        models.groupBy("day", "cluster")
        .agg(latest)
        .select("day", "cluster", "latest.*")
    )


def _get_last_two_day_states(model_table: BatchTable, k: int) -> list[_DayEnd]:
    rows = sorted(model_table.read().orderBy(F.desc("day")).limit(2 * k).collect())
    states = []
    for offset in range(0, len(rows), k):
        stats = np.array([row[2:] for row in rows[offset : offset + k]])
        states.append(
            _DayEnd(
                rows[offset].day, ClusterTotals.from_table(stats[:, :-2]), stats[:, -2:]
            )
        )
    return states
