"""History queries on a wide-column table: cell versions, change detection and point-in-time reads."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.cells import (
    CELL,
    deletes,
    prefilter_by_requests,
    build_compacted_log,
    exclude_deleted,
    survives_delete,
    puts,
    version,
)
from tallyweave.operators.ordering import add_running_maxima, top_k
from tallyweave.operators.skew import salted_join, tiled_join
from tallyweave.workspace import materialize


def get_latest_versions(log: DataFrame, k: int = 3) -> DataFrame:
    """Return each cell's ``k`` latest distinct versions, ranked by ``version``, with the cell's ``n_versions``."""
    versions = materialize(
        exclude_deleted(puts(log).select(*CELL, "cell_value", "seq").distinct(), log)
    )
    latest = top_k(versions, [F.desc("seq"), F.desc("cell_value")], k, CELL)
    counts = versions.groupBy(*CELL).agg(F.count("*").alias("n_versions"))
    return latest.join(counts, CELL).selectExpr(
        *CELL, "cell_value", "int(rank) AS version", "seq", "n_versions"
    )


@dataclass(frozen=True)
class RetentionPolicy:
    """A column family's retention limits: maximum ``versions`` per cell and TTL in ``days``. None means no limit."""

    versions: int | None = 1
    days: int | None = None

    def __post_init__(self):
        if (self.versions is not None and self.versions < 1) or (self.days or 0) < 0:
            raise ValueError(
                f"expected at least one version and no negative days, got {self}"
            )


def get_visible_versions(
    log: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct undeleted versions with their earliest ``stored_at``, for all rows or a few ``keys``."""
    versions = (
        puts(log)
        .groupBy(*CELL, "cell_value", "seq")
        .agg(F.min("stored_at").alias("stored_at"))
    )
    return exclude_deleted(versions, log, keys)


def compact_versions(log: DataFrame) -> DataFrame:
    """Return the smallest log that gives the same :func:`get_visible_versions` result."""
    return build_compacted_log(get_visible_versions(log), log)


def expire(
    log: DataFrame, today: datetime.date, policies: Mapping[str, RetentionPolicy]
) -> DataFrame:
    """Compact the log to each cell's latest versions, dropping those past their family's TTL as of midnight."""
    versions = materialize(get_visible_versions(log))

    def apply_retention(family: str, policy: RetentionPolicy) -> DataFrame:
        retained = versions.filter(F.col("col_family") == family)
        if policy.versions is not None:
            retained = top_k(
                retained, [F.desc("seq"), F.desc("cell_value")], policy.versions, CELL
            ).drop("rank")
        if policy.days is not None:
            retained = retained.filter(
                F.to_date("stored_at") >= today - datetime.timedelta(policy.days)
            )
        return retained

    return build_compacted_log(
        reduce(DataFrame.union, map(apply_retention, policies, policies.values())), log
    )


def find_write_conflicts(log: DataFrame) -> DataFrame:
    """Find writes that share a ``seq`` and are therefore resolved by a tie-break.

    Returns one row per cell and ``seq`` that has conflicting values (``n_values``) or a put tied with a delete of
    its row (``beside_delete``). ``winning_value`` is the highest value, or null if the delete wins.
    """
    values = puts(log).select(*CELL, "seq", "cell_value").distinct()
    put_stats = values.groupBy(*CELL, "seq").agg(
        F.count("*").alias("n_values"), F.max("cell_value").alias("highest")
    )
    tied_deletes = (
        deletes(log).select("row_key", "seq").distinct().withColumn("tied", F.lit(True))
    )
    resolved = salted_join(
        put_stats, tied_deletes, ["row_key", "seq"], "left", like=log
    ).selectExpr(
        *CELL,
        "seq",
        "n_values",
        "tied IS NOT NULL AS beside_delete",
        "if(tied, NULL, highest) AS winning_value",
    )
    return resolved.filter("n_values > 1 OR beside_delete")


def compare_snapshots(log: DataFrame, is_old: Column) -> DataFrame:
    """Return each cell's ``old_value`` from the ``is_old`` mutations and its ``new_value`` from the full log.

    A value is null if the cell is absent from that snapshot. ``rewritten`` is true if the new mutations include a
    put to the cell. Both snapshots are computed in one aggregation.
    """

    def build_snapshot_aggs(value: Column, name: str) -> list[Column]:
        return [
            F.max(F.when(is_old, value)).alias(f"old_{name}"),
            F.max(value).alias(f"new_{name}"),
        ]

    def get_visible_value(snapshot: str) -> Column:
        put = F.col(f"{snapshot}_put")
        return F.when(
            survives_delete(put["seq"], f"{snapshot}_delete"), put["cell_value"]
        ).alias(f"{snapshot}_value")

    rewritten = F.bool_or(~is_old).alias("rewritten")
    latest_puts = (
        puts(log).groupBy(*CELL).agg(*build_snapshot_aggs(version(), "put"), rewritten)
    )
    latest_deletes = (
        deletes(log)
        .groupBy("row_key")
        .agg(*build_snapshot_aggs(F.col("seq"), "delete"))
    )
    joined = salted_join(latest_puts, latest_deletes, ["row_key"], "left", like=log)
    return joined.select(
        *CELL, get_visible_value("old"), get_visible_value("new"), "rewritten"
    )


def _classify_differences(
    df: DataFrame,
    output_col: str,
    old_only_label: str,
    new_only_label: str,
    changed_label: str,
) -> DataFrame:
    old, new = F.col("old_value"), F.col("new_value")
    diff_type = (
        F.when(new.isNull(), old_only_label)
        .when(old.isNull(), new_only_label)
        .otherwise(changed_label)
    )
    return df.filter(~old.eqNullSafe(new)).select(
        *CELL, old, new, diff_type.alias(output_col)
    )


def changes(log: DataFrame, is_old: Column) -> DataFrame:
    """Return cells changed since the old snapshot, with ``change`` as ``inserted``, ``updated`` or ``deleted``."""
    return _classify_differences(
        compare_snapshots(log, is_old), "change", "deleted", "inserted", "updated"
    )


def classify_put_outcomes(old_log: DataFrame, new_log: DataFrame) -> DataFrame:
    """Label each current cell with the ``outcome`` of the new log: ``kept``, ``inserted`` or ``overwritten``."""
    outcome = (
        F.when(~F.col("rewritten"), "kept")
        .when(F.col("old_value").isNull(), "inserted")
        .otherwise("overwritten")
    )
    log = old_log.withColumn("is_old", F.lit(True)).unionByName(
        new_log.withColumn("is_old", F.lit(False))
    )
    current = compare_snapshots(log, F.col("is_old")).filter(
        F.col("new_value").isNotNull()
    )
    return current.select(
        *CELL, F.col("new_value").alias("cell_value"), outcome.alias("outcome")
    )


def reconcile(imported: DataFrame, live: DataFrame) -> DataFrame:
    """Return mismatches between imported and live cells, with ``record_value``, ``table_value`` and ``status``."""
    old = imported.select(*CELL, F.col("cell_value").alias("old_value"))
    new = live.select(*CELL, F.col("cell_value").alias("new_value"))
    mismatches = _classify_differences(
        old.join(new, CELL, "full"), "status", "only_record", "only_table", "different"
    )
    return mismatches.withColumnsRenamed(
        {"old_value": "record_value", "new_value": "table_value"}
    )


def get_as_of(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's row and column family as of ``asked_at``, using the log's ``arrived_at``.

    Joining requests to mutations would be quadratic for a hot row with frequent reads and writes.
    Instead, requests are merged into the timeline of each requested cell and resolved with a running maximum.
    Returns ``get_id``, ``qualifier``, ``cell_value`` and ``seq``.
    """
    log = prefilter_by_requests(log, requests)
    lookups = requests.select("get_id", "row_key", "col_family", "asked_at").dropna()
    lookups = materialize(
        _add_max_as_of(lookups, deletes(log), ["row_key"], F.col("seq"), "deleted_seq")
    )

    first_puts = materialize(
        puts(log).groupBy(*CELL).agg(F.min("arrived_at").alias("first_put_at"))
    )
    candidates = tiled_join(lookups, first_puts, ["row_key", "col_family"])
    cell_lookups = candidates.filter(F.col("first_put_at") <= F.col("asked_at")).drop(
        "first_put_at"
    )
    results = _add_max_as_of(cell_lookups, puts(log), CELL, version(), "put")
    return results.filter(survives_delete("put.seq", "deleted_seq")).select(
        "get_id", "qualifier", "put.cell_value", "put.seq"
    )


def _add_max_as_of(
    requests: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add to each request the maximum ``value`` of the events with the same key that arrived by ``asked_at``."""
    event_maxima = events.groupBy(*keys, F.col("arrived_at").alias("asked_at")).agg(
        F.max(value).alias("_value")
    )
    timeline = requests.unionByName(event_maxima, allowMissingColumns=True)
    # Events have a null get_id, so they sort before requests with the same timestamp.
    with_running_max = add_running_maxima(
        timeline, ["asked_at", "get_id"], {output_col: F.col("_value")}, keys
    )
    return with_running_max.filter(F.col("get_id").isNotNull()).drop("_value")
