"""Wide-column data model: cells, mutations and read operations.

A *cell* consists of ``row_key``, ``col_family``, ``qualifier`` and ``cell_value``. A *mutation* adds ``op`` and
``seq``: a ``put`` sets one cell, and a ``delete`` masks every put to its row with an equal or lower ``seq``. Of the
remaining puts, the one with the highest ``(seq, cell_value)`` is current. A *log* is a set of valid mutations.

The current state is a max aggregation, so it does not depend on the order, duplication or batching of mutations,
and partial aggregation reduces a frequently rewritten row to a few cells before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.key_filter import apply_bloom_filter
from tallyweave.operators.ordering import (
    concat_runs,
    add_row_numbers,
    add_running_sums,
    build_sorted_runs,
)
from tallyweave.operators.sizing import is_small, estimate_shuffle_tasks
from tallyweave.operators.skew import (
    SaltedRows,
    estimate_join_tasks,
    salted_join,
    tiled_join,
)
from tallyweave.workspace import materialize, materialize_and_count

PUT, DELETE = "put", "delete"
CELL = ["row_key", "col_family", "qualifier"]
LOG_SCHEMA = "op string, row_key string, col_family string, qualifier string, cell_value string, seq bigint"

# Long scans are split into pages of this many rows, which are distributed across tasks.
_PAGE_ROWS = 1024

# Default maximum number of cells per part when a scan splits a wide row.
PART_CELLS = 100_000


def rejection_reason(families: Sequence[str]) -> Column:
    """Return the reason a mutation is invalid for a table with these column families, or null if it is valid."""
    op = F.col("op")
    return (
        F.when(op.isNull() | ~op.isin(PUT, DELETE), "unknown_op")
        .when(F.col("row_key").isNull(), "no_row_key")
        .when(op == DELETE, None)
        .when(F.col("col_family").isNull(), "no_family")
        .when(F.col("qualifier").isNull(), "no_qualifier")
        .when(F.col("cell_value").isNull(), "no_value")
        .when(~F.col("col_family").isin(list(families)), "undeclared_family")
    )


def filter_valid_mutations(
    mutations: DataFrame, families: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the mutations with no :func:`rejection_reason`, setting the cell columns of deletes to null."""
    # Use plain predicates so that the filter is pushed down to the Parquet scan.
    has_valid_cell = F.col("col_family").isin(list(families)) & F.expr(
        "qualifier IS NOT NULL AND cell_value IS NOT NULL"
    )
    is_valid = F.col("row_key").isNotNull() & (
        (F.col("op") == DELETE) | ((F.col("op") == PUT) & has_valid_cell)
    )
    cell_exprs = (
        f"if(op = '{PUT}', {name}, NULL) AS {name}"
        for name in ("col_family", "qualifier", "cell_value")
    )
    return mutations.filter(is_valid).selectExpr(
        "op", "row_key", *cell_exprs, "seq", *keep
    )


def puts(log: DataFrame) -> DataFrame:
    return log.filter(F.col("op") == PUT).drop("op")


def deletes(log: DataFrame) -> DataFrame:
    return log.filter(F.col("op") == DELETE).drop(
        "op", "col_family", "qualifier", "cell_value"
    )


def filter_log_to_cells(log: DataFrame, condition: Column) -> DataFrame:
    """Filter a log to the puts of the cells matching ``condition``, plus all deletes."""
    return log.filter(condition | F.col("col_family").isNull())


def version() -> Column:
    """Return the sort key that orders the puts to a cell."""
    return F.struct("seq", "cell_value")


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Keep only the latest put for each cell and the latest delete for each row."""
    latest = log.groupBy("col_family", "row_key", "qualifier", "op").agg(
        F.max(version()).alias("newest")
    )
    return latest.select("op", *CELL, "newest.cell_value", "newest.seq")


def _get_latest_deletes(log: DataFrame) -> DataFrame:
    return deletes(log).groupBy("row_key").agg(F.max("seq").alias("deleted_seq"))


def survives_delete(seq: Column | str, deleted_seq: Column | str) -> Column:
    """Check whether a put is newer than its row's latest delete. A null ``deleted_seq`` means there was no delete."""
    put_col, delete_col = (
        F.col(value) if isinstance(value, str) else value
        for value in (seq, deleted_seq)
    )
    return delete_col.isNull() | (put_col > delete_col)


def exclude_deleted(
    aggregated_puts: DataFrame, log: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Drop the aggregated puts that are masked by a delete in the log. Requires ``row_key`` and ``seq`` columns.

    Hot keys are detected after aggregation, so a row that is only rewritten frequently does not count as skewed.

    If a small set of ``keys`` is given, only those rows are returned. Each has at most one latest delete, so the
    deletes are broadcast, nothing is materialized, and later column filters are still pushed down to the log's files.
    """
    if keys is None:
        puts_df = aggregated_puts if is_small(log) else materialize(aggregated_puts)
        joined = salted_join(puts_df, _get_latest_deletes(log), ["row_key"], "left")
    else:
        key_filter = F.col("row_key").isin(list(keys))
        joined = aggregated_puts.filter(key_filter).join(
            F.broadcast(_get_latest_deletes(log.filter(key_filter))), "row_key", "left"
        )
    return joined.filter(survives_delete("seq", "deleted_seq")).select(
        *aggregated_puts.columns
    )


def get_current_cells(log: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return the current cells with their ``seq``, for all rows or a small set of row ``keys``."""
    latest = puts(log).groupBy(*CELL).agg(F.max(version()).alias("newest"))
    return exclude_deleted(
        latest.select(*CELL, "newest.cell_value", "newest.seq"), log, keys
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Return the smallest equivalent log."""
    return build_compacted_log(get_current_cells(log), log)


def build_compacted_log(retained_cells: DataFrame, log: DataFrame) -> DataFrame:
    """Build a log of puts for the retained cells, plus each row's latest tombstone to mask late-arriving puts."""
    tombstones = _get_latest_deletes(log).select(
        F.lit(DELETE).alias("op"), "row_key", F.col("deleted_seq").alias("seq")
    )
    return retained_cells.select(F.lit(PUT).alias("op"), "*").unionByName(
        tombstones, allowMissingColumns=True
    )


def records_to_puts(
    records: DataFrame, columns: Mapping[str, tuple[str, str]], seq: str
) -> DataFrame:
    """Unpivot records into puts, skipping null fields. ``columns`` maps each field to its family and qualifier."""
    cell_structs = [
        F.struct(
            F.lit(family).alias("col_family"),
            F.lit(qualifier).alias("qualifier"),
            F.col(field).cast("string").alias("cell_value"),
        )
        for field, (family, qualifier) in columns.items()
    ]
    log = records.select(
        F.lit(PUT).alias("op"),
        "row_key",
        F.inline(F.array(*cell_structs)),
        F.col(seq).alias("seq"),
    )
    return log.filter("row_key IS NOT NULL AND cell_value IS NOT NULL")


def is_column(family: str, qualifier: str) -> Column:
    return (F.col("col_family") == family) & (F.col("qualifier") == qualifier)


def cells_to_records(
    cells: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot cells to one row per ``row_key``, with a nullable string per mapped column and ``n_other`` for the rest."""
    values = {
        field: F.when(is_column(*column), F.col("cell_value"))
        for field, column in columns.items()
    }
    fields = [F.max(value).alias(field) for field, value in values.items()]
    return cells.groupBy("row_key").agg(
        *fields, F.count_if(F.coalesce(*values.values()).isNull()).alias("n_other")
    )


def prefilter_by_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter a large log to the requested row keys before it is shuffled. Some false positives may remain."""
    if is_small(log):
        return log
    keys = requests.select(F.col("row_key").cast("string"))
    return (
        log.join(keys, "row_key", "left_semi")
        if is_small(keys)
        else apply_bloom_filter(log, keys, "row_key")
    )


def get(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's ``row_key`` and ``col_family``, adding ``qualifier`` and ``cell_value`` per cell."""
    cells = materialize(
        get_current_cells(prefilter_by_requests(log, requests)).drop("seq")
    )
    results = tiled_join(requests, cells, ["row_key", "col_family"])
    return results.select(*requests.columns, "qualifier", "cell_value")


def scan_ranges(cells: DataFrame, scans: DataFrame) -> DataFrame:
    """Run range scans from ``start_key`` up to ``stop_key``, over one ``col_family`` or all families if it is null.

    A null or empty bound means unbounded. Returns each matching cell with its ``scan_id`` and ``row_no``, the 1-based
    row number within the scan. To avoid a range join, the bounds are sorted together with the row keys, which turns
    each scan into an interval of row numbers, so the cost scales with the size of the result.
    """
    cached_cells = materialize(cells.select(*CELL, "cell_value"))
    # Each cell belongs to two scopes: its own family and all families, represented by an empty array.
    scoped_cells = cached_cells.withColumn(
        "scope", F.explode(F.array(F.array("col_family"), F.array()))
    )
    keys = (
        scoped_cells.select("scope", "row_key")
        .distinct()
        .withColumn("is_key", F.lit(1))
    )
    bounds_expr = "stack(2, coalesce(start_key, ''), true, nullif(stop_key, ''), false) AS (row_key, is_start)"
    bounds = scans.selectExpr(
        "scan_id",
        "array_compact(array(col_family)) AS scope",
        bounds_expr,
        "0 AS is_key",
    )
    sort_order = ["scope", F.asc_nulls_last("row_key"), "is_key", "scan_id"]
    keys_and_bounds = materialize(keys.unionByName(bounds, allowMissingColumns=True))
    numbered = materialize(
        add_running_sums(keys_and_bounds, sort_order, {"number": F.col("is_key")})
    )

    interval_aggs = F.expr("max(if(is_start, number, 0)) AS skipped"), F.expr(
        "max(if(is_start, 0, number)) AS last"
    )
    intervals = (
        numbered.filter("is_key = 0")
        .groupBy("scan_id")
        .agg(*interval_aggs)
        .filter("skipped < last")
    )
    pages = intervals.selectExpr(
        "*", f"explode(sequence(skipped + 1, last, {_PAGE_ROWS})) AS page"
    )
    page_rows_expr = (
        f"explode(sequence(page, least(page + {_PAGE_ROWS - 1}, last))) AS number"
    )
    requested_rows = pages.repartition(
        estimate_join_tasks(cached_cells), "scan_id", "page"
    ).selectExpr("scan_id", "skipped", page_rows_expr)
    row_numbers = numbered.filter("is_key = 1").select("scope", "row_key", "number")
    results = tiled_join(
        requested_rows,
        materialize(salted_join(scoped_cells, row_numbers, ["scope", "row_key"])),
        ["number"],
    )
    return results.selectExpr(
        "scan_id", "number - skipped AS row_no", *CELL, "cell_value"
    )


def get_bounded_ranges(ranges: DataFrame) -> DataFrame:
    """Return ``start_key`` and ``stop_key`` for the ranges where both are set and the start precedes the stop."""
    return ranges.filter("start_key != '' AND start_key < stop_key").select(
        "start_key", "stop_key"
    )


def find_keys_in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each distinct ``row_key`` within any range from :func:`get_bounded_ranges`. Stop keys are exclusive.

    Uses a sweep line: bounds and keys are sorted together, and a key matches if more ranges have started than stopped
    at that point. The cost scales with the number of keys plus ranges, regardless of how much the ranges overlap.
    """
    bounds = get_bounded_ranges(ranges).selectExpr(
        "stack(2, start_key, 1, stop_key, -1) AS (row_key, opens)"
    )
    keys_and_bounds = bounds.union(rows.selectExpr("row_key", "0"))
    deltas = keys_and_bounds.groupBy("row_key").agg(
        F.sum("opens").alias("opens"), F.expr("any(opens = 0) AS is_key")
    )
    open_counts = add_running_sums(
        materialize(deltas), ["row_key"], {"n_open": F.col("opens")}
    )
    return open_counts.filter("is_key AND n_open > 0").select("row_key")


def scan_as_text(cells: DataFrame) -> DataFrame:
    """Return each row's ``row_no`` in key byte order, ``n_cells``, and ``cells`` as ``family:qualifier=value;...``."""
    cell_text = F.concat(
        "col_family", F.lit(":"), "qualifier", F.lit("="), "cell_value"
    )
    runs = build_sorted_runs(
        cells, ["row_key"], ["col_family", "qualifier"], cell_text, ";"
    )
    rows = concat_runs(runs, ["row_key"], ";").toDF("row_key", "cells", "n_cells")
    return add_row_numbers(rows, ["row_key"], "row_no").select(
        "row_key", "row_no", "n_cells", "cells"
    )


def scan_as_maps(cells: DataFrame, part_cells: int = PART_CELLS) -> DataFrame:
    """Return rows in key byte order with ``families``, a nested map from family to qualifier to value.

    A row with more than ``part_cells`` cells is split into parts of that size, so no task has to hold it in full.
    The parts share the row key and are returned consecutively in column order.
    """
    if part_cells < 1:
        raise ValueError(f"part_cells must be at least 1, got {part_cells}")

    def collect_sorted_map(key: str, value: str) -> Column:
        entries = F.collect_list(F.struct(key, value))
        sorted_entries = F.array_sort(
            entries,
            lambda a, b: F.when(a[key] < b[key], -1)
            .when(a[key] > b[key], 1)
            .otherwise(0),
        )
        return F.map_from_entries(sorted_entries)

    parts = _split_wide_rows(cells.select(*CELL, "cell_value"), part_cells)
    part_keys = ["row_key", "part"]
    by_family = parts.repartitionByRange(
        estimate_shuffle_tasks(cells), *part_keys
    ).groupBy(*part_keys, "col_family")
    families = by_family.agg(
        collect_sorted_map("qualifier", "cell_value").alias("columns")
    )
    rows = families.groupBy(*part_keys).agg(
        collect_sorted_map("col_family", "columns").alias("families")
    )
    return rows.sortWithinPartitions(*part_keys).drop("part")


def _split_wide_rows(cells: DataFrame, part_cells: int) -> DataFrame:
    """Add each cell's zero-based ``part`` index within its row. Only the cells of wide rows need to be numbered."""
    cached_cells = materialize(cells)
    row_widths = cached_cells.groupBy("row_key").agg(F.count("*").alias("width"))
    wide_keys, n_wide = materialize_and_count(
        row_widths.filter(F.col("width") > part_cells).drop("width")
    )
    if not n_wide:
        return cached_cells.withColumn("part", F.lit(0))
    salted_cells = SaltedRows(cached_cells, ["row_key"])
    numbered = add_row_numbers(
        salted_cells.join(wide_keys, "left_semi"),
        ["col_family", "qualifier"],
        "place",
        ["row_key"],
    )
    wide_cells = numbered.withColumn(
        "part", F.expr(f"(place - 1) div {part_cells}")
    ).drop("place")
    return wide_cells.unionByName(
        salted_cells.join(wide_keys, "left_anti").withColumn("part", F.lit(0))
    )
