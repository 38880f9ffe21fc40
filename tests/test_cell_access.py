"""Tests that row, history and range operations on a wide-column table read only what they need. All data is synthetic."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tallyweave.jobs import cells as jobs
from tallyweave.session import session_settings
from tallyweave.settings import ROW_GROUP_BYTES, SHUFFLE_TASK_BYTES, SMALL_INPUT_BYTES
from tallyweave.sources import batch_table
from tallyweave.sources.cell_table import CellTable, VersionedCellTable
from tallyweave.sources.tables import create_local_df
from tests.support import Stopped, assert_rows, counting_rows, stopping_before
from tests.test_cell_layout import N_ROWS, SPECIAL_CHARS_NAME, make_shuffled_puts
from tests.test_cells import delete, make_log_df, put

GET_REQUESTS_SCHEMA = (
    "get_id bigint, row_key string, col_family string, asked_at timestamp_ntz"
)


@pytest.fixture
def create(spark, table_name):
    """Yield a factory for empty tables, with thresholds lowered so thousands of cells are laid out like billions."""

    def create_table(table_cls=CellTable):
        table = table_cls(spark, table_name)
        table.create(["Home", SPECIAL_CHARS_NAME])
        return table

    size_conf = {
        ROW_GROUP_BYTES.key: 8000,
        SMALL_INPUT_BYTES.key: 5000,
        SHUFFLE_TASK_BYTES.key: 40_000,
    }
    with session_settings(spark, size_conf):
        yield create_table


def day(day_of_month):
    return datetime.datetime(2025, 3, day_of_month)


def with_arrival_time(mutations_df, day_of_month):
    return mutations_df.withColumn(
        "arrived_at", F.lit(str(day(day_of_month))).cast("timestamp_ntz")
    )


def test_wide_row_column_lookup_skips_other_columns_and_writes_nothing(spark, create):
    cell_exprs = (
        "'put' AS op",
        "'wide' AS row_key",
        "'Home' AS col_family",
        "lpad(string(id), 6, '0') AS qualifier",
    )
    table = create()
    wide_row_df = spark.range(N_ROWS).selectExpr(
        *cell_exprs, "string(id) AS cell_value", "id AS seq"
    )
    table.apply(
        "batch",
        wide_row_df.unionByName(
            make_log_df(spark, delete("wide", 100), delete("other", N_ROWS))
        ),
    )
    with counting_rows(spark) as row_counts:
        actual_df = table.get("wide", "Home").filter(
            "qualifier IN ('000100', '000101')"
        )
        assert_rows(actual_df, [("wide", "Home", "000101", "101", 101)])
    assert 0 < row_counts["read"] < N_ROWS / 10 and row_counts["wrote"] == 0
    assert table.get("wide").count() == N_ROWS - 101


def test_history_and_as_of_lookups_read_only_matching_files(spark, create):
    table = create(VersionedCellTable)
    table.apply("first", with_arrival_time(make_shuffled_puts(spark, 1), 2))
    table.apply("second", with_arrival_time(make_shuffled_puts(spark, 3), 6))
    table.apply("late", with_arrival_time(make_log_df(spark, delete("000004", 2)), 4))
    valid_requests = [
        (get_id, "000004", "Home", day(get_id)) for get_id in range(1, 8)
    ] + [(8, "000002", SPECIAL_CHARS_NAME, day(5))]
    requests_df = create_local_df(
        spark,
        [
            *valid_requests,
            (9, None, "Home", day(7)),
            (10, "000002", SPECIAL_CHARS_NAME, None),
        ],
        GET_REQUESTS_SCHEMA,
    )
    expected = [
        (get_id, "q", f"000004/{seq}", seq)
        for get_id, seq in [(2, 1), (3, 1), (6, 3), (7, 3)]
    ]
    with counting_rows(spark) as row_counts:
        assert_rows(
            table.history("000002", SPECIAL_CHARS_NAME).select("seq", "stored_at"),
            [(1, day(2)), (3, day(6))],
        )
        assert_rows(
            table.history("000004").select("col_family", "seq"),
            [("Home", 3), (SPECIAL_CHARS_NAME, 3)],
        )
        assert_rows(table.get_as_of(requests_df), [*expected, (8, "q", "000002/1", 1)])
    assert row_counts["read"] < N_ROWS / 2


def test_range_delete_reads_only_its_range_and_is_idempotent(spark, create, table_name):
    table = create()
    table.apply("batch", make_shuffled_puts(spark, 1))
    with stopping_before(f"{table_name}/_batches"), pytest.raises(Stopped):
        table.delete_between("range", "000004", "000010")
    assert table.get("000004").count() == 2
    with counting_rows(spark) as row_counts:
        assert table.delete_between("range", "000004", "000010")
    assert (
        0 < row_counts["read"] < N_ROWS / 10 and table.log.rows_of("range").count() == 3
    )

    table.put("again", make_log_df(spark, put("000006", "q", "new", None)))
    assert not table.delete_between("range", "000004", "000010")
    assert table.delete_between("nothing there", "x", None)
    remaining_rows = [("000000/1",), ("000002/1",), ("new",), ("000010/1",)]
    assert_rows(table.cells("Home", stop="000012").select("cell_value"), remaining_rows)
    with pytest.raises(ValueError, match="start or a stop"):
        table.delete_between("everything", "", None)


def test_overlapping_ranges_delete_each_row_once_and_incomplete_ranges_are_ignored(
    spark, create
):
    rng, table = random.Random(1), create()
    table.apply("batch", make_shuffled_puts(spark, 1))
    endpoints = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(5000)] + [
        (1500, 1502),
        (1502, 1505),
    ]
    ranges = [
        (f"{start:06d}", f"{stop:06d}")
        for start, stop in [*endpoints, (1600, 1600), (1700, 1650)]
    ]
    incomplete_ranges = [(None, None), ("", "9"), (None, "9"), ("0", ""), ("0", None)]
    ranges_df = create_local_df(
        spark, ranges + incomplete_ranges, "start_key string, stop_key string"
    )
    with counting_rows(spark) as row_counts:
        assert table.delete_ranges("ranges", ranges_df) and not table.delete_ranges(
            "ranges", ranges_df
        )
    deleted_keys = {
        key for start, stop in endpoints for key in range(start, stop) if key % 2 == 0
    }
    assert_rows(
        table.log.rows_of("ranges").select("row_key"),
        [(f"{key:06d}",) for key in deleted_keys],
    )
    assert table.cells().count() == 2 * (N_ROWS - len(deleted_keys))
    assert (
        row_counts["shuffled"] < sum(len(range(*bounds, 2)) for bounds in endpoints) / 5
    )


def test_rejected_table_skips_valid_batches_and_compacts_invalid_ones(
    spark, create, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_TIER", 3)
    table = create()
    table.apply("clean", make_log_df(spark, put("1", "q", "x", 1)))
    assert table.rejected.is_new()
    jobs.apply_batches(
        table,
        [
            (f"bad {seq}", make_log_df(spark, put("1", "q", None, seq)))
            for seq in range(3)
        ],
    )
    assert table.rejected.recent_batches() == []
    assert_rows(
        table.rejected.read().select("seq", "reason"),
        [(seq, "no_value") for seq in range(3)],
    )
