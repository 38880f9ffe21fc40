"""Tests for persisted wide-column tables. All student records are synthetic."""

import datetime
import itertools
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.jobs import cells as jobs
from tallyweave.operators import cell_history, cell_reports, cells, students
from tallyweave.operators.cell_history import RetentionPolicy
from tallyweave.plans import cells as plans
from tallyweave.plans import cells_sql, inputs
from tallyweave.session import session_settings
from tallyweave.sources import replay
from tallyweave.sources.cell_table import CellTable, VersionedCellTable
from tallyweave.sources.tables import create_local_df
from tallyweave.streaming.cells import upsert_cells
from tests import brute_force
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    run_sql,
    get_executed_plan,
    rows_of,
    stopping_before,
)


def put(key, qualifier, value, seq, family="Home"):
    return "put", key, family, qualifier, value, seq


def delete(key, seq):
    return "delete", key, None, None, None, seq


def make_log_df(spark, *mutations):
    return create_local_df(spark, mutations, cells.LOG_SCHEMA)


@pytest.fixture
def table(spark, table_name):
    cell_table = CellTable(spark, table_name)
    assert cell_table.create(["Home", "Odd/name, =%"])
    return cell_table


_KEYS = st.sampled_from(["1", "01", ""])
_SEQS = st.integers(-2, 3)
_MUTATIONS = st.builds(
    put, _KEYS, st.sampled_from("qQ"), st.sampled_from(["", "a", "é"]), _SEQS
) | st.builds(delete, _KEYS, _SEQS)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(_MUTATIONS, min_size=5, max_size=25), st.lists(_MUTATIONS, max_size=10))
def test_compacted_log_with_late_mutations_matches_replay(spark, earlier, later):
    log_df = cells.compact_log(make_log_df(spark, *earlier)).unionByName(
        make_log_df(spark, *later)
    )
    assert_rows(
        cells.get_current_cells(log_df), brute_force.replay_cells(earlier + later)
    )


def test_create_is_noop_for_existing_table(spark, table, table_name):
    assert not CellTable(spark, table_name).create(["Other"])
    assert table.families() == ["Home", "Odd/name, =%"]


@pytest.mark.parametrize("files_written", [0, 1])
@pytest.mark.parametrize("as_stream", [False, True])
def test_interrupted_create_recovers_without_data_loss(
    spark, odd_dir, table_name, tmp_path, files_written, as_stream
):
    table = CellTable(spark, table_name)
    mutations_df = inputs.table(spark, odd_dir, "cell_mutations")
    with stopping_before(table_name, skip=files_written), pytest.raises(Stopped):
        table.create(students.FAMILIES)
    with pytest.raises(LookupError):
        table.apply("too early", mutations_df)

    with stopping_before("_families"):
        if as_stream:
            upsert_cells(
                replay.as_stream(mutations_df, 1),
                students.FAMILIES,
                table_name,
                tmp_path,
            ).finish()
        else:
            assert table.create(students.FAMILIES) and table.apply("all", mutations_df)
    assert_matches_sql(table.cells(), odd_dir, cells_sql.CELLS_APPLY_LOG)


def test_add_family_rejects_duplicate(table):
    table.add_family("home")
    with pytest.raises(ValueError, match="already declared"):
        table.add_family("home")


def test_invalid_mutations_are_quarantined_with_a_reason(spark, table):
    reasons = {
        ("PUT", "1", "Home", "q", "v", 1): "unknown_op",
        (None, "1", "Home", "q", "v", 1): "unknown_op",
        delete(None, 1): "no_row_key",
        put("1", "q", "v", 1, None): "no_family",
        put("1", None, "v", 1): "no_qualifier",
        put("1", "q", None, 1): "no_value",
        put("1", "q", "v", 1, "home"): "undeclared_family",
    }
    table.apply(
        "batch",
        make_log_df(spark, *reasons, put("2", "q", "", 1), delete("unknown", 1)),
    )
    assert_rows(
        table.rejected.read(),
        [(*mutation, reason) for mutation, reason in reasons.items()],
    )
    assert_rows(table.cells(), [("2", "Home", "q", "", 1)])


def test_writes_without_seq_apply_in_call_order(spark, table):
    table.apply(
        "numbered",
        make_log_df(
            spark,
            put("1", "q", "z", 900),
            put("2", "q", "z", 900),
            put("3", "q", "a", -9),
        ),
    )
    table.put("newer", make_log_df(spark, put("1", "q", "a", None)))
    table.delete_rows(
        "gone",
        create_local_df(
            spark, [("2",), ("2",), ("unknown",), (None,)], "row_key string"
        ),
    )
    assert_rows(table.get("2", "Home"), [])
    table.put("back", make_log_df(spark, put("2", "r", "b", None)))
    table.load(
        "baseline",
        make_log_df(spark, put("3", "q", "z", None), put("4", "q", "z", None)),
    )
    current_df = table.cells("Home").select("row_key", "qualifier", "cell_value")
    assert_rows(
        current_df, [("1", "q", "a"), ("2", "r", "b"), ("3", "q", "a"), ("4", "q", "z")]
    )


def test_get_prunes_family_partitions_and_pushes_down_row_key(spark, table):
    table.apply(
        "batch",
        make_log_df(
            spark, put("1", "q", "a", 1), put("1", "q", "b", 1, "Odd/name, =%")
        ),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(table.get("1", "Home"))
    assert (
        "EqualTo(row_key,1)" in plan
        and "= Home" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert_rows(table.get("1", "Odd/name, =%").select("cell_value"), [("b",)])


def test_scan_returns_nested_maps_in_byte_order(spark, table):
    table.apply(
        "batch",
        make_log_df(
            spark,
            *(
                put(key, qualifier, key, 1)
                for key in ("2", "10", "1")
                for qualifier in "ba"
            ),
        ),
    )
    assert table.scan().collect() == [
        (key, {"Home": {"a": key, "b": key}}) for key in ("1", "10", "2")
    ]


def test_apply_batches_resumes_after_interruption(spark, table, table_name):
    batches = [
        ("one", make_log_df(spark, delete("1", 5), put("2", "q", None, 1))),
        ("two", make_log_df(spark, put("1", "q", "x", 6))),
    ]
    with stopping_before(f"{table_name}/_batches", skip=1), pytest.raises(Stopped):
        jobs.apply_batches(table, batches)
    assert_rows(table.cells(), [])
    assert jobs.apply_batches(CellTable(spark, table_name), batches) == ["two"]
    assert_rows(table.cells(), [("1", "Home", "q", "x", 6)])
    assert table.rejected.read().count() == 1


def test_compaction_frees_space_and_recovers_from_interruption(spark, table):
    special_family = "Odd/name, =%"
    history = [
        put("1", "q", "old", 1, special_family),
        put("1", "q", "new", 2, special_family),
        put("2", "q", "x", 1),
        delete("2", 3),
    ]
    table.apply("batch", make_log_df(spark, *history), keep_history=True)
    with stopping_before("_batches"), pytest.raises(Stopped):
        table.compact()
    assert_rows(table.log.rows(), history)

    table.compact()
    assert_rows(table.log.rows(), [history[1], history[3]])
    assert (
        len(
            {
                file.parent.parent
                for file in Path(urlparse(table.log.folder.uri).path).rglob("*.parquet")
            }
        )
        == 1
    )
    assert not table.apply("batch", make_log_df(spark, *history))


def test_drop_removes_files_and_families(spark, table):
    table.apply("batch", make_log_df(spark, put("1", "q", "x", 1)))
    folders = [table.log.folder, table.rejected.folder]
    assert table.drop()
    assert not any(folder.exists() for folder in folders)
    with pytest.raises(LookupError):
        table.cells()
    assert table.create(["New"]) and table.families() == ["New"] and table.log.is_new()


def test_import_students_is_idempotent(spark, odd_dir, table_name, tmp_path):
    table = CellTable(spark, table_name)
    records_df = inputs.table(spark, odd_dir, "student_records")
    initial_cells = rows_of(jobs.import_students(table, records_df, tmp_path))
    home_cells = [cell for cell in initial_cells if cell[1] == "Home"]
    assert_rows(spark.read.parquet(str(tmp_path / "homes")), home_cells)
    scanned_keys = pq.read_table(sorted((tmp_path / "scan").glob("part-*")))[
        "row_key"
    ].to_pylist()
    assert len(scanned_keys) > len(home_cells) and scanned_keys == sorted(scanned_keys)
    assert_rows(
        jobs.import_students(table, records_df, tmp_path, overwrite=True), initial_cells
    )
    assert table.log.rows().count() == len(initial_cells)


def test_expire_applies_version_limit_before_ttl_and_recovers_from_interruption(
    spark, table_name
):
    def make_timestamped_log_df(*mutations):
        rows = [
            (*mutation, datetime.datetime(2025, 3, day)) for mutation, day in mutations
        ]
        return create_local_df(
            spark, rows, f"{cells.LOG_SCHEMA}, arrived_at timestamp_ntz"
        )

    table = VersionedCellTable(spark, table_name)
    today = datetime.date(2025, 3, 20)
    policies = {"Home": RetentionPolicy(2, 10)}
    table.create(["Home", "Other"])
    home_mutations = [
        (put("1", "q", "third", 1), 19),
        (put("1", "q", "just kept", 2), 10),
        (put("1", "q", "too old", 3), 9),
    ]
    other_mutations = [
        (put("1", "q", "older", 1, "Other"), 1),
        (put("1", "q", "newer", 2, "Other"), 1),
        (delete("2", 5), 1),
    ]
    table.apply(
        "first",
        make_timestamped_log_df(
            *home_mutations, *other_mutations, (home_mutations[2][0], 19)
        ),
    )
    with stopping_before("_batches"), pytest.raises(Stopped):
        table.expire(today, policies)
    assert table.versions().count() == 5

    table.expire(today, policies)
    table.apply("late", make_timestamped_log_df((put("2", "q", "deleted", 4), 19)))
    table.expire(today, policies)
    assert_rows(
        table.log.rows().select("cell_value"), [("just kept",), ("newer",), (None,)]
    )


def test_range_scans_span_pages_and_number_only_matching_rows(spark, monkeypatch):
    monkeypatch.setattr(cells, "_PAGE_ROWS", 2)
    log_df = make_log_df(
        spark,
        *(put(key, "q", "v", 1) for key in ("1", "10", "2", "3")),
        put("11", "q", "v", 1, "Other"),
    )
    scan_requests = [
        (0, "", None, "Home"),
        (1, "10", "2", None),
        (2, "3", "1", None),
        (3, None, None, ""),
    ]
    result_df = cells.scan_ranges(
        log_df, create_local_df(spark, scan_requests, inputs.SCHEMAS["cell_scans"])
    )
    expected = [
        (0, 1, "1"),
        (0, 2, "10"),
        (0, 3, "2"),
        (0, 4, "3"),
        (1, 1, "10"),
        (1, 2, "11"),
    ]
    assert_rows(result_df.select("scan_id", "row_no", "row_key"), expected)


def test_write_conflicts_match_hand_computed_result(spark):
    conflicting_puts = [
        put("1", "q", "a", 5),
        put("1", "q", "b", 5),
        put("1", "q", "c", 6),
    ]
    retried_puts = [put("2", "q", "a", 5)] * 2
    log_df = make_log_df(
        spark,
        *conflicting_puts,
        *retried_puts,
        put("3", "q", "a", 7),
        delete("3", 7),
        delete("2", 6),
    )
    expected = [
        ("1", "Home", "q", 5, 2, False, "b"),
        ("3", "Home", "q", 7, 1, True, None),
    ]
    assert_rows(cell_history.find_write_conflicts(log_df), expected)


def test_hot_rows_match_hand_computed_result(spark):
    # 16 operations on 4 rows give a mean of 4. Row 2 equals the mean but does not exceed it.
    log_df = make_log_df(
        spark, *(put(key, "q", "v", 1) for key in "11111122223"), delete("1", 2)
    )
    requests_df = create_local_df(spark, zip([*"1114", None]), "row_key string")
    assert_rows(
        cell_reports.find_hot_rows(log_df, requests_df, factor=1),
        [("1", 7, 3, 10 / 16)],
    )


def test_cluster_labels_are_written_back(spark, odd_dir, table_name):
    table = CellTable(spark, table_name)
    records_df = inputs.table(spark, odd_dir, "student_records")
    jobs.load_students(
        table, records_df, students.INITIAL_FAMILIES, students.INITIAL_COURSES
    )
    labelled_rows = rows_of(jobs.cluster_students(table, plans.SCORE_PROFILES, 2))
    assert labelled_rows
    expected = [
        (row[0], "Description", "Cluster", str(row[-1])) for row in labelled_rows
    ]
    assert_rows(table.cells("Description").drop("seq"), expected)


def test_row_key_splits_partition_writes_evenly(spark, folder):
    keys = [
        key
        for (key,) in run_sql(folder, f"SELECT row_key FROM ({cells_sql.VALID_PUTS})")
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3000}
    ):
        splits = rows_of(plans.approx_row_key_splits(spark, folder))
    assert [split_no for split_no, _ in splits] == list(range(1, 16))
    assert all(a[1] <= b[1] for a, b in itertools.pairwise(splits))
    for split_no, split_key in splits:
        assert sum(key < split_key for key in keys) <= (split_no / 16 + 0.002) * len(
            keys
        )
        assert sum(key <= split_key for key in keys) >= (split_no / 16 - 0.002) * len(
            keys
        )


def test_row_key_splits_handle_single_write_and_empty_log(spark):
    single_put_df = make_log_df(spark, put("only", "q", "v", 1))
    assert_rows(
        cell_reports.compute_row_key_splits(single_put_df, ranges=3),
        [(1, "only"), (2, "only")],
    )
    assert_rows(cell_reports.compute_row_key_splits(make_log_df(spark)), [])
