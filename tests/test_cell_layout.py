"""Tests for wide-column table file pruning, regions and row key migration. All rows are synthetic."""

import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweave.jobs import cells as jobs
from tallyweave.operators import cells, regions
from tallyweave.operators.rekeying import zero_pad_row_key
from tallyweave.session import session_settings
from tallyweave.settings import (
    KEY_FILTER_WORDS,
    ROW_GROUP_BYTES,
    SHUFFLE_TASK_BYTES,
    SMALL_INPUT_BYTES,
)
from tallyweave.sources import cell_log
from tallyweave.sources.cell_table import CellTable
from tallyweave.sources.tables import create_local_df
from tests.support import Stopped, assert_rows, counting_rows, rows_of, stopping_before
from tests.test_cells import delete, make_log_df, put

SPECIAL_CHARS_NAME = "Odd/name, =% [+é]"
N_ROWS = 20_000
SCAN_REQUESTS_SCHEMA = (
    "scan_id bigint, start_key string, stop_key string, col_family string"
)


@pytest.fixture
def table(spark, table_name):
    """Yield an empty table with size thresholds lowered so a few thousand cells get a large-scale file layout."""
    size_conf = {
        ROW_GROUP_BYTES.key: 8000,
        SMALL_INPUT_BYTES.key: 5000,
        SHUFFLE_TASK_BYTES.key: 40_000,
    }
    with session_settings(spark, size_conf):
        cell_table = CellTable(spark, table_name)
        cell_table.create(["Home", SPECIAL_CHARS_NAME])
        yield cell_table


def make_shuffled_puts(spark, seq):
    """Build one put per column family for each of N_ROWS even six-digit row keys, in shuffled order."""
    key_expr = f"lpad(string(id * 7919 % {N_ROWS} * 2), 6, '0') AS row_key"
    base_df = spark.range(N_ROWS).selectExpr(
        "'put' AS op", key_expr, "'q' AS qualifier", f"bigint({seq}) AS seq"
    )
    puts_df = base_df.withColumn("cell_value", F.expr("row_key || '/' || seq"))
    return puts_df.withColumn(
        "col_family", F.explode(F.lit(["Home", SPECIAL_CHARS_NAME]))
    )


def uri_to_path(uri):
    return Path(unquote(urlparse(uri).path))


def get_row_group_key_ranges(files):
    """Yield the min and max row key of each Parquet row group."""
    for footer in (pq.read_metadata(uri_to_path(file)) for file in files):
        key_index = footer.schema.names.index("row_key")
        statistics = (
            footer.row_group(group).column(key_index).statistics
            for group in range(footer.num_row_groups)
        )
        yield from ((stats.min, stats.max) for stats in statistics)


def test_get_reads_one_file_and_one_row_group_per_write(spark, table):
    for seq in (1, 2):
        table.apply(f"batch {seq}", make_shuffled_puts(spark, seq))
    for n_writes in (2, 1):
        files = table.log.rows().inputFiles()
        key_ranges = list(
            get_row_group_key_ranges(file for file in files if "=Home/" not in file)
        )
        assert len(files) >= 8 and len(key_ranges) > 20 * n_writes
        assert sum(low <= "012346" <= high for low, high in key_ranges) == n_writes
        assert (
            len(table.log.rows_with_keys(["012346"], [SPECIAL_CHARS_NAME]).inputFiles())
            == n_writes
        )
        with counting_rows(spark) as row_counts:
            assert_rows(
                table.get("012346", SPECIAL_CHARS_NAME),
                [("012346", SPECIAL_CHARS_NAME, "q", "012346/2", 2)],
            )
        assert 0 < row_counts["read"] < N_ROWS / 10
        table.compact()


def test_bloom_filter_skips_row_group_for_missing_key(spark, table):
    table.apply("batch", make_shuffled_puts(spark, 1))
    missing_key_df = table.log.rows_with_keys(["012345"], ["Home"])
    assert any(
        low < "012345" < high
        for low, high in get_row_group_key_ranges(missing_key_df.inputFiles())
    )
    with counting_rows(spark) as row_counts:
        assert_rows(missing_key_df, [])
    assert row_counts["read"] == 0


def test_small_get_many_and_short_scan_push_down_key_filters(spark, table, monkeypatch):
    table.apply("batch", make_shuffled_puts(spark, 1))
    table.apply(
        "small", make_log_df(spark, delete("000004", 1), put("000005", "r", "new", 2))
    )
    request_rows = [
        ("000002", "Home"),
        ("000004", "Home"),
        ("039998", SPECIAL_CHARS_NAME),
        ("039998", SPECIAL_CHARS_NAME),
        (None, "Home"),
        ("x", "None"),
    ]
    requests_df = create_local_df(
        spark, request_rows, "row_key string, col_family string"
    )
    expected = [
        ("000002", "Home", "q", "000002/1"),
        *[("039998", SPECIAL_CHARS_NAME, "q", "039998/1")] * 2,
    ]
    with counting_rows(spark) as row_counts:
        assert_rows(table.get_many(requests_df), expected)
        assert [row.row_key for row in table.scan("000002", "000008").collect()] == [
            "000002",
            "000005",
            "000006",
        ]
        assert_rows(
            table.cells(SPECIAL_CHARS_NAME, start="039997").select("row_key"),
            [("039998",)],
        )
    assert row_counts["read"] < N_ROWS / 4
    assert_rows(table.get_many(requests_df.limit(0)), [])
    monkeypatch.setattr(cell_log, "MAX_PUSHED_KEYS", 2)
    assert_rows(table.get_many(requests_df), expected)


def test_large_get_many_prunes_files_and_applies_deletes(spark, table):
    table.apply(
        "batch",
        make_shuffled_puts(spark, 1).unionByName(
            make_log_df(spark, delete("000004", 1))
        ),
    )
    keys = [f"{i:06d}" for i in (*range(3000), 39_998)]
    requests_df = create_local_df(
        spark, [(key, "Home") for key in keys], "row_key string, col_family string"
    )

    def matches_requests(file):
        return "Odd" not in file and any(
            low <= key <= high
            for low, high in get_row_group_key_ranges([file])
            for key in keys
        )

    all_files = table.log.rows().inputFiles()
    scanned_files = table.log.rows_for(requests_df).inputFiles()
    assert (
        set(scanned_files) == set(filter(matches_requests, all_files))
        and len(scanned_files) <= len(all_files) / 2
    )
    assert_rows(
        table.get_many(requests_df).select("row_key"),
        [(key,) for key in keys[::2] if key != "000004"],
    )


@pytest.mark.parametrize("n_words, most_extra", [(1, 2 * N_ROWS), (200, N_ROWS / 20)])
def test_prefilters_log_without_shuffle_when_keys_exceed_broadcast_limit(
    spark, hot, n_words, most_extra
):
    log_df = make_shuffled_puts(spark, 1)
    requests_df = log_df.filter("int(row_key) % 40 = 0").select("row_key", "col_family")
    with session_settings(spark, {KEY_FILTER_WORDS.key: n_words}):
        prefiltered_df = cells.prefilter_by_requests(log_df, requests_df)
        assert_rows(
            cells.get(log_df, requests_df),
            [(key, family, "q", f"{key}/1") for key, family in rows_of(requests_df)],
        )
    with counting_rows(spark) as row_counts:
        n_retained = len(rows_of(prefiltered_df))
    assert (
        row_counts["shuffled"] == 0
        and 0 <= n_retained - requests_df.count() <= most_extra
    )


def test_reads_prune_small_writes_by_key_range(spark, table):
    with session_settings(spark, {SMALL_INPUT_BYTES.key: SMALL_INPUT_BYTES.default}):
        for batch_index, keys in enumerate([["", "a"], ["c", "e"], ["\uffff"], ["😀"]]):
            table.put(
                f"batch {batch_index}",
                make_log_df(spark, *(put(key, "q", "v", None) for key in keys)),
            )
        table.put(
            "odd", make_log_df(spark, put("c", "r", "w", None, SPECIAL_CHARS_NAME))
        )
        table.delete_rows("gone", make_log_df(spark, delete("e", None)))
    n_files = {"": 1, "b": 0, "c": 2, "d": 1, "e": 2, "😀": 1}
    assert {
        key: len(table.log.rows_with_keys([key]).inputFiles()) for key in n_files
    } == n_files
    assert len(table.log.rows_between("f", "😀").inputFiles()) == 1
    assert_rows(
        table.get("c").drop("seq"),
        [("c", "Home", "q", "v"), ("c", SPECIAL_CHARS_NAME, "r", "w")],
    )
    assert_rows(table.get("e"), [])
    assert_rows(
        table.cells("Home", "a", "😀").select("row_key"), [("a",), ("c",), ("\uffff",)]
    )


@pytest.mark.parametrize("seed", range(3))
def test_scan_file_pruning_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [f"{i:02d}" for i in range(60)]
    file_ranges = [*zip(keys, keys), *zip(keys, keys[2:])]
    files = [
        (f"{family} {key_range}", family, *key_range)
        for family in ("A", "B", None)
        for key_range in file_ranges
    ]
    scan_ranges = [
        (keys[low], keys[low + rng.randint(-1, 3)])
        for low in rng.choices(range(1, 57), k=12)
    ]
    scan_ranges += [(None, "02"), ("", "01"), ("58", None), ("59", "")]
    scans = [
        (scan_id, *bounds, rng.choice(["A", "B", None]))
        for scan_id, bounds in enumerate(scan_ranges)
    ] * 2

    def overlaps_any_scan(family, first_key, last_key):
        family_ranges = (
            (start, stop)
            for _, start, stop, scan_family in scans
            if None in (family, scan_family) or family == scan_family
        )
        return any(
            (start or "") <= last_key and max(start or "", first_key) < (stop or "~")
            for start, stop in family_ranges
        )

    file_bounds_df = create_local_df(
        spark,
        files,
        "file string, col_family string, first_key string, last_key string",
    )
    expected = [(file,) for file, *metadata in files if overlaps_any_scan(*metadata)]
    assert 0 < len(expected) < len(files)
    assert_rows(
        regions.prune_files_for_scans(
            file_bounds_df,
            create_local_df(spark, scans, SCAN_REQUESTS_SCHEMA),
            ["A", "B"],
        ),
        expected,
    )


def test_scan_many_prunes_files_and_includes_later_writes(spark, table):
    table.apply(
        "batch",
        make_shuffled_puts(spark, 1).unionByName(
            make_log_df(spark, delete("000004", 1))
        ),
    )
    table.put("later", make_log_df(spark, put("000005", "r", "new", None)))
    scan_requests = [
        (1, None, "000006", "Home"),
        (2, "039997", "", None),
        (3, "03", "01", None),
        (4, None, None, "Unknown"),
    ]
    scans_df = create_local_df(spark, scan_requests, SCAN_REQUESTS_SCHEMA)

    def overlaps_any_scan(file):
        return any(
            high >= "039997" or (low < "000006" and "Odd" not in file)
            for low, high in get_row_group_key_ranges([file])
        )

    all_files = table.log.rows().inputFiles()
    scanned_files = table.log.rows_scanned(scans_df, table.families()).inputFiles()
    assert (
        set(scanned_files) == set(filter(overlaps_any_scan, all_files)) < set(all_files)
    )
    expected = [
        *(
            (1, row_no, key, "Home", "q", f"{key}/1")
            for row_no, key in [(1, "000000"), (2, "000002")]
        ),
        (1, 3, "000005", "Home", "r", "new"),
        *(
            (2, 1, "039998", family, "q", "039998/1")
            for family in ("Home", SPECIAL_CHARS_NAME)
        ),
    ]
    assert_rows(table.scan_many(scans_df), expected)
    assert_rows(table.scan_many(scans_df.limit(0)), [])


def test_scan_splits_wide_row_into_ordered_parts_across_tasks(spark, hot):
    widths = {"a": 1, "b": 95, "c": 5, "d": 6}
    cell_keys = [
        (key, family, f"{n:03d}")
        for key, width in widths.items()
        for family in "AB"
        for n in range(width)
    ]
    expected = [(*cell_key, "/".join(cell_key)) for cell_key in cell_keys]
    shuffled = random.Random(1).sample(expected, len(expected))
    input_df = create_local_df(
        spark,
        shuffled,
        "row_key string, col_family string, qualifier string, cell_value string",
    )
    with session_settings(spark, {SHUFFLE_TASK_BYTES.key: 2000}):
        parts = (
            cells.scan_as_maps(input_df, part_cells=10)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    cells_by_part = [
        [
            (key, family, *cell)
            for family, family_cells in maps.items()
            for cell in family_cells.items()
        ]
        for key, maps, _ in parts
    ]
    assert [cell for part in cells_by_part for cell in sorted(part)] == expected
    assert list(map(len, cells_by_part)) == [2, *[10] * 19, 10, 10, 2]
    assert len({task for key, _, task in parts if key == "b"}) > 1


def test_put_raises_on_seq_overflow(spark, table):
    table.apply("batch", make_log_df(spark, put("1", "q", "v", 2**63 - 1)))
    with pytest.raises(ValueError, match="highest possible seq"):
        table.put("newer", make_log_df(spark, put("1", "q", "a", None)))


def test_puts_and_deletes_read_no_rows_after_interrupted_write_and_compaction(
    spark, table, table_name
):
    table.apply("batch", make_shuffled_puts(spark, 70))
    with stopping_before(f"{table_name}/_batches"), pytest.raises(Stopped):
        table.apply("stopped", make_log_df(spark, put("000002", "q", "lost", 900)))
    table.apply("empty", make_log_df(spark))
    table.compact()
    reopened = CellTable(spark, table_name)
    with counting_rows(spark) as row_counts:
        reopened.delete_rows(
            "gone", create_local_df(spark, [("000002",)], "row_key string")
        )
        reopened.put("back", make_log_df(spark, put("000002", "r", "new", None)))
    assert row_counts["read"] == 0
    assert_rows(
        reopened.cells(stop="000003", start="000001"),
        [("000002", "Home", "r", "new", 72)],
    )


def test_put_supersedes_write_with_missing_summary(spark, table):
    table.apply("batch", make_log_df(spark, put("1", "q", "z", 40)))
    (summary_path,) = uri_to_path(table.log.folder.uri).glob("_summaries/*.json")
    summary_path.unlink()
    table.put("newer", make_log_df(spark, put("1", "q", "a", None)))
    assert_rows(table.cells(), [("1", "Home", "q", "a", 41)])


def test_split_persists_regions_and_partitions_files_by_region(
    spark, table, table_name, monkeypatch
):
    monkeypatch.setattr(regions, "FILE_CELLS", 10)
    wide_row_puts = [put("c", f"q{i}", "v", 1) for i in range(35)]
    table.apply(
        "batch",
        make_log_df(
            spark,
            *wide_row_puts,
            *(put(key, "q", "v", 1) for key in "abdefg"),
            delete("g", 1),
        ),
    )
    with stopping_before(f"{table_name}/_batches"), pytest.raises(Stopped):
        table.split(20)
    assert_rows(table.regions(), [])

    table.split(20)
    expected = [
        (0, "a", "b", 2, 2),
        (1, "c", "c", 1, 35),
        (18, "d", "d", 1, 1),
        (19, "e", "f", 2, 2),
    ]
    assert_rows(
        CellTable(spark, table_name).regions(),
        [("Home", *region) for region in expected],
    )
    for _, first_key, last_key, *_ in expected:
        key_ranges = list(
            get_row_group_key_ranges(
                table.log.rows_with_keys([last_key], ["Home"]).inputFiles()
            )
        )
        assert all(
            first_key <= low <= high <= last_key for low, high in key_ranges
        ) and (len(key_ranges) > 1) == (last_key == "c")

    table.apply(
        "later",
        make_log_df(
            spark, put("a", "q", "new", 2), delete("c", 2), put("g", "q", "hidden", 0)
        ),
    )
    assert_rows(table.get("a", "Home"), [("a", "Home", "q", "new", 2)])
    assert [row.row_key for row in table.scan().collect()] == list("abdef")


def test_rekey_merges_colliding_keys_reconciles_cell_counts_and_resumes(
    spark, table, table_name, tmp_path
):
    unchanged_keys = ["7\n", "٧", "", "-7", "1234"]
    colliding_puts = [
        put("7", "q", "a", 5),
        put("07", "q", "b", 4),
        put(" 7 ", "q", "a", 5),
        put("07", "r", "c", 1, SPECIAL_CHARS_NAME),
    ]
    other_puts = [put(key, "q", "v", 1) for key in ("10", "007", *unchanged_keys)]
    table.apply(
        "batch", make_log_df(spark, *colliding_puts, *other_puts, delete("007", 9))
    )
    source_rows = rows_of(table.log.rows())
    target_table = CellTable(spark, f"{table_name}_new")
    with stopping_before("_new/_batches"), pytest.raises(Stopped):
        jobs.rekey_table(table, target_table, zero_pad_row_key(3), tmp_path)
    with pytest.raises(FileExistsError):
        jobs.rekey_table(table, target_table, zero_pad_row_key(3), tmp_path)

    merged = [
        ("007", "Home", "q", "a", 5, "7", 3),
        ("007", SPECIAL_CHARS_NAME, "r", "c", 1, "07", 1),
    ]
    migrated = [
        (new_key, "Home", "q", "v", 1, key, 1)
        for key, new_key in [("10", "010"), *zip(unchanged_keys, unchanged_keys)]
    ]
    assert_rows(
        jobs.rekey_table(
            table, target_table, zero_pad_row_key(3), tmp_path, overwrite=True
        ),
        merged + migrated,
    )
    assert (
        target_table.families() == table.families()
        and rows_of(table.log.rows()) == source_rows
    )
    superseded_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "old_key", "row_key", "cell_value"
    )
    assert_rows(superseded_df, [("07", "007", "b"), (" 7 ", "007", "a")])
    key_map = dict(spark.read.parquet(str(tmp_path / "keys")).collect())
    assert key_map == {
        "7": "007",
        "07": "007",
        " 7 ": "007",
        "10": "010",
        **dict(zip(unchanged_keys, unchanged_keys)),
    }

    table.put("since", make_log_df(spark, put("8", "q", "v", None)))
    with pytest.raises(ValueError, match="do not add up"):
        jobs.rekey_table(
            table, target_table, zero_pad_row_key(3), tmp_path, overwrite=True
        )
    with pytest.raises(ValueError, match="in use"):
        jobs.rekey_table(target_table, table, zero_pad_row_key(3), tmp_path / "back")
