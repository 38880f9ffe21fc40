"""Tests for skew handling, ordering, batch tables and scratch space."""

import itertools
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyweave import settings, workspace
from tallyweave.operators import ordering, skew
from tallyweave.operators.pairing import Pairs
from tallyweave.operators.words import sum_counts
from tallyweave.session import session_settings
from tallyweave.sources import batch_table
from tallyweave.sources.batch_table import BatchTable
from tallyweave.sources.files import Location
from tallyweave.sources.tables import create_local_df
from tests.support import (
    Stopped,
    assert_rows,
    get_executed_plan,
    rows_of,
    stopping_before,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 16,
}


def make_skewed_df(spark, n_rows):
    """Build a ``key``, ``id`` DataFrame where key 0 has a third of the rows and one of the 100 keys is null."""
    return spark.range(n_rows).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 100), 1) AS key", "id"
    )


def max_partition_fraction(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, hot, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(80).selectExpr("id % 50 AS key", "id AS value")
    assert_rows(
        skew.salted_join(df, lookup_df, ["key"], how),
        rows_of(df.join(lookup_df, "key", how)),
    )


def test_keys_beyond_hot_key_limit_are_still_joined(spark, hot, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    left_df = make_skewed_df(spark, 1200)
    right_df = make_skewed_df(spark, 300).toDF("key", "other")
    assert_rows(
        skew.tiled_join(left_df, right_df, ["key"]),
        rows_of(left_df.join(right_df, "key")),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, hot):
    with session_settings(spark, {**NO_COALESCE_CONF, settings.HOT_KEY_ROWS.key: 1000}):
        df = make_skewed_df(spark, 90_000)
        lookup_df = spark.range(100).toDF("key")
        assert max_partition_fraction(df.join(lookup_df, "key")) > 0.33
        assert max_partition_fraction(skew.salted_join(df, lookup_df, ["key"])) < 0.15


def test_cached_salted_rows_are_not_shuffled_again(spark, hot):
    with skew.SaltedRows(make_skewed_df(spark, 600), ["key"]) as salted_rows:
        assert (
            get_executed_plan(salted_rows.join(spark.range(100).toDF("key"))).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )


def test_tiled_join_spreads_hot_key_matches_across_partitions(spark):
    with session_settings(spark, {settings.TILE_ROWS.key: 50}):
        df = make_skewed_df(spark, 3000)
        assert (
            max_partition_fraction(
                skew.tiled_join(df, df.toDF("key", "other"), ["key"])
            )
            < 0.1
        )


def test_tiling_spreads_unmatched_hot_key_across_partitions(spark):
    with session_settings(
        spark,
        {
            **NO_COALESCE_CONF,
            settings.TILE_ROWS.key: 50,
            settings.SMALL_INPUT_BYTES.key: 0,
        },
    ):
        tiled_df, _, _ = skew._partition_into_tiles(
            make_skewed_df(spark, 30_000), spark.range(2, 100).toDF("key"), ["key"]
        )
        assert max_partition_fraction(tiled_df) < 0.15


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_sequential_scan(spark, hot, keys):
    df = make_skewed_df(spark, 300).withColumn(
        "value", F.expr("if(id % 7 < 3, NULL, id * 37 % 101)")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sums_df = ordering.add_running_sums(
            df, [F.desc("id")], {"place": F.lit(1), "total": F.col("id")}, keys
        )
        actual_df = ordering.add_running_maxima(
            sums_df, [F.desc("id")], {"peak": F.col("value")}, keys
        )

    expected, state = [], {}
    for key, row_id, value in sorted(rows_of(df), key=lambda row: -row[1]):
        row_number, total, running_max = state.get(key if keys else 0, (0, 0, None))
        running_max = max(
            (candidate for candidate in (running_max, value) if candidate is not None),
            default=None,
        )
        state[key if keys else 0] = row_number + 1, total + row_id, running_max
        expected.append(
            (key, row_id, value, row_number + 1, total + row_id, running_max)
        )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("k", [0, 2, 1001])
def test_top_k_per_group(spark, k):
    df = make_skewed_df(spark, 3300).dropna()
    groups = itertools.groupby(rows_of(df), key=lambda row: row[0])
    expected = [
        (*row, rank)
        for _, group in groups
        for rank, row in enumerate(group, 1)
        if rank <= k
    ]
    assert_rows(ordering.top_k(df, ["id"], k, ["key"]), expected)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    _, pre_shuffle_plan = get_executed_plan(
        ordering.top_k(make_skewed_df(spark, 100), ["id"], 3, ["key"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_tiled_join_splits_hot_keys_beyond_broadcast_limit(spark, hot, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(120).selectExpr("id % 4 AS key", "id")
    joined_df = skew.tiled_join(df, df.toDF("key", "other"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("key").agg(
        F.count_distinct("id", "other"), F.count("*"), F.count_distinct("task") > 1
    )
    assert_rows(key_stats_df, [(key, 900, 900, True) for key in range(4)])


@pytest.mark.parametrize("tile_rows", [4, 500])
def test_pairs_are_unique_and_sampled_uniformly(spark, tile_rows):
    df = spark.range(90).selectExpr("if(id < 40, -1, id % 10) AS key", "id")
    expected = [
        (key, a, b)
        for (key, a), (other_key, b) in itertools.combinations(rows_of(df), 2)
        if key == other_key
    ]
    with session_settings(spark, {settings.TILE_ROWS.key: tile_rows}):
        pairs = Pairs(df, "key", F.col("id"))
    assert_rows(pairs.all(), expected)
    sample = rows_of(pairs.sample(400))
    assert pairs.count == len(expected) and set(sample) <= set(expected)
    assert sum(key == -1 for key, _, _ in sample) == pytest.approx(
        400 * 780 / 880, rel=0.1
    )


def test_sampled_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(1000).selectExpr("format_string('%03d', id) AS value")
    partitioned_df = ordering.range_partition_by_sample(
        df, "value", [f"{i:03}" for i in range(0, 1000, 10)], 5
    )
    partition_stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("value"), F.count("*")
    )
    assert_rows(
        partition_stats_df,
        [(partition_id, f"{200 * partition_id:03}", 200) for partition_id in range(5)],
    )


def make_counts_table(spark, name):
    return BatchTable(spark, name, "word string, n bigint", merge=sum_counts)


def test_failed_write_is_not_visible(spark, table_name):
    table = make_counts_table(spark, table_name)
    table.create()
    with pytest.raises(Exception, match="boom"):
        table.append(
            "batch",
            spark.range(9).selectExpr(
                "'a' AS word", "if(id = 8, raise_error('boom'), 1) AS n"
            ),
        )
    assert table.is_new() and not table.has_batch("batch") and table.read().count() == 0
    assert table.append("batch", spark.range(9).selectExpr("'a' AS word", "1 AS n"))
    assert_rows(table.read(), [("a", 9)])


def test_compaction_preserves_batch_names(spark, table_name):
    table = make_counts_table(spark, table_name)
    batch_df = create_local_df(spark, [("a", 1)], "word string, n bigint")
    batch_names = ["b", "a", "2025-03-03 10:00/odd.name"]
    table.create()
    for batch_name in batch_names:
        table.append(batch_name, batch_df)
    table.compact()
    assert (
        all(map(table.has_batch, batch_names))
        and not table.has_batch("c")
        and not table.append("a", batch_df)
    )
    assert_rows(table.rows(), [("a", 3)])


def test_compaction_merges_only_newest_batches(spark, table_name, monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_TIER", 2)
    table = make_counts_table(spark, table_name)
    batch_df = create_local_df(spark, [("a", 1)], "word string, n bigint")
    table.create()
    for batch_number in range(1, 8):
        table.append(str(batch_number), batch_df)
        pre_compaction_df = table.read()
        table.compact_if_fragmented()
        assert_rows(pre_compaction_df, [("a", batch_number)])
    assert_rows(table.rows(), [("a", 4), ("a", 2), ("a", 1)])


def test_truncated_or_reassigned_commit_marker_is_ignored(spark, table_name):
    table = make_counts_table(spark, table_name)
    batch_df = create_local_df(spark, [("a", 1)], "word string, n bigint")
    table.create()
    table.append("first", batch_df)
    with stopping_before("_batches"), pytest.raises(Stopped) as exc_info:
        table.append("stopped", batch_df)
    Location(spark, str(exc_info.value)).write_text('[["00')

    reopened = make_counts_table(spark, table_name)
    assert reopened.append("other", batch_df) and reopened.append("stopped", batch_df)
    assert_rows(reopened.read(), [("a", 3)])


def test_append_and_read_do_not_list_directories(spark, table_name):
    table = make_counts_table(spark, table_name)
    batch_df = create_local_df(spark, [("a", 1)], "word string, n bigint")
    table.create()
    with mock.patch.object(Location, "names", side_effect=AssertionError):
        for batch_name in "abca":
            table.append(batch_name, batch_df)
            table.compact_if_fragmented()
        assert_rows(table.read(), [("a", 3)])
    assert make_counts_table(spark, table_name).recent_batches() == ["a", "b", "c"]


def test_stale_read_fails_instead_of_dropping_rows(spark, table_name):
    table = make_counts_table(spark, table_name)
    table.create()
    table.append("batch", create_local_df(spark, [("a", 1)], "word string, n bigint"))
    stale_df = table.read()
    table.compact()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_drop_rejects_unrelated_table(spark, table_name):
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="other kind of table"):
        make_counts_table(spark, table_name).drop()
    assert spark.table(table_name).count() == 1


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        make_counts_table(spark, "x; DROP TABLE y")


def test_scratch_files_are_written_to_shared_folder(spark):
    shared_folder = Location(spark, workspace.get_shared_folder(spark))
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder.holds(Location(spark, file))


def test_cluster_requires_configured_shared_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
