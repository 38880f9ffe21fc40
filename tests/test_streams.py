"""Streams must give the same result regardless of input order, batching, stops and restarts."""

import datetime
import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyweave.operators.students import FAMILIES
from tallyweave.plans import cells_sql, friends_sql, inputs, points_sql, words_sql
from tallyweave.plans import points as point_plans
from tallyweave.sources import batch_table
from tallyweave.streaming import cells, friends, points, words
from tallyweave.streaming.runner import create_dead_letter_table
from tests import brute_force, odd_tables
from tests.support import assert_matches_sql, assert_rows, run_sql, stopping_before


class FileStreamSource:
    """A directory that a stream reads one file per micro-batch, in the order the files were written."""

    def __init__(self, spark, folder, table):
        self.folder = folder
        self.table = table
        self.delivered = 0
        folder.mkdir()
        reader = spark.readStream.schema(inputs.SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(folder))

    def deliver(self, *batches):
        for rows in batches:
            self.delivered += 1
            path = self.folder / f"{self.delivered}.parquet"
            pq.write_table(odd_tables.to_arrow_table(self.table, rows), path)
            os.utime(path, (self.delivered, self.delivered))


def run_with_crash_and_restart(source, rows, start_stream, crash_table):
    """Crash just before the second batch commits to `crash_table`, restart, then restart again with more input."""
    batch_size = len(rows) // 3
    source.deliver(rows[:batch_size], rows[batch_size : 2 * batch_size])
    with stopping_before(f"{crash_table}/_batches", skip=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_stream().finish()
    start_stream().finish()
    source.deliver(rows[2 * batch_size :], [])
    return start_stream().finish()


@pytest.fixture(autouse=True)
def compact_often(monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_TIER", 3)


@pytest.fixture(scope="module")
def tables():
    return odd_tables.generate_tables(seed=1)


@pytest.mark.parametrize("crash_suffix", ["", "_seen"])
def test_word_count(spark, odd_dir, tables, table_name, tmp_path, crash_suffix):
    source = FileStreamSource(spark, tmp_path / "in", "corpus_lines")

    def start_stream():
        return words.start_word_count_stream(
            source.stream, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["corpus_lines"], start_stream, table_name + crash_suffix
    )
    assert_matches_sql(result, odd_dir, words_sql.STREAM_WORD_COUNT)


def test_daily_top_words(spark, odd_dir, tables, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "corpus_lines")
    rules = inputs.load_word_rules(spark, odd_dir)

    def start_stream():
        return words.start_daily_top_words_stream(
            source.stream, rules, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["corpus_lines"], start_stream, table_name
    )
    assert_matches_sql(result, odd_dir, words_sql.STREAM_DAILY_TOP_WORDS)
    dead_letter_sql = """SELECT line_id, if(written_at IS NULL, 'undated', 'late') FROM corpus_lines
              WHERE coalesce(written_at < arrived_at - INTERVAL 1 HOUR, true)"""
    dead_letter_df = create_dead_letter_table(
        source.stream, f"{table_name}_set_aside", "reason"
    ).read()
    assert_rows(
        dead_letter_df.select("line_id", "reason"), run_sql(odd_dir, dead_letter_sql)
    )


def test_common_friends(spark, odd_dir, tables, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "friend_lines")

    def start_stream():
        return friends.start_common_friends_stream(
            source.stream, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["friend_lines"], start_stream, table_name
    )
    assert_matches_sql(
        result.withColumn("friends", F.array_join("friends", ",")),
        odd_dir,
        friends_sql.COMMON_FRIENDS,
    )
    malformed_rows = run_sql(
        odd_dir,
        f"SELECT line_id, status FROM ({friends_sql.READ_ADJACENCY}) WHERE status <> 'ok'",
    )
    rejected_df = create_dead_letter_table(
        source.stream, f"{table_name}_rejected", "status"
    ).read()
    assert_rows(rejected_df.select("line_id", "status"), malformed_rows)


def test_mutual_links(spark, odd_dir, tables, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "friend_lines")

    def start_stream():
        return friends.start_mutual_links_stream(
            source.stream, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["friend_lines"], start_stream, table_name
    )
    assert_matches_sql(result, odd_dir, friends_sql.STREAM_MUTUAL_LINKS)


def test_mutual_links_preserve_state_when_committed_batch_is_replayed(
    spark, table_name, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", "friend_lines")
    timestamps = [datetime.datetime(2025, 3, day) for day in (3, 4, 5, 6)]
    source.deliver(
        *(
            [(0, "f", text, None, timestamp)]
            for text, timestamp in zip(["x, y", "x, z", "a, b", "b, a"], timestamps)
        )
    )
    # Crash during the compaction that runs after the third batch commits.
    with stopping_before("_batches", skip=3), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        friends.start_mutual_links_stream(
            source.stream, table_name, tmp_path / "checkpoint"
        ).finish()
    result = friends.start_mutual_links_stream(
        source.stream, table_name, tmp_path / "checkpoint"
    ).finish()
    assert_rows(result, [("a", "b", timestamps[2], timestamps[3])])


def test_upsert_cells(spark, odd_dir, tables, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "cell_mutations")

    def start_stream():
        return cells.upsert_cells(
            source.stream, FAMILIES, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["cell_mutations"], start_stream, table_name
    )
    assert_matches_sql(result, odd_dir, cells_sql.STREAM_CELLS_UPSERT)


def test_label_points(spark, odd_dir, tables, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "point_lines")
    centers = inputs.load_saved_centers(spark, odd_dir)

    def start_stream():
        return points.label_points(
            source.stream, centers, table_name, tmp_path / "checkpoint"
        )

    result = run_with_crash_and_restart(
        source, tables["point_lines"], start_stream, f"{table_name}_points"
    )
    assert_matches_sql(result, odd_dir, points_sql.STREAM_LABEL_POINTS)
    schema = "line_id bigint, cluster int, squared_distance double"
    points_table = batch_table.BatchTable(spark, f"{table_name}_points", schema)
    assert_matches_sql(points_table.read(), odd_dir, points_sql.KMEANS_LABEL)


def daily_kmeans_by_brute_force(folder):
    centers = point_plans.BUILT_IN_START.tolist()
    points_by_cluster, rows = [[] for _ in centers], []
    dated_points = run_sql(
        folder,
        f"SELECT arrived_at::DATE AS day, x, y FROM ({points_sql.POINTS}) ORDER BY day",
    )
    for day, daily_rows in itertools.groupby(dated_points, key=lambda row: row[0]):
        points_by_cluster = [
            old + new
            for old, new in zip(
                points_by_cluster,
                brute_force.assign_to_centers([row[1:] for row in daily_rows], centers),
            )
        ]
        centers = [
            brute_force.mean(group) if group else center
            for group, center in zip(points_by_cluster, centers)
        ]
        rows += [
            (day, cluster, *centers[cluster], len(group))
            for cluster, group in enumerate(points_by_cluster)
        ]
    return rows


def test_daily_kmeans_on_replayed_table(spark, folder):
    assert_rows(
        point_plans.stream_kmeans(spark, folder), daily_kmeans_by_brute_force(folder)
    )


def test_daily_kmeans_with_days_split_across_batches_and_late_record(
    spark, odd_dir, tables, table_name, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", "point_lines")

    def start_stream():
        return points.start_daily_kmeans_stream(
            source.stream,
            point_plans.BUILT_IN_START,
            table_name,
            tmp_path / "checkpoint",
        )

    late_record = (-1, "f", "1,1", None, datetime.datetime(2025, 3, 3))
    sorted_rows = sorted(tables["point_lines"], key=lambda row: row[-1])
    result = run_with_crash_and_restart(
        source, [*sorted_rows, late_record], start_stream, table_name
    )
    assert_rows(result, daily_kmeans_by_brute_force(odd_dir))
    assert_rows(
        create_dead_letter_table(source.stream, f"{table_name}_late", "reason").read(),
        [(*late_record, "closed_day")],
    )


def test_strict_daily_kmeans_fails_on_late_record(spark, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "point_lines")
    source.deliver(
        *([(day, "f", "1,1", None, datetime.datetime(2025, 3, day))] for day in (4, 3))
    )
    running_stream = points.start_daily_kmeans_stream(
        source.stream, [(0, 0)], table_name, tmp_path / "checkpoint", strict=True
    )
    with pytest.raises(StreamingQueryException, match="arrived after"):
        running_stream.finish()


def test_running_stream_updates_result_after_each_batch(spark, table_name, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "corpus_lines")
    running_stream = words.start_word_count_stream(
        source.stream, table_name, tmp_path / "checkpoint", interval="100 milliseconds"
    )
    try:
        for line_id, expected in [(1, 1), (1, 1), (65, 2)]:
            source.deliver(
                [(line_id, "f", "word", None, datetime.datetime(2025, 3, 3))]
            )
            running_stream.query.processAllAvailable()
            assert_rows(running_stream.read(), [("word", expected)])
    finally:
        running_stream.query.stop()


def test_batch_from_new_checkpoint_is_not_treated_as_duplicate(
    spark, table_name, tmp_path
):
    for line_id in (1, 2):
        source = FileStreamSource(spark, tmp_path / f"in{line_id}", "corpus_lines")
        source.deliver([(line_id, "f", "word", None, datetime.datetime(2025, 3, 3))])
        result = words.start_word_count_stream(
            source.stream, table_name, tmp_path / f"checkpoint{line_id}"
        ).finish()
    assert_rows(result, [("word", 2)])
