"""Tests for the command-line interface. All input data is synthetic."""

import datetime
import json
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyweave import cli
from tallyweave.plans.catalog import all_queries
from tests import odd_tables
from tests.support import assert_rows, read_output_lines, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_puts(path, *puts):
    arrived_at = datetime.datetime(2025, 3, 3)
    rows = [(seq, "put", *put, None, arrived_at) for seq, put in enumerate(puts)]
    pq.write_table(odd_tables.to_arrow_table("cell_mutations", rows), path)
    return path


def test_word_commands(run, tmp_path, capsys):
    text_path = write_lines(tmp_path / "text", ["Red red blue"])
    assert run("word-count", text_path, tmp_path / "counts") == 0
    assert run("word-count", text_path, tmp_path / "counts") == 1
    assert "already exists" in capsys.readouterr().err
    assert run("word-count", tmp_path / "missing", tmp_path / "nothing") == 1

    extra_counts_path = write_lines(tmp_path / "more", ["red\t4"])
    assert (
        run(
            "merge-counts",
            tmp_path / "counts",
            extra_counts_path,
            tmp_path / "merged",
            "--rejected",
            tmp_path / "bad",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "merged") == ["Red\t1", "blue\t1", "red\t5"]
    assert run("top-words", text_path, tmp_path / "top", "--keep-case", "-k", 1) == 0
    assert read_output_lines(tmp_path / "top") == ["1\tRed times: 1"]


def test_friend_commands(spark, run, tmp_path):
    first_path = write_lines(tmp_path / "one", ["a, x"])
    second_path = write_lines(tmp_path / "two", ["b, x"])
    assert (
        run(
            "common-friends",
            first_path,
            second_path,
            tmp_path / "lists",
            tmp_path / "out",
            "--strict",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["[a,b]\t[x]"]
    assert run("friend-pairs", tmp_path / "lists", tmp_path / "pairs") == 0
    assert_rows(spark.read.parquet(str(tmp_path / "pairs")), [("a", "b", "x")])


def test_clustering_commands(run, tmp_path):
    points_path = write_lines(tmp_path / "points", ["0,0", "9,9"])
    snapshot_path = tmp_path / "first" / "Data0"
    assert (
        run(
            "kmeans",
            points_path,
            tmp_path / "first",
            "--times",
            0,
            "-k",
            2,
            "--start=8,8,-1,-1",
        )
        == 0
    )
    assert (
        run(
            "kmeans-continue",
            points_path,
            tmp_path / "second",
            "--snapshot",
            snapshot_path,
            "--saved-iteration",
            19,
        )
        == 0
    )
    assert (
        run("label-points", points_path, tmp_path / "third", "--centers", snapshot_path)
        == 0
    )
    for output in ("first", "second", "third"):
        assert sorted(read_output_lines(tmp_path / output / "FinalRank")) == [
            "0\t9,9",
            "1\t0,0",
        ]
    assert run("kmeans", points_path, tmp_path / "fourth", "-k", 2) == 1


def test_label_points_quarantines_malformed_lines(spark, run, tmp_path):
    points_path = write_lines(tmp_path / "points", ["1,1", "x,y"])
    centers_path = write_lines(tmp_path / "centers", ["0,0\t"])
    assert (
        run(
            "label-points",
            points_path,
            tmp_path / "strict",
            "--centers",
            centers_path,
            "--strict",
        )
        == 1
    )
    assert (
        run("label-points", points_path, tmp_path / "out", "--centers", centers_path)
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "Rejected")).drop("file_path"),
        [("x,y", "bad_number")],
    )


def test_output_paths_support_glob_characters(run, tmp_path):
    text_path = write_lines(tmp_path / "text", ["1, 234", "2, 234"])
    output_dir = tmp_path / "run [1] {a}*"
    assert run("word-count", text_path, output_dir / "counts") == 0
    assert (
        run(
            "common-friends",
            text_path,
            output_dir / "lists",
            output_dir / "shared",
            "--strict",
        )
        == 0
    )
    assert run("kmeans", text_path, output_dir / "clusters", "--times", 0) == 0
    assert read_output_lines(output_dir / "shared") == ["[1,2]\t[234]"]


def test_table_commands(spark, run, table_name, tmp_path):
    puts_path = write_puts(
        tmp_path / "puts.parquet",
        ("1", "Home", "Province", "North"),
        ("1", "Contact", "Phone", "0"),
    )
    assert run("table-create", table_name, "Home") == 0
    assert run("table-add-family", table_name, "Contact") == 0
    assert run("table-apply", table_name, puts_path, "--batch", "first") == 0
    assert run("table-compact", table_name) == 0
    assert run("table-scan", table_name, tmp_path / "scan") == 0
    families = {"Contact": {"Phone": "0"}, "Home": {"Province": "North"}}
    assert [json.loads(line) for line in read_output_lines(tmp_path / "scan")] == [
        {"row_key": "1", "families": families}
    ]
    assert run("table-scan", table_name, tmp_path / "cells", "--by-cell") == 0
    assert [
        json.loads(line)["cell_value"] for line in read_output_lines(tmp_path / "cells")
    ] == ["0", "North"]

    spark.sql("SELECT '1' AS row_key, 'Home' AS col_family").write.parquet(
        str(tmp_path / "requests")
    )
    assert (
        run("table-get", table_name, tmp_path / "requests", tmp_path / "answers") == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "answers")),
        [("1", "Home", "Province", "North")],
    )

    assert run("table-split", table_name, "--regions", 2) == 0
    assert (
        run(
            "table-rekey",
            table_name,
            f"{table_name}_wide",
            tmp_path / "migration",
            "--width",
            3,
        )
        == 0
    )
    assert (
        run(
            "table-scan",
            f"{table_name}_wide",
            tmp_path / "part",
            "--start",
            "001",
            "--stop",
            "002",
        )
        == 0
    )
    assert [json.loads(line) for line in read_output_lines(tmp_path / "part")] == [
        {"row_key": "001", "families": families}
    ]
    assert [
        run("table-drop", table_name, *flags) for flags in ([], [], ["--if-exists"])
    ] == [0, 1, 0]


def test_put_delete_and_range_commands(spark, run, table_name, tmp_path):
    puts_path = write_puts(
        tmp_path / "both.parquet",
        ("1", "Home", "Province", "North"),
        ("2", "Home", "Province", "South"),
    )
    deletes_path = write_puts(
        tmp_path / "first.parquet", ("1", "Home", "Province", "North")
    )
    scans_sql = (
        "SELECT 9L AS scan_id, '1' AS start_key, '' AS stop_key, 'Home' AS col_family"
    )
    spark.sql(scans_sql).write.parquet(str(tmp_path / "scans"))
    assert run("table-create", table_name, "Home") == 0
    assert run("table-put", table_name, puts_path, "--batch", "values") == 0
    assert run("table-delete", table_name, deletes_path, "--batch", "gone") == 0
    assert run("table-put", table_name, puts_path, "--batch", "values") == 0
    assert (
        run("table-scan-ranges", table_name, tmp_path / "scans", tmp_path / "found")
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "found")),
        [(9, 1, "2", "Home", "Province", "South")],
    )


def test_query_command(spark, run, odd_dir, tmp_path):
    assert run("query", "friend_degrees", odd_dir, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__.replace('``', '`')} |" in query_docs


def test_table_persists_across_processes_until_dropped(
    spark, run, table_name, tmp_path, capsys
):
    warehouse = Path(urlparse(spark.catalog.getDatabase("default").locationUri).path)

    def run_in_subprocess(*args):
        session_args = [
            "--master",
            "local[1]",
            "--conf",
            f"spark.sql.warehouse.dir={warehouse}",
        ]
        command = [sys.executable, "-m", "tallyweave", *session_args, *map(str, args)]
        return subprocess.run(
            command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
        ).returncode

    puts_path = write_puts(
        tmp_path / "puts.parquet",
        ("1", "Home", "Province", "North"),
        ("1", "Other", "q", "v"),
    )
    assert run_in_subprocess("table-create", table_name, "Home") == 0
    assert (
        run_in_subprocess("table-apply", table_name, puts_path, "--batch", "first") == 0
    )
    assert run("table-scan", table_name, tmp_path / "scan") == 0
    assert read_output_lines(tmp_path / "scan") == [
        '{"row_key":"1","families":{"Home":{"Province":"North"}}}'
    ]

    assert [run("table-drop", table_name) for _ in range(2)] == [0, 1]
    assert f"{warehouse / table_name} any more" in capsys.readouterr().out
    assert (
        run("table-create", table_name, "Other")
        == run("table-apply", table_name, puts_path, "--batch", "first")
        == 0
    )
    assert run_in_subprocess("table-scan", table_name, tmp_path / "again") == 0
    assert read_output_lines(tmp_path / "again") == [
        '{"row_key":"1","families":{"Other":{"q":"v"}}}'
    ]

    unrelated_file = Path(
        write_lines(
            warehouse / f"{table_name}_foreign" / "file", ["not a table of cells"]
        )
    )
    assert run("table-drop", f"{table_name}_foreign") == 1 and list(
        unrelated_file.parent.iterdir()
    ) == [unrelated_file]
