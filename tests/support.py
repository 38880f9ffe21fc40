"""Helpers shared by the tests."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyweave import settings
from tallyweave.sources.files import Location

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Thresholds low enough for a few dozen rows to exercise the hot-key and hub code paths.
LOW_THRESHOLD_CONF = {
    settings.HOT_KEY_ROWS.key: 7,
    settings.TILE_ROWS.key: 4,
    settings.HUB_IN_DEGREE.key: 9,
    settings.SMALL_INPUT_BYTES.key: -1,
    settings.INLINE_STOP_WORDS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = df.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, tolerating float error from summation order."""
    actual_rows = rows_of(df)
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or (
            len(row) == len(other) and all(map(_is_close, row, other))
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _is_close(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the column names, types and rows that DuckDB returns for ``sql`` on the same tables."""
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SQL_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, types)
        ), f"{df.dtypes} != {result.columns} {types}"
        assert_rows(df, result.fetchall())


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in file name order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows that jobs in the block ``read`` from files, ``shuffled`` and ``wrote``. Counts are set on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            counts.update(
                read=attempt.inputRecords(),
                shuffled=attempt.shuffleWriteRecords(),
                wrote=attempt.outputRecords(),
            )


def run_sql(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before(file_name_part: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash just before writing a marker or model file whose path contains ``file_name_part``."""
    original_write_text = Location.write_text
    remaining_skips = iter(range(skip))

    def write_or_crash(location: Location, *args, **kwargs) -> None:
        if file_name_part in str(location) and next(remaining_skips, None) is None:
            raise Stopped(str(location))
        original_write_text(location, *args, **kwargs)

    with mock.patch.object(Location, "write_text", write_or_crash):
        yield
