"""Schemas and loaders for the input tables in a data directory."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators import cells, students
from tallyweave.operators.sizing import repartition_small_scan
from tallyweave.operators.words import WordRules
from tallyweave.sources import friend_files, point_files
from tallyweave.sources.text import MalformedInputError, filter_valid
from tallyweave.sources.word_files import MAX_PATTERNS, parse_count_lines

_TIMESTAMP_FIELDS = "written_at timestamp_ntz, arrived_at timestamp_ntz"
_LINE_FIELDS = "line_id bigint, file_path string, line_text string"

SCHEMAS = {
    "corpus_lines": f"{_LINE_FIELDS}, {_TIMESTAMP_FIELDS}",
    "stop_entries": "line_no bigint, stop_word string",
    "skip_patterns": "line_no bigint, regex_text string",
    "count_lines": _LINE_FIELDS,
    "friend_lines": f"{_LINE_FIELDS}, {_TIMESTAMP_FIELDS}",
    "friend_removals": "line_id bigint, person string, friend string, arrived_at timestamp_ntz",
    "point_lines": f"{_LINE_FIELDS}, {_TIMESTAMP_FIELDS}",
    "center_lines": "line_no bigint, line_text string",
    "kmeans_runs": "run_id bigint, times int, k int, start_centers string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "student_records": (
        "record_id bigint, row_key string, full_name string, height string, chinese string, math string, "
        "physics string, province string, english string, email string"
    ),
    "cell_mutations": (
        f"seq bigint, op string, row_key string, col_family string, qualifier string, cell_value string, {_TIMESTAMP_FIELDS}"
    ),
    "cell_gets": "get_id bigint, row_key string, col_family string, asked_at timestamp_ntz",
    "cell_scans": "scan_id bigint, start_key string, stop_key string, col_family string",
}

# Start dates (Mondays) of the dataset's third and last weeks, used as cutoffs in before/after queries.
THIRD_WEEK_START = "2025-03-17"
LAST_WEEK_START = "2025-03-24"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def start_of_day(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def arrived_before(day: str) -> Column:
    return F.col("arrived_at") < start_of_day(day)


def _collect_config_values(
    config_df: DataFrame, value_col: Column | str, limit: int
) -> list:
    """Collect a config table's values in ``line_no`` order, raising if it has more than ``limit`` rows."""
    rows = (
        config_df.select("line_no", value_col)
        .orderBy("line_no")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise MalformedInputError(f"expected a list of at most {limit} lines")
    return [value for _, value in rows]


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(table(spark, data_dir, "corpus_lines"))


def load_word_rules(spark: SparkSession, data_dir: str) -> WordRules:
    return WordRules(
        table(spark, data_dir, "stop_entries").select(F.col("stop_word").alias("word"))
    )


def skip_patterns(spark: SparkSession, data_dir: str) -> list[str]:
    return _collect_config_values(
        table(spark, data_dir, "skip_patterns"), "regex_text", MAX_PATTERNS
    )


def load_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(
        parse_count_lines(table(spark, data_dir, "count_lines"))
    ).select("word", "n")


def load_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one (``person``, ``friend``, ``arrived_at``) row per friend on each valid line."""
    parsed = friend_files.parse_adjacency(table(spark, data_dir, "friend_lines"))
    return friend_files.explode_friends(parsed, keep=["arrived_at"])


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid point lines with parsed ``x`` and ``y`` columns."""
    return point_files.points(
        repartition_small_scan(table(spark, data_dir, "point_lines"))
    )


def load_saved_centers(spark: SparkSession, data_dir: str) -> np.ndarray:
    lines = table(spark, data_dir, "center_lines")
    center_text = F.substring_index("line_text", "\t", 1)
    return point_files.parse_centers(
        _collect_config_values(lines, center_text, point_files.MAX_CENTERS)
    )


def load_student_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid mutations for the student table."""
    return cells.filter_valid_mutations(
        table(spark, data_dir, "cell_mutations"), students.FAMILIES
    )
