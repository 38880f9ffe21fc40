"""Read and write line-delimited text files, and quarantine malformed lines."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources.files import (
    Paths,
    normalize_paths,
    validate_output_path,
    escape_glob,
)
from tallyweave.sources.tables import write_table

# The ``status`` that every parser assigns to a valid line. Any other status is the rejection reason.
STATUS_OK = "ok"

BYTE_ORDER_MARK = "\ufeff"


class MalformedInputError(ValueError):
    """Raised when required input, or any input in strict mode, cannot be parsed."""


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all lines from the given files, directories or globs as ``file_path`` and ``line_text``."""
    return (
        spark.read.schema("line_text string")
        .text(normalize_paths(paths))
        .select("_metadata.file_path", "line_text")
    )


def read_config_lines(
    spark: SparkSession, path: str, limit: int, keep: str = "value"
) -> list[str]:
    """Collect the lines of a small config file or directory in file order. Raise if there are more than ``limit``.

    ``keep`` is a SQL expression over the line column, ``value``. It runs on the executors, so only the selected
    part of a long line is sent to the driver.
    """
    position_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
    ]
    lines = spark.read.text(str(path)).selectExpr(*position_columns, f"{keep} AS kept")
    rows = (
        lines.orderBy("file_path", "file_block_start", "line")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise MalformedInputError(f"{path} has more than {limit} lines")
    return [row.kept for row in rows]


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single-column DataFrame as text files that round-trip unchanged.

    Readers treat U+FEFF at the start of a file as a byte-order mark (BOM), so an extra BOM is prepended to any
    file whose data begins with that character.
    """
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    with_bom = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    writer = (
        lines.toDF("line")
        .select(with_bom.otherwise(line))
        .write.mode(mode)
        .option("maxRecordsPerFile", 0)
    )
    # Use a unique attempt ID so this write never commits task output left behind by an interrupted write.
    writer.option(
        "mapreduce.job.application.attempt.id",
        random.SystemRandom().randrange(1, 2**31),
    ).text(str(path))


def write_key_values(
    df: DataFrame,
    key: Column | str,
    value: Column | str,
    path: str,
    mode: str = "errorifexists",
    order: Sequence[Column | str] = (),
) -> None:
    """Write unquoted ``key<TAB>value`` lines.

    With ``order``, the rows are range-partitioned and sorted. The part files are written in parallel, but are
    globally sorted when read in filename order.
    """
    sorted_df = df.orderBy(*order) if order else df
    write_lines(sorted_df.select(F.concat_ws("\t", key, value)), path, mode)


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the ``status`` column."""
    return parsed_df.filter(F.col("status") == STATUS_OK).drop("status")


def quarantine(
    parsed_df: DataFrame, path: str, mode: str = "errorifexists", strict: bool = False
) -> DataFrame:
    """Write rejected lines to Parquet, with their source and ``status``, and return them.

    With ``strict``, raise if any lines were rejected. They are written first so they can be inspected.
    """
    columns = [
        name
        for name in ("line_id", "file_path", "line_text", "status")
        if name in parsed_df.columns
    ]
    rejected_df = write_table(
        parsed_df.filter(F.col("status") != STATUS_OK).select(*columns), path, mode
    )
    if strict:
        require_empty_quarantine(parsed_df.sparkSession, path)
    return rejected_df


def require_empty_quarantine(spark: SparkSession, path: str) -> None:
    count = spark.read.parquet(escape_glob(path)).count()
    if count:
        raise MalformedInputError(
            f"{count} malformed input lines were set aside in {path}"
        )


def split_by_status(
    parsed_df: DataFrame, output_path: str, rejected_path: str, overwrite: bool = False
) -> DataFrame:
    """Write valid rows to a typed table and quarantine the rest. Return the union of both written outputs."""
    spark = parsed_df.sparkSession
    mode = validate_output_path(spark, output_path, overwrite, [rejected_path])
    validate_output_path(spark, rejected_path, overwrite, [output_path])
    rejected_df = quarantine(parsed_df, rejected_path, mode).drop("line_text")
    valid_df = write_table(filter_valid(parsed_df).drop("line_text"), output_path, mode)
    return valid_df.withColumn("status", F.lit(STATUS_OK)).unionByName(
        rejected_df, allowMissingColumns=True
    )
