"""Replay a table of historical records as job input: text folders, weekly batches or a stream.

Used for backfills and for running the file-based and streaming jobs on data stored in a table.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyweave.functions.calendar import week_start
from tallyweave.functions.text import get_top_level_dir
from tallyweave.operators.sizing import (
    estimate_input_bytes,
    repartition_small_scan,
    compute_task_count,
)
from tallyweave.sources.files import Location
from tallyweave.sources.text import BYTE_ORDER_MARK, write_lines
from tallyweave.workspace import new_scratch_path


def stage_text_folder(lines: DataFrame, column: str = "line_text") -> str:
    """Write the non-null lines to a scratch folder of text files, in no particular order."""
    folder = new_scratch_path(lines.sparkSession, "lines")
    write_lines(repartition_small_scan(lines.select(column).dropna()), folder)
    return folder


def stage_text_folders(lines: DataFrame, max_folders: int = 64) -> list[str]:
    """Write the non-null lines to scratch text folders, hash-partitioned by the top-level folder of ``file_path``.

    Lines that begin with U+FEFF go to a separate folder, written so that it is not stripped as a byte order mark.
    """
    root = Location(lines.sparkSession, new_scratch_path(lines.sparkSession, "folders"))
    bucket = F.pmod(F.hash(get_top_level_dir("file_path")), F.lit(max_folders))
    bucketed_df = lines.select(bucket.alias("folder"), "line_text").dropna()
    has_bom = F.col("line_text").startswith(BYTE_ORDER_MARK)
    observation = Observation()
    bucketed_df.observe(observation, F.bool_or(has_bom).alias("any")).filter(
        ~has_bom
    ).write.partitionBy("folder").text(str(root))
    folders = [
        str(root / name) for name in root.names() if name.startswith("folder=")
    ] or [str(root)]
    return (
        [*folders, stage_text_folder(bucketed_df.filter(has_bom))]
        if observation.get["any"]
        else folders
    )


def stage_ordered_text(lines: DataFrame) -> str:
    """Write the lines as text files that are sorted by ``line_no`` when read in file name order."""
    folder = new_scratch_path(lines.sparkSession, "ordered")
    write_lines(lines.orderBy("line_no").select("line_text"), folder)
    return folder


def split_into_weekly_batches(df: DataFrame) -> list[tuple[str, DataFrame]]:
    """Partition rows by the week of ``arrived_at`` in one pass, and return named batches in chronological order."""
    spark = df.sparkSession
    root = Location(spark, new_scratch_path(spark, "weeks"))
    df.withColumn("week", week_start("arrived_at")).write.partitionBy("week").parquet(
        str(root)
    )
    weeks = [name for name in root.names() if name.startswith("week=")]
    return [
        (week, spark.read.schema(df.schema).parquet(str(root / week))) for week in weeks
    ]


def as_stream(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay rows as a file stream of about ``n_batches`` micro-batches, in no particular order."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "arrivals")
    n_files = n_batches * compute_task_count(
        estimate_input_bytes(df) // n_batches, spark.sparkContext.defaultParallelism
    )
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
        folder
    )
    files_per_trigger = math.ceil(
        len(spark.read.schema(df.schema).parquet(folder).inputFiles()) / n_batches
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def replay_weekly(df: DataFrame) -> Iterator[DataFrame]:
    """Append rows to a file stream source one ``arrived_at`` week at a time, yielding the stream after each append.

    Process all available data after each yield. The next week's files are only written afterwards, so batch order
    does not depend on modification times, which some object stores do not preserve.
    """
    source_path = new_scratch_path(df.sparkSession, "arrivals")
    for _, week_df in split_into_weekly_batches(df) or [(None, df)]:
        week_df.write.mode("append").parquet(source_path)
        yield df.sparkSession.readStream.schema(df.schema).parquet(source_path)
