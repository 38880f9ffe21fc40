"""File formats for clustering: points, initial centers, saved iterations, members and labels."""

import math
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.numbers import DECIMAL_PATTERN, is_finite
from tallyweave.operators.kmeans import KMeansResult
from tallyweave.operators.ordering import concat_runs, build_sorted_runs
from tallyweave.sources.files import SUCCESS_MARKER, Location, Paths
from tallyweave.sources.text import (
    STATUS_OK,
    MalformedInputError,
    read_lines,
    read_config_lines,
    write_key_values,
)

# Maximum number of centers in a saved model, since they are sent to every task.
MAX_CENTERS = 100_000

_UPDATE_FILE = "part-00000"


def _parse_coordinates(text: Column) -> tuple[Column, Column]:
    x_text = F.substring_index(text, ",", 1)
    y_text = F.substring_index(F.substring_index(text, ",", 2), ",", -1)
    return x_text.try_cast("double"), y_text.try_cast("double")


def _is_valid_point(text: Column) -> Column:
    x, y = _parse_coordinates(text)
    return (
        text.rlike(rf"\A{DECIMAL_PATTERN},{DECIMAL_PATTERN}(?:,|\z)")
        & is_finite(x)
        & is_finite(y)
    )


def points(lines: DataFrame) -> DataFrame:
    """Filter to lines that start with two finite decimal numbers, and add those as ``x`` and ``y``."""
    text = F.col("line_text")
    x, y = _parse_coordinates(text)
    return lines.filter(_is_valid_point(text)).withColumns({"x": x, "y": y})


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse ``x,y`` lines, adding ``status``, ``x``, ``y`` and ``extra`` (the text after the second comma).

    The status is the first match among ``blank``, ``one_field``, ``bad_number`` and ``ok``. The other
    columns are null for invalid lines.
    """
    text = F.col("line_text")
    status = (
        F.when(_is_valid_point(text), STATUS_OK)
        .when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(~text.contains(","), "one_field")
        .otherwise("bad_number")
    )
    x, y = _parse_coordinates(text)
    fields = {"x": x, "y": y, "extra": F.get(F.split(text, ",", 3), 2)}
    return lines.withColumn("status", status).withColumns(
        {
            name: F.when(F.col("status") == STATUS_OK, value)
            for name, value in fields.items()
        }
    )


def _numbers(text: str) -> list[float]:
    fields = text.split(",")
    for field in fields:
        if not (re.fullmatch(DECIMAL_PATTERN, field) and math.isfinite(float(field))):
            raise MalformedInputError(f"{field!r} is not a finite decimal number")
    return [float(field) for field in fields]


def parse_initial_centers(k: int, centers_text: str) -> np.ndarray:
    """Parse ``k`` initial centers from ``x1,y1,x2,y2,...``. Raise unless there are exactly 2k finite numbers."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    values = _numbers(centers_text)
    if len(values) != 2 * k:
        raise ValueError(f"{k} centres need {2 * k} numbers, got {len(values)}")
    return np.reshape(values, (k, 2))


def parse_centers(texts: Sequence[str]) -> np.ndarray:
    """Parse centers from ``cx,cy`` strings. Raise on a malformed one, as skipping it would renumber the rest."""
    centers = [_numbers(text) for text in texts]
    if not centers or any(len(center) != 2 for center in centers):
        raise MalformedInputError("expected one or more centres, each as cx,cy")
    return np.array(centers)


def read_centers(spark: SparkSession, path: str) -> np.ndarray:
    """Read the centers of a saved iteration, numbered by line order. Text after the first tab is ignored."""
    return parse_centers(
        read_config_lines(
            spark, path, MAX_CENTERS, keep="substring_index(value, '\\t', 1)"
        )
    )


def write_update(folder: Location, result: KMeansResult) -> None:
    """Save an iteration as ``cx,cy<TAB>n<TAB>cost`` lines in cluster order, at full precision.

    The folder's ``_SUCCESS`` marker is written last. A retry overwrites any partial output.
    """
    lines = (
        f"{','.join(map(repr, center))}\t{n}\t{cost!r}\n"
        for _, *center, n, cost in result.rows()
    )
    (folder / _UPDATE_FILE).write_text("".join(lines), replace=True)
    (folder / SUCCESS_MARKER).write_text(replace=True)


def read_update(folder: Location) -> KMeansResult:
    """Read an iteration saved by :func:`write_update`."""
    centers, sizes, costs = zip(
        *(line.split("\t") for line in (folder / _UPDATE_FILE).read_text().splitlines())
    )
    coordinates = np.array([center.split(",") for center in centers], dtype=float)
    return KMeansResult(
        coordinates, np.array(sizes, dtype=np.int64), np.array(costs, dtype=float)
    )


def write_member_lines(
    members: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write one ``cx,cy<TAB>member#member#`` line per non-empty cluster, in cluster order.

    The format puts a whole cluster on one line, so it only supports clusters smaller than 2 GB.
    """
    keys = ["cluster", "center_x", "center_y"]
    repeated_member = F.expr("repeat(concat(member, '#'), int(copies))")
    lines = concat_runs(
        build_sorted_runs(members, keys, ["member"], repeated_member, ""), keys, ""
    )
    write_key_values(
        lines,
        F.concat_ws(",", "center_x", "center_y"),
        "items",
        path,
        mode,
        order=["cluster"],
    )


def write_labels(labeled_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``cluster<TAB>original line`` for every point, without a shuffle."""
    write_key_values(labeled_df, "cluster", "line_text", path, mode)


def read_labels(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read labeled lines as ``cluster`` int, ``line_text`` string, ``x`` double and ``y`` double.

    Lines are split on the first tab only, since the original may contain tabs and quotes that break a CSV reader.
    """
    fields = F.split("line_text", "\t", 2)
    labeled_df = read_lines(spark, paths).select(
        fields[0].cast("int").alias("cluster"), fields[1].alias("line_text")
    )
    x, y = _parse_coordinates(F.col("line_text"))
    return labeled_df.withColumns({"x": x, "y": y})
