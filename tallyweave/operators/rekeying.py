"""Assign new row keys to cells and resolve collisions when several old rows map to the same key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.cells import CELL


def zero_pad_row_key(width: int) -> Column:
    """Zero-pad ``row_key`` to ``width`` digits so that byte order matches numeric order.

    Spaces around the digits are trimmed. A key that is not 1 to ``width`` ASCII digits is left unchanged.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    digits = F.trim("row_key")
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{width}}}\z"), F.lpad(digits, width, "0")
    ).otherwise(F.col("row_key"))


def rekey_cells(cells: DataFrame, new_key: Column) -> DataFrame:
    """Replace ``row_key`` with ``new_key`` where that is not null, and keep the original as ``old_key``."""
    return cells.withColumns(
        {
            "old_key": F.col("row_key"),
            "row_key": F.coalesce(new_key.cast("string"), "row_key"),
        }
    )


def resolve_collisions(rekeyed_cells: DataFrame) -> DataFrame:
    """Deduplicate cells, keeping the highest ``(seq, cell_value, old_key)`` and adding the count as ``n_merged``."""
    latest = F.max(F.struct("seq", "cell_value", "old_key")).alias("best")
    merged = rekeyed_cells.groupBy(*CELL).agg(latest, F.count("*").alias("n_merged"))
    return merged.select(
        *CELL, "best.cell_value", "best.seq", "best.old_key", "n_merged"
    )


def find_overwritten_cells(
    rekeyed_cells: DataFrame, resolved_cells: DataFrame
) -> DataFrame:
    """Return the cells overwritten in a collision. Joining on the old key avoids skew from a frequent new key."""
    return rekeyed_cells.join(
        resolved_cells, ["old_key", "col_family", "qualifier"], "left_anti"
    ).select(*rekeyed_cells.columns)
