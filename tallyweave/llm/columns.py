"""Helpers for adding result columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same names. The struct is evaluated once per row."""
    temp_column = get_unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_column, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return F.transform(F.array(value), body)[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate ids: ``doc_id`` and a text hash as ``version``."""
    return F.struct(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("version")
    )
