"""Digests of groups of ids, which let two runs or systems compare groups without exchanging their members."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyweave.llm.batches import limit_arrow_batch_size
from tallyweave.operators.sizing import estimate_shuffle_tasks

_BATCH_ROWS = 10_000


def compute_group_digests(
    df: DataFrame, keys: Sequence[str], member_column: str
) -> DataFrame:
    """Compute ``sha256`` per group: the hex digest of its non-null members, sorted ascending and joined by commas.

    Large groups are range-partitioned into slices and sorted in parallel. Only the hashing is sequential, and it
    holds one slice at a time.
    """
    limit_arrow_batch_size(df.sparkSession)
    members = df.select(*keys, member_column).dropna(subset=member_column)
    partitioned = members.repartitionByRange(
        estimate_shuffle_tasks(df), *keys, member_column
    ).withColumn("_slice", F.spark_partition_id())
    members_csv = F.array_join(
        F.sort_array(F.collect_list(member_column)).cast("array<string>"), ","
    ).alias("_listed")
    slices = (
        partitioned.groupBy(*keys, "_slice")
        .agg(members_csv)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_slice")
    )
    schema = members.select(*keys, F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, group_slices in groupby(
            sorted_rows, lambda row: {key: row[key] for key in keys}
        ):
            digest = hashlib.sha256(next(group_slices)["_listed"].encode())
            for next_slice in group_slices:
                digest.update(f",{next_slice['_listed']}".encode())
            yield group_key | {"sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_rows = hash_groups(batches)
        while batch_rows := list(islice(digest_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return slices.mapInArrow(hash_partition, schema)
