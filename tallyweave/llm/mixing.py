"""Mix sources to target weights using Poisson resampling.

Each source is assigned the sampling rate that scales its size to its target share of the mix. Each document is then
replicated a Poisson-distributed number of times with that mean, which handles both downsampling and upsampling.
Copy counts and ordering are derived from row hashes, so the output is deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.columns import get_unique_column_name, with_struct_fields
from tallyweave.operators.sizing import estimate_shuffle_tasks
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import materialize

# Broadcast the rates of this many of the largest sources. The rest are small enough for a regular join.
BROADCAST_SOURCES = 10_000

# Documents with more copies than this are split into chunks of at most this size and spread across tasks.
_COPIES_PER_ROW = 64

_PARTITIONS = "spark.sql.shuffle.partitions"


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    details: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample and shuffle documents so that, in expectation, each source has its target share of the total size.

    Shares are proportional to ``weights``, and unlisted sources are dropped. Without weights, shares are
    proportional to each source's size raised to ``exponent``: 1 keeps the original distribution and 0 makes it
    uniform. The expected output size is ``epochs`` times the input size. ``size`` is the per-document size
    expression and defaults to the text length in characters; null is treated as 0.

    Returns one row per copy, randomly ordered across all partitions. ``details`` adds the source's ``rate``, the
    document's ``n_copies`` and a zero-based ``copy`` index. A null source is treated as its own source, and sources
    of size 0 are dropped. Rows with the same id and text, including nulls, get the same random draws, so they have
    the same copy count and their copies are adjacent. Assign unique ids to shuffle duplicate rows independently.
    """
    size = F.length(text_column) if size is None else size
    rates_df = materialize(
        compute_sampling_rates(
            documents, weights, exponent, epochs, size, source_column
        )
    )
    n_sources, max_rate = rates_df.agg(F.count("*"), F.max("rate")).first()
    rate_col, hash_col, count_col, chunk_start_col, copy_col, sort_key_col = (
        get_unique_column_name(documents, name)
        for name in ("_rate", "_draw", "_count", "_first", "_copy", "_place")
    )
    n_partitions = max(
        int(documents.sparkSession.conf.get(_PARTITIONS)),
        estimate_shuffle_tasks(documents, growth=epochs),
    )

    with_rates_df = _with_sampling_rates(
        documents, source_column, rates_df, n_sources, rate_col
    )
    hashed_df = with_rates_df.withColumn(
        hash_col, F.xxhash64(F.lit(seed), id_column, text_column)
    )
    with_counts_df = hashed_df.withColumn(
        count_col, poisson_quantile(_hash_to_uniform(F.col(hash_col)), F.col(rate_col))
    )
    chunk_starts = F.when(
        F.col(count_col) > 0,
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_ROW)),
    )
    chunks_df = with_counts_df.withColumn(chunk_start_col, F.explode(chunk_starts))
    if (max_rate or 0) > _COPIES_PER_ROW:
        chunks_df = chunks_df.repartition(n_partitions, hash_col, chunk_start_col)
    chunk_end = F.least(F.col(chunk_start_col) + _COPIES_PER_ROW, F.col(count_col)) - 1
    copies_df = chunks_df.withColumn(
        copy_col, F.explode(F.sequence(chunk_start_col, chunk_end))
    )

    # Sort keys are uniform, so the partition ranges are known up front. This avoids a global sort's sampling pass.
    keyed_df = copies_df.withColumn(
        sort_key_col, _hash_to_uniform(F.xxhash64(hash_col, copy_col))
    )
    shuffled_df = keyed_df.repartitionById(
        n_partitions, (F.col(sort_key_col) * n_partitions).cast("int")
    ).sortWithinPartitions(sort_key_col)
    detail_fields = F.struct(
        F.col(rate_col).alias("rate"),
        F.col(count_col).alias("n_copies"),
        F.col(copy_col).alias("copy"),
    )
    return (
        with_struct_fields(shuffled_df, detail_fields) if details else shuffled_df
    ).drop(rate_col, hash_col, count_col, chunk_start_col, copy_col, sort_key_col)


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
    size: Column,
    source_column: str = "source",
) -> DataFrame:
    """Return one row per ``source`` with its ``n_documents``, ``size``, ``target_share`` and sampling ``rate``."""
    if not all(
        0 <= value < math.inf for value in (exponent, epochs, *(weights or {}).values())
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    doc_sizes_df = documents.select(
        F.col(source_column).cast("string"), F.greatest(size, F.lit(0))
    ).toDF("source", "size")
    source_sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(
            F.count("*").alias("n_documents"), F.sum("size").alias("size")
        )
    )
    if weights is None:
        weighted_df = source_sizes_df.withColumn("weight", F.pow("size", exponent))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            documents.sparkSession, weight_rows, "named string, weight double"
        )
        weighted_df = source_sizes_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    weight = F.coalesce(F.when(F.col("size") > 0, F.col("weight")), F.lit(0.0))
    total_weight, total_size = weighted_df.agg(
        F.sum(weight), F.sum("size").cast("double")
    ).first()
    share = weight / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0.0), F.col("size")), F.lit(0.0)
    )
    return weighted_df.select(
        *source_sizes_df.columns, share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with the given mean exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The cost is linear in the mean.
    """

    def make_state(count: Column, log_mass: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), log_mass.alias("log_mass"), remaining.alias("left")
        )

    def step(acc: Column, next_count: Column) -> Column:
        remaining = acc["left"] - F.exp(acc["log_mass"])
        return F.when(
            remaining >= 0,
            make_state(
                next_count, acc["log_mass"] + F.log(mean / next_count), remaining
            ),
        ).otherwise(acc)

    # Beyond this bound, the CDF is indistinguishable from 1 in double precision.
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    return F.aggregate(
        counts,
        make_state(F.lit(0).cast("bigint"), -mean.cast("double"), probability),
        step,
    )["count"]


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / 2.0**53


def _with_sampling_rates(
    documents: DataFrame,
    source_column: str,
    rates_df: DataFrame,
    n_sources: int,
    name: str,
) -> DataFrame:
    """Add each document's sampling rate as column ``name``, broadcasting the largest sources' rates to avoid skew."""
    join_key = get_unique_column_name(documents, "_source")
    join_condition = F.col(source_column).cast("string").eqNullSafe(F.col(join_key))
    lookup_cols = F.col("source").alias(join_key), F.col("rate").alias(name)
    top_sources_df = F.broadcast(
        rates_df.orderBy(F.desc("n_documents"), "source")
        .limit(BROADCAST_SOURCES)
        .select(*lookup_cols)
    )
    joined_df = documents.join(top_sources_df, join_condition)
    if n_sources > BROADCAST_SOURCES:
        joined_df = joined_df.union(
            documents.join(top_sources_df, join_condition, "left_anti").join(
                rates_df.select(*lookup_cols), join_condition
            )
        )
    return joined_df.drop(join_key)
