"""Near-duplicate detection with SimHash (Charikar, 2002), using pivot tables for the Hamming distance search.

The search is exact. Fingerprints are deduplicated first, so exact copies add no search cost. By the pigeonhole
principle, two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks,
so each distinct fingerprint is assigned to one bucket per block. Oversized buckets are split recursively the same way.
Within a bucket, each fingerprint's distances to a set of pivots are computed. By the triangle inequality, a pair can
be pruned if its distances to any pivot differ by more than ``d``; only the remaining candidates are compared exactly.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import limit_arrow_batch_size, find_run_offsets
from tallyweave.llm.columns import document_key, get_unique_column_name
from tallyweave.operators.graph import components, label_local_components
from tallyweave.operators.sizing import (
    estimate_shuffle_tasks,
    scale_shuffle_partitions,
    widened,
)
from tallyweave.operators.skew import find_hot_keys, salted_join
from tallyweave.settings import Setting
from tallyweave.workspace import materialize, materialize_and_count

# A bucket with more fingerprints than this is split before it is searched.
BUCKET_ROWS = Setting("spark.tallyweave.simhashBucketRows", 512)

N_PIVOTS = 32

_SHINGLE_SEED = 42
_HASHES_PER_STEP = 1 << 15

# Long texts are split into words one chunk at a time. Chunks end on a word boundary.
_TEXT_CHUNK_RE = re.compile(rb".{1,65536}\S*", re.DOTALL)

# Masks for splitting an oversized bucket: each extends the bucket's mask with one block of the bits that vary in it.
_SUB_MASKS_SQL = """
transform(sequence(0, {parts} - 1), part -> aggregate(
    filter(filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1), (bit, number) -> number % {parts} = part),
    mask,
    (finer, bit) -> finer | shiftleft(1L, bit)))
"""


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text with too few words is treated as a single shingle; a null
    or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so all blank texts form one
    group. Sharing an id does not connect rows, and ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    with scale_shuffle_partitions(fingerprints, growth=max_distance + 1):
        joined = salted_join(
            fingerprints,
            _find_group_representatives(fingerprints, max_distance),
            ["fingerprint"],
        )
        return materialize(
            joined.select(
                "document.doc_id",
                "fingerprint",
                F.col("leader.doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group from :func:`find_near_duplicate_groups`."""
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    key = get_unique_column_name(documents, "_document")
    with scale_shuffle_partitions(fingerprints, growth=max_distance + 1):
        representatives = materialize(
            _find_group_representatives(fingerprints, max_distance)
            .select(F.col("leader").alias(key))
            .distinct()
        )
    # Match the join key types exactly so that the join reuses the partitioning from dropDuplicates.
    keyed = documents.withColumn(
        key,
        document_key(id_column, text_column).cast(representatives.schema[key].dataType),
    )
    if hot_keys := find_hot_keys(
        fingerprints.select(F.col("document").alias(key)), [key]
    ):
        hot_rows, other_rows = hot_keys.split(keyed)
        keyed = other_rows.unionByName(hot_rows.dropDuplicates([key]))
    return (
        widened(keyed, estimate_shuffle_tasks(documents), key)
        .dropDuplicates([key])
        .join(representatives, key)
        .drop(key)
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` that span the near-duplicate components, given distinct ``fingerprint`` rows.

    Each task reduces the pairs it finds to a spanning forest, so there are fewer edges than rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, got {max_distance}")
    buckets = (
        _assign_buckets(fingerprints, max_distance + 1)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_find_edges_in_buckets, max_distance), "a bigint, b bigint"
    )


def find_near_duplicate_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of the index pairs that share a bucket and differ in at most ``max_distance`` bits."""
    pivots = np.random.default_rng(0).integers(0, 2**64, N_PIVOTS, dtype=np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort([distances[:, 0], buckets])
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    distances = distances[order]

    # Each bucket is sorted by distance to the first pivot, so a row's candidates are the rows just after it.
    rows, pairs = np.arange(len(order)), []
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (buckets[rows + offset] == buckets[rows])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        candidates = rows[
            np.abs(distances[rows + offset] - distances[rows]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates + offset] ^ fingerprints[candidates]
            )
            <= max_distance
        ]
        pairs.append([matches, matches + offset])
        if not len(rows):
            return order[np.hstack(pairs)]


def _simhash(text: bytes, shingle_words: int) -> int:
    lowered = text.lower()
    words = chain.from_iterable(
        chunk[0].split() for chunk in _TEXT_CHUNK_RE.finditer(lowered)
    )
    shingles = zip(
        *(
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(tee(words, shingle_words))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)),
        "<u8",
    )
    if not len(hashes) and (normalized := b" ".join(lowered.split())):
        hashes = np.array([xxhash.xxh64_intdigest(normalized, _SHINGLE_SEED)], "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_STEP].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Materialize the ``document`` key and ``fingerprint`` of each row."""
    limit_arrow_batch_size(documents.sparkSession)
    fingerprint_column = fingerprint(F.col(text_column), shingle_words).alias(
        "fingerprint"
    )
    return materialize(
        documents.select(
            document_key(id_column, text_column).alias("document"), fingerprint_column
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's representative document."""
    min_document = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))[
        "document"
    ]
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_document.alias("document"))
    )

    edges = find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    component_labels = components(edges.toDF("person", "friend")).select(
        F.col("person").alias("fingerprint"), "component"
    )
    labeled = materialize(distinct.join(component_labels, "fingerprint", "left"))
    connected = labeled.filter(F.col("component").isNotNull())
    with_representatives = salted_join(
        connected,
        connected.groupBy("component").agg(min_document.alias("leader")),
        ["component"],
    )
    singletons = labeled.filter(F.col("component").isNull())
    return with_representatives.select("fingerprint", "leader").union(
        singletons.select("fingerprint", "document")
    )


def _assign_buckets(fingerprints: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that every near-duplicate pair shares a bucket.

    A bucket holds the fingerprints with the same ``bits`` under a ``mask``. Oversized buckets are split recursively.
    """
    max_bucket_rows = BUCKET_ROWS.get(fingerprints.sparkSession)
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    pending = fingerprints.withColumn(
        "masks", F.lit(masks.view(np.int64).tolist()).cast("array<bigint>")
    )
    finalized = []
    while True:
        exploded = pending.select("fingerprint", F.explode("masks").alias("mask"))
        bucketed = exploded.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("mask", "bits").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            (F.col("n") > max_bucket_rows) & (F.bit_count("varying") >= n_blocks)
        )
        sub_masks = F.expr(_SUB_MASKS_SQL.format(parts=n_blocks)).alias("masks")
        splits, n_splits = materialize_and_count(
            oversized.select("mask", "bits", sub_masks)
        )
        if not n_splits:
            assignments = reduce(DataFrame.unionByName, finalized, bucketed)
            return assignments.select(
                F.xxhash64("mask", "bits").alias("bucket"), "fingerprint"
            )
        pending = materialize(salted_join(bucketed, splits, ["mask", "bits"], "left"))
        finalized.append(pending.filter(F.col("masks").isNull()).drop("masks"))


def _find_edges_in_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket, buffering the last bucket of each batch until it is complete."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(rows, [find_run_offsets(rows[0])[-2]])
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*buffered, max_distance)


def _build_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    left, right = find_near_duplicate_pairs(
        buckets, fingerprints.view(np.uint64), max_distance
    )
    roots = values[label_local_components(len(values), node_ids[left], node_ids[right])]
    return pa.record_batch(
        [values[values != roots], roots[values != roots]], ["a", "b"]
    )
