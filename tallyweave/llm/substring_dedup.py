"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

1. The corpus is split into passages, sorted to colocate those that may share a substring
   (:mod:`tallyweave.llm.passages`), and divided into shards that fit in the CPU cache.
2. Each shard builds its suffix array and longest common prefix (LCP) array. Equal substrings are then adjacent, and
   every occurrence outside the lowest document id is a duplicate.
3. Related passages may cross a shard boundary, or span thousands of shards. Each shard therefore emits, as sorted
   runs, the substrings at its two ends that it could not mark as duplicates. Merging these runs by binary search
   finds the remaining duplicates. A shard emits each substring only for the first document that contains it.

Duplicates are always confirmed by comparing bytes, never by hash alone.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    limit_arrow_batch_size,
    to_binary_array,
    to_list_array,
    flatten_to_bytes,
    offsets_to_segment_ids,
    find_run_offsets,
    min_per_run,
)
from tallyweave.llm.columns import (
    document_key,
    let,
    get_unique_column_name,
    with_struct_fields,
)
from tallyweave.llm.passages import hash_strings, find_shared_passages
from tallyweave.llm.suffix_arrays import (
    as_byte_strings,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
    uint64_windows,
)
from tallyweave.operators.sizing import (
    MAX_TASKS,
    estimate_shuffle_tasks,
    compute_task_count,
    widened,
)
from tallyweave.settings import Setting
from tallyweave.workspace import IterationCheckpoints, eager_shuffle_cleanup

# Bytes of text per suffix array.
SHARD_BYTES = Setting("spark.tallyweave.suffixShardBytes", 1 << 19)

MAX_LENGTH = 4096

_MAX_SHARD_BYTES = 1 << 20
_SHARDS_PER_TASK = 16
_SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"

# A row with non-null `strings` is a sorted run with one span per string. Otherwise its spans are confirmed duplicates.
_SHARD_RESULT_SCHEMA = (
    f"bucket bigint, strings binary, spans array<struct<{_SPAN_SCHEMA}>>"
)


def find_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all bytes covered by a substring of ``length`` UTF-8 bytes that also occurs in a document with a lower id.

    Adds ``removed_spans``, the maximal ranges of such bytes as ``start`` and exclusive ``end``; ``n_removed``, their
    total size; and ``kept_bytes``, the remaining bytes.

    Substrings are matched against the original input, not the deduplicated text, and never span documents. Ids must
    be integers. Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. A null text is treated as empty.
    """
    spans_column = get_unique_column_name(documents, "_spans")
    spans = F.col(spans_column)
    sizes = F.transform(spans, lambda span: span["end"] - span["start"])
    new_fields = F.struct(
        spans.alias("removed_spans"),
        F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        ).alias("n_removed"),
        _remove_spans(_text_to_bytes(text_column), spans, whole_characters=False)
        .cast("binary")
        .alias("kept_bytes"),
    )
    return with_struct_fields(
        _with_duplicate_spans(documents, length, id_column, text_column, spans_column),
        new_fields,
    ).drop(spans_column)


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_substrings` from each text, keeping all rows and columns.

    A character that a span partially covers is removed entirely, so texts remain valid UTF-8. A null text stays null.
    """
    spans_column = get_unique_column_name(documents, "_spans")
    deduplicated = _remove_spans(
        _text_to_bytes(text_column), F.col(spans_column), whole_characters=True
    )
    text = F.when(F.size(spans_column) > 0, deduplicated).otherwise(F.col(text_column))
    return (
        _with_duplicate_spans(documents, length, id_column, text_column, spans_column)
        .withColumn(text_column, text)
        .drop(spans_column)
    )


def _text_to_bytes(text_column: str) -> Column:
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def _with_duplicate_spans(
    documents: DataFrame,
    length: int,
    id_column: str,
    text_column: str,
    spans_column: str,
) -> DataFrame:
    key = get_unique_column_name(documents, "_document")
    keyed = documents.withColumn(
        key,
        document_key(id_column, text_column).cast("struct<doc_id long, version long>"),
    )
    spans = _find_duplicate_spans(
        keyed.select(f"{key}.*", _text_to_bytes(text_column).alias("data")), length
    )
    # Match the join key types exactly so that the join reuses the existing partitioning.
    join_key = F.struct("doc_id", "version").cast(keyed.schema[key].dataType).alias(key)
    keyed_spans = spans.select(join_key, F.col("spans").alias(spans_column))
    joined = widened(keyed, estimate_shuffle_tasks(documents), key).join(
        keyed_spans, key, "left"
    )
    return joined.withColumn(spans_column, F.coalesce(spans_column, F.array())).drop(
        key
    )


def _find_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the sorted, maximal duplicate ``spans`` in ``data`` for each ``doc_id`` and ``version`` that has any."""
    spark = texts.sparkSession
    shard_bytes = SHARD_BYTES.get(spark)
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH}, got {length}")
    if not 64 <= shard_bytes <= _MAX_SHARD_BYTES:
        raise ValueError(
            f"{SHARD_BYTES.key} must be from 64 to {_MAX_SHARD_BYTES}, got {shard_bytes}"
        )
    limit_arrow_batch_size(spark)

    checkpoints = IterationCheckpoints()
    with eager_shuffle_cleanup(spark):
        passages = checkpoints.store(find_shared_passages(texts, length, shard_bytes))
    total_bytes = passages.agg(F.sum(F.length("data"))).first()[0] or 0
    n_tasks = max(
        compute_task_count(total_bytes, spark.sparkContext.defaultParallelism),
        total_bytes // (_SHARDS_PER_TASK * shard_bytes),
    )
    n_buckets = max(n_tasks, total_bytes // shard_bytes)
    sort_columns = ["home", "doc_id", "version", "start"]
    sorted_passages = passages.repartitionByRange(
        min(n_tasks, MAX_TASKS), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    shard_results = sorted_passages.mapInArrow(
        partial(_search_shards, length, shard_bytes, n_buckets), _SHARD_RESULT_SCHEMA
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_bucket(length, batches)

    n_merge_tasks = estimate_shuffle_tasks(passages)
    duplicates = (
        widened(shard_results, n_merge_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge, _SPAN_SCHEMA)
    )
    with eager_shuffle_cleanup(spark):
        return checkpoints.store(
            _merge_overlapping_spans(
                widened(duplicates, n_merge_tasks, "doc_id", "version")
            )
        )


def _search_shards(
    length: int, shard_bytes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        _, offsets = flatten_to_bytes(batch["data"])
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                np.searchsorted(offsets, offsets[start] + shard_bytes - buffered_bytes),
            )
            buffered.append(batch[start:stop])
            start, buffered_bytes = (
                stop,
                buffered_bytes + offsets[stop] - offsets[start],
            )
            if buffered_bytes >= shard_bytes:
                yield from _Shard(pa.Table.from_batches(buffered), length).findings(
                    n_buckets
                )
                buffered, buffered_bytes = [], 0
    if buffered:
        yield from _Shard(pa.Table.from_batches(buffered), length).findings(n_buckets)


class _Shard:
    """Passages sorted by ``home`` and concatenated into a single byte buffer."""

    def __init__(self, passages: pa.Table, length: int):
        self.length = length
        self.data, self.bounds = flatten_to_bytes(passages["data"])
        self.passage_at = offsets_to_segment_ids(self.bounds).astype(np.int32)
        self.homes, self.doc_ids, self.versions, self.starts = (
            passages[name].to_numpy() for name in ("home", "doc_id", "version", "start")
        )

    def findings(self, n_buckets: int) -> Iterator[pa.RecordBatch]:
        """Yield the duplicates within the shard, then sorted runs of substrings that may also be in adjacent shards."""
        positions = build_suffix_array(self.data, self.length)
        substring_ids = np.cumsum(
            build_lcp_array(self.data, positions, self.length) < self.length
        )
        passage_ids = self.passage_at[positions]
        in_bounds = positions + self.length <= self.bounds[1:][passage_ids]
        positions = positions[in_bounds]
        substring_ids = substring_ids[in_bounds]
        passage_ids = passage_ids[in_bounds]

        doc_ids = self.doc_ids[passage_ids]
        is_duplicate = doc_ids > min_per_run(doc_ids, find_run_offsets(substring_ids))
        _, spans = self._spans(positions[is_duplicate], 0)
        arbitrary_bucket = (
            hash((int(self.homes[0]), int(self.doc_ids[0]), int(self.starts[0])))
            % n_buckets
        )
        yield _build_result_batch(
            [arbitrary_bucket],
            pa.nulls(1, pa.binary()),
            to_list_array(spans, [0, len(spans)]),
        )

        is_unresolved = (
            ~is_duplicate & np.isin(self.homes, self.homes[[0, -1]])[passage_ids]
        )
        span_starts, spans = self._spans(
            positions[is_unresolved], substring_ids[is_unresolved]
        )
        buckets = (
            hash_strings(uint64_windows(self.data), span_starts, self.length)
            % n_buckets
        ).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        offsets = find_run_offsets(buckets[order])
        strings = to_binary_array(
            sliding_window_view(self.data, self.length)[span_starts[order]].ravel(),
            offsets * self.length,
        )
        yield _build_result_batch(
            buckets[order][offsets[:-1]],
            strings.cast(pa.binary()),
            to_list_array(spans.take(order), offsets),
        )

    def _spans(
        self, positions: np.ndarray, group_ids: np.ndarray | int
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Merge overlapping or adjacent substrings per group. Return the start positions and spans, in group order."""
        keys = np.sort(group_ids << 32 | positions.astype(np.int64))
        positions = keys & 0xFFFFFFFF
        run_ids = np.cumsum(np.diff(keys, prepend=0) > self.length)
        offsets = find_run_offsets(run_ids, self.passage_at[positions])
        span_starts = positions[offsets[:-1]]
        span_ends = positions[offsets[1:] - 1] + self.length
        passage_ids = self.passage_at[span_starts]
        shift = self.starts[passage_ids] - self.bounds[passage_ids]
        columns = [
            self.doc_ids[passage_ids],
            self.versions[passage_ids],
            span_starts + shift,
            span_ends + shift,
        ]
        return span_starts, pa.StructArray.from_arrays(
            columns, ["doc_id", "version", "start", "end"]
        )


def _build_result_batch(
    buckets: Iterable[int], strings: pa.Array, spans: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": pa.array(buckets, pa.int64()), "strings": strings, "spans": spans}
    )


def _merge_bucket(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans. Only substrings not yet marked as duplicates are buffered, as an extra run."""
    buffered_strings = np.empty((0, length), np.uint8)
    buffered_spans = []
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(
            batch.filter(batch["strings"].is_null())["spans"].flatten()
        )
        runs = batch.filter(batch["strings"].is_valid())
        data, offsets = flatten_to_bytes(runs["strings"])
        strings = np.concatenate([data.reshape(-1, length), buffered_strings])
        order = merge_sorted_runs(
            strings, offsets_to_segment_ids(np.append(offsets // length, len(strings)))
        )
        strings = strings[order]
        spans = pa.concat_arrays([runs["spans"].flatten(), *buffered_spans]).take(order)

        doc_ids = spans.field("doc_id").to_numpy()
        is_duplicate = doc_ids > min_per_run(
            doc_ids, find_run_offsets(as_byte_strings(strings))
        )
        yield pa.RecordBatch.from_struct_array(spans.filter(is_duplicate))
        buffered_strings = strings[~is_duplicate]
        buffered_spans = [spans.filter(~is_duplicate)]


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into a sorted array."""
    key_columns = ["doc_id", "version"]
    window = Window.partitionBy(*key_columns).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens",
        F.when(
            F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
        ),
    )
    runs = with_run_starts.withColumn("start", F.max("opens").over(window))
    merged = runs.groupBy(*key_columns, "start").agg(F.max("end").alias("end"))
    return merged.groupBy(*key_columns).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(text_bytes: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the sorted spans into a string."""

    def concat_gaps(data: Column) -> Column:
        def align_to_char_boundary(position: Column, direction: int) -> Column:
            candidates = [position + direction * step for step in range(4)]
            continuation_flags = [
                F.substring(data, candidate + 1, F.lit(1)).between(b"\x80", b"\xbf")
                for candidate in candidates
            ]
            return F.coalesce(
                *(
                    F.when(~is_continuation, candidate)
                    for is_continuation, candidate in zip(
                        continuation_flags, candidates
                    )
                ),
                position,
            )

        def extract_gap(start: Column, end: Column) -> Column:
            start, end = start.cast("int"), end.cast("int")
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                end = align_to_char_boundary(end, -1)
            return F.substring(data, start + 1, F.greatest(end - start, F.lit(0))).cast(
                "string"
            )

        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    return let(text_bytes, concat_gaps)
