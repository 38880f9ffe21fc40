"""Split a corpus into passages and key them so that equal substrings are co-located for suffix sorting.

With arbitrary sharding, every shard would have to be searched against every other. Instead, each substring of the
target length has an anchor: a little over half of the substring, chosen by content alone and usually shared by
adjacent substrings (mod-minimizers; Groot Koerkamp and Pibiri, 2024). An anchor's *home* is the location of its first
occurrence in the corpus. Equal substrings have equal anchors, and therefore the same home.

A passage is a run of consecutive substrings of one document with the same home. A duplicated text is thus routed, as
a few long passages, to the same shards as the original. A substring whose anchor appears in no other document cannot
be a duplicate and is filtered out. Anchors are only used for routing: a hash collision shuffles more text but does
not change the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.anchor_routing import NO_HOME, AnchorRouter, collect_anchor_homes
from tallyweave.llm.batches import flatten_to_bytes, find_run_offsets
from tallyweave.llm.columns import let
from tallyweave.llm.suffix_arrays import uint64_windows
from tallyweave.operators.sizing import (
    estimate_shuffle_tasks,
    compute_task_count,
    widened,
)

_SHARDS_PER_BLOCK = 8
_CHUNKS_PER_SHARD = 4
_HOME_BYTES = 1024
_NGRAM_BYTES = 7
_STRINGS_PER_STEP = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_PASSAGE_SCHEMA = (
    "home bigint, doc_id bigint, version bigint, start bigint, data binary"
)


def find_shared_passages(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return passages covering every substring of ``length`` bytes that occurs in more than one document.

    ``texts`` has ``doc_id``, ``version`` and the bytes as ``data``. Each passage has those columns, its ``start``
    offset in the text and its ``home``. Passages that share a substring have the same home.

    The text is shuffled once, into blocks. Only each block's distinct anchors are shuffled further, by
    :mod:`tallyweave.llm.anchor_routing`, so a text duplicated a million times does not create a hot key.
    """
    valid_texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("data") >= length)
    )
    n_bytes, n_rows, n_ids = valid_texts.agg(
        F.sum(F.length("data")), F.count("*"), F.count_distinct("doc_id")
    ).first()
    if n_ids < n_rows:
        valid_texts = valid_texts.distinct()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        compute_task_count(n_bytes or 0, n_cores),
        (n_bytes or 0) // (_SHARDS_PER_BLOCK * shard_bytes),
    )

    chunks = valid_texts.select(
        "doc_id",
        "version",
        F.inline(_split_overlapping_chunks(length, shard_bytes // _CHUNKS_PER_SHARD)),
    )
    keyed_chunks = chunks.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "version", "start"), F.lit(n_blocks))
    )
    n_tasks = estimate_shuffle_tasks(texts)
    blocks = widened(keyed_chunks, n_tasks, "block")
    router = AnchorRouter(texts.sparkSession, n_blocks, n_tasks)
    homes = router.find_homes(blocks, partial(_list_anchors, length))
    cogrouped = blocks.groupBy("block").cogroup(
        widened(homes, n_tasks, "node").groupBy("node")
    )
    return cogrouped.applyInArrow(
        lambda block, responses: _extract_passages(length, block, responses),
        _PASSAGE_SCHEMA,
    )


def hash_strings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start, given the text's :func:`uint64_windows`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ (words[starts + offset] & (256 ** min(8, length - offset) - 1))
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _split_overlapping_chunks(length: int, step: int) -> Column:
    """Split ``data`` into overlapping chunks so that every substring of ``length`` bytes lies in exactly one."""

    def split_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.substring(data, start + 1, F.lit(step + length - 1)).alias("data"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.length(data) - length, F.lit(step)), build_chunk
        )

    return let(F.col("data"), split_chunks)


class _Block:
    """A block's chunks (``stretches``) in deterministic order, and their runs of substrings that share an anchor.

    Run ``r`` covers the substrings starting in ``data[firsts[r]:stops[r]]``, which belong to chunk ``rows[r]``.
    """

    def __init__(self, stretches: pa.Table, length: int):
        self.stretches = stretches.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "start")]
        )
        self.data, self.bounds = flatten_to_bytes(self.stretches["data"])
        batch_starts = range(0, len(self.data) - length + 1, _STRINGS_PER_STEP)
        changes, anchors = map(
            np.concatenate,
            zip(*map(partial(_find_anchor_changes, self.data, length), batch_starts)),
        )

        chunk_stops = self.bounds[1:] - length + 1
        boundaries = np.sort(np.concatenate([changes, self.bounds[:-1], chunk_stops]))
        starts, stops = boundaries[:-1], boundaries[1:]
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        is_valid = (starts < stops) & (stops <= chunk_stops[rows])
        self.firsts = starts[is_valid]
        self.stops = stops[is_valid]
        self.rows = rows[is_valid]
        self.anchors = anchors[np.searchsorted(changes, self.firsts, "right") - 1]

    def column(self, name: str) -> np.ndarray:
        return self.stretches[name].to_numpy()


def _find_anchor_changes(
    data: np.ndarray, length: int, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, and the new anchors, for one batch starting at ``first``."""
    batch = data[first : first + _STRINGS_PER_STEP + length - 1]
    words = uint64_windows(batch)
    ngram_size = min(_NGRAM_BYTES, length)
    n_grams = length - ngram_size + 1
    n_candidates = (n_grams + 1) // 2

    # Sliding-window minimum of n-gram hashes, by doubling. The low bits store the offset, so ties go to the leftmost.
    offset_mask = np.uint32(2 ** n_grams.bit_length() - 1)
    ngrams = words[: len(batch) - ngram_size + 1] & (256**ngram_size - 1)
    min_hashes = ((ngrams * _HASH_MULTIPLIER) >> 32).astype(np.uint32) & ~offset_mask
    window_size = 1
    while window_size < n_grams:
        step = min(window_size, n_grams - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
        window_size += step
    offsets = min_hashes & offset_mask
    offsets -= offsets // n_candidates * n_candidates

    run_starts = np.concatenate(
        [[0], np.flatnonzero(offsets[1:] + 1 != offsets[:-1]) + 1]
    )
    anchors = hash_strings(
        words, run_starts + offsets[run_starts], length - n_candidates + 1
    )
    change_indices = find_run_offsets(anchors)[:-1]
    return first + run_starts[change_indices], anchors[change_indices]


def _list_anchors(
    length: int, stretches: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct anchors, where each first occurs, and whether it is in multiple documents."""
    block = _Block(stretches, length)
    order = np.argsort(block.anchors)
    group_starts = find_run_offsets(block.anchors[order])[:-1]
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    doc_ids = block.column("doc_id")[block.rows]
    return (
        block.anchors[first],
        block.firsts[first] // _HOME_BYTES,
        doc_ids[first] != doc_ids[last],
    )


def _extract_passages(
    length: int, stretches: pa.Table, responses: pa.Table
) -> pa.Table:
    block = _Block(stretches, length)
    _, anchor_indices = np.unique(block.anchors, return_inverse=True)
    homes = collect_anchor_homes(responses)[anchor_indices]
    bounds = find_run_offsets(homes, block.rows)
    has_home = homes[bounds[:-1]] != NO_HOME
    first = bounds[:-1][has_home]
    last = bounds[1:][has_home] - 1
    rows = block.rows[first]
    starts = block.firsts[first]
    ends = block.stops[last] + length - 1
    data = block.data.tobytes()
    columns = {
        "home": homes[first],
        "doc_id": block.column("doc_id")[rows],
        "version": block.column("version")[rows],
        "start": block.column("start")[rows] + starts - block.bounds[rows],
        "data": pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        ),
    }
    return pa.table(columns)
