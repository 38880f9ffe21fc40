"""Detect and collapse periodic repetition in text, such as the output of a generator stuck in a loop.

Words are delimited by ASCII whitespace and compared exactly. A *run* is a maximal periodic span of words: no
adjacent word extends it with the same smallest period. Runs of every period are found by the suffix automaton in
:mod:`tallyweave.llm.suffix_automaton`.

Every word trigram in a run recurs once per period. The automaton therefore only receives spans whose trigrams are
all at least that frequent in their text. This prefilter skips most prose without missing any runs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyweave.llm.batches import (
    WordBatch,
    annotate,
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    offsets_to_segment_ids,
    find_run_offsets,
    split_on_whitespace,
)
from tallyweave.llm.suffix_automaton import find_maximal_runs

_NGRAM_WORDS = 3

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_dropped bigint, collapsed string"
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_LOOP_TYPE = pa.struct(
    [
        *_RUN_TYPE,
        ("span_start", pa.int64()),
        ("span_end", pa.int64()),
        ("unit", pa.string()),
    ]
)


def find_periodic_runs(
    documents: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's ``runs`` that span at least ``min_length`` words and ``min_repeats`` periods.

    A run has a ``start`` (a zero-based word index), a ``length`` and a ``period``. Runs may overlap or be nested,
    and are sorted by start, then period. ``collapsed`` is the text without the ``n_dropped`` words that follow the
    first period of any run; each is removed along with its preceding whitespace.

    No shuffle is needed. Duplicate rows are processed independently, empty input gives empty output, and existing
    columns with the output names are replaced. A null text is treated as empty and has no runs. Texts are never
    truncated, and take about 80 bytes of memory per word. A span that mixes a few words without ever looping takes up
    to 400 bytes per word, because of the extra automaton states.
    """
    return annotate(
        documents,
        text_column,
        partial(_find_runs_in_batch, *_resolve_thresholds(min_length, min_repeats)),
        _RESULT_SCHEMA,
    )


def locate_loops(
    documents: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add ``loops``: the runs from :func:`find_periodic_runs`, with their byte spans and repeated text.

    Each loop also has ``span_start`` and an exclusive ``span_end``, as UTF-8 byte offsets in its text, and ``unit``,
    the verbatim text of its first period. Null and long texts, duplicate rows and other columns are handled as in
    :func:`find_periodic_runs`.
    """
    schema = f"loops array<{from_arrow_type(_LOOP_TYPE).simpleString()}>"
    return annotate(
        documents,
        text_column,
        partial(_locate, *_resolve_thresholds(min_length, min_repeats)),
        schema,
    )


def _resolve_thresholds(min_length: int, min_repeats: int) -> tuple[int, int]:
    if min_repeats < 2:
        raise ValueError(f"min_repeats must be at least 2, got {min_repeats}")
    return max(min_length, min_repeats), min_repeats


def _locate(min_length: int, min_repeats: int, texts: pa.Array) -> pa.StructArray:
    words, (data, text_bounds) = split_on_whitespace(texts), flatten_to_bytes(texts)
    loops = [[] for _ in range(len(texts))]
    for row, span_start, span_stop in _find_candidate_spans(
        words, min_length, min_repeats
    ):
        for start, length, period in find_maximal_runs(
            words.entries[span_start:span_stop].data, min_length, min_repeats
        ):
            word_idx = span_start + start
            byte_span = (
                words.starts[word_idx] - text_bounds[row],
                words.ends[word_idx + length - 1] - text_bounds[row],
            )
            unit = data[
                words.starts[word_idx] : words.ends[word_idx + period - 1]
            ].tobytes()
            loops[row].append(
                (word_idx - words.bounds[row], length, period, *byte_span, unit)
            )
    return pa.StructArray.from_arrays(
        [pa.array(loops, pa.list_(_LOOP_TYPE))], ["loops"]
    )


def _find_runs_in_batch(
    min_length: int, min_repeats: int, texts: pa.Array
) -> pa.StructArray:
    words = split_on_whitespace(texts)
    runs = [[] for _ in range(len(texts))]
    is_dropped = np.zeros(len(words.entries), bool)
    for row, span_start, span_stop in _find_candidate_spans(
        words, min_length, min_repeats
    ):
        for start, length, period in find_maximal_runs(
            words.entries[span_start:span_stop].data, min_length, min_repeats
        ):
            runs[row].append((span_start + start - words.bounds[row], length, period))
            is_dropped[span_start + start + period : span_start + start + length] = True
    n_dropped = np.diff(lengths_to_offsets(is_dropped)[words.bounds])
    columns = [
        pa.array(runs, pa.list_(_RUN_TYPE)),
        n_dropped,
        _remove_words(texts, words, is_dropped),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "n_dropped", "collapsed"])


def _find_candidate_spans(
    words: WordBatch, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(row, start, stop)`` word spans that fully contain every run. Hash collisions only widen the spans."""
    ngram_size = min(_NGRAM_WORDS, min_length)
    row_ids = offsets_to_segment_ids(words.bounds)
    hashes = row_ids.astype(np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * 0x9E3779B97F4A7C15 + np.roll(words.entries, -offset).astype(
            np.uint64
        )
    order = np.argsort(hashes)
    counts = np.diff(find_run_offsets(hashes[order]))
    is_frequent = np.empty(len(order), bool)
    is_frequent[order] = np.repeat(
        counts >= min(min_repeats - 1, min_length - ngram_size + 1), counts
    )
    for words_left in range(1, ngram_size):
        is_frequent[words.bounds[words.bounds >= words_left] - words_left] = False

    bounds = find_run_offsets(is_frequent, row_ids)
    starts = bounds[:-1]
    stops = bounds[1:] + ngram_size - 1
    is_candidate = is_frequent[starts] & (stops - starts >= min_length)
    return zip(
        *(values[is_candidate].tolist() for values in (row_ids[starts], starts, stops))
    )


def _remove_words(
    texts: pa.Array, words: WordBatch, is_dropped: np.ndarray
) -> pa.Array:
    """Remove the words flagged in ``is_dropped``. The first word of a text must not be flagged."""
    data, text_bounds = flatten_to_bytes(texts)
    split_offsets = words.ends[np.flatnonzero(np.diff(is_dropped, append=False))]
    lengths = np.diff(split_offsets, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_bytes = lengths_to_offsets(lengths[1::2])[
        np.searchsorted(split_offsets[1::2], text_bounds, "right")
    ]
    return to_binary_array(data[keep_mask], text_bounds - removed_bytes).cast(
        pa.string()
    )
