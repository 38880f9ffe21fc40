"""Vectorized helpers that process a task's batch of texts as one byte buffer, avoiding a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.columns import with_struct_fields

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Intermediate arrays are tens of times the size of a batch, which takes too much memory at Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def sanitize_text(text_column: str) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_column, F.lit("")))


def annotate(
    documents: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``batch_fn`` on batches of texts. Only the texts are sent to Python."""
    limit_arrow_batch_size(documents.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return batch_fn(texts)

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    return with_struct_fields(
        documents,
        F.arrow_udf(process_batch, schema).asNondeterministic()(
            sanitize_text(text_column)
        ),
    )


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(binary).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = binary.buffers()
    start = np.frombuffer(offsets_buffer, np.int64, count=1, offset=8 * binary.offset)[
        0
    ]
    return (
        np.frombuffer(data_buffer, np.uint8, count=offsets[-1], offset=start),
        offsets,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: Iterable[int]) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive elements that are equal in every key."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def min_per_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each position, the minimum value of its run."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def unicode_category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in one of the given major Unicode categories, such as L."""

    def match_categories(code_points: Iterable[int]) -> np.ndarray:
        return np.array(
            [
                unicodedata.category(chr(code_point))[0] in categories
                for code_point in code_points
            ],
            bool,
        )

    mask = np.frombuffer(
        bytearray(data).translate(match_categories(range(128)).tobytes() + bytes(128)),
        bool,
    )
    start = 0
    while start < len(data):
        stop = start + BATCH_BYTES
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        non_ascii = start + np.flatnonzero(data[start:stop] >= 0x80)
        unique_code_points, inverse_indices = np.unique(
            decode_code_points(data[non_ascii]), return_inverse=True
        )
        mask[non_ascii] = match_categories(unique_code_points.tolist())[
            inverse_indices
        ][np.cumsum(data[non_ascii] >= 0xC0) - 1]
        start = stop
    return mask


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts. Text ``t`` has word indices ``bounds[t]:bounds[t + 1]``.

    Word ``w`` is ``vocabulary[entries[w]]``, and spans bytes ``starts[w]:ends[w]`` of the batch. Computations
    that depend only on a word's spelling run once per vocabulary entry.
    """

    vocabulary: pa.Array
    entries: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, categories: str) -> WordBatch:
    """Tokenize texts into lowercase runs of characters in the given Unicode categories, including combining marks."""
    data, text_offsets = flatten_to_bytes(texts)
    starts, ends = _find_masked_spans(
        unicode_category_mask(data, f"{categories}M"), text_offsets
    )
    has_base_char = np.logical_or.reduceat(
        unicode_category_mask(data, categories), starts
    )
    starts = starts[has_base_char]
    ends = ends[has_base_char]
    words = _build_word_batch(data, text_offsets, starts, ends)
    return replace(words, vocabulary=pc.utf8_lower(words.vocabulary))


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    """Tokenize texts on ASCII whitespace, without normalizing the tokens."""
    data, text_offsets = flatten_to_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return _build_word_batch(
        data, text_offsets, *_find_masked_spans(~is_space, text_offsets)
    )


def _find_masked_spans(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs where ``mask`` is true, split at text boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[text_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_span[:-1]),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def _build_word_batch(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> WordBatch:
    span_offsets = np.zeros(2 * len(starts) + 1, np.int64)
    span_offsets[1::2], span_offsets[2::2] = starts, ends
    encoded = (
        to_binary_array(data, span_offsets)
        .take(np.arange(1, len(span_offsets) - 1, 2))
        .dictionary_encode()
    )
    vocabulary = encoded.dictionary.cast(pa.large_string())
    return WordBatch(
        vocabulary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )
