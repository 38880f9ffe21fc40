"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece is in size class ``j`` if ``j`` pieces of its length fit in a sequence but ``j + 1`` do not. Each class fills
its own sequences with exactly ``j`` pieces. This requires no sorting or coordination between workers: a task streams
through its documents with one open sequence per class, and no tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.llm.batches import limit_arrow_batch_size, sanitize_text
from tallyweave.llm.tokenizing import ID_TYPE, Encoder, Vocabulary

_SEQUENCE_SCHEMA = """
size_class int, n_tokens bigint, token_ids binary,
pieces array<struct<doc_id: {id_type}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class _Piece:
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "_Piece":
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return _Piece(self.doc_id, self.doc_tokens, self.start + offset, length, ids)

    def placed_at(self, offset: int) -> tuple:
        return self.doc_id, self.start, self.length, self.doc_tokens, offset


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_slack: int = 192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences of at most ``capacity`` tokens.

    Documents are split by :func:`compute_piece_lengths`, so ``max_slack`` trades padding against splits. For
    documents of about a thousand tokens, the default gives 4% padding and splits a quarter of those that would fit,
    fewer than concatenate-and-chunk does; 32 gives under 1% padding but splits 60%. When a task ends, the pieces in
    its unfilled sequences are concatenated and chunked into full ones, so each partition produces at most one
    sequence that is mostly padding.

    Returns one row per sequence: a unique but non-consecutive ``sequence_id``; ``size_class``, null for leftovers;
    ``n_tokens``; ``token_ids``, unpadded, as little-endian 32-bit integers; and ``pieces``, each with its ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence. A null or empty text encodes
    to just the end token. Every row is packed, including rows with null or duplicate ids.

    Sequences follow the row order within each partition, so a shuffled data mix stays shuffled. Files and
    sorted tables have a deterministic order, so a retried task produces the same sequences.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(id_column, sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    schema = StructType.fromDDL(
        _SEQUENCE_SCHEMA.format(id_type=texts.schema["doc_id"].dataType.simpleString())
    )
    pack_fn = partial(
        _pack_partition, vocabulary, capacity, max_slack, to_arrow_schema(schema)
    )
    return texts.mapInArrow(pack_fn, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output into one row per piece, with its ``sequence_id`` and ``token_ids``."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "token_ids")
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", byte_offset + 1, byte_length)
    )


def compute_piece_lengths(
    n_tokens: int, capacity: int, max_slack: int
) -> Iterator[int]:
    """Yield piece lengths that split a document with at most ``max_slack`` unused tokens in the slots it occupies.

    A size class's slot is as long as its longest possible piece. If a slot would need too much padding, a piece is
    split off that exactly fills a slot of the next class. With ``max_slack=capacity``, only documents longer than
    ``capacity`` are split.
    """
    while n_tokens:
        length = min(n_tokens, capacity)
        size_class = capacity // length
        if capacity // size_class - length > max_slack:
            length = capacity // (size_class + 1)
        yield length
        n_tokens -= length


def _pack_partition(
    vocabulary: Vocabulary,
    capacity: int,
    max_slack: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    open_sequences: dict[int, list[_Piece]] = defaultdict(list)
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        full_sequences = []
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()
        ):
            document = _Piece(
                doc_id, end - start, 0, end - start, ids[start:end].tobytes()
            )
            offset = 0
            for length in compute_piece_lengths(document.length, capacity, max_slack):
                size_class = capacity // length
                open_sequences[size_class].append(document.part(offset, length))
                offset += length
                if len(open_sequences[size_class]) == size_class:
                    full_sequences.append(
                        _build_sequence(size_class, open_sequences.pop(size_class))
                    )
        yield pa.RecordBatch.from_pylist(full_sequences, schema)
    leftovers = _concat_and_chunk(
        chain.from_iterable(open_sequences.values()), capacity
    )
    yield pa.RecordBatch.from_pylist(
        [_build_sequence(None, pieces) for pieces in leftovers], schema
    )


def _concat_and_chunk(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    """Concatenate pieces into sequences of ``capacity`` tokens, splitting any piece that crosses a boundary."""
    sequence, remaining = [], capacity
    for piece in pieces:
        if piece.length >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length - remaining)
            sequence = []
            remaining = capacity
        if piece.length:
            sequence.append(piece)
            remaining -= piece.length
    if sequence:
        yield sequence


def _build_sequence(size_class: int | None, pieces: list[_Piece]) -> dict:
    offsets = list(accumulate((piece.length for piece in pieces), initial=0))
    return {
        "size_class": size_class,
        "n_tokens": offsets[-1],
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": [piece.placed_at(offset) for piece, offset in zip(pieces, offsets)],
    }
