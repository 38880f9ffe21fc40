"""Read WARC payloads in parts, for records that are too large to fit in a single Spark value.

Crawlers segment videos and disk images precisely because they are huge, and a Spark value is limited to 2 GB, so
segments are never concatenated here. Spark sorts them by origin ID and segment number, spilling to disk as needed.
Each record is then streamed through length validation, digest verification and chunk decoding, all of which are
sequential.
"""

import base64
import hashlib
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm import warc_format
from tallyweave.llm.batches import BATCH_BYTES
from tallyweave.llm.warc import read_records
from tallyweave.operators.sizing import estimate_shuffle_tasks
from tallyweave.operators.skew import salted_join
from tallyweave.session import session_settings
from tallyweave.sources.files import Paths
from tallyweave.workspace import (
    IterationCheckpoints,
    eager_shuffle_cleanup,
    temporary_steps,
)

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_MAX_HEADER_BYTES = 1 << 20

# Spark's default batch size of 4,096 rows would load gigabytes of segments at once.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 16}

_PAGE_FIELDS = {
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
}

# Each record produces one row per part, followed by a status row whose `start` is the payload's end offset.
_OUTPUT_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "status": pa.string(), "start": pa.int64(), "data": pa.binary()}
)


@dataclass(frozen=True)
class PayloadParts:
    """The materialized result of :func:`read_payload_parts`."""

    rows: DataFrame

    def records(self) -> DataFrame:
        """Return one row per record with its metadata and status.

        Columns are ``record_id``, ``page_id``, ``url``, ``date``, ``status`` and ``payload_bytes`` (null unless ok).
        """
        payload_bytes = F.when(F.col("status") == "ok", F.col("start")).alias(
            "payload_bytes"
        )
        return self.rows.where("status IS NOT NULL").select(
            *_PAGE_FIELDS, "status", payload_bytes
        )

    def parts(self) -> DataFrame:
        """Return one row per part with its ``record_id``, ``start`` offset in the payload and ``data``.

        Empty payloads have no parts. Records without an ID are excluded, as is every ID for which any record has a
        status other than ok.
        """
        parts = self.rows.where("status IS NULL AND record_id IS NOT NULL").select(
            "record_id", "start", "data"
        )
        return salted_join(
            parts,
            self.rows.where("status != 'ok'").select("record_id"),
            ["record_id"],
            "left_anti",
        )


def read_payload_parts(
    spark: SparkSession, paths: Paths, part_bytes: int = 1 << 15
) -> PayloadParts:
    """Decode WARC response and resource records of any size into parts of ``part_bytes``.

    Statuses match those of :func:`tallyweave.llm.warc.read_archives`, and a corrupt file raises an error. Revisit
    records have no payload and produce no rows, nor does an empty archive. Duplicate segments are deduplicated, but
    duplicate unsegmented records produce duplicate rows. Only segments are shuffled, and a task keeps only a few in
    memory at a time.
    """
    if part_bytes < 1:
        raise ValueError(f"part_bytes must be positive, got {part_bytes}")
    checkpoints = IterationCheckpoints()
    schema = from_arrow_schema(_OUTPUT_SCHEMA)
    with session_settings(spark, _SMALL_BATCH_CONF), eager_shuffle_cleanup(
        spark
    ), temporary_steps(spark):
        records = read_records(spark, paths)
        keyed = records.withColumn(
            "record_id",
            F.expr("if(record_type = 'continuation', origin_id, record_id)"),
        )
        is_segmented = F.expr(
            "record_id IS NOT NULL AND (segment IS NOT NULL OR record_type <=> 'continuation')"
        )
        partitioned = keyed.where(is_segmented).repartition(
            estimate_shuffle_tasks(records), "record_id"
        )
        sorted_segments = partitioned.sortWithinPartitions("record_id", "segment")
        segmented = sorted_segments.mapInArrow(
            partial(_decode_batches, part_bytes, True), schema
        )
        unsegmented = keyed.where(~is_segmented).mapInArrow(
            partial(_decode_batches, part_bytes, False), schema
        )
        return PayloadParts(checkpoints.store(segmented.union(unsegmented)))


class _RecordError(Exception):
    """Raised when a record cannot be reconstructed. The message is the record's status."""


class _DigestVerifier:
    """Verifies streamed bytes against a base32 or hex digest. Missing or unsupported digests never fail."""

    def __init__(self, digest: str | None):
        algorithm, _, self._value = (
            (digest or "").lower().replace("-", "").rstrip("=").partition(":")
        )
        self._hash = (
            hashlib.new(algorithm)
            if algorithm in ("md5", "sha1", "sha256", "sha512")
            else None
        )

    def watch(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        for piece in pieces:
            if self._hash:
                self._hash.update(piece)
            yield piece

    def fails(self) -> bool:
        if not self._hash:
            return False
        actual = self._hash.digest()
        return self._value not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )


class _ConcatenatedStream(io.RawIOBase):
    """A read-only file-like object backed by an iterator of byte strings."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._held = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._held and (piece := next(self._pieces, None)) is not None:
            self._held = memoryview(piece)
        size = min(len(buffer), len(self._held))
        buffer[:size], self._held = self._held[:size], self._held[size:]
        return size


def _decode_batches(
    part_bytes: int, are_gathered: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in batch.to_pylist())
    records = (
        map(itemgetter(1), groupby(segments, itemgetter("record_id")))
        if are_gathered
        else zip(segments)
    )
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _record_to_rows(iter(record_segments), part_bytes)
        for record_segments in records
    ):
        rows.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, str | bytes)
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)


def _record_to_rows(segments: Iterator[dict], part_bytes: int) -> Iterator[dict]:
    first = next(segments)
    if first["record_type"] == "continuation":
        yield {"record_id": first["record_id"], "status": "missing_segment"}
    if first["record_type"] not in ("response", "resource"):
        return
    payload = io.BufferedReader(
        _ConcatenatedStream(
            _iter_payload(_iter_validated_blocks(first, segments), first["digest"])
        )
    )
    offset, status = 0, "ok"
    try:
        while data := payload.read(part_bytes):
            yield {"record_id": first["record_id"], "start": offset, "data": data}
            offset += len(data)
    except _RecordError as error:
        status = str(error)
    yield {name: first[name] for name in _PAGE_FIELDS} | {
        "status": status,
        "start": offset,
    }


def _iter_validated_blocks(first: dict, rest: Iterator[dict]) -> Iterator[bytes]:
    """Yield the blocks of a record's sorted segments, skipping duplicates and validating numbering and total length."""
    yield first["block"]
    if first["segment"] is None:
        return
    dedup_key = itemgetter("segment", "total_length", "block")
    last = first
    n_segments = 1
    length = len(first["block"])
    for segment in rest:
        if dedup_key(segment) != dedup_key(last):
            if segment["segment"] != last["segment"] + 1:
                raise _RecordError("missing_segment")
            last = segment
            n_segments = n_segments + 1
            length = length + len(segment["block"])
            yield segment["block"]
    if last["segment"] != n_segments or last["total_length"] is None:
        raise _RecordError("missing_segment")
    if last["total_length"] != length:
        raise _RecordError("wrong_length")


def _iter_payload(blocks: Iterator[bytes], digest: str | None) -> Iterator[bytes]:
    head = bytearray()
    while len(head) < _MAX_HEADER_BYTES and (block := next(blocks, None)) is not None:
        head += block
    fields, body_prefix = warc_format.split_response(bytes(head))
    # Some crawlers compute the digest over the raw body, including its chunk framing.
    raw_verifier = _DigestVerifier(digest)
    decoded_verifier = _DigestVerifier(digest)
    body = raw_verifier.watch(chain([body_prefix], blocks))
    is_chunked = fields.get("transfer-encoding", "").lower().endswith("chunked")
    yield from (
        decoded_verifier.watch(_decode_chunked_body(body)) if is_chunked else body
    )
    if raw_verifier.fails() and (not is_chunked or decoded_verifier.fails()):
        raise _RecordError("bad_digest")


def _decode_chunked_body(body: Iterator[bytes]) -> Iterator[bytes]:
    """Decode a chunked body, draining the input so that a missing segment is not misreported as bad chunks."""
    stream = io.BufferedReader(_ConcatenatedStream(body))
    is_complete = False
    while header := _CHUNK_HEADER.fullmatch(stream.readline(_MAX_HEADER_BYTES)):
        remaining_bytes = int(header[1], 16)
        is_complete = not remaining_bytes
        while data := stream.read(min(remaining_bytes, BATCH_BYTES)):
            remaining_bytes -= len(data)
            yield data
        if is_complete or stream.read(2) != b"\r\n":
            break
    deque(body, maxlen=0)
    if not is_complete:
        raise _RecordError("bad_chunks")
