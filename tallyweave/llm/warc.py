"""Write web pages to WARC archives and read them back.

Payloads are deduplicated: a shared payload is stored once and referenced by *revisit* records. Large records are
split into *segments*, which may span files. The reader groups continuation records by origin id, sorts them by
segment number, validates their total length, and then decodes the chunked transfer encoding of the HTTP body.

Spark reads and writes the files, so they can be on any filesystem that it supports, and a failed task leaves no
partial output.
"""

import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from os import PathLike
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm import warc_format
from tallyweave.llm.batches import BATCH_BYTES, limit_arrow_batch_size, flatten_to_bytes
from tallyweave.llm.columns import with_struct_fields
from tallyweave.operators.sizing import (
    estimate_shuffle_tasks,
    scale_shuffle_partitions,
    widened,
)
from tallyweave.operators.skew import salted_join
from tallyweave.session import session_settings
from tallyweave.sources.files import (
    Location,
    Paths,
    normalize_paths,
    validate_output_path,
    escape_glob,
)
from tallyweave.workspace import eager_shuffle_cleanup, materialize, temporary_steps

MAX_SEGMENT_BYTES = 1 << 23

NO_URL = "about:blank"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps each record column to its WARC header field and Arrow type.
_HEADER_COLUMNS = {
    "record_id": ("warc-record-id", pa.string()),
    "record_type": ("warc-type", pa.string()),
    "page_id": ("x-page-id", pa.int64()),
    "url": ("warc-target-uri", pa.string()),
    "date": ("warc-date", pa.string()),
    "digest": ("warc-payload-digest", pa.string()),
    "original_id": ("warc-refers-to", pa.string()),
    "original_url": ("warc-refers-to-target-uri", pa.string()),
    "original_date": ("warc-refers-to-date", pa.string()),
    "origin_id": ("warc-segment-origin-id", pa.string()),
    "segment": ("warc-segment-number", pa.int64()),
    "total_length": ("warc-segment-total-length", pa.int64()),
}
_RECORD_SCHEMA = pa.schema(
    {
        **{name: dtype for name, (_, dtype) in _HEADER_COLUMNS.items()},
        "block": pa.binary(),
    }
)
_PAGE_COLUMNS = ["page_id", "url", "date", "record_id", "record_type"]
_HAS_PAYLOAD = "record_type IN ('response', 'resource')"

# Sentinel join key: header fields never contain a newline. Unlike null, it is split in a join when heavily skewed.
_MISSING_ID = "\n"

# Make Hadoop return ".gz" files without decompressing them. Spark's shaded Hadoop uses the longer option name.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}

# Records must be parsed sequentially, so files are never split. The materialized records are a full copy of the
# archives, which justifies the stronger compression.
_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1 << 38,
    "spark.sql.files.openCostInBytes": 1 << 38,
    "spark.sql.parquet.compression.codec": "zstd",
}

_RENAME_THREADS = 32


def write_archives(
    pages: DataFrame,
    path: str | PathLike,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 1 << 14,
    records_per_file: int = 50_000,
    date: datetime.datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory, each record as a separate gzip member.

    Among rows sharing a payload of at least ``min_revisit_bytes``, the row with the largest id is written as a
    ``response`` and the rest as ``revisit`` records. Rows tied for the largest id are all responses, and null ids
    sort lowest. Ids are integers and are stored in the ``X-Page-ID`` header. ``date`` defaults to the current time.

    Payloads can be text (stored as UTF-8) or binary; null is treated as empty. A null URL becomes ``NO_URL``, and
    spaces and control characters in URLs are percent-encoded. Records longer than ``segment_bytes`` are segmented.
    Duplicate rows produce duplicate records, empty input produces an empty archive, and other columns are ignored.
    """
    if (
        not 1 <= segment_bytes <= MAX_SEGMENT_BYTES
        or chunk_bytes < 1
        or records_per_file < 1
    ):
        raise ValueError(
            f"sizes must be positive, and segment_bytes at most {MAX_SEGMENT_BYTES}"
        )
    spark = pages.sparkSession
    validate_output_path(spark, path, overwrite=False)
    limit_arrow_batch_size(spark)
    timestamp = (date or datetime.datetime.now()).astimezone(datetime.timezone.utc)
    writer = _RecordWriter(
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", content_type, segment_bytes, chunk_bytes
    )
    df = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.coalesce(url_column, F.lit(NO_URL)).cast("binary").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    with scale_shuffle_partitions(df), eager_shuffle_cleanup(spark), temporary_steps(
        spark
    ):
        members = _with_originals(df, min_revisit_bytes).mapInArrow(
            writer.members, "member binary"
        )
        # Spark appends a separator to every row. Use NUL to restore each member's last byte (the high byte of its size).
        options = {
            "lineSep": "\0",
            "maxRecordsPerFile": records_per_file,
            "compression": "none",
        }
        members.select(F.col("member").cast("string")).write.options(**options).text(
            str(path)
        )
    output_dir = Location(spark, path)
    part_files = [name for name in output_dir.names() if name.startswith("part-")]
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                lambda name: (output_dir / name).rename(
                    f"{name.removesuffix('.txt')}.warc.gz"
                ),
                part_files,
            )
        )


def read_archives(spark: SparkSession, paths: Paths, strict: bool = True) -> DataFrame:
    """Read WARC files or directories, returning one row per response, resource and revisit record.

    Rows have ``page_id``, ``url``, ``date``, ``record_id``, ``record_type`` and the full ``payload``. A revisit gets
    the payload of its original record, whose ``page_id`` is returned as ``refers_to``. The original is looked up by
    record id or, if the revisit has no such reference, by payload digest or by the referenced URL and date. Transfer
    encoding is decoded, but content encoding is not. Duplicate records produce duplicate rows.

    ``status`` is ``ok`` or the reason the payload is null: ``missing_segment``, ``wrong_length``, ``bad_chunks``,
    ``bad_digest`` or ``no_original``. If ``strict``, a non-WARC, corrupt or truncated file raises an error.
    Otherwise each unreadable byte range produces a row with status ``damaged`` and the file path as its ``url``,
    and the surrounding records are kept.
    """
    records = read_records(spark, paths, strict)
    originals = reassemble_segments(records).where(
        f"{_HAS_PAYLOAD} OR record_type IS NULL"
    )
    revisits = _resolve_revisits(records)

    referenced_ids = materialize(
        revisits.select(F.col("original_id").alias("record_id")).distinct()
    )
    referenced = _with_payloads(
        originals.join(referenced_ids, "record_id", "left_semi")
    )
    outcome = F.max(
        F.struct("payload", "status", F.col("page_id").alias("refers_to"))
    ).alias("outcome")
    lookup = (
        referenced.groupBy(F.col("record_id").alias("original_id"))
        .agg(outcome)
        .select("original_id", "outcome.*")
    )
    resolved = salted_join(revisits, lookup, ["original_id"], "left").fillna(
        {"status": "no_original"}
    )
    pages = _with_payloads(originals).unionByName(resolved, allowMissingColumns=True)
    if not strict:
        damaged = records.where(F.col("record_type") == warc_format.DAMAGED).selectExpr(
            *_PAGE_COLUMNS, "record_type AS status"
        )
        pages = pages.unionByName(damaged, allowMissingColumns=True)
    return pages.select(*_PAGE_COLUMNS, "refers_to", "status", "payload")


def read_records(spark: SparkSession, paths: Paths, strict: bool = True) -> DataFrame:
    """Parse archives into a table on shared storage, with the main headers and ``block`` of each record or segment.

    Each file is streamed by a single task, whether or not it is compressed. Task memory is bounded by one batch of
    records or the largest record, regardless of file size.

    Unless ``strict``, an unreadable byte range becomes a ``damaged`` record with the file path as its ``url`` and
    the error as its block. Parsing resumes at the next gzip member or, in an uncompressed file, at the next header,
    which may be a false match inside the damaged record's content.
    """
    limit_arrow_batch_size(spark)
    lines = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(
        [escape_glob(path) for path in normalize_paths(paths)], lineSep="\n"
    )
    raw_lines = lines.select(
        "_metadata.file_path",
        F.concat("value", F.lit("\n")).cast("binary").alias("bytes"),
    )
    with session_settings(spark, _READ_SETTINGS):
        return materialize(
            raw_lines.mapInArrow(
                partial(_parse_files, strict), from_arrow_schema(_RECORD_SCHEMA)
            )
        )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble materialized :func:`read_records` output into one row per logical record, with a ``status``.

    Only segmented records are shuffled, and continuations are deduplicated. Continuations whose first segment is
    missing produce a single row identified only by ``record_id``.
    """
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    n_tasks = estimate_shuffle_tasks(records)
    columns = [*_PAGE_COLUMNS, "digest"]
    # Casting to string preserves the bytes and lets Spark's array functions compare and concatenate them.
    segment = F.struct(
        "segment", "total_length", F.col("block").cast("string").alias("block")
    )
    continuations = records.where(is_continuation).select(
        F.col("origin_id").alias("record_id"), segment.alias("piece")
    )
    sorted_segments = F.sort_array(F.collect_set("piece")).alias("rest")
    tails = (
        widened(continuations, n_tasks, "record_id")
        .groupBy("record_id")
        .agg(sorted_segments)
    )
    heads = records.where(~is_continuation & F.col("segment").isNotNull()).select(
        *columns, segment.alias("first")
    )
    joined = widened(heads, n_tasks, "record_id").join(tails, "record_id", "full")

    segments = joined.selectExpr(
        *columns,
        "array_compact(array_prepend(coalesce(rest, array()), first)) AS pieces",
    )
    reassembled = segments.withColumn(
        "block", F.array_join("pieces.block", "").cast("binary")
    )
    total_length = F.element_at("pieces.total_length", -1)
    has_gap = total_length.isNull() | (
        F.col("pieces.segment") != F.sequence(F.lit(1).cast("bigint"), F.size("pieces"))
    )
    status = (
        F.when(has_gap, "missing_segment")
        .when(F.length("block") != total_length, "wrong_length")
        .otherwise("ok")
    )
    unsegmented = records.where(~is_continuation & F.col("segment").isNull()).select(
        *columns, "block", F.lit("ok")
    )
    return reassembled.select(*columns, "block", status.alias("status")).union(
        unsegmented
    )


def _resolve_revisits(records: DataFrame) -> DataFrame:
    """Return revisit records with ``original_id`` as given, inferred from other headers, or set to ``_MISSING_ID``.

    Ties between equally good matches are broken by the greatest record id. No payloads are read.
    """

    def build_match_keys(url: str, date: str) -> Column:
        """Return the join keys that can identify an original record, from most to least reliable."""
        capture_key = F.concat(url, F.lit("\n"), date)
        return F.array(
            F.concat(capture_key, F.lit("\n"), "digest"), "digest", capture_key
        )

    revisits = records.where("record_type = 'revisit'")
    with_id = revisits.where("original_id IS NOT NULL").select(
        *_PAGE_COLUMNS, "original_id"
    )
    match_keys = build_match_keys("original_url", "original_date").alias("clues")
    without_id = revisits.where("original_id IS NULL").select(
        *_PAGE_COLUMNS, match_keys
    )
    if without_id.isEmpty():
        return with_id
    ranked_keys = (
        without_id.select("clues")
        .distinct()
        .selectExpr("*", "posexplode(clues) AS (rank, clue)")
    )
    lookup_keys = materialize(ranked_keys.dropna())
    candidates = (
        records.where(_HAS_PAYLOAD)
        .select(F.explode(build_match_keys("url", "date")).alias("clue"), "record_id")
        .dropna()
    )
    matches = salted_join(
        lookup_keys,
        candidates.groupBy("clue").agg(F.max("record_id").alias("id")),
        ["clue"],
    )
    best_matches = matches.groupBy("clues").agg(
        F.min_by("id", "rank").alias("original_id")
    )
    resolved = (
        salted_join(without_id, best_matches, ["clues"], "left")
        .drop("clues")
        .fillna({"original_id": _MISSING_ID})
    )
    return materialize(with_id.unionByName(resolved))


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page that a row revisits, or null if there is none.

    Originals are selected using only digests. Payloads are shuffled only if the table of duplicate digests is too
    large to broadcast.
    """
    hashed = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = materialize(
        hashed.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    groups = eligible.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = materialize(groups.where("n > 1").drop("n"))
    # Small payloads are not deduplicated. Give them non-matching keys so the many empty payloads do not cause skew.
    dummy_key = F.xxhash64("page_id", "url").cast("string").cast("binary")
    join_key = F.when(
        F.length("payload") >= min_revisit_bytes, F.col("content")
    ).otherwise(dummy_key)
    joined = salted_join(
        hashed.withColumn("content", join_key),
        duplicates,
        ["content"],
        "left",
        like=eligible,
    )
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    )
    return joined.select(*df.columns, original.alias("original"))


@dataclass(frozen=True)
class _RecordWriter:
    date: str
    content_type: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress each segment as a gzip member and drop its last byte, which is zero for segments under 16 MB."""
        for batch in batches:
            segments = (
                segment
                for page in batch.to_pylist()
                for segment in self._segments(*self._record(**page))
            )
            members = [
                gzip.compress(segment, compresslevel=6, mtime=0) for segment in segments
            ]
            if any(member[-1] for member in members):
                raise ValueError("a URL is too long for the header of a WARC record")
            yield pa.record_batch(
                {"member": pa.array([member[:-1] for member in members], pa.binary())}
            )

    def _record(
        self, page_id: int | None, url: bytes, payload: bytes, original: dict | None
    ) -> tuple[dict, bytes]:
        content_hash = hashlib.sha256(payload).hexdigest()
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _make_record_id(page_id, url, content_hash),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Payload-Digest": warc_format.compute_digest(payload),
            "X-Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_header = warc_format.build_response_header(self.content_type)
        if original is None:
            return fields, http_header + warc_format.encode_chunks(
                payload, self.chunk_bytes
            )
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], content_hash
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return fields | revisit_fields, http_header

    def _segments(self, fields: dict, block: bytes) -> Iterator[bytes]:
        first, *rest = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        yield warc_format.format_record(
            fields | {"WARC-Segment-Number": 1 if rest else None}, first
        )
        for segment_number, segment in enumerate(rest, 2):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(
                    fields["WARC-Record-ID"], segment_number
                ),
                "WARC-Date": self.date,
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number > len(rest) else None
                ),
            }
            yield warc_format.format_record(continuation_fields, segment)


def _make_record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so a revisit or retried task can derive it without reading the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: bytes) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url.decode(errors="replace")
    )


def _parse_files(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_path, file_pieces in groupby(_pieces(batches), itemgetter(0)):
        content = warc_format.iter_file_content(
            file_path, map(itemgetter(1), file_pieces)
        )
        try:
            yield from _to_record_batches(
                file_path, warc_format.parse_records(content, strict)
            )
        except ValueError as error:
            raise ValueError(f"{file_path}: {error}") from error


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated lines of each file in each batch."""
    for batch in batches:
        file_runs, (data, line_offsets) = pc.run_end_encode(
            batch["file_path"]
        ), flatten_to_bytes(batch["bytes"])
        file_offsets = line_offsets[[0, *file_runs.run_ends.to_pylist()]]
        for file_path, start, end in zip(
            file_runs.values.to_pylist(), file_offsets, file_offsets[1:]
        ):
            yield file_path, data[start:end].tobytes()


def _to_record_batches(
    file_path: str, records: Iterable[warc_format.Record]
) -> Iterator[pa.RecordBatch]:
    def cast_value(value: str | None, dtype: pa.DataType) -> str | int | None:
        if value is None or pa.types.is_string(dtype):
            return value
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    rows, n_bytes = [], 0
    for fields, block in records:
        row = {
            name: cast_value(fields.get(field), dtype)
            for name, (field, dtype) in _HEADER_COLUMNS.items()
        }
        if row["record_type"] == warc_format.DAMAGED:
            row["url"] = file_path
        rows.append(row | {"block": block})
        n_bytes += len(block) + sum(map(len, fields.values()))
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _with_payloads(records: DataFrame) -> DataFrame:
    """Replace each ``block`` with its decoded ``payload`` and update ``status``."""

    def decode(blocks: pa.Array, digests: pa.Array, statuses: pa.Array) -> pa.Array:
        decoded = map(
            _extract_payload,
            blocks.to_pylist(),
            digests.to_pylist(),
            statuses.to_pylist(),
        )
        return pa.array(
            decoded, pa.struct({"payload": pa.binary(), "status": pa.string()})
        )

    decoded = F.arrow_udf(decode, "payload binary, status string")(
        "block", "digest", "status"
    )
    return with_struct_fields(records, decoded).drop("block", "digest")


def _extract_payload(
    block: bytes, digest: str | None, status: str
) -> tuple[bytes | None, str]:
    if status != "ok":
        return None, status
    headers, body = warc_format.split_response(block)
    is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
    payload = warc_format.decode_chunks(body) if is_chunked else body
    if payload is None:
        return None, "bad_chunks"
    # Some crawlers compute the digest over the raw body, including its chunked transfer encoding.
    if warc_format.is_digest_mismatch(
        digest, payload
    ) and warc_format.is_digest_mismatch(digest, body):
        return None, "bad_digest"
    return payload, status
