"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP/1.1 responses they contain (RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby

Fields = Mapping[str, object]
Record = tuple[dict[str, str], bytes]

# Record type of the placeholder emitted for unreadable bytes. Its block holds the error message.
DAMAGED = "damaged"

_CRLF = b"\r\n"
_DOUBLE_CRLF = 2 * _CRLF
_VERSION_RE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CHUNK_HEADER_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HTTP_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_NON_WHITESPACE_RE = re.compile(rb"\S")
_CONTENT_LENGTH_RE = re.compile(r"[0-9]{1,20}")
_MAX_HEADER_BYTES = 1 << 23
_MAX_BLOCK_BYTES = 2**31 - 1

_GZIP_MAGIC = b"\x1f\x8b\x08"

# Deflate's maximum compression ratio is about 1000:1, so one chunk decompresses to at most 9 MB.
_INFLATE_CHUNK_BYTES = 1 << 13


def format_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _DOUBLE_CRLF
    )


def iter_file_content(
    file_name: str, chunks: Iterable[bytes]
) -> Iterator[bytes | None]:
    """Iterate over a file's content, decompressing it if gzipped. None marks where corrupt bytes were skipped."""
    chunks, head = iter(chunks), b""
    while len(head) < len(b"WARC/") and (chunk := next(chunks, None)) is not None:
        head += chunk
    is_gzip = head.startswith(_GZIP_MAGIC) or (
        file_name.endswith(".gz") and not head.startswith(b"WARC/")
    )
    return _inflate(chain([head], chunks)) if is_gzip else chain([head], chunks)


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Decompress concatenated gzip members, buffering the tail of each until its checksum is verified."""
    buffer, decompressor, unverified = b"", None, b""
    for chunk in chunks:
        buffer, pos = buffer + chunk, 0
        while pos < len(buffer):
            if decompressor is None:
                magic_pos = buffer.find(_GZIP_MAGIC, pos)
                start = (
                    magic_pos
                    if magic_pos >= 0
                    else max(pos, len(buffer) - len(_GZIP_MAGIC) + 1)
                )
                if buffer[pos:start].strip(b"\0\n"):
                    yield None
                pos = start
                if magic_pos < 0:
                    break
                decompressor = zlib.decompressobj(wbits=31)
            compressed = buffer[pos : pos + _INFLATE_CHUNK_BYTES]
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                yield None
                decompressor, unverified, pos = None, b"", pos + 1
                continue
            pos += len(compressed) - len(decompressor.unused_data)
            if decompressor.eof:
                yield unverified + content
                decompressor, unverified = None, b""
            elif content:
                yield unverified
                unverified = content
        buffer = buffer[pos:]
    if decompressor is not None or buffer.strip(b"\0\n"):
        yield None


def parse_records(
    chunks: Iterable[bytes | None], strict: bool = True
) -> Iterator[Record]:
    """Yield each record's fields and block from :func:`iter_file_content` output, regardless of chunk boundaries.

    A block is delimited only by its length, so it may contain arbitrary bytes. Invalid framing raises ``ValueError``
    if ``strict``. Otherwise everything up to the next valid record is reported as one record of type ``DAMAGED``.
    """
    for is_error, group in groupby(
        _scan(chunks), lambda item: isinstance(item, ValueError)
    ):
        if not is_error:
            yield from group
        elif strict:
            raise next(group)
        else:
            yield {"warc-type": DAMAGED}, str(next(group)).encode()


def _scan(chunks: Iterable[bytes | None]) -> Iterator[Record | ValueError]:
    """Yield records and parse errors in stream order. A record never spans skipped bytes."""
    for is_gap, contiguous_chunks in groupby(chunks, lambda chunk: chunk is None):
        if is_gap:
            yield ValueError("the gzip member of a WARC record is corrupt or cut short")
            continue
        buffer = bytearray()
        for chunk in contiguous_chunks:
            buffer += chunk
            yield from _consume_records(buffer, is_all=False)
        yield from _consume_records(buffer, is_all=True)


def _consume_records(buffer: bytearray, is_all: bool) -> Iterator[Record | ValueError]:
    """Yield records and parse errors from the front of the buffer, removing the consumed bytes.

    An incomplete record stays buffered unless ``is_all`` indicates that no more input follows.
    """
    start = 0
    while first_byte := _NON_WHITESPACE_RE.search(buffer, start):
        try:
            record, start = _parse_record_at(buffer, first_byte.start())
        except (EOFError, ValueError) as error:
            if isinstance(error, EOFError) and not is_all:
                break
            yield ValueError(
                f"{error}: {bytes(buffer[first_byte.start() : first_byte.start() + 200])}"
            )
            next_header = _VERSION_RE.search(buffer, first_byte.end())
            start = (
                next_header.start()
                if next_header
                else max(first_byte.end(), len(buffer) - len(b"WARC/1.1\r"))
            )
        else:
            yield record
    del buffer[: first_byte.start() if first_byte else len(buffer)]


def _parse_record_at(buffer: bytearray, start: int) -> tuple[Record, int]:
    """Return the record at ``start`` and its end offset. Raise ``EOFError`` if more input might complete it."""
    header_end = buffer.find(_DOUBLE_CRLF, start, start + _MAX_HEADER_BYTES)
    if header_end < 0 and len(buffer) - start < _MAX_HEADER_BYTES:
        raise EOFError("an archive ends within the header of a WARC record")
    fields = (
        _parse_fields(buffer[start:header_end])
        if header_end >= 0 and _VERSION_RE.match(buffer, start)
        else {}
    )
    length = fields.get("content-length", "")
    if not _CONTENT_LENGTH_RE.fullmatch(length):
        raise ValueError("not the header of a WARC record")
    if int(length) > _MAX_BLOCK_BYTES:
        raise ValueError("a WARC record is longer than a Spark value can be")
    block_start = header_end + len(_DOUBLE_CRLF)
    block_end = block_start + int(length)
    if len(buffer) < block_end + len(_DOUBLE_CRLF):
        raise EOFError("an archive ends within a WARC record")
    if not buffer.startswith(_DOUBLE_CRLF, block_end):
        raise ValueError("a WARC record does not end where its length says")
    return (fields, bytes(buffer[block_start:block_end])), block_end + len(_DOUBLE_CRLF)


def _parse_fields(header: bytes | bytearray) -> dict[str, str]:
    """Parse the ``name: value`` lines after the start line, lowercasing names and unfolding continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in lines}


def build_response_header(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, or return None if its framing is invalid. Chunk extensions and trailers are ignored."""
    chunks, pos = [], 0
    while header := _CHUNK_HEADER_RE.match(body, pos):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        end = header.end() + size
        if end > len(body) or not body.startswith(_CRLF, end):
            break
        chunks.append(body[header.end() : end])
        pos = end + len(_CRLF)
    return None


def split_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into header fields and body. A non-HTTP block is returned whole as the body."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    header, *body = _HTTP_HEADER_END_RE.split(block, maxsplit=1)
    return _parse_fields(header), b"".join(body)


def compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def is_digest_mismatch(digest: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest does not match the data. Missing or unsupported digests return False."""
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )
