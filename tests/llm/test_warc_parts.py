"""Tests for reading WARC payloads in parts. All pages and corrupted records are synthetic."""

import tracemalloc
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import warc, warc_format
from tallyweave.llm.warc_parts import _record_to_rows, read_payload_parts
from tests.llm.test_warc import WARC_LIKE_PAYLOAD, continuation, make_record
from tests.support import assert_rows, rows_of

RESPONSE_HEADER = warc_format.build_response_header("video/mp4")


def segment(segment_number, block, total_length=None, digest=None):
    page_fields = {
        "record_id": "<id>",
        "page_id": None,
        "url": None,
        "date": None,
        "digest": digest,
    }
    record_type = "response" if segment_number == 1 else "continuation"
    return page_fields | {
        "record_type": record_type,
        "segment": segment_number,
        "total_length": total_length,
        "block": block,
    }


def cut(block, size):
    return [block[start : start + size] for start in range(0, len(block), size)]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.binary() | st.just(WARC_LIKE_PAYLOAD.encode()),
    st.integers(1, 40),
    st.integers(1, 40),
    st.none() | st.integers(),
)
def test_streaming_decode_matches_full_decode_for_any_split_or_corrupt_byte(
    payload, chunk_bytes, segment_bytes, corrupt_offset
):
    block = bytearray(RESPONSE_HEADER + warc_format.encode_chunks(payload, chunk_bytes))
    if corrupt_offset is not None:
        block[corrupt_offset % len(block)] ^= 1
    block, digest = bytes(block), warc_format.compute_digest(payload)
    segments = (
        segment(number, data, len(block), digest)
        for number, data in enumerate(cut(block, segment_bytes), 1)
    )
    *parts, status_row = _record_to_rows(segments, 7)
    full_payload, status = warc._extract_payload(block, digest, "ok")
    assert status_row["status"] == status
    assert status != "ok" or [part["data"] for part in parts] == cut(full_payload, 7)


def test_three_gigabyte_chunk_streams_in_bounded_memory():
    part, n_parts = bytes(1 << 20), 3 << 10
    blocks = [
        RESPONSE_HEADER + b"%x\r\n" % (3 << 30),
        *[part] * n_parts,
        b"\r\n0\r\n\r\n",
    ]
    total_length = sum(map(len, blocks))
    tracemalloc.start()
    rows = _record_to_rows(
        (
            segment(number, block, total_length)
            for number, block in enumerate(blocks, 1)
        ),
        len(part),
    )
    actual = [row.get("status") or row["data"] == part for row in rows]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == [*[True] * n_parts, "ok"] and peak < 16 << 20


def test_reassembles_segments_across_files_and_emits_no_parts_for_corrupt_records(
    spark, tmp_path
):
    payload = WARC_LIKE_PAYLOAD.encode()
    block = RESPONSE_HEADER + warc_format.encode_chunks(payload, 33)

    def make_segments(
        record_id, block=block, total_length=len(block), digest_input=payload
    ):
        first, *rest = cut(block, 100)
        digest = warc_format.compute_digest(digest_input)
        first_segment = make_record(
            first,
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
            Payload_Digest=digest,
        )
        middle_segments = [
            continuation(record_id, number, data)
            for number, data in enumerate(rest[:-1], 2)
        ]
        return [
            first_segment,
            *middle_segments,
            continuation(record_id, len(rest) + 1, rest[-1], total_length),
        ]

    records = [
        *make_segments("<twice>") * 2,
        *make_segments("<no first>")[1:],
        *make_segments("<no last>")[:-1],
        *(record for index, record in enumerate(make_segments("<gap>")) if index != 3),
        *make_segments("<short>", total_length=5),
        *make_segments("<framing>", block.replace(b"21\r\n", b"22\r\n")),
        *make_segments("<digest>", digest_input=b"other"),
        continuation(None, 2, b"stray"),
        make_record(b"plain", Type="resource", Record_ID="<whole>"),
        make_record(b"", Type="resource", Record_ID="<empty>"),
        make_record(b"GET /", Type="request", Record_ID="<request>"),
    ]
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc").write_bytes(
            b"".join(reversed(records[file_index::3]))
        )
    result = read_payload_parts(spark, tmp_path, part_bytes=256)

    errors = dict.fromkeys(
        ["<no first>", "<no last>", "<gap>", None], "missing_segment"
    )
    errors |= {
        "<short>": "wrong_length",
        "<framing>": "bad_chunks",
        "<digest>": "bad_digest",
    }
    valid_rows = [
        ("<twice>", "ok", len(payload)),
        ("<whole>", "ok", 5),
        ("<empty>", "ok", 0),
    ]
    corrupt_rows = [(*error, None) for error in errors.items()]
    assert_rows(
        result.records().select("record_id", "status", "payload_bytes"),
        valid_rows + corrupt_rows,
    )
    payloads = defaultdict(bytes)
    for record_id, offset, data in rows_of(result.parts()):
        assert offset == len(payloads[record_id]) and len(data) <= 256
        payloads[record_id] += data
    assert payloads == {"<twice>": payload, "<whole>": b"plain"}


def test_empty_archive_has_no_records(spark, tmp_path):
    (tmp_path / "empty.warc").write_bytes(b"")
    result = read_payload_parts(spark, tmp_path)
    assert result.records().isEmpty() and result.parts().isEmpty()
