"""Tests for WARC archives. All pages and corrupted records are synthetic."""

import datetime
import gzip
import random
import re
import tracemalloc
import zlib
from itertools import repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyweave.llm import warc_format
from tallyweave.llm.queries import archived_pages
from tallyweave.llm.queries_sql import ARCHIVED_PAGES
from tallyweave.llm.warc import NO_URL, read_archives, read_records, write_archives
from tallyweave.session import session_settings
from tallyweave.sources.tables import create_local_df
from tests.support import assert_matches_sql, assert_rows, data_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0\r\r\n" * 30
)


def awkward_pages():
    shared_html = "é" * 500
    return [
        *(
            (page_id, f"http://example.org/{page_id}", shared_html)
            for page_id in range(30)
        ),
        (29, "http://example.org/tie", shared_html),
        (None, "http://example.org/no-id", shared_html),
        *((page_id, None, "x" * 999) for page_id in (40, 41)),
        *((page_id, "", None) for page_id in range(50, 70)),
        (-(2**63), "http://example.org/ü a\r\nWARC-Type: revisit", ""),
        *[(70, "http://example.org/twice", WARC_LIKE_PAYLOAD)] * 2,
        (2**63 - 1, "http://example.org/long", "😀 long\n" * 400_000),
    ]


def make_record(block, **fields):
    return warc_format.format_record(
        {f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()},
        block,
    )


def continuation(origin_id, segment_number, block, total_length=None):
    segment_fields = {
        "Segment_Origin_ID": origin_id,
        "Segment_Number": segment_number,
        "Segment_Total_Length": total_length,
    }
    return make_record(block, Type="continuation", **segment_fields)


@settings(deadline=None, database=None)
@given(st.lists(st.binary() | st.just(WARC_LIKE_PAYLOAD.encode())), st.integers(1, 300))
def test_records_and_chunked_encoding_round_trip_for_any_chunk_size(blocks, size):
    stream = b"".join(make_record(block, Type="resource") for block in blocks)
    chunks = (stream[start : start + size] for start in range(0, len(stream), size))
    assert [block for _, block in warc_format.parse_records(chunks)] == blocks
    assert warc_format.decode_chunks(warc_format.encode_chunks(stream, size)) == stream


@pytest.mark.parametrize(
    "stream",
    [
        b"<html>\r\n\r\n",
        make_record(b"abc")[:-6],
        make_record(b"abc").replace(b": 3", b": 2"),
    ],
)
def test_invalid_framing_raises(stream):
    with pytest.raises(ValueError, match="WARC record"):
        list(warc_format.parse_records([stream]))


def parse_record_blocks(file_name, data, chunk_size):
    content = warc_format.iter_file_content(
        file_name,
        (data[start : start + chunk_size] for start in range(0, len(data), chunk_size)),
    )
    records = warc_format.parse_records(content, strict=False)
    return [
        None if fields.get("warc-type") == warc_format.DAMAGED else block
        for fields, block in records
    ]


@pytest.mark.parametrize("size", [1, 7, 10_000])
@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_truncated_file_keeps_complete_records_and_reports_truncation(name, pack, size):
    first, second = (
        pack(make_record(block, Type="resource"))
        for block in (WARC_LIKE_PAYLOAD.encode(), b"second")
    )
    assert parse_record_blocks(name, first + second, size) == [
        WARC_LIKE_PAYLOAD.encode(),
        b"second",
    ]
    for end in range(1, len(second)):
        assert parse_record_blocks(name, first + second[:end], size) == [
            WARC_LIKE_PAYLOAD.encode(),
            None,
        ]


@pytest.mark.parametrize("damaged", range(3))
def test_corrupt_byte_affects_at_most_its_own_gzip_member(damaged):
    blocks = [b"first", random.Random(1).randbytes(200), b"third " * 40]
    members = [gzip.compress(make_record(block, Type="resource")) for block in blocks]
    expected_if_corrupt = [
        None if index == damaged else block for index, block in enumerate(blocks)
    ]
    for offset in range(len(members[damaged])):
        data = bytearray(b"".join(members))
        data[sum(map(len, members[:damaged])) + offset] ^= 0x55
        # Bytes 4 to 9 of a gzip member are metadata (MTIME, XFL, OS) and do not affect decompression.
        assert parse_record_blocks("a.gz", bytes(data), 10_000) == (
            blocks if 4 <= offset < 10 else expected_if_corrupt
        )


@pytest.mark.parametrize("size", [1, 7, 10_000])
@pytest.mark.parametrize("length", [b"2", b"40", b"4000", b"9" * 15, b"x"])
def test_invalid_content_length_affects_only_its_own_record(length, size):
    bad_record = make_record(b"abc").replace(b": 3", b": " + length)
    assert parse_record_blocks(
        "a",
        make_record(b"a") + bad_record + make_record(b"b") + make_record(b"c"),
        size,
    ) == [b"a", None, b"b", b"c"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_memory_usage_does_not_grow_with_file_size(pack):
    chunk = pack(make_record(bytes(1 << 20), Type="resource"))
    tracemalloc.start()
    n_records = sum(
        1
        for _ in warc_format.parse_records(
            warc_format.iter_file_content("a", repeat(chunk, 300))
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == 300 and peak < 20 << 20


def test_strict_mode_names_corrupt_file_and_permissive_mode_keeps_valid_records(
    spark, tiny_batches, tmp_path
):
    payload = random.Random(2).randbytes(30_000)
    uncompressed = [
        make_record(payload, Type="resource", Record_ID=record_id)
        for record_id in "abcdefg"
    ]
    a, b, c, d, e, _, _ = map(gzip.compress, uncompressed)
    (tmp_path / "flipped.warc.gz").write_bytes(
        a + b[:99] + bytes([b[99] ^ 1]) + b[100:] + c
    )
    (tmp_path / "cut.warc.gz").write_bytes(d + e[:-50])
    (tmp_path / "littered.warc").write_bytes(
        uncompressed[5] + b"litter" + uncompressed[6]
    )
    (tmp_path / "notes.txt").write_text("no archive")
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(
        PythonException, match="cut.warc.gz: an archive ends within a WARC record"
    ):
        read_archives(spark, tmp_path / "cut.warc.gz")

    # Each file is read whole and separately, even when the session config would split files and pack them into one task.
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.maxPartitionNum": 1,
        },
    ):
        pages_df = read_archives(spark, tmp_path, strict=False)
    valid_rows = [(record_id, None, "ok", payload) for record_id in "acdfg"]
    corrupt_rows = [
        (None, file, "damaged", None)
        for file in ("flipped.warc.gz", "cut.warc.gz", "littered.warc", "notes.txt")
    ]
    assert_rows(
        pages_df.select(
            "record_id", F.substring_index("url", "/", -1), "status", "payload"
        ),
        valid_rows + corrupt_rows,
    )


def test_revisits_without_refers_to_resolve_by_digest_or_url_and_date(
    spark, hot, tmp_path
):
    def make_original(page_id, url, payload):
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": page_id,
            "X-Page-ID": page_id,
            "WARC-Date": "Monday",
        }
        lookup_fields = {
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": warc_format.compute_digest(payload),
        }
        return warc_format.format_record(fields | lookup_fields, payload)

    def make_revisit(record_id, payload=None, url=None, date=None, original_id=None):
        reference_fields = {
            "Refers_To": original_id,
            "Refers_To_Target_URI": url,
            "Refers_To_Date": date,
        }
        digest = payload and warc_format.compute_digest(payload)
        return make_record(
            b"",
            Type="revisit",
            Record_ID=record_id,
            Payload_Digest=digest,
            **reference_fields,
        )

    records = [
        *(
            make_original(*page)
            for page in [(1, "/a", b"same"), (2, "/b", b"same"), (3, "/a", b"other")]
        ),
        *[make_revisit("digest", b"same")] * 30,
        make_revisit("all three", b"same", "/a", "Monday"),
        make_revisit("other day", b"same", "/a", "Friday"),
        make_revisit("capture", url="/b", date="Monday"),
        make_revisit("id", b"same", original_id=1),
        *[make_revisit("no clue")] * 30,
        make_revisit("unknown", b"new", "/a"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    expected = [
        *(
            (record_id, 2, "ok", b"same")
            for record_id in (*["digest"] * 30, "other day", "capture")
        ),
        *((record_id, 1, "ok", b"same") for record_id in ("all three", "id")),
        *(
            (record_id, None, "no_original", None)
            for record_id in (*["no clue"] * 30, "unknown")
        ),
    ]
    revisits_df = read_archives(spark, tmp_path).filter("record_type = 'revisit'")
    assert_rows(
        revisits_df.select("record_id", "refers_to", "status", "payload"), expected
    )


def test_edge_case_pages_round_trip(spark, hot, tiny_batches, tmp_path):
    rows = awkward_pages()
    output_dir = tmp_path / "odd [name]"
    conflicting_columns = {
        name: F.lit("theirs") for name in ("payload", "content", "original")
    }
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    write_archives(
        pages_df, output_dir, segment_bytes=900, chunk_bytes=77, records_per_file=500
    )

    def make_expected_row(page_id, url, html):
        is_revisit = html == rows[0][2] and page_id != 29
        target_uri = (
            NO_URL if url is None else url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        )
        return (
            page_id,
            target_uri,
            *(("revisit", 29) if is_revisit else ("response", None)),
            "ok",
            (html or "").encode(),
        )

    assert_rows(
        read_archives(spark, output_dir).drop("date", "record_id"),
        [make_expected_row(*row) for row in rows],
    )


def test_writes_one_gzip_member_per_record_and_segments_span_files(spark, tmp_path):
    payload = random.Random(1).randbytes(2000)
    pages_df = create_local_df(
        spark,
        [(7, "http://example.org/", payload)],
        "page_id int, url string, html binary",
    )
    capture_time = datetime.datetime(2025, 3, 3, 12, tzinfo=datetime.timezone.utc)
    write_archives(
        pages_df,
        tmp_path / "out",
        segment_bytes=1000,
        chunk_bytes=1500,
        records_per_file=2,
        date=capture_time,
    )

    files = sorted((tmp_path / "out").glob("*.warc.gz"))
    records = []
    for data in map(type(tmp_path).read_bytes, files):
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(data))
            data = decompressor.unused_data
    headers, blocks = zip(
        *(record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1) for record in records)
    )
    parsed_headers = [
        dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        for header in headers
    ]
    assert len(files) == 2 and all(
        header.startswith(b"WARC/1.1\r\n") for header in headers
    )
    assert [fields["WARC-Type"] for fields in parsed_headers] == [
        "response",
        "continuation",
        "continuation",
    ]
    assert [fields["WARC-Segment-Number"] for fields in parsed_headers] == [
        "1",
        "2",
        "3",
    ]
    assert [int(fields["Content-Length"]) for fields in parsed_headers] == [
        len(block) for block in blocks
    ]
    assert {fields["WARC-Segment-Origin-ID"] for fields in parsed_headers[1:]} == {
        parsed_headers[0]["WARC-Record-ID"]
    }
    assert int(parsed_headers[2]["WARC-Segment-Total-Length"]) == sum(map(len, blocks))
    assert b"".join(blocks).endswith(
        b"\r\n\r\n5dc\r\n%b\r\n1f4\r\n%b\r\n0\r\n\r\n"
        % (payload[:1500], payload[1500:])
    )
    assert_rows(
        read_archives(spark, files).select("date", "payload"),
        [("2025-03-03T12:00:00Z", payload)],
    )


def test_reads_third_party_archives_and_flags_corrupt_records(spark, tmp_path):
    chunked_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    response = (
        chunked_header
        + b"4;name=value\r\nWiki\r\nA\r\npedia page\r\n0\r\nExpires: never\r\n\r\n"
    )
    first_segment_fields = {"Type": "response", "Segment_Number": 1}
    compressed = [
        make_record(b"software: other", Type="warcinfo", Record_ID="info"),
        continuation("scattered", 3, response[70:], len(response)),
        *[continuation("scattered", 2, response[20:70])] * 2,
        continuation("gap", 3, b"c", 3),
        continuation("short", 2, b"b", 3),
        continuation("headless", 2, b"b", 2),
        make_record(b"", Type="revisit", Record_ID="again", Refers_To="scattered"),
        make_record(b"", Type="revisit", Record_ID="dangling", Refers_To="elsewhere"),
    ]
    uncompressed = [
        make_record(response[:20], Record_ID="scattered", **first_segment_fields),
        *(
            make_record(b"a", Record_ID=record_id, **first_segment_fields)
            for record_id in ("gap", "short", "endless")
        ),
        make_record(
            b"HTTP/1.0 200 OK\n\nas it is", Type="response", Record_ID="unframed"
        ),
        make_record(
            chunked_header + b"5\r\nabc\r\n0\r\n\r\n",
            Type="response",
            Record_ID="misframed",
        ),
        make_record(
            b"changed",
            Type="resource",
            Record_ID="changed",
            Payload_Digest=warc_format.compute_digest(b"old"),
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(compressed)))
    (tmp_path / "b.warc").write_bytes(b"".join(uncompressed[1:]))
    (tmp_path / "c.unnamed").write_bytes(gzip.compress(uncompressed[0]))
    assert read_records(spark, tmp_path).count() == len(compressed) + len(uncompressed)
    expected = [
        *((record_id, "ok", b"Wikipedia page") for record_id in ("scattered", "again")),
        ("unframed", "ok", b"as it is"),
        *(
            (record_id, "missing_segment", None)
            for record_id in ("gap", "headless", "endless")
        ),
        ("short", "wrong_length", None),
        ("misframed", "bad_chunks", None),
        ("changed", "bad_digest", None),
        ("dangling", "no_original", None),
    ]
    assert_rows(
        read_archives(spark, tmp_path).select("record_id", "status", "payload"),
        expected,
    )


def test_write_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, [], PAGES_SCHEMA), tmp_path)


@pytest.mark.parametrize("make_rows", [list, awkward_pages])
def test_query_matches_sql_on_empty_and_edge_case_input(spark, tmp_path, make_rows):
    create_local_df(spark, make_rows(), PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), str(tmp_path), ARCHIVED_PAGES
    )


def test_query_matches_sql_on_sample_pages(spark):
    assert_matches_sql(
        archived_pages(spark, data_dir("sf0.01")), data_dir("sf0.01"), ARCHIVED_PAGES
    )
