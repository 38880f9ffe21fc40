"""Test tokenization, packing and the token store against the tokenizers library applied to unsplit texts."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyweave.llm.packing import pack_documents, compute_piece_lengths
from tallyweave.llm.queries import packed_pieces, read_table, stored_token_ids
from tallyweave.llm.token_files import PlaneFormat, TokenStore
from tallyweave.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, get_executed_plan

WORDS = ("word_bpe_49k.json", 1)
BYTES = ("byte_bpe_50k.json", 2)

WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u180e\ufeff"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,;!'\0aZ9éΣİ中😀\u0301",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def loaded(kind):
    vocabulary = Vocabulary.load(*kind)
    return vocabulary, Tokenizer.from_str(vocabulary.definition), Encoder(vocabulary)


def reference_token_ids(kind, text):
    return [*loaded(kind)[1].encode(text or "", add_special_tokens=False).ids, kind[1]]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("kind", [WORDS, BYTES])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_reference(kind, texts):
    encoder = loaded(kind)[2]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.cuts_between_words
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        reference_token_ids(kind, text) for text in texts
    ]


@pytest.mark.parametrize("kind", [WORDS, BYTES])
def test_encoding_european_scripts_matches_reference(kind):
    text = " ".join(
        f"{letter} a{letter} {letter}{chr(ord(letter) + 1)}b"
        for letter in map(chr, range(0x41, 0x530))
    )
    assert loaded(kind)[2].encode(pa.array([text]))[0].tolist() == reference_token_ids(
        kind, text
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = json.loads(loaded(BYTES)[0].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), 0)
    text = "Well, well."
    assert (
        Encoder(vocabulary).encode(pa.array([text]))[0][:-1].tolist()
        == reference_token_ids(BYTES, f" {text}")[:-1]
    )


@pytest.mark.parametrize("slack", [0, 32, 2048])
def test_piece_lengths_cover_all_tokens_with_bounded_padding(slack):
    for n_tokens in range(1, 4200):
        lengths = list(compute_piece_lengths(n_tokens, 2048, slack))
        assert sum(lengths) == n_tokens
        assert sum(2048 // (2048 // length) - length for length in lengths) <= slack
        assert slack < 2048 or len(lengths) == -(-n_tokens // 2048)


def test_sequence_piece_count_matches_size_class(awkward, tiny_batches):
    packed = pack_documents(
        with_conflicting_columns(awkward), loaded(WORDS)[0], capacity=100, max_slack=2
    )
    sequences = packed.collect()
    assert "Exchange" not in get_executed_plan(packed)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert {None, 1, 2} <= {sequence.size_class for sequence in sequences}

    actual = Counter()
    for sequence in sequences:
        lengths, ids = [piece.length for piece in sequence.pieces], np.frombuffer(
            sequence.token_ids, "<u4"
        ).tolist()
        assert sum(lengths) == len(ids) == sequence.n_tokens <= 100
        if sequence.size_class:
            assert [100 // length for length in lengths] == [
                sequence.size_class
            ] * sequence.size_class
        for doc_id, start, length, _, offset in sequence.pieces:
            actual.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(ids[offset : offset + length], start)
            )
    assert actual == Counter(
        (row[0], *indexed_token)
        for row in make_edge_case_rows()
        for indexed_token in enumerate(reference_token_ids(WORDS, row[1]))
    )


def test_sample_documents_are_packed_losslessly_with_little_padding(spark):
    input_dir = data_dir("sf0.001")
    token_ids_by_doc = {
        row.doc_id: reference_token_ids(WORDS, row.text)
        for row in read_table(spark, input_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, input_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and np.mean(list(sequence_lengths.values())) > 0.97 * 2048
    )


def test_compress_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0301, 0x0503], "<u4")
    assert list(map(zstandard.decompress, PlaneFormat(11, 8, 2).compress(ids, 3))) == [
        b"\2\1",
        b"\1\3",
        b"\3",
        b"\5",
    ]
    assert list(map(zstandard.decompress, PlaneFormat(2, 1, 8).compress(ids, 3))) == [
        b"\x60",
        b"\xa0",
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 17, 32])
def test_chunk_ranges_round_trip(plane_bits, id_bits):
    ids = np.random.default_rng(0).integers(0, 2**id_bits, 25).astype("<u4")
    plane_format = PlaneFormat(id_bits, plane_bits, block_ids=10)
    frames = plane_format.compress(ids, level=1)
    offsets = list(accumulate(map(len, frames), initial=0))
    for start, stop in [(0, 25), (0, 0), (3, 7), (9, 21), (10, 20), (24, 25)]:
        assert (
            plane_format.decompress(b"".join(frames), offsets, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def expected_store_rows():
    """Return (doc_id, start offset, token ids) for each edge-case row, in token store order."""
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
    )
    encoded_docs = [reference_token_ids(BYTES, row[1]) for row in rows]
    return [
        (row[0], start, token_ids)
        for row, start, token_ids in zip(
            rows, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_store_returns_every_document_and_any_range(
    spark, awkward, tmp_path, tiny_batches
):
    store = TokenStore(spark, tmp_path / "ids")
    expected = expected_store_rows()
    store.write(
        with_conflicting_columns(awkward),
        loaded(BYTES)[0],
        plane_bits=1,
        block_ids=500,
        chunk_ids=900,
        n_shards=3,
    )
    assert_rows(
        store.documents(),
        [
            (doc_id, start, len(ids), pack_token_ids(ids))
            for doc_id, start, ids in expected
        ],
    )

    all_token_ids = [token_id for *_, ids in expected for token_id in ids]
    chunks = store.index().orderBy("start").collect()
    *starts, total = accumulate((chunk.n_ids for chunk in chunks), initial=0)
    assert (starts, total) == ([chunk.start for chunk in chunks], len(all_token_ids))
    for start, stop in [(777, 12_345), (10**9, 10**9 + 1)]:
        parts = sorted(store.ids_between(start, stop).collect())
        assert b"".join(part.token_ids for part in parts) == pack_token_ids(
            all_token_ids[start:stop]
        )


def test_stored_token_ids(spark, awkward_dir):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in expected_store_rows()
    ]
    assert_rows(stored_token_ids(spark, awkward_dir), expected)


def test_rejects_overwrites_and_incomplete_or_corrupt_stores(spark, tmp_path):
    valid_dir = tmp_path / "good"
    corrupt_dir = tmp_path / "bad"
    texts = make_texts_df(spark, [generate_text(1)])
    TokenStore(spark, valid_dir).write(texts, loaded(BYTES)[0])
    with pytest.raises(FileExistsError):
        TokenStore(spark, valid_dir).write(texts, loaded(BYTES)[0])

    # Simulate corruption by copying the chunks with an invalid checksum.
    spark.read.parquet(str(valid_dir / "chunks")).withColumn(
        "checksum", F.lit(1)
    ).write.parquet(str(corrupt_dir / "chunks"))
    spark.read.parquet(str(valid_dir / "index")).write.parquet(
        str(corrupt_dir / "index")
    )
    with pytest.raises(FileNotFoundError, match="finished"):
        TokenStore(spark, corrupt_dir).documents()
    (corrupt_dir / "format.json").write_text((valid_dir / "format.json").read_text())
    with pytest.raises(PythonException, match="checksum"):
        TokenStore(spark, corrupt_dir).documents().collect()
