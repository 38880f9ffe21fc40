"""Test every operator and stage on synthetic multi-megabyte texts with the relevant content at the very end."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from tallyweave.llm import queries
from tallyweave.llm.multiset_hash import fingerprint_documents
from tallyweave.workspace import materialize
from tests.llm import brute_force
from tests.llm.conftest import write_corpus
from tests.llm.support import generate_text
from tests.llm.test_quality import compute_base_counts
from tests.llm.test_tokens import BYTES, WORDS, pack_token_ids, reference_token_ids
from tests.support import assert_rows, rows_of

BOOK_ID = 100
LICENSE_NOTICE = "Released under the MIT License"


@pytest.fixture(scope="module")
def book():
    """Return three megabytes of text followed by a full copy of a short document and a license notice."""
    rng = random.Random(0)
    words = generate_text(0, 3000, "ru").split()
    lines = (" ".join(rng.choices(words, k=25)) for _ in range(11_500))
    return "\n".join(lines) + f"\n{generate_text(1)}\n{LICENSE_NOTICE}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, book):
    short_docs = [
        (n, generate_text(n, 60 if n < 20 else 5, lang), lang)
        for n, lang in enumerate(["ru", "en"] * 15)
    ]
    rows = [
        (*row, "library", len(row[1])) for row in [*short_docs, (BOOK_ID, book, "ru")]
    ]
    assert len(book.encode()) > 3e6
    return write_corpus(spark, tmp_path_factory.mktemp("long"), rows)


@pytest.fixture(scope="module")
def of_book(spark, folder):
    return lambda query, *columns: rows_of(
        query(spark, folder).filter(f"doc_id = {BOOK_ID}").selectExpr(*columns)
    )


def test_language_license_and_quality_queries(of_book, book):
    assert of_book(
        queries.document_languages, "lang_pred", "score > 0.99", "n_switches > 0"
    ) == [("ru", True, True)]
    assert of_book(queries.license_matches, "matched_text", "span_end") == [
        (LICENSE_NOTICE, len(book))
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert of_book(queries.quality_verdicts, *count_columns) == [
        compute_base_counts(book)
    ]
    assert of_book(queries.quality_scores, "predicted") == [(1,)]


def test_fingerprinting_and_deduplication(spark, folder, of_book, book):
    hashed_df = fingerprint_documents(queries.read_documents(spark, folder)).filter(
        f"doc_id = {BOOK_ID}"
    )
    assert_rows(
        hashed_df.select("fingerprint"),
        [(brute_force.compute_fingerprint_lanes(book),)],
    )
    assert of_book(queries.simhash_groups, "component_id") == [(BOOK_ID,)]
    expected_sha256 = hashlib.sha256(
        book.replace(generate_text(1), "").encode()
    ).hexdigest()
    assert of_book(queries.repeated_substrings, "n_removed", "kept_sha256") == [
        (len(generate_text(1)), expected_sha256)
    ]


def test_packing_and_token_store(of_book, book):
    assert of_book(queries.packed_pieces, "sum(length)") == [
        (len(reference_token_ids(WORDS, book)),)
    ]
    assert of_book(queries.stored_token_ids, "ids_crc32") == [
        (zlib.crc32(pack_token_ids(reference_token_ids(BYTES, book))),)
    ]


def test_all_pipeline_stages(spark, folder, book):
    *filters, mix, pack = (stage for _, stage in corpus_pipeline.STAGES)
    docs = queries.read_documents(spark, folder)
    deduped_text = book.replace(generate_text(1), "")
    for stage in filters:
        docs = materialize(stage(spark, docs, folder))
    assert_rows(docs.filter(f"doc_id = {BOOK_ID}").select("text"), [(deduped_text,)])

    copies_df = docs.filter(f"doc_id = {BOOK_ID}").selectExpr(
        "explode(sequence(1, 3)) AS doc_id", "text", "source"
    )
    mixed_df = materialize(mix(spark, copies_df, folder))
    (n_tokens,) = pack(spark, mixed_df, folder).selectExpr("sum(n_tokens)").first()
    assert (
        n_tokens == mixed_df.count() * len(reference_token_ids(WORDS, deduped_text)) > 0
    )
