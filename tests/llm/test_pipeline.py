from collections import Counter

import pytest

import corpus_pipeline
from tallyweave.llm import queries
from tallyweave.llm.multiset_hash import fingerprint_documents
from tallyweave.workspace import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def document_fingerprints(spark, folder):
    return fingerprint_documents(queries.read_documents(spark, folder))


def count_doc_ids(documents):
    return Counter(row.doc_id for row in documents.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark, awkward, awkward_dir):
    results = [with_conflicting_columns(awkward)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], awkward_dir)))
    input_df, filtered_df, deduped_df, passage_deduped_df, mixed_df, packed_df = results
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert_conflicting_columns_preserved(mixed_df)

    assert count_doc_ids(input_df) - count_doc_ids(filtered_df) >= Counter(
        [100, 101, 102, 103, None]
    )
    assert count_doc_ids(filtered_df) - count_doc_ids(deduped_df) == Counter(
        [5, 105, 106, None]
    )
    assert count_doc_ids(deduped_df).keys() >= set(range(36))

    before, after = (
        {row.doc_id: row for row in result.collect()}
        for result in (deduped_df, passage_deduped_df)
    )
    assert (
        before[1].text[:150] in before[107].text
        and before[1].text[50:100] not in after[107].text
    )
    assert after[1] == before[1] and all(
        row.n_chars == len(row.text) for row in after.values()
    )

    copy_counts = count_doc_ids(mixed_df)
    assert copy_counts.keys() <= after.keys() and max(copy_counts.values()) > 2
    assert (
        Counter(
            piece.doc_id
            for row in packed_df.collect()
            for piece in row.pieces
            if piece.start == 0
        )
        == copy_counts
    )


def test_passage_deduplication_does_not_add_missing_length_column(spark, awkward_dir):
    texts_df = make_texts_df(
        spark,
        [generate_text(1), f"{generate_text(1)} and more", generate_text(1), None],
    )
    assert_rows(
        corpus_pipeline.remove_repeated_passages(spark, texts_df, awkward_dir),
        [(0, generate_text(1)), (1, " and more")],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.source_mix,
        queries.simhash_groups,
        queries.packed_pieces,
        queries.license_matches,
        document_fingerprints,
        queries.repeated_substrings,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.stored_token_ids,
        corpus_pipeline.run,
    ],
)
def test_empty_table_returns_empty_result(spark, no_documents_dir, query):
    assert query(spark, no_documents_dir).collect() == []
