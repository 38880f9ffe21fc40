from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyweave.llm import multiset_hash
from tallyweave.llm.multiset_hash import (
    fingerprint,
    fingerprint_documents,
    from_hex,
    estimate_dice_similarity,
    to_hex,
)
from tallyweave.sources.tables import create_local_df
from tests.llm.brute_force import compute_fingerprint_lanes, compute_similarity
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan


def test_edge_case_rows_match_reference_without_python_udfs(awkward):
    hashed_df = fingerprint_documents(with_conflicting_columns(awkward))
    assert_conflicting_columns_preserved(hashed_df, "fingerprint")
    assert not any(
        node in get_executed_plan(hashed_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert_rows(
        hashed_df.select("doc_id", "fingerprint"),
        [(row[0], compute_fingerprint_lanes(row[1])) for row in make_edge_case_rows()],
    )


def test_large_paragraph_counts_do_not_overflow_into_adjacent_lanes(spark):
    texts = ["again\n" * n for n in (2047, 2048, 2049, 9000)] + [
        "\n".join(map(str, range(4096)))
    ]
    assert_rows(
        make_texts_df(spark, texts).select(fingerprint(F.col("text"))),
        [(compute_fingerprint_lanes(text),) for text in texts],
    )


def test_fingerprint_depends_on_multiplicity_but_not_order(spark):
    texts_df = make_texts_df(
        spark, ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "a", "a b b"]
    )
    first, *others = (
        row[0] for row in texts_df.select(to_hex(fingerprint(F.col("text")))).collect()
    )
    assert [other == first for other in others] == [True, False, False, False, False]


def test_updates_stored_fingerprint_without_original_text(spark):
    stored = to_hex(fingerprint(F.lit("one\ntwo\ntwo\nthree")))
    updated = multiset_hash.update(
        from_hex(stored), inserted=F.lit("four\none"), deleted=F.lit("three\ntwo")
    )
    assert spark.range(1).select(updated).first()[0] == compute_fingerprint_lanes(
        "one\none\ntwo\nfour"
    )


def test_aggregated_fingerprint_matches_concatenated_texts(awkward):
    text_by_source = defaultdict(str)
    for _, text, _, source, _ in make_edge_case_rows():
        text_by_source[source] += f"{text or ''}\n"
    aggregated_df = multiset_hash.aggregate_fingerprints(
        fingerprint_documents(awkward), "source"
    )
    assert_rows(
        aggregated_df,
        [
            (source, compute_fingerprint_lanes(text))
            for source, text in text_by_source.items()
        ],
    )


def test_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start):
        return "\n".join(f"paragraph {n}" for n in range(start, start + 40))

    pairs = [
        (make_paragraphs(0), make_paragraphs(shift)) for shift in (0, 4, 20, 40)
    ] + [(make_paragraphs(0), None), (None, "")]
    similarity = estimate_dice_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    identical, *estimates, one_empty, both_empty = (
        create_local_df(spark, pairs, "a string, b string").select(similarity).collect()
    )
    assert (identical[0], one_empty[0], both_empty[0]) == (1, 0, 1)
    assert [row[0] for row in estimates] == pytest.approx([0.9, 0.5, 0], abs=0.2)


def test_similarity_matches_reference_and_is_low_for_distinct_single_lines(spark):
    texts = [row[1] for row in make_edge_case_rows()]
    pairs = [
        *zip(texts, texts[1:]),
        *((text, (text or "")[:300]) for text in texts),
        ("a long line", "a long line!"),
    ]
    similarity = estimate_dice_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    actual = [
        row[0]
        for row in create_local_df(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert (
        actual == pytest.approx([compute_similarity(*pair) for pair in pairs])
        and actual[-1] < 0.3
    )
