import random
import re

import numpy as np
import pytest
import xxhash

from tallyweave.llm.queries import simhash_groups
from tallyweave.llm.simhash import (
    BUCKET_ROWS,
    find_near_duplicate_edges,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyweave.session import session_settings
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import materialize
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan


def reference_simhash(text):
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in split_on_ascii_whitespace(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({node}).union(*adjacent)]
    return set(components)


def is_close(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 3


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    for group in find_connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints], is_close
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, fingerprint, min_doc_id) for doc_id, fingerprint in members
        )


def generate_clustered_fingerprints(n):
    """Generate up to `n` distinct fingerprints, each a small Hamming distance from one of two cluster centres."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) | 1 << 63, rng.getrandbits(63)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(3, 7)))
        for _ in range(n)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    )


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_pivot_pruning_keeps_all_near_duplicate_pairs(distance):
    fingerprints = generate_clustered_fingerprints(400)
    actual = find_near_duplicate_pairs(
        np.zeros(len(fingerprints)), fingerprints, distance
    )
    expected = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    assert sorted(map(sorted, actual.T.tolist())) == expected.tolist()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(400).view(np.int64).tolist()
    with session_settings(
        spark, {BUCKET_ROWS.key: 5, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    ):
        edges = find_near_duplicate_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint bigint"), 3
        ).collect()
    undirected_edges = set(map(frozenset, edges))
    expected = find_connected_components(fingerprints, is_close)
    assert 20 < len(expected) < len(fingerprints) - 20
    assert (
        find_connected_components(fingerprints, lambda a, b: {a, b} in undirected_edges)
        == expected
    )


def test_edge_case_rows_match_brute_force(spark, awkward_dir, hot):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected_groups(make_edge_case_rows())
    ]
    assert_rows(simhash_groups(spark, awkward_dir), expected)


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(1, 900).split()
    texts = [" ".join(words[start : start + 800]) for start in range(60, -1, -1)] + [
        generate_text(2)
    ]
    expected = sorted(expected_groups(enumerate(texts)))
    assert any(
        not is_close(fingerprint, expected[min_doc_id][1])
        for _, fingerprint, min_doc_id in expected
    )
    actual = find_near_duplicate_groups(make_texts_df(spark, texts)).drop("fingerprint")
    assert_rows(actual, [(doc_id, min_doc_id) for doc_id, _, min_doc_id in expected])


def test_drop_near_duplicates_keeps_one_row_per_group(awkward):
    deduplicated = drop_near_duplicates(with_conflicting_columns(awkward))
    assert_conflicting_columns_preserved(deduplicated)
    duplicate_ids = {None, 101, 102, 105, 106}
    assert_rows(
        deduplicated.select("doc_id"),
        zip([*({row[0] for row in make_edge_case_rows()} - duplicate_ids), 6]),
    )


def test_hot_key_rows_are_pre_aggregated_separately(spark, hot):
    rows = [(None, None), (5, generate_text(1)), (7, generate_text(2))]
    skewed_df = create_local_df(
        spark,
        rows + rows[:2] * 200 + [(9, generate_text(1))] * 200,
        "doc_id bigint, text string",
    )
    deduplicated = drop_near_duplicates(materialize(skewed_df))
    assert "Union" in get_executed_plan(deduplicated)
    assert_rows(deduplicated, rows)
