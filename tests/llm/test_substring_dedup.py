import hashlib
import os
import random
import re
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import anchor_routing
from tallyweave.llm.anchor_routing import FAN_OUT
from tallyweave.llm.passages import find_shared_passages
from tallyweave.llm.queries import read_table, repeated_substrings
from tallyweave.llm.substring_dedup import (
    SHARD_BYTES,
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tallyweave.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tallyweave.operators.sizing import widened
from tallyweave.session import session_settings
from tallyweave.workspace import IterationCheckpoints
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, rows_of

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 12]), max_size=60
).map(b"".join)


def brute_force_dedup(rows, min_length):
    """Yield (doc_id, encoded text, removed spans, kept bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_substring.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[data[start : start + min_length]] < doc_id
            ):
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield doc_id, data, spans, b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )


def expected_digests(rows):
    for doc_id, data, spans, kept_bytes in brute_force_dedup(rows, 50):
        yield doc_id, len(data), len(data) - len(kept_bytes), len(
            spans
        ), hashlib.sha256(kept_bytes).hexdigest()


@settings(deadline=None, max_examples=200, database=None)
@given(REPETITIVE_BYTES, st.sampled_from([1, 5, 10, 13, 20, 1000]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 32, 200]), min_size=3, max_size=3)).map(
            sorted
        )
    )
)
def test_merged_runs_are_sorted(runs):
    strings = np.array([string for run in runs for string in run], np.uint8).reshape(
        -1, 3
    )
    order = merge_sorted_runs(
        strings, np.array([run_id for run_id, run in enumerate(runs) for _ in run], int)
    )
    assert sorted(order) == list(range(len(strings))) and strings[
        order
    ].tolist() == sorted(strings.tolist())


def test_edge_case_rows_match_brute_force(spark, awkward_dir):
    assert_rows(
        repeated_substrings(spark, awkward_dir), expected_digests(make_edge_case_rows())
    )


def test_sample_documents_match_brute_force(spark):
    rows = read_table(spark, data_dir("sf0.01"), "documents").collect()
    assert_rows(repeated_substrings(spark, data_dir("sf0.01")), expected_digests(rows))


@pytest.mark.parametrize("length, fan_out", [(1, 256), (9, 256), (50, 256), (50, 2)])
def test_finds_duplicates_and_frequent_passages_across_shards(
    spark, tiny_batches, length, fan_out
):
    rng = random.Random(length)
    original = generate_text(0, 50, "de")
    edit_positions = (rng.randrange(len(original)) for _ in range(15))
    texts = [original] * 10 + [
        original[:pos] + "ß" + original[pos + 1 :] for pos in edit_positions
    ]
    texts += [
        f"{generate_text(n, 9)} {original[: rng.randint(35, 60)]}{generate_text(-n, 9)}"
        for n in range(25)
    ]
    texts += [
        "".join(rng.choices(["a", "ab", "\0", "a" * 30], k=rng.randint(0, 40)))
        for _ in range(15)
    ]
    rng.shuffle(texts)
    with session_settings(spark, {SHARD_BYTES.key: 600, FAN_OUT.key: fan_out}):
        actual = (
            find_duplicate_substrings(make_texts_df(spark, texts), length)
            .orderBy("doc_id")
            .collect()
        )
    for row, (_, data, spans, kept_bytes) in zip(
        actual, brute_force_dedup(enumerate(texts), length), strict=True
    ):
        assert (row.removed_spans, row.kept_bytes, row.n_removed) == (
            spans,
            kept_bytes,
            len(data) - len(kept_bytes),
        )


def find_passages_with_boilerplate(spark, n_blocks, fan_out):
    """Find the shared passages in `n_blocks` blocks of eight 512-byte texts that all have a common prefix."""
    texts = make_texts_df(
        spark,
        [
            f"{generate_text(0, 15)} {generate_text(seed, 120)}"[:512]
            for seed in range(1, 8 * n_blocks + 1)
        ],
    )
    with session_settings(spark, {FAN_OUT.key: fan_out}):
        return find_shared_passages(
            texts.selectExpr("doc_id", "0L AS version", "binary(text) AS data"),
            50,
            shard_bytes=512,
        )


def test_multilevel_anchor_routing_matches_single_level(spark):
    single_level_rows = rows_of(find_passages_with_boilerplate(spark, 11, fan_out=256))
    assert len(single_level_rows) >= 88
    assert_rows(find_passages_with_boilerplate(spark, 11, fan_out=3), single_level_rows)


@pytest.mark.parametrize("n_blocks", [16, 32, 64])
def test_routed_rows_scale_linearly_with_bounded_group_size(
    spark, monkeypatch, n_blocks
):
    routed_dfs = []
    monkeypatch.setattr(
        anchor_routing,
        "widened",
        lambda df, *args: routed_dfs.append(df) or widened(df, *args),
    )
    find_passages_with_boilerplate(spark, n_blocks, fan_out=8)
    level_stats = [
        df.groupBy("node").count().selectExpr("sum(count)", "max(count)").first()
        for df in routed_dfs[:2]
    ]
    assert (
        level_stats[0] == (8 * n_blocks, 8)
        and level_stats[1][0] <= 8 * n_blocks
        and level_stats[1][1] <= 8
    )


def test_passage_checkpoint_is_deleted_after_spans_are_stored(spark, monkeypatch):
    checkpoint_files = []
    original_store = IterationCheckpoints.store
    monkeypatch.setattr(
        IterationCheckpoints,
        "store",
        lambda *args: checkpoint_files.append(
            (stored_df := original_store(*args)).inputFiles()
        )
        or stored_df,
    )
    find_duplicate_substrings(make_texts_df(spark, [generate_text(1)] * 2))
    assert [os.path.exists(urlparse(files[0]).path) for files in checkpoint_files] == [
        False,
        True,
    ]


def test_substring_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "-" * 49
    texts = [f"é{shared}😀", f"<©{shared}😁>", f"[{shared}]", None, f"é{shared}😀"]
    deduplicated = remove_duplicate_substrings(
        with_conflicting_columns(make_texts_df(spark, texts))
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert_rows(
        deduplicated.select("doc_id", "text"),
        enumerate([texts[0], "<>", texts[2], None, ""]),
    )
