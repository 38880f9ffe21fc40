"""Test periodic run detection against a brute-force search over all periods. The repetitive texts are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import periodic_runs
from tallyweave.llm.periodic_runs import find_periodic_runs, locate_loops
from tallyweave.llm.queries import read_table
from tallyweave.llm.suffix_automaton import find_maximal_runs
from tallyweave.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan

_REPEATED_UNITS = st.builds(
    lambda unit, n_repeats: unit * n_repeats,
    st.lists(st.sampled_from("abAé"), max_size=5),
    st.integers(1, 7),
)
_NESTED_REPEATS = st.builds(
    lambda runs, n_repeats: sum(runs, []) * n_repeats,
    st.lists(_REPEATED_UNITS, max_size=4),
    st.integers(1, 5),
)
SEQUENCES = st.lists(_NESTED_REPEATS, max_size=3).map(lambda parts: sum(parts, []))


def assert_equals_brute_force(text, actual, *thresholds):
    words = split_on_ascii_whitespace(text)
    expected_runs = brute_force.periodic_runs(words, *thresholds)
    assert [
        (run["start"], run["length"], run["period"]) for run in actual["runs"]
    ] == expected_runs
    assert split_on_ascii_whitespace(actual["collapsed"]) == brute_force.collapse_runs(
        words, expected_runs
    )
    assert actual["n_dropped"] == len(words) - len(
        split_on_ascii_whitespace(actual["collapsed"])
    )


@settings(deadline=None, max_examples=400, database=None)
@given(SEQUENCES | st.lists(st.sampled_from("ab"), max_size=80))
def test_suffix_automaton_finds_all_maximal_runs(letters):
    assert find_maximal_runs(
        [ord(letter) for letter in letters], 2, 2
    ) == brute_force.periodic_runs(letters, 2, 2)


def test_finds_dense_runs_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 2000:
        previous, current = current, current + previous
    assert find_maximal_runs(current, 2, 2) == brute_force.periodic_runs(current, 2, 2)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(SEQUENCES, max_size=4),
    st.sampled_from([(6, 4), (2, 2), (3, 3), (4, 4), (20, 2)]),
)
def test_runs_survive_prefilter_and_do_not_cross_documents(sequences, thresholds):
    texts = [" ".join(words) for words in sequences]
    for text, actual in zip(
        texts,
        periodic_runs._find_runs_in_batch(
            *thresholds, pa.array(texts, pa.string())
        ).to_pylist(),
    ):
        assert_equals_brute_force(text, actual, *thresholds)


def test_collapsing_runs_preserves_surrounding_whitespace(spark):
    text = (
        " Title\n\nbuy now\tbuy now buy  now\nbuy now buy\n\nThe end. no no no no no\n"
    )
    (row,) = find_periodic_runs(make_texts_df(spark, [text])).collect()
    assert (row.runs, row.collapsed) == (
        [(1, 9, 2)],
        " Title\n\nbuy now\n\nThe end. no no no no no\n",
    )


def test_handles_edge_case_rows(awkward, tiny_batches):
    runs_df = find_periodic_runs(
        with_conflicting_columns(awkward).withColumnRenamed("lang", "runs")
    )
    assert_conflicting_columns_preserved(runs_df)
    assert (
        "Exchange" not in get_executed_plan(runs_df)
        and runs_df.count() == awkward.count()
    )
    for row in runs_df.collect():
        assert_equals_brute_force(row.text, row)
    assert find_periodic_runs(awkward.limit(0)).collect() == []


def test_sample_documents_match_brute_force(spark):
    rows = find_periodic_runs(
        read_table(spark, data_dir("sf0.001"), "documents")
    ).collect()
    assert any(row.runs for row in rows)
    for row in rows:
        assert_equals_brute_force(row.text, row)


def test_finds_long_period_in_multi_megabyte_text(spark):
    unit = generate_text(1, 100_000)
    (row,) = (
        find_periodic_runs(make_texts_df(spark, [f"start {f'{unit} ' * 5} end"]))
        .drop("text")
        .collect()
    )
    assert (row.runs, row.collapsed) == ([(1, 500_000, 100_000)], f"start {unit}  end")


def test_rejects_min_repeats_of_one(awkward):
    with pytest.raises(ValueError, match="min_repeats"):
        find_periodic_runs(awkward, min_repeats=1)


def test_locate_loops_adds_byte_spans_and_repeating_units_to_runs(spark):
    texts = [
        "é  ha\tho ha ho ha ho\nha ho ha end",
        None,
        "",
        "no loop here",
        "😀 " + "a a a a a a b " * 4,
    ]
    documents = create_local_df(
        spark, [(text, "theirs") for text in texts * 2], "text string, loops string"
    )
    rows = locate_loops(find_periodic_runs(documents.coalesce(1))).collect()
    assert (
        rows[0].loops == [(1, 9, 2, 4, 30, "ha\tho")]
        and [len(row.loops) for row in rows] == [1, 0, 0, 0, 5] * 2
    )
    for row in rows:
        assert [loop[:3] for loop in row.loops] == row.runs
        for start, length, period, span_start, span_end, unit in row.loops:
            words = row.text.split()[start : start + length]
            assert (
                row.text.encode()[span_start:span_end].decode().split() == words
                and unit.split() == words[:period]
            )
    assert locate_loops(documents.limit(0)).isEmpty()
