"""Check that a corpus too large for the session's partition count runs with more tasks and gives the same results."""

import pytest

from tallyweave.llm import queries
from tallyweave.llm.anchor_routing import FAN_OUT
from tallyweave.llm.passages import find_shared_passages
from tallyweave.llm.simhash import drop_near_duplicates
from tallyweave.operators.sizing import estimate_input_bytes
from tallyweave.session import session_settings
from tallyweave.settings import SHUFFLE_TASK_BYTES
from tests.support import assert_rows

NUM_TASKS = 7


def simulate_large_input(documents):
    settings = {
        SHUFFLE_TASK_BYTES.key: estimate_input_bytes(documents) // NUM_TASKS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return session_settings(documents.sparkSession, settings)


def get_executed_shuffles(df):
    df.collect()
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return [line for line in final_plan.splitlines() if "- Exchange " in line]


@pytest.mark.parametrize(
    "query", [queries.repeated_substrings, queries.stored_token_ids]
)
def test_results_are_unchanged_with_more_tasks(spark, awkward, awkward_dir, query):
    expected = sorted(query(spark, awkward_dir).collect(), key=str)
    with simulate_large_input(awkward):
        assert sorted(query(spark, awkward_dir).collect(), key=str) == expected


def test_source_mix_preserves_order_with_more_tasks(spark, awkward, awkward_dir):
    expected = queries.source_mix(spark, awkward_dir).collect()
    with simulate_large_input(awkward):
        actual = (
            queries.source_mix(spark, awkward_dir)
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert [row[:-1] for row in actual] == expected
    assert {row[-1] for row in actual} == set(range(NUM_TASKS))


def test_substring_search_adds_no_shuffles_with_more_tasks(spark, awkward, awkward_dir):
    texts = awkward.filter("doc_id > 10").selectExpr(
        "doc_id", "xxhash64(text) AS version", "binary(text) AS data"
    )
    with simulate_large_input(awkward):
        routing_shuffles = get_executed_shuffles(
            find_shared_passages(texts, length=50, shard_bytes=1 << 16)
        )
        join_shuffles = get_executed_shuffles(
            queries.repeated_substrings(spark, awkward_dir)
        )
    assert (len(routing_shuffles), len(join_shuffles)) == (3, 2), (
        routing_shuffles + join_shuffles
    )
    assert all(
        f", {NUM_TASKS})" in shuffle for shuffle in routing_shuffles + join_shuffles
    )


def test_each_routing_level_adds_two_shuffles(spark, awkward):
    texts = awkward.filter("doc_id > 10").selectExpr(
        "doc_id", "xxhash64(text) AS version", "binary(text) AS data"
    )
    (total_bytes,) = texts.selectExpr("sum(length(data))").first()
    # Seven blocks need three routing levels, each with one shuffle up the tree and one down.
    with session_settings(spark, {FAN_OUT.key: 2}):
        assert (
            len(
                get_executed_shuffles(
                    find_shared_passages(
                        texts, length=50, shard_bytes=total_bytes // 60
                    )
                )
            )
            == 1 + 2 * 3
        )


def test_drop_near_duplicates_shuffles_text_once_with_more_tasks(awkward):
    expected = drop_near_duplicates(awkward).collect()
    with simulate_large_input(awkward):
        deduplicated = drop_near_duplicates(awkward)
        shuffles = get_executed_shuffles(deduplicated)
    assert_rows(deduplicated, expected)
    assert [f", {NUM_TASKS})" in shuffle for shuffle in shuffles] == [
        True,
        True,
    ], shuffles
