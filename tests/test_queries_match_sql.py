"""Tests comparing every query that can be expressed in SQL with its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyweave.plans.catalog import all_queries
from tallyweave.session import session_settings
from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_matches_sql,
    data_dir,
    get_executed_plan,
)

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
MAIN_JOBS = [
    "word_count",
    "top_words",
    "common_friends",
    "kmeans_fixed",
    "kmeans_fit",
    "cells_workflow",
]
EMPTY_INPUT_SENSITIVE_QUERIES = [
    *MAIN_JOBS,
    "count_input_words",
    "rank_words",
    "sequence_file_counts",
    "friend_components",
    "friend_hops",
    "cluster_profile",
    "cells_add_family",
    "cells_compact",
    "cells_delete_ranges",
    "cells_scan_ranges",
    "cells_serve_regions",
    "cells_rekey",
    "stream_word_count",
    "stream_mutual_links",
]


def compare(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, folder, REFERENCE_SQL[name])
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_executed_plan(result_df)


def run_selected_comparisons(request, spark, folder):
    """Run the comparisons for all selected tests using the calling fixture, concurrently since each mostly waits."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, spark, folder, name) for name in names}


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with session_settings(spark, LOW_THRESHOLD_CONF):
        return run_selected_comparisons(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark):
    return run_selected_comparisons(request, spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_comparisons(request, spark, empty_dir)


def make_query_params(defaults):
    """Return a pytest param per query with reference SQL, marking those not in `defaults` as exhaustive (opt-in)."""
    return [
        name if name in defaults else pytest.param(name, marks=pytest.mark.exhaustive)
        for name in REFERENCE_SQL
    ]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys(on_odd_tables, name):
    on_odd_tables[name].result()


@pytest.mark.parametrize("name", make_query_params(MAIN_JOBS))
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", make_query_params(EMPTY_INPUT_SENSITIVE_QUERIES))
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    with (
        pytest.raises(ValueError, match="need 8 points")
        if name == "kmeans_seed"
        else nullcontext()
    ):
        on_empty_tables[name].result()
