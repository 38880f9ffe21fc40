"""Tests for friend-list jobs and graph operators. All IDs are synthetic."""

import itertools
import random
from fractions import Fraction
from unittest import mock

import pytest

from tallyweave.jobs import friends as jobs
from tallyweave.operators import friends, graph, similarity, suggestions
from tallyweave.operators.suggestions import suggest_friends
from tallyweave.plans import friends as plans
from tallyweave.plans import friends_sql
from tallyweave.session import session_settings
from tallyweave.settings import HUB_IN_DEGREE, TILE_ROWS
from tallyweave.sources import friend_table
from tallyweave.sources.friend_table import CommonFriendsTable
from tallyweave.sources.tables import create_local_df
from tallyweave.sources.text import MalformedInputError
from tallyweave.workspace import materialize
from tests import brute_force
from tests.support import (
    LOW_THRESHOLD_CONF,
    Stopped,
    assert_rows,
    run_sql,
    get_executed_plan,
    rows_of,
    stopping_before,
    read_output_lines,
    write_lines,
)

# Reference example: two input files of friend lists and the expected common friends of each pair.
FRIEND_LISTS = [
    [
        "100, 200 300 400 500",
        "200, 100 300 400",
        "300, 100 200 400 500",
        "400, 100 200 300",
    ],
    ["500, 100 300", "600, 100"],
]
EXPECTED_COMMON_FRIENDS = [
    "[100,200]\t[300,400]",
    "[100,300]\t[200,400,500]",
    "[100,400]\t[200,300]",
    "[100,500]\t[300]",
    "[200,300]\t[100,400]",
    "[200,400]\t[100,300]",
    "[200,500]\t[100,300]",
    "[200,600]\t[100]",
    "[300,400]\t[100,200]",
    "[300,500]\t[100]",
    "[300,600]\t[100]",
    "[400,500]\t[100,300]",
    "[400,600]\t[100]",
    "[500,600]\t[100]",
]


def make_edges_df(spark, friend_lists):
    rows = [
        (person, friend)
        for person, friend_ids in friend_lists.items()
        for friend in friend_ids
    ]
    return create_local_df(spark, rows, "person string, friend string")


def make_random_friend_lists(seed):
    """Generate 60 friend lists with up to eight of nine hubs and a few other IDs, plus two with all the lowest IDs."""
    rng = random.Random(seed)
    people = [f"{i:02}" for i in range(60)]
    friend_lists = {
        person: {
            *rng.sample("ABCDEFGHI", rng.choice([0, 1, 1, 2, 3, 8])),
            *rng.sample(people, rng.randrange(3)),
        }
        for person in people
    }
    return {**friend_lists, "70": {"A", *people[:50]}, "71": {"A", "B", *people}}


def test_common_friends_match_reference_output(spark, tmp_path):
    paths = [
        write_lines(tmp_path / f"in{i}" / "lists.txt", lines)
        for i, lines in enumerate(FRIEND_LISTS)
    ]
    jobs.common_friends(spark, paths, tmp_path / "lists", tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == EXPECTED_COMMON_FRIENDS
    assert read_output_lines(tmp_path / "lists")[:2] == [
        "100\t200,300,400,500,600",
        "200\t100,300,400",
    ]
    with pytest.raises(FileExistsError):
        jobs.common_friends(spark, paths, tmp_path / "other", tmp_path / "out")


def test_output_is_sorted_bytewise_by_formatted_pair(spark, tmp_path):
    input_path = write_lines(
        tmp_path / "in", [f"{person}, x" for person in ("1", "1+", "10", "9", "90")]
    )
    jobs.common_friends(spark, input_path, tmp_path / "lists", tmp_path / "out")
    output_lines = read_output_lines(tmp_path / "out")
    assert (
        output_lines == sorted(output_lines, key=str.encode) and len(output_lines) == 10
    )
    assert output_lines.index("[1,90]\t[x]") < output_lines.index("[1,9]\t[x]")


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["a, x", "b, x x", "c x", "d, x, y"])
    with pytest.raises(MalformedInputError):
        jobs.common_friends(
            spark, input_path, tmp_path / "lists", tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out").exists()
    result_df = jobs.common_friends(
        spark, input_path, tmp_path / "lists", tmp_path / "out", overwrite=True
    )
    assert_rows(result_df, [("a", "b", ["x"], 1)])
    rejected_df = spark.read.parquet(str(tmp_path / "lists-rejected")).drop("file_path")
    assert_rows(rejected_df, [("c x", "no_comma"), ("d, x, y", "extra_comma")])


def test_resume_reuses_inverted_lists_only_for_unchanged_input(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["a, x", "b, x"])
    jobs.common_friends(spark, input_path, tmp_path / "lists", tmp_path / "first")
    resumed_df = jobs.common_friends(
        spark, input_path, tmp_path / "lists", tmp_path / "second", resume=True
    )
    assert_rows(resumed_df, [("a", "b", ["x"], 1)])
    other_path = write_lines(tmp_path / "other", ["c, y"])
    with pytest.raises(FileExistsError):
        jobs.common_friends(
            spark, other_path, tmp_path / "lists", tmp_path / "third", resume=True
        )
    write_lines(tmp_path / "in", ["this would, change", "the result, change"])
    with pytest.raises(FileExistsError):
        jobs.common_friends(
            spark, input_path, tmp_path / "lists", tmp_path / "third", resume=True
        )


def test_resume_completes_interrupted_second_step_without_overwrite(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["a, x", "b, x"])
    output_path = tmp_path / "out"
    with mock.patch.object(
        jobs.friend_files, "write_common_friends", side_effect=Stopped
    ), pytest.raises(Stopped):
        jobs.common_friends(spark, input_path, tmp_path / "lists", output_path)
    write_lines(
        output_path
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / "part-00000-stopped.txt",
        ["[a,b]\t[x]"],
    )
    for _ in range(2):
        jobs.common_friends(
            spark, input_path, tmp_path / "lists", output_path, resume=True
        )
        assert read_output_lines(output_path) == ["[a,b]\t[x]"]

    write_lines(tmp_path / "foreign" / "_temporary" / "file", ["not this run's"])
    with pytest.raises(FileExistsError):
        jobs.common_friends(
            spark, input_path, tmp_path / "lists", tmp_path / "foreign", resume=True
        )


def test_resume_recomputes_incomplete_inverted_lists(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["a, stale", "b, stale"])
    with stopping_before("_inputs"), pytest.raises(Stopped):
        jobs.common_friends(spark, input_path, tmp_path / "lists", tmp_path / "out")
    write_lines(tmp_path / "in", ["a, x", "b, x"])
    df = jobs.common_friends(
        spark,
        input_path,
        tmp_path / "lists",
        tmp_path / "out",
        resume=True,
        overwrite=True,
    )
    assert_rows(df, [("a", "b", ["x"], 1)])


@pytest.mark.parametrize("thresholds", [{}, LOW_THRESHOLD_CONF])
def test_hub_is_written_on_one_line_regardless_of_thresholds(
    spark, tmp_path, thresholds
):
    people = [f"{i:02}" for i in range(40)]
    input_path = write_lines(tmp_path / "in", [f"{person}, hub" for person in people])
    with session_settings(spark, thresholds):
        inverted_df = jobs.save_inverted_lists(
            make_edges_df(spark, dict.fromkeys(people, ["hub"])), tmp_path / "saved"
        )
        jobs.common_friends(spark, input_path, tmp_path / "lists", tmp_path / "out")
    assert_rows(inverted_df, [("hub", ",".join(people), 40)])
    assert (
        read_output_lines(tmp_path / "saved")
        == read_output_lines(tmp_path / "lists")
        == ["hub\t" + ",".join(people)]
    )
    assert read_output_lines(tmp_path / "out") == [
        f"[{a},{b}]\t[hub]" for a, b in itertools.combinations(people, 2)
    ]


def test_hub_split_across_continued_lines_round_trips(spark, hot, tmp_path):
    people = [f"{i:02}" for i in range(40)]
    input_path = write_lines(tmp_path / "in", [f"{person}, hub" for person in people])
    jobs.common_friends(
        spark, input_path, tmp_path / "lists", tmp_path / "out", continued_lines=True
    )
    chunks = [
        line.removeprefix("hub\t") for line in read_output_lines(tmp_path / "lists")
    ]
    assert len(chunks) > 1 and ",".join(chunks) == ",".join(people)
    pairs_df = jobs.build_pairs_from_inverted_lists(spark, tmp_path / "lists")
    assert_rows(pairs_df, [(a, b, "hub") for a, b in itertools.combinations(people, 2)])


def test_excluded_hubs_are_written(spark, tmp_path):
    edges_df = make_edges_df(spark, {"a": "hx", "b": "h", "h": "hx"})
    assert_rows(
        jobs.find_common_friends_excluding_hubs(edges_df, 2, tmp_path / "hubs"),
        [("a", "h", ["x"], 1)],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "hubs")), [("h", 3)])


def test_incremental_pairs_match_full_recompute(spark, table_name):
    batches = [{"a": "xy", "b": "x"}, {"b": "xy", "c": "y"}, {"d": "xy"}]
    table = CommonFriendsTable(spark, table_name)
    table.create()
    table.add("first", make_edges_df(spark, batches[0]))
    with stopping_before(f"{table_name}/_batches"), pytest.raises(Stopped):
        table.add("second", make_edges_df(spark, batches[1]))
    table.add("third", make_edges_df(spark, batches[2]))
    table.add("second again", make_edges_df(spark, batches[1]))

    all_edges_df = make_edges_df(spark, {"a": "xy", "b": "xy", "c": "y", "d": "xy"})
    assert_rows(table.read(), rows_of(friends.common_friends(all_edges_df)))
    assert_rows(
        table.changes("second"),
        [("a", "b", 1, 2, ["y"]), ("a", "c", 0, 1, ["y"]), ("b", "c", 0, 1, ["y"])],
    )
    assert_rows(table.changes("second again"), [])


def test_interrupted_removals_resume_and_keep_only_pairs_of_remaining_edges(
    spark, table_name
):
    table = CommonFriendsTable(spark, table_name)
    table.create()
    table.add("all", make_edges_df(spark, {"a": "xyz", "b": "xyz", "c": "x", "y": "z"}))
    batches = [
        ("one", make_edges_df(spark, {"c": "xx", None: "x"})),
        ("two", make_edges_df(spark, {"y": [None], "c": "x"})),
    ]
    with stopping_before(f"{table_name}/_batches", skip=1), pytest.raises(Stopped):
        jobs.apply_removals(table, batches)
    deleted_pairs = [
        (a, b, 1, 0, [removed_friend], [])
        for a in "ab"
        for b, removed_friend in ("cx", "yz")
    ]
    assert_rows(
        jobs.apply_removals(table, batches),
        [("a", "b", 3, 2, ["y"], ["x", "z"]), *deleted_pairs],
    )
    assert_rows(table.pairs.rows(), [("a", "b", 1, ["x", "z"])])
    assert_rows(table.rejected.read(), [(None, "x", "no_person")])

    table.add("back", make_edges_df(spark, {"c": "x"}))
    assert_rows(
        table.read(),
        [("a", "b", ["x", "z"], 2), ("a", "c", ["x"], 1), ("b", "c", ["x"], 1)],
    )


def test_removals_do_not_rebuild_lists_of_unaffected_pairs(
    spark, table_name, monkeypatch
):
    net_lists_spy = mock.Mock(wraps=friend_table._net_lists)
    monkeypatch.setattr(friend_table, "_net_lists", net_lists_spy)
    table = CommonFriendsTable(spark, table_name)
    table.create()
    table.add("all", make_edges_df(spark, {"a": "xy", "b": "xy", "c": "z", "d": "z"}))
    changes_df = jobs.apply_removals(table, [("one", make_edges_df(spark, {"a": "x"}))])
    assert_rows(changes_df, [("a", "b", 2, 1, ["x"], ["y"])])
    assert_rows(table.pairs.rows(), [("a", "b", 1, ["y"]), ("c", "d", 1, ["z"])])
    assert not net_lists_spy.called


def test_removals_after_several_additions_leave_one_row_per_pair(spark, table_name):
    table = CommonFriendsTable(spark, table_name)
    table.create()
    table.add("first", make_edges_df(spark, {"a": "xy", "b": "xy", "c": "z", "d": "z"}))
    table.remove("gone", make_edges_df(spark, {"a": "x"}))
    table.add("back", make_edges_df(spark, {"a": "x", "c": "w", "d": "w"}))
    changes_df = jobs.apply_removals(
        table, [("last", make_edges_df(spark, {"b": "y"}))]
    )
    assert_rows(changes_df, [("a", "b", 2, 1, ["x", "y"], ["x"])])
    assert_rows(table.pairs.rows(), [("a", "b", 1, ["x"]), ("c", "d", 1, ["w", "z"])])


@pytest.mark.parametrize(
    ("seed", "k", "hubs", "leading", "tile"), [(1, 5, 256, 6, 4), (2, 1, 4, 2, 12)]
)
def test_suggestions_with_hubs_match_brute_force(
    spark, hot, monkeypatch, seed, k, hubs, leading, tile
):
    monkeypatch.setattr(suggestions, "_HUBS_PER_PERSON", hubs)
    monkeypatch.setattr(suggestions, "_LEADING_HUBS", leading)
    lists = make_random_friend_lists(seed)
    expected = []
    for person, friend_ids in lists.items():
        scored = [
            (-len(friend_ids & ids), other)
            for other, ids in lists.items()
            if other not in {person, *friend_ids}
        ]
        expected += [
            (person, rank, other, -n)
            for rank, (n, other) in enumerate(sorted(scored)[:k], 1)
            if n
        ]
    with session_settings(spark, {TILE_ROWS.key: tile}):
        assert_rows(suggest_friends(make_edges_df(spark, lists), k), expected)


@pytest.mark.parametrize("threshold", ["0.3", "0.75", "1"])
def test_similar_people_match_brute_force(spark, threshold):
    lists = {
        person: friend_ids
        for person, friend_ids in make_random_friend_lists(3).items()
        if friend_ids
    }
    sizes = [
        (a, b, len(lists[a] & lists[b]), len(lists[a] | lists[b]))
        for a, b in itertools.combinations(lists, 2)
    ]
    expected = [
        (a, b, common, common / union)
        for a, b, common, union in sizes
        if common >= Fraction(threshold) * union
    ]
    assert expected
    assert_rows(
        similarity.find_similar_people(make_edges_df(spark, lists), float(threshold)),
        expected,
    )


def test_hubs_are_not_expanded_into_pairs(spark):
    # Expanding these eight hubs would produce 3.6 billion pairs and hang the test.
    n_people = 30_000
    friend_sql = "slot || CASE WHEN slot <= 8 THEN 'hub' WHEN slot <= 11 THEN 'twin' || (id div 2) ELSE 'own' || id END"
    slots_df = spark.range(n_people).selectExpr(
        "id", "explode(sequence(1, 13)) AS slot"
    )
    edges_df = slots_df.selectExpr("string(id) AS person", f"{friend_sql} AS friend")
    assert_rows(
        suggest_friends(edges_df).groupBy("n_common").count(),
        [(11, n_people), (8, 4 * n_people)],
    )
    assert similarity.find_similar_people(edges_df).count() == n_people // 2
    assert similarity.find_similar_people_by_minhash(edges_df).count() == n_people // 2
    assert friends.common_friends_of_links(edges_df).count() == 13 * n_people
    assert graph.count_triangles(edges_df).filter("n_triangles > 0").count() == 0


def test_aqe_splits_skewed_edge_join(spark):
    # Everyone lists b, so every pair with a looks up the edge (a, b), making it a hot join key.
    people_df = spark.range(20_000, numPartitions=4).selectExpr("string(id) AS person")
    edges_df = people_df.selectExpr("person", "'b' AS friend").union(
        make_edges_df(spark, {"a": "b"})
    )
    pairs_df = people_df.selectExpr("person AS lighter", "'a' AS heavier")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        counts_df = (
            friends.find_shared_friends(
                materialize(pairs_df), friends.build_edge_table(edges_df)
            )
            .groupBy("lighter")
            .count()
        )
        assert len(counts_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(counts_df)


def test_connected_components_of_long_chain_across_arrow_batches(spark):
    chain = {f"{i:03}": [f"{i + 1:03}"] for i in range(300) if i != 99}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        components_df = graph.components(make_edges_df(spark, chain))
    assert_rows(
        components_df,
        [
            (f"{n:03}", "000", 100) if n < 100 else (f"{n:03}", "100", 201)
            for n in range(301)
        ],
    )


def test_hops_from_explicit_sources(spark):
    edges_df = make_edges_df(spark, {"a": "b", "c": "b", "d": "c", "e": "d", "x": "x"})
    sources_df = create_local_df(spark, [("a",), ("e",)], "id string")
    expected = [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 2, "b"),
        ("d", 1, "e"),
        ("e", 0, None),
        ("x", None, None),
    ]
    assert_rows(graph.hops(edges_df, sources_df), expected)


def test_hops_traverse_chain_attached_to_star_graph(spark, hot):
    spokes = [f"p{i:03}" for i in range(120)]
    edges_df = make_edges_df(
        spark, {**dict.fromkeys(spokes, ["hub"]), "a": spokes[5:7], "b": "a", "c": "b"}
    )
    expected = [("hub", 0, None), ("a", 2, "p005"), ("b", 3, "a"), ("c", 4, "b")]
    assert_rows(
        graph.hops(edges_df), expected + [(person, 1, "hub") for person in spokes]
    )


def test_hops_traverse_long_cycle_in_multi_hop_steps(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_FOLD", 2)
    cycle_df = make_edges_df(
        spark, {f"{i:02}": [f"{(i + 1) % 36:02}"] for i in range(36)}
    )
    expected = [
        (f"{n:02}", min(n, 36 - n), f"{n - 1 if n <= 18 else (n + 1) % 36:02}")
        for n in range(1, 36)
    ]
    assert_rows(graph.hops(cycle_df), [("00", 0, None), *expected])


def test_k_truss_matches_brute_force(spark, folder):
    expected = brute_force.k_truss_edges(
        run_sql(folder, f"SELECT person, friend FROM ({friends_sql.EDGES})"), 3
    )
    assert expected
    assert_rows(plans.friend_tight_circles(spark, folder), expected)


def test_community_quality_matches_hand_computed_values(spark):
    # A triangle and a single edge joined by a bridge: five edges, so the total degree is ten.
    edges_df = make_edges_df(spark, {"a": "abc", "b": "ac", "c": "x", "x": "y"})
    membership_df = create_local_df(
        spark, zip("abcxy", "AAAXX"), "person string, community string"
    )
    expected = [("A", 3, 1, 1 / 7, 0.6 - 0.49), ("X", 1, 1, 1 / 3, 0.2 - 0.09)]
    assert_rows(graph.compute_community_quality(edges_df, membership_df), expected)


def test_minhash_has_high_recall_and_no_false_positives_regardless_of_thresholds(
    spark, folder
):
    exact = {
        (a, b): jaccard
        for a, b, _, jaccard in run_sql(folder, friends_sql.SIMILAR_PEOPLE)
    }
    rows = rows_of(plans.approx_similar_people(spark, folder))
    with session_settings(
        spark, {HUB_IN_DEGREE.key: 3, "spark.sql.shuffle.partitions": 7}
    ):
        assert_rows(plans.approx_similar_people(spark, folder), rows)
    approx = {(a, b): jaccard for a, b, jaccard in rows}
    assert approx.items() <= exact.items()
    assert len(approx) >= 0.9 * len(exact) > 0
    assert all(pair in approx for pair, jaccard in exact.items() if jaccard == 1)


def test_approx_pair_counts_are_within_tolerance(spark, folder):
    exact = sorted(run_sql(folder, friends_sql.PARTNER_COUNTS))
    estimated = rows_of(plans.approx_pair_counts(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.1, abs=2
    )
