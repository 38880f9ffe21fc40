"""Tests for k-truss, shared-friend groups (maximal bicliques) and MinHash LSH on adversarial synthetic graphs."""

import itertools
import random
from fractions import Fraction

import pytest

from tallyweave.operators import friends, similarity, truss
from tallyweave.operators.friend_groups import find_shared_friend_groups
from tallyweave.plans import friends as plans
from tallyweave.plans import friends_sql
from tallyweave.session import session_settings
from tallyweave.settings import HOT_KEY_ROWS, TILE_ROWS
from tallyweave.sources.tables import create_local_df
from tallyweave.workspace import IterationCheckpoints, materialize
from tests import brute_force
from tests.support import assert_rows, counting_rows, run_sql, rows_of

EDGES_SCHEMA = "person string, friend string"
HALF = Fraction(1, 2)


@pytest.fixture
def stored_triangles(monkeypatch):
    """Record the row count of each triangle DataFrame checkpointed during iteration."""
    triangle_counts = []
    original_store = IterationCheckpoints.store_and_count

    def store_and_record_count(checkpoints, rows):
        checkpoint_df, n_rows = original_store(checkpoints, rows)
        triangle_counts.extend([n_rows] * (rows.columns == ["a", "b", "c"]))
        return checkpoint_df, n_rows

    monkeypatch.setattr(IterationCheckpoints, "store_and_count", store_and_record_count)
    return triangle_counts


def make_clique_with_tube(n_rings, seed):
    """Build the edges of a clique attached to a triangulated tube.

    Every tube edge is in two triangles except those at the open end, so k-truss peeling cascades from there.
    """
    steps = itertools.product(range(1, n_rings), range(4), [(0, 1), (1, 0), (1, 1)])
    tube_edges = (
        (4 * ring + pos, 4 * (ring - ring_offset) + (pos + pos_offset) % 4)
        for ring, pos, (ring_offset, pos_offset) in steps
    )
    edges = [*tube_edges, *itertools.combinations(range(-16, 4), 2)]
    vertex_ids = random.Random(seed).sample(range(10_000), 4 * n_rings + 16)
    return [(str(vertex_ids[src]), str(vertex_ids[dst])) for src, dst in edges]


def test_k_truss_peels_long_cascade_within_one_task_in_single_pass(
    spark, stored_triangles
):
    edges = make_clique_with_tube(500, seed=1)
    expected = brute_force.k_truss_edges(edges, 2)
    assert_rows(
        truss.find_k_truss(create_local_df(spark, edges, EDGES_SCHEMA), 2), expected
    )
    assert len(expected) == 190 and len(stored_triangles) == 2


def test_k_truss_cascade_across_tasks_checkpoints_only_removed_triangles(
    spark, stored_triangles
):
    edges = make_clique_with_tube(8, seed=2)
    with session_settings(spark, {HOT_KEY_ROWS.key: 40}):
        assert_rows(
            truss.find_k_truss(create_local_df(spark, edges, EDGES_SCHEMA), 2),
            brute_force.k_truss_edges(edges, 2),
        )
    n_clique_triangles, n_tube_triangles = 1140, 56
    assert sum(count >= n_clique_triangles for count in stored_triangles) == 3
    assert (
        sum(count <= n_tube_triangles for count in stored_triangles)
        == len(stored_triangles) - 3
        > 3
    )


def test_k_truss_matches_brute_force_on_skewed_random_graph(spark, hot):
    rng = random.Random(3)
    edges = [tuple(map(str, rng.sample(range(40), 2))) for _ in range(110)]
    edges += [(hub, str(person)) for hub in "ab" for person in ["a", *range(25)]]
    expected = brute_force.k_truss_edges(edges, 3)
    assert 0 < len(expected) < len(set(edges)) / 2
    assert_rows(
        truss.find_k_truss(create_local_df(spark, edges, EDGES_SCHEMA), 3), expected
    )


def test_shared_friend_groups_match_brute_force(spark, folder):
    expected = brute_force.maximal_bicliques(
        run_sql(folder, f"SELECT person, friend FROM ({friends_sql.EDGES})"), 3, 3
    )
    assert expected
    assert_rows(plans.shared_friend_groups(spark, folder), expected)


@pytest.mark.parametrize(
    "limits, heavy_entries", [((3, 3), 40), ((1, 1), 1000), ((2, 4), 90)]
)
def test_shared_friend_groups_handle_hubs_and_long_lists_across_hot_key_thresholds(
    spark, limits, heavy_entries
):
    rng = random.Random(4)
    friend_lists = {
        f"p{n}": ["everyone's", *rng.sample("abcdé", 3), *rng.sample("123456789", 2)]
        for n in range(30)
    }
    friend_lists |= {
        f"long{n}": ["everyone's", *"abcdé123456789", *map(str, range(20 + n, 50))]
        for n in range(4)
    }
    edges = [
        (person, friend) for person in friend_lists for friend in friend_lists[person]
    ]
    with session_settings(spark, {HOT_KEY_ROWS.key: heavy_entries, TILE_ROWS.key: 10}):
        result_df = find_shared_friend_groups(
            create_local_df(spark, edges + edges[::3], EDGES_SCHEMA), *limits
        )
        assert_rows(result_df, brute_force.maximal_bicliques(edges, *limits))


@pytest.mark.parametrize(
    "query",
    [
        plans.shared_friend_groups,
        plans.friend_tight_circles,
        plans.approx_similar_people,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def count_band_candidates(edges_df):
    bands_df = materialize(
        similarity.compute_minhash_bands(
            edges_df, similarity._required_band_count(HALF, 0.99, 3), 3
        )
    )
    return similarity.generate_lsh_candidates(edges_df, bands_df, HALF).count()


def test_lsh_finds_planted_pairs_in_hub_graph_with_a_tenth_of_prefix_candidates(spark):
    rng = random.Random(5)
    friend_lists = [rng.sample(range(200), 20) for _ in range(1700)]
    # Sharing 14 of 20 friends puts the Jaccard similarity just above the threshold.
    friend_lists += [
        friend_ids[:14] + rng.sample(sorted(set(range(200)) - set(friend_ids)), 6)
        for friend_ids in friend_lists[:300]
    ]
    edges = [
        (f"p{person}", f"hub{friend}")
        for person, friend_ids in enumerate(friend_lists)
        for friend in friend_ids
    ]
    edges_df = materialize(create_local_df(spark, edges, EDGES_SCHEMA))

    exact_pairs = set(rows_of(similarity.find_similar_people(edges_df)))
    approx_pairs = set(rows_of(similarity.find_similar_people_by_minhash(edges_df)))
    assert (
        approx_pairs <= exact_pairs
        and len(approx_pairs) >= 0.97 * len(exact_pairs)
        and len(exact_pairs) >= 300
    )
    prefixes_df = materialize(
        similarity._build_prefixes(
            edges_df, friends.compute_out_degrees(edges_df), HALF
        )
    )
    assert (
        count_band_candidates(edges_df)
        < similarity._generate_prefix_candidates(prefixes_df, HALF).count() / 10
    )


def test_hub_dominated_lsh_buckets_do_not_generate_quadratic_candidates(spark):
    n_people = 30_000
    edges_df = spark.range(n_people).selectExpr(
        "string(id) AS person", "explode(array('hub', 'own' || id)) AS friend"
    )
    assert count_band_candidates(materialize(edges_df)) < 3 * n_people


def test_minhash_deduplicates_identical_friend_lists_and_returns_all_pairs(spark):
    friend_lists = {
        f"{group}{n}": friend_ids
        for group, friend_ids in {"x": "abc", "y": "abcd", "z": "bcde"}.items()
        for n in range(9)
    }
    edges_df = create_local_df(
        spark,
        [
            (person, friend)
            for person in friend_lists
            for friend in friend_lists[person]
        ],
        EDGES_SCHEMA,
    )
    with session_settings(spark, {TILE_ROWS.key: 2}):
        assert_rows(
            similarity.find_similar_people_by_minhash(edges_df),
            rows_of(similarity.find_similar_people(edges_df)),
        )


def test_bitmap_filter_prunes_dissimilar_pairs_before_shuffle_and_keeps_pairs_at_threshold(
    spark,
):
    rng = random.Random(6)
    friend_sets = [set(rng.sample(range(120), 21)) for _ in range(900)]
    # Each added pair has a Jaccard similarity of exactly 0.5. The larger sets far exceed the bitmap's resolution.
    for offset in (1, 7, 40, 400):
        start = 10_000 * offset
        friend_sets += [
            set(range(start, start + 3 * offset)),
            set(range(start + offset, start + 4 * offset)),
        ]
    friends_by_person = {
        f"p{person:04d}": friend_ids for person, friend_ids in enumerate(friend_sets)
    }
    pairs = itertools.combinations(friends_by_person.items(), 2)
    overlaps = (
        (a, b, len(friends_a & friends_b), len(friends_a | friends_b))
        for (a, friends_a), (b, friends_b) in pairs
    )
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 2 * n_shared >= n_union
    ]
    edges = [
        (person, str(friend))
        for person, friend_ids in friends_by_person.items()
        for friend in friend_ids
    ]
    with counting_rows(spark) as row_counts:
        assert_rows(
            similarity.find_similar_people(create_local_df(spark, edges, EDGES_SCHEMA)),
            expected,
        )
    assert len(expected) >= 4 and row_counts["shuffled"] < 8 * len(edges)
