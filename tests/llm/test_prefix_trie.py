"""Compare the prefix trie with a reference built from fully expanded conversations. All chat turns are synthetic."""

import os
import random

from pyspark.sql import functions as F

from tallyweave.llm.prefix_trie import BRANCH_SCHEMA, build_prefix_trie
from tallyweave.llm.queries import read_table
from tallyweave.llm.turn_products import TurnMonoid
from tallyweave.sources.tables import create_local_df
from tests.llm import brute_force
from tests.support import assert_rows, data_dir

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_conversations(seed, n_conversations):
    """Generate short conversations with many shared prefixes, including nulls, tied turn numbers and duplicate rows."""
    rng = random.Random(seed)
    texts = ["hi", "hi", "hi", "😀é", "", None, "ab"]
    roles = ["user", "user", "user", "", None]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-3, n_conversations - 3)
        for turn in range(rng.randint(1, 5))
    ]


def assert_equals_brute_force(trie, turns, branches=()):
    expected = brute_force.build_trie_nodes(
        brute_force.expand_conversations(turns, branches)
    )
    assert_rows(trie.nodes().drop("last_turn"), [node[:-1] for node in expected])
    assert_rows(
        trie.endings(),
        [
            (conv_id, node_conv_id, depth)
            for node_conv_id, depth, *_, ending_ids in expected
            for conv_id in ending_ids
        ],
    )


def test_nodes_match_hand_computed_example(spark):
    turns = [
        (1, 0, "user", "hello"),
        (1, 1, "bot", "yes"),
        (2, 5, "user", "hello"),
        (3, 0, "bot", "no"),
    ]
    trie = build_prefix_trie(
        create_local_df(spark, turns, TURNS_SCHEMA),
        create_local_df(spark, [(3, 1, 1, 0)], BRANCH_SCHEMA),
    )
    assert sorted(trie.nodes().collect(), key=lambda node: node[:2]) == [
        (1, 0, None, 3, 1, 2, 10, None),
        (1, 1, 1, 3, 2, 2, 10, (1, 0)),
        (1, 2, 1, 1, 0, 1, 0, (1, 1)),
        (3, 2, 1, 1, 0, 1, 0, (3, 0)),
    ]


def test_skewed_branches_and_long_conversation_match_brute_force(spark, hot):
    rng = random.Random(2)
    turns = (
        generate_conversations(1, 80)
        + [(200, turn, "user", "hi") for turn in range(300)]
        + [(None, 0, "user", "lost")]
    )
    base_ids = [200, 200, 5, 6, 999, None]
    branches = [
        (conv_id, rng.choice(base_ids), rng.randint(0, 6), rng.randint(0, 6))
        for conv_id in range(90)
    ]
    branches += [(300, 200, 290, 0), (200, 5, 1, 270)]
    conflicting_columns = {
        name: F.lit("theirs")
        for name in ("slot", "content", "position", "product", "depth", "source")
    }
    turns_df = create_local_df(spark, turns, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_equals_brute_force(
        build_prefix_trie(turns_df, create_local_df(spark, branches, BRANCH_SCHEMA)),
        turns,
        branches,
    )


def test_handles_invalid_duplicate_and_self_referencing_branches(spark):
    turns = generate_conversations(3, 9)
    branches = [
        (1, 2, None, -4),
        (2, 3, 1, 1),
        (2, 4, 2, 1),
        (2, 4, 2, 1),
        (None, 1, 1, 1),
        (3, 3, 9, 0),
    ]
    trie = build_prefix_trie(
        create_local_df(spark, turns, TURNS_SCHEMA),
        create_local_df(spark, branches, BRANCH_SCHEMA),
    )
    assert_equals_brute_force(trie, turns, [(2, 4, 2, 1), (3, 3, 9, 0)])


def test_node_turns_reconstruct_conversations_and_sharing_matches_brute_force(spark):
    turns = generate_conversations(5, 60)
    branches = [(1, 2, 3, 1), (4, 2, 9, 9), (70, 2, 1, 0), (71, 99, 2, 0), (8, 9, 0, 1)]
    trie = build_prefix_trie(
        create_local_df(spark, turns, TURNS_SCHEMA),
        create_local_df(spark, branches, BRANCH_SCHEMA),
    )
    conversations = brute_force.expand_conversations(turns, branches)
    parents = {
        (node.conv_id, node.depth): node.parent_conv_id
        for node in trie.nodes().collect()
    }
    node_turns = trie.node_turns().collect()
    turn_by_node = {
        (node_conv_id, depth): (role, text)
        for node_conv_id, depth, role, text in node_turns
    }

    def reconstruct_turns(node_conv_id, depth):
        return (
            [
                *reconstruct_turns(parents[node_conv_id, depth], depth - 1),
                turn_by_node[node_conv_id, depth],
            ]
            if depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(*node) for conv_id, *node in trie.endings().collect()
    } == conversations
    assert len(node_turns) == len(parents) - 1 < sum(map(len, conversations.values()))

    def compute_expected_sharing(conv_id, conv_turns):
        overlaps = (
            (
                -len(os.path.commonprefix([conv_turns, conversations[other_id]])),
                other_id,
            )
            for other_id in conversations
            if other_id < conv_id
        )
        neg_prefix_len, closest_id = min(overlaps, default=(0, None))
        ids_with_prefix = (
            other_id
            for other_id in conversations
            if conversations[other_id][: len(conv_turns)] == conv_turns
        )
        is_redundant = any(
            other_id < conv_id or conversations[other_id] != conv_turns
            for other_id in ids_with_prefix
        )
        text_lengths = [len(text) for _, text in conv_turns]
        prefix_stats = (
            closest_id if neg_prefix_len else None,
            -neg_prefix_len,
            sum(text_lengths[:-neg_prefix_len]),
        )
        return conv_id, len(conv_turns), sum(text_lengths), is_redundant, *prefix_stats

    assert_rows(
        trie.sharing(),
        [
            compute_expected_sharing(*conversation)
            for conversation in conversations.items()
        ],
    )


def test_compares_large_turns_in_full_and_separates_role_from_text(spark):
    long_text = "word " * 600_000
    turns = [
        (conv_id, 0, "a", long_text + suffix) for conv_id, suffix in enumerate("xyx")
    ] + [(4, 0, "a", "b"), (5, 0, "", "ab")]
    assert_equals_brute_force(
        build_prefix_trie(create_local_df(spark, turns, TURNS_SCHEMA)), turns
    )


def test_fingerprint_collision_retries_with_new_seed(spark):
    seeds = []

    def make_initially_colliding_monoid(seed):
        seeds.append(seed)
        return TurnMonoid(seed) if seed else TurnMonoid(seed, prime=5, lanes=1)

    turns = generate_conversations(4, 40)
    assert_equals_brute_force(
        build_prefix_trie(
            create_local_df(spark, turns, TURNS_SCHEMA),
            monoids=make_initially_colliding_monoid,
        ),
        turns,
    )
    assert seeds == [0, 1]


def test_sample_conversations_match_brute_force(spark):
    turns = read_table(spark, data_dir("sf0.01"), "conversations")
    assert_equals_brute_force(build_prefix_trie(turns), turns.collect())


def test_empty_input_produces_no_nodes(spark):
    assert_equals_brute_force(
        build_prefix_trie(create_local_df(spark, [], TURNS_SCHEMA)), []
    )
