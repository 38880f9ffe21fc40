"""Brute-force reference implementations of corpus operators. Too slow for real data, but easy to verify."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def compute_fingerprint_lanes(text: str | None) -> list[int]:
    """Compute the 128 lanes of a text's paragraph fingerprint."""
    seeds = [xxhash.xxh64_intdigest(i.to_bytes(4, "little"), 42) for i in range(8)]
    nibble_offsets = [
        shift + field for shift in range(0, 16, 4) for field in range(0, 64, 16)
    ]
    sums = np.zeros(128, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        hashes = [xxhash.xxh64_intdigest(digest, seed) for seed in seeds]
        sums += [
            2 * (value >> offset & 15) - 15
            for value in hashes
            for offset in nibble_offsets
        ]
    return (sums % 2**16).tolist()


def compute_similarity(text_a: str | None, text_b: str | None) -> float:
    a, b = (
        np.array(compute_fingerprint_lanes(text), np.uint16)
        .view(np.int16)
        .astype(float)
        for text in (text_a, text_b)
    )
    return max(0.0, float(2 * a @ b / (a @ a + b @ b))) if a.any() or b.any() else 1.0


def periodic_runs(
    words: Sequence, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every periodic run by checking each candidate period."""
    vocabulary = {}
    token_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def expand_conversations(
    turns: Iterable[tuple], branches: Iterable[tuple] = ()
) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's ``(role, text)`` turns, resolving branches against their base conversations."""
    stored_turns = defaultdict(list)
    sortable_turns = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, _, _, role, text in sorted(
        row for row in sortable_turns if row[0] is not None
    ):
        stored_turns[conv_id].append((role, text))
    conversations = dict(stored_turns)
    for conv_id, base_id, n_inherited, n_replaced in branches:
        conversations[conv_id] = (
            stored_turns.get(base_id, [])[:n_inherited]
            + stored_turns.get(conv_id, [])[n_replaced:]
        )
    return conversations


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of conversation turns and return one row per node.

    Each row holds the node ID, depth, parent ID, the member, child and leaf counts, the code points saved by
    prefix sharing, and the IDs of the conversations that end at the node.
    """
    nodes = []
    stack = [(sorted(conversations), 0, None)] if conversations else []
    while stack:
        members, depth, parent = stack.pop()
        children = defaultdict(list)
        for member in members:
            if len(conversations[member]) > depth:
                children[conversations[member][depth]].append(member)
        text_length = len(conversations[members[0]][depth - 1][1]) if depth else 0
        node = {
            "members": members,
            "depth": depth,
            "parent": parent,
            "children": len(children),
        }
        nodes.append(
            node
            | {"leaves": int(not children), "saved": (len(members) - 1) * text_length}
        )
        stack += [(child, depth + 1, nodes[-1]) for child in children.values()]

    rows = []
    for node in reversed(nodes):
        members, depth, parent = node["members"], node["depth"], node["parent"]
        if parent:
            parent["leaves"] += node["leaves"]
            parent["saved"] += node["saved"]
        terminal_ids = [
            member for member in members if len(conversations[member]) == depth
        ]
        counts = len(members), node["children"], node["leaves"], node["saved"]
        rows.append(
            (members[0], depth, parent and parent["members"][0], *counts, terminal_ids)
        )
    return rows
