"""Route the first position of each anchor to every corpus block that contains it, with bounded row and group sizes.

If each block sent a row to each anchor bucket, the row count would be quadratic in the corpus size, and a hot anchor
would collect a row from every block. Anchors are therefore aggregated through levels of *nodes*, as in a butterfly
network. A node receives from at most ``fan_out`` nodes in the level below, keeps the minimum position of each anchor,
and partitions its anchors across at most ``fan_out`` nodes above. At each level a node covers more blocks and a
narrower hash range, so it always holds about one block's worth of anchors. Top-level nodes cover all blocks, and their
responses return along the same path. One level handles a gigabyte of text, and four handle ten petabytes.

An anchor's *home* is its first position in the corpus plus one, or ``NO_HOME`` if no other document shares it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tallyweave.operators.sizing import widened
from tallyweave.settings import Setting

FAN_OUT = Setting("spark.tallyweave.anchorFanOut", 256)

# Sentinel home for an anchor that occurs in only one document.
NO_HOME = 0

# Number of addressable positions within a block.
_BLOCK_PLACES = 1 << 15

_ANCHORS = "node bigint, sender bigint, anchors array<bigint>, places array<{}>, shared array<boolean>"
_HOMES = "node bigint, sender bigint, homes array<bigint>"

# Distinct anchors in ascending order, the minimum position of each, and whether it occurs in multiple documents.
Anchors = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _RoutingLevel:
    """A level in which node ``group * n_buckets + bucket`` owns one hash range of ``n_blocks`` consecutive blocks."""

    n_blocks: int
    n_buckets: int

    def first_place(self, nodes: np.ndarray | int) -> np.ndarray | int:
        return nodes // self.n_buckets * self.n_blocks * _BLOCK_PLACES


class AnchorRouter:
    """Routing network for a corpus of ``n_blocks`` blocks. The blocks themselves are the lowest-level nodes."""

    def __init__(self, spark: SparkSession, n_blocks: int, tasks: int):
        fan_out = FAN_OUT.get(spark)
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT.key} must be at least 2, got {fan_out}")
        self._tasks = tasks
        self._levels = [_RoutingLevel(1, 1), _RoutingLevel(fan_out, fan_out)]
        while (top := self._levels[-1]).n_blocks < n_blocks:
            factor = min(fan_out, math.ceil(n_blocks / top.n_blocks))
            self._levels.append(
                _RoutingLevel(top.n_blocks * factor, top.n_buckets * factor)
            )

    def find_homes(
        self, blocks: DataFrame, extract_anchors: Callable[[pa.Table], Anchors]
    ) -> DataFrame:
        """Return response rows for each ``block``, keyed by ``node``. Read them with :func:`collect_anchor_homes`."""
        block_level, next_level = self._levels[:2]

        def build_requests(rows: pa.Table) -> pa.Table:
            anchors, positions, is_shared = extract_anchors(rows)
            positions = (positions % _BLOCK_PLACES).astype(np.int16)
            return _partition_anchors(
                block_level,
                next_level,
                rows["block"][0].as_py(),
                anchors,
                positions,
                is_shared,
            )

        return self._answer(
            blocks.groupBy("block").applyInArrow(
                build_requests, _ANCHORS.format("smallint")
            ),
            *self._levels,
        )

    def _answer(
        self,
        requests: DataFrame,
        prev_level: _RoutingLevel,
        level: _RoutingLevel,
        *upper_levels: _RoutingLevel,
    ) -> DataFrame:
        """Return one response per request row sent to ``level``, with the homes of its anchors in request order."""

        def resolve_homes(rows: pa.Table) -> pa.Table:
            (_, positions, is_shared), inverse_indices = _merge(prev_level, level, rows)
            return _build_response(
                rows, np.where(is_shared, positions + 1, NO_HOME)[inverse_indices]
            )

        def forward_requests(rows: pa.Table) -> pa.Table:
            return _partition_anchors(
                level,
                upper_levels[0],
                rows["node"][0].as_py(),
                *_merge(prev_level, level, rows)[0],
            )

        def forward_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_response(
                rows,
                collect_anchor_homes(responses)[_merge(prev_level, level, rows)[1]],
            )

        by_node = widened(requests, self._tasks, "node").groupBy("node")
        if not upper_levels:
            return by_node.applyInArrow(resolve_homes, _HOMES)
        upper_responses = self._answer(
            by_node.applyInArrow(forward_requests, _ANCHORS.format("bigint")),
            level,
            *upper_levels,
        )
        return by_node.cogroup(
            widened(upper_responses, self._tasks, "node").groupBy("node")
        ).applyInArrow(forward_responses, _HOMES)


def collect_anchor_homes(responses: pa.Table) -> np.ndarray:
    """Return the home of each of a node's distinct anchors, in ascending anchor order."""
    return pc.list_flatten(responses.sort_by("sender")["homes"]).to_numpy()


def _partition_anchors(
    level: _RoutingLevel,
    next_level: _RoutingLevel,
    node: int,
    *anchor_arrays: np.ndarray,
) -> pa.Table:
    """Partition a node's :data:`Anchors` into one row per destination node. Positions are relative to the sender."""
    anchors, positions, is_shared = anchor_arrays
    buckets = (((anchors >> 32) * next_level.n_buckets) >> 32).astype(np.int64)
    offsets = find_run_offsets(buckets)
    group = node // level.n_buckets * level.n_blocks // next_level.n_blocks
    columns = {
        "node": group * next_level.n_buckets + buckets[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, node),
        "anchors": to_list_array(anchors.view(np.int64), offsets),
        "places": to_list_array(positions, offsets),
        "shared": to_list_array(is_shared, offsets),
    }
    return pa.table(columns)


def _merge(
    prev_level: _RoutingLevel, level: _RoutingLevel, rows: pa.Table
) -> tuple[Anchors, np.ndarray]:
    """Deduplicate the anchors a node received. Also return each input anchor's index in the deduplicated result."""
    anchors, positions, is_shared = (
        pc.list_flatten(rows[name]).to_numpy()
        for name in ("anchors", "places", "shared")
    )
    sender_offsets = prev_level.first_place(
        rows["sender"].to_numpy()
    ) - level.first_place(rows["node"][0].as_py())
    positions = (
        np.repeat(sender_offsets, pc.list_value_length(rows["anchors"]).to_numpy())
        + positions
    )
    order = np.argsort(anchors.view(np.uint64))
    run_offsets = find_run_offsets(anchors[order])
    unique_indices = order[run_offsets[:-1]]
    inverse_indices = np.empty(len(order), np.int64)
    inverse_indices[order] = offsets_to_segment_ids(run_offsets)
    min_positions = np.minimum.reduceat(positions[order], run_offsets[:-1])
    return (
        anchors[unique_indices].view(np.uint64),
        min_positions,
        is_shared[unique_indices] | (np.diff(run_offsets) > 1),
    ), inverse_indices


def _build_response(rows: pa.Table, homes: np.ndarray) -> pa.Table:
    home_lists = to_list_array(
        homes, lengths_to_offsets(pc.list_value_length(rows["anchors"]).to_numpy())
    )
    return pa.table(
        {"node": rows["sender"], "sender": rows["node"], "homes": home_lists}
    )
