"""Community detection by k-truss: iteratively remove edges that are in too few triangles (Cohen, 2008).

Triangles are enumerated once. An edge's *support* is the number of triangles that contain it, and an edge is *weak*
if its support is below the threshold. Removing a weak edge removes its triangles, which lowers the support of their
other edges. Two peeling strategies propagate these removals:

- *Partition peeling* gives each task a range of triangles with their edge supports, which it peels to a local fixed
  point. This rewrites the triangle table, so it is repeated only while it removes a large enough fraction.
- *Incremental peeling* leaves the stored triangles and supports unchanged. Each iteration joins the weak edges to
  the cached partitions, and shuffles, checkpoints and subtracts only the removed triangles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import graph
from tallyweave.operators.friends import EDGE_COLUMNS, PAIR_COLUMNS
from tallyweave.operators.sizing import MAX_TASKS
from tallyweave.operators.skew import SaltedRows, salted_join
from tallyweave.settings import HOT_KEY_ROWS
from tallyweave.workspace import IterationCheckpoints

_VERTEX_COLUMNS = ["a", "b", "c"]
_EDGE_NAMES = ["ab", "ac", "bc"]

# Switch to incremental peeling when partition peeling leaves more than this fraction of the triangles.
_SLOW_SWEEP_RATIO = 0.75


def find_k_truss(raw_edges: DataFrame, min_common: int = 3) -> DataFrame:
    """Return the maximal subgraph in which every edge's endpoints have at least ``min_common`` common neighbours.

    Each row has the edge's endpoints, ``n_common`` and ``circle``, the lowest id in its connected component. Edge
    direction and self-loops are ignored.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be at least 1, got {min_common}")
    _, triangles = graph.find_degrees_and_triangles(raw_edges)
    sorted_vertices = triangles.select(
        F.sort_array(F.array(*triangles.columns)).alias("ids")
    )
    triangle_checkpoints = IterationCheckpoints()
    support_checkpoints = IterationCheckpoints()
    remaining, n_remaining = triangle_checkpoints.store_and_count(
        sorted_vertices.selectExpr("ids[0] AS a", "ids[1] AS b", "ids[2] AS c")
    )
    use_partition_peeling = True
    while True:
        support = support_checkpoints.store(
            _count_triangles_per_link(remaining, "n_common")
        )
        if support.where(F.col("n_common") < min_common).isEmpty():
            break
        peel = _peel_by_partition if use_partition_peeling else _peel_incrementally
        remaining, n_after = triangle_checkpoints.store_and_count(
            peel(remaining, n_remaining, support, min_common)
        )
        use_partition_peeling = (
            not use_partition_peeling or n_after <= _SLOW_SWEEP_RATIO * n_remaining
        )
        n_remaining = n_after
    components = graph.components(support.toDF(*EDGE_COLUMNS, "n_common")).selectExpr(
        "person AS person_a", "component AS circle"
    )
    return salted_join(support, components, ["person_a"])


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    return triangles.selectExpr(
        "*", "stack(3, a, b, a, c, b, c) AS (person_a, person_b)"
    )


def _count_triangles_per_link(triangles: DataFrame, output_col: str) -> DataFrame:
    return (
        _explode_triangle_edges(triangles)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias(output_col))
    )


def _peel_incrementally(
    standing: DataFrame, n_standing: int, support: DataFrame, min_common: int
) -> DataFrame:
    """Return the triangles left after peeling to convergence, or until the cost reaches that of partition peeling."""
    # Each iteration has a fixed overhead of about one task's worth of triangles, however few it checkpoints.
    iteration_overhead = HOT_KEY_ROWS.get(standing.sparkSession)
    total_cost = 0
    checkpoints = IterationCheckpoints()
    removed = standing.limit(0)
    n_removed = 0
    weak_edges = support.where(F.col("n_common") < min_common)
    with SaltedRows(
        _explode_triangle_edges(standing), PAIR_COLUMNS
    ) as triangles_by_edge, SaltedRows(support, PAIR_COLUMNS) as salted_support:
        while total_cost < len(_EDGE_NAMES) * n_standing:
            to_remove = triangles_by_edge.join(
                weak_edges.select(*PAIR_COLUMNS), "left_semi"
            ).select(*_VERTEX_COLUMNS)
            n_before = n_removed
            removed, n_removed = checkpoints.store_and_count(
                removed.union(to_remove).distinct()
            )
            if n_removed == n_before:
                break
            affected_edges = salted_support.join(
                _count_triangles_per_link(removed, "n_lost")
            )
            weak_edges = affected_edges.where(
                F.expr("n_common - n_lost").between(1, min_common - 1)
            )
            total_cost += n_removed + iteration_overhead
    return standing.join(removed, _VERTEX_COLUMNS, "left_anti")


def _peel_by_partition(
    standing: DataFrame, n_standing: int, support: DataFrame, min_common: int
) -> DataFrame:
    """Range-partition the triangles by lowest vertex, peel each partition locally and return the remaining ones."""
    rows_per_task = HOT_KEY_ROWS.get(standing.sparkSession)
    with_support = standing
    for edge in _EDGE_NAMES:
        with_support = salted_join(
            with_support, support.toDF(*edge, edge), list(edge), like=standing
        )
    partitioned = with_support.repartitionByRange(
        min(1 + n_standing // rows_per_task, MAX_TASKS), *_VERTEX_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_VERTEX_COLUMNS).mapInPandas(
        partial(_peel_batches, min_common, rows_per_task), standing.schema
    )


def _peel_batches(
    min_common: int, share: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * share:
            yield _peel_triangles(pd.concat(buffer), min_common)
            buffer = []
    if buffer:
        yield _peel_triangles(pd.concat(buffer), min_common)


def _peel_triangles(triangles: pd.DataFrame, min_common: int) -> pd.DataFrame:
    """Remove triangles until none has a weak edge.

    Triangles outside this batch are assumed to remain, so support is never underestimated and every removal is safe.
    """
    vertex_codes, unique_vertices = pd.factorize(
        triangles[_VERTEX_COLUMNS].to_numpy().ravel()
    )
    a, b, c = vertex_codes.reshape(-1, 3).T
    edge_keys = (
        np.column_stack([a, a, b]) * len(unique_vertices) + np.column_stack([b, c, c])
    ).ravel()
    _, first_indices, edge_ids, local_counts = np.unique(
        edge_keys, return_index=True, return_inverse=True, return_counts=True
    )
    support = triangles[_EDGE_NAMES].to_numpy().ravel()[first_indices]
    triangles_by_edge = np.argsort(edge_ids) // 3
    starts = np.cumsum(local_counts) - local_counts

    keep_mask = np.ones(len(triangles), bool)
    weak_edges = np.flatnonzero(support < min_common)
    while len(weak_edges):
        ends = np.cumsum(local_counts[weak_edges])
        incident = triangles_by_edge[
            np.repeat(
                starts[weak_edges] + local_counts[weak_edges] - ends,
                local_counts[weak_edges],
            )
            + np.arange(ends[-1])
        ]
        to_remove = np.unique(incident[keep_mask[incident]])
        keep_mask[to_remove] = False
        affected_edges, n_lost = np.unique(
            edge_ids.reshape(-1, 3)[to_remove], return_counts=True
        )
        had_min_support = support[affected_edges] >= min_common
        support[affected_edges] -= n_lost
        weak_edges = affected_edges[
            had_min_support & (support[affected_edges] < min_common)
        ]
    return triangles.loc[keep_mask, _VERTEX_COLUMNS]
