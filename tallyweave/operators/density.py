"""Density-based clustering of 2-D points: exact grid-based DBSCAN (Ester et al., 1996; Gunawan, 2013).

Duplicate points are aggregated into weighted distinct points (``spots``). The grid is fine enough that the points
of one cell, a *group* (the ``clump`` column), are all within the radius of each other. Every point of a dense group
is therefore a core point without any distance computation, and clusters are found by connecting groups rather than
points. Only points in sparse groups need a neighbour count.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.graph import components
from tallyweave.operators.nearest import XY
from tallyweave.operators.sizing import estimate_shuffle_tasks, scale_shuffle_partitions
from tallyweave.operators.skew import estimate_join_tasks, salted_join, tiled_join
from tallyweave.session import session_settings
from tallyweave.settings import HOT_KEY_ROWS, TILE_ROWS
from tallyweave.workspace import materialize, materialize_and_count

# Keeps the cell diagonal below the radius and neighbours at most two cells apart, both with a safety margin.
_CELLS_PER_RADIUS = 1.45

# Beyond this index, division is too imprecise to assign a cell. Such points are clamped to the outermost cells,
# where each forms its own group.
_LAST_CELL = 2**40

_CELL = ["cell_x", "cell_y"]

# Rows are partitioned by blocks of 16 by 16 cells.
_BLOCK = ["block_x", "block_y"]
_BLOCK_BITS = 4

# Lets two tables that are partitioned by block be joined on block and cell without another shuffle.
_JOINS_WITHIN_BLOCKS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Points take several times their stored size in a join's hash table.
_SPOT_GROWTH = 4

# A graph edge between two groups, each identified by its lowest core point id.
_LINK = ["person", "friend"]

# Key of a subset of the points on one side of an edge. ``piece`` is the side's name plus one hex digit per split.
_PIECE = [*_LINK, "piece"]


def cluster_by_density(
    points: DataFrame, squared_radius: float, min_points: int, key: str = "line_id"
) -> DataFrame:
    """Run DBSCAN and return the ``key``, ``role`` and ``cluster`` of each point.

    A point is ``core`` if at least ``min_points`` lie within the radius, itself included. Connected core points
    form a cluster, labelled with their lowest key. A non-core point within the radius of a core point is ``border``
    and joins the lowest such cluster. The rest are ``noise``, with a null cluster.
    """
    if not 0 < squared_radius < math.inf or min_points < 1:
        raise ValueError("expected a positive, finite radius and at least one point")
    coordinates = materialize(points.select(F.col(key).alias("id"), *XY))
    with session_settings(
        points.sparkSession, _JOINS_WITHIN_BLOCKS
    ), scale_shuffle_partitions(coordinates, _SPOT_GROWTH):
        roles = _assign_roles(
            _aggregate_distinct_points(
                coordinates, math.sqrt(squared_radius) / _CELLS_PER_RADIUS
            ),
            squared_radius,
            min_points,
        )
    return salted_join(coordinates, roles, XY).select(
        F.col("id").alias(key), "role", "cluster"
    )


def _assign_roles(
    spots: DataFrame, squared_radius: float, min_points: int
) -> DataFrame:
    """Return the coordinates, ``role`` and ``cluster`` of each distinct point."""
    sparse_points = spots.filter(F.col("n_clump") < min_points)
    neighbour_counts = (
        _find_points_in_radius(sparse_points, spots, "n", squared_radius)
        .groupBy("id")
        .agg(F.sum("n").alias("n_near"))
    )
    is_core = F.coalesce("n_near", "n_clump") >= min_points
    classified = materialize(
        spots.join(neighbour_counts, "id", "left").withColumn("is_core", is_core)
    )

    core = classified.filter("is_core")
    non_core = classified.filter("NOT is_core")
    labelled_core = materialize(
        salted_join(core, _cluster_core_groups(core, squared_radius), ["clump"])
    )
    border_labels = (
        _find_points_in_radius(non_core, labelled_core, "cluster", squared_radius)
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
    )
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster").isNull(), "noise")
        .otherwise("border")
    )
    return labelled_core.unionByName(
        non_core.join(materialize(border_labels), "id", "left")
    ).select(*XY, role.alias("role"), "cluster")


def _aggregate_distinct_points(points: DataFrame, cell_size: float) -> DataFrame:
    """Return distinct points with their lowest ``id``, count ``n``, cell, group ``clump`` and its size ``n_clump``."""
    max_cell = F.lit(_LAST_CELL)
    cells = {
        f"cell_{axis}": F.floor(
            F.greatest(-max_cell, F.least(F.col(axis) / cell_size, max_cell))
        )
        for axis in XY
    }
    overflow_coords = (
        F.when(F.abs(f"cell_{axis}") == max_cell, F.col(axis))
        .otherwise(0.0)
        .alias(axis)
        for axis in XY
    )
    distinct_points = points.groupBy(*XY).agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    spots = materialize(
        distinct_points.withColumns(cells).withColumn(
            "place", F.struct(*_CELL, *overflow_coords)
        )
    )
    groups = spots.groupBy("place").agg(
        F.min("id").alias("clump"), F.sum("n").alias("n_clump")
    )
    return materialize(salted_join(spots, groups, ["place"]).drop("place"))


def _replicate_to_block_cells(rows: DataFrame) -> DataFrame:
    """Replicate each row to every cell of its block that may contain a neighbour."""
    for cell, block in zip(_CELL, _BLOCK):
        first = F.greatest(F.col(cell) - 2, F.shiftleft(block, _BLOCK_BITS))
        last = F.least(F.col(cell) + 2, F.shiftleft(F.col(block) + 1, _BLOCK_BITS) - 1)
        rows = rows.withColumn(cell, F.explode(F.sequence(first, last)))
    return rows


def _join_neighbouring_cells(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each query row to the candidates in cells that may contain a neighbour. Both inputs are read twice.

    A query row is shuffled once per block within its range, usually one, and is replicated to cells only after
    the shuffle. Blocks too large for one task use a tiled join instead.
    """
    for cell, block in zip(_CELL, _BLOCK):
        first, own_block, last = (
            F.shiftright(F.col(cell) + offset, _BLOCK_BITS) for offset in (-2, 0, 2)
        )
        queries, candidates = queries.withColumn(
            block, F.explode(F.sequence(first, last))
        ), candidates.withColumn(block, own_block)
    n_partitions = max(
        estimate_join_tasks(queries, candidates),
        estimate_shuffle_tasks(candidates, _SPOT_GROWTH),
    )

    def join_by_block(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        replicated = _replicate_to_block_cells(
            queries.repartition(n_partitions, *_BLOCK)
        )
        return replicated.join(
            candidates.repartition(n_partitions, *_BLOCK).hint("shuffle_hash"),
            [*_BLOCK, *_CELL],
        )

    skewed_blocks, n_skewed = materialize_and_count(
        _find_skewed_blocks(queries, candidates)
    )
    if not n_skewed:
        return join_by_block(queries, candidates)
    unskewed_inputs = (
        rows.join(F.broadcast(skewed_blocks), _BLOCK, "left_anti")
        for rows in (queries, candidates)
    )
    skewed_queries, skewed_candidates = (
        rows.join(F.broadcast(skewed_blocks), _BLOCK, "left_semi")
        for rows in (queries, candidates)
    )
    return join_by_block(*unskewed_inputs).unionByName(
        tiled_join(
            _replicate_to_block_cells(skewed_queries),
            skewed_candidates.drop(*_BLOCK),
            _CELL,
        )
    )


def _find_skewed_blocks(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the blocks with too many rows, or too many candidate pairs, for one task."""
    max_rows = HOT_KEY_ROWS.get(queries.sparkSession)
    tile = TILE_ROWS.get(queries.sparkSession)
    tagged = queries.selectExpr(*_BLOCK, "true AS asks").union(
        candidates.selectExpr(*_BLOCK, "false")
    )
    sizes = tagged.groupBy(*_BLOCK).agg(
        F.expr("count_if(asks) AS n"), F.expr("count_if(NOT asks) AS m")
    )
    return sizes.filter(
        f"greatest(n, m) > {max_rows} OR double(n) * m > {max_rows * tile}"
    ).select(*_BLOCK)


def _is_within_radius(dx: Column, dy: Column, squared_radius: float) -> Column:
    return dx * dx + dy * dy <= squared_radius


def _find_points_in_radius(
    queries: DataFrame, candidates: DataFrame, value_col: str, squared_radius: float
) -> DataFrame:
    """Return each query point's ``id`` with the ``value_col`` of every candidate within the radius."""
    query_points = queries.selectExpr("id", "x AS own_x", "y AS own_y", *_CELL)
    joined = _join_neighbouring_cells(
        query_points, candidates.select(*_CELL, *XY, value_col)
    )
    return joined.filter(
        _is_within_radius(F.expr("x - own_x"), F.expr("y - own_y"), squared_radius)
    ).select("id", value_col)


def _cluster_core_groups(core: DataFrame, squared_radius: float) -> DataFrame:
    """Return the ``cluster`` of each group (``clump``) that contains a core point.

    The bounding boxes of two groups' core points usually determine whether they are connected. Individual points
    are compared only for the remaining pairs of groups.
    """
    boxes = materialize(
        core.groupBy("clump", *_CELL).agg(
            F.min("id").alias("first"), *_bounding_box_aggregates()
        )
    )
    boxes_a, boxes_b = (
        boxes.select(*_CELL, F.struct(*boxes.drop(*_CELL).columns).alias(side))
        for side in "ab"
    )
    candidate_pairs = _filter_box_pairs_in_radius(
        _join_neighbouring_cells(boxes_a, boxes_b).filter("a.first < b.first"),
        squared_radius,
    )
    pairs = materialize(
        candidate_pairs.selectExpr(
            "a.first AS person", "b.first AS friend", "a", "b", "is_sure"
        )
    )

    connected_pairs = _find_connected_group_pairs(
        core, pairs.filter("NOT is_sure"), squared_radius
    )
    component_labels = components(
        connected_pairs.union(pairs.filter("is_sure").select(*_LINK))
    )
    joined = boxes.join(component_labels, F.col("first") == F.col("person"), "left")
    return joined.select("clump", F.coalesce("component", "first").alias("cluster"))


def _bounding_box_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in XY
    ]


def _filter_box_pairs_in_radius(pairs: DataFrame, squared_radius: float) -> DataFrame:
    """Keep box pairs ``a``, ``b`` that may contain neighbours, with ``is_sure`` if all their points are neighbours."""
    min_distances = (
        F.expr(f"greatest(0, a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis})")
        for axis in XY
    )
    max_distances = (
        F.expr(f"greatest(a.max_{axis} - b.min_{axis}, b.max_{axis} - a.min_{axis})")
        for axis in XY
    )
    return pairs.filter(_is_within_radius(*min_distances, squared_radius)).withColumn(
        "is_sure", _is_within_radius(*max_distances, squared_radius)
    )


def _are_neighbours(point_a: Column, point_b: Column, squared_radius: float) -> Column:
    return _is_within_radius(
        *(point_a[axis] - point_b[axis] for axis in XY), squared_radius
    )


def _find_connected_group_pairs(
    core: DataFrame, pairs: DataFrame, squared_radius: float
) -> DataFrame:
    """Return the group pairs with neighbouring points, without enumerating them: at most one row per pair and tile.

    One aggregation finds the point of each group that is nearest to the centre of the other, and comparing those two
    resolves nearly all pairs of dense groups. For the rest, candidate points are recursively split into smaller
    boxes, and box pairs farther apart than the radius are pruned. Two boxes are compared point by point once they
    fit in a tile. Dense groups just out of range are thus ruled out after a few splits, regardless of their size.
    """
    nearest_to_centre = (
        F.expr(
            f"min(if(side = '{side}', struct(to_middle, x, y), NULL)) AS lead_{side}"
        )
        for side in "ab"
    )
    sizes = (F.expr(f"count_if(side = '{side}') AS n_{side}") for side in "ab")
    summaries = (
        _find_points_near_other_box(core, pairs, squared_radius)
        .groupBy(*_LINK)
        .agg(*nearest_to_centre, *sizes)
        .filter("n_a > 0 AND n_b > 0")
    )
    is_connected = _are_neighbours(
        F.col("lead_a"), F.col("lead_b"), squared_radius
    ).alias("is_sure")
    root_box_ids = (F.lit(side).alias(f"piece_{side}") for side in "ab")
    checked_pairs = materialize(
        summaries.select(*_LINK, *root_box_ids, "n_a", "n_b", is_connected)
    )

    connected_dfs = [checked_pairs.filter("is_sure").select(*_LINK)]
    unresolved = checked_pairs.filter("NOT is_sure")
    candidate_points = _find_points_near_other_box(
        core, pairs.join(unresolved, _LINK, "left_semi"), squared_radius
    )
    spots = materialize(candidate_points.selectExpr(*_LINK, "side AS piece", *XY))
    tile = TILE_ROWS.get(core.sparkSession)
    fits_in_tile = F.greatest("n_a", "n_b") <= tile
    while True:
        n_tiles, n_large = unresolved.agg(
            F.count_if(fits_in_tile), F.count_if(~fits_in_tile)
        ).first()
        if n_tiles:
            connected_dfs.append(
                _compared(spots, unresolved.filter(fits_in_tile), squared_radius)
            )
        if not n_large:
            return reduce(DataFrame.union, connected_dfs)
        large_pairs = unresolved.filter(~fits_in_tile)
        spots = materialize(_split(spots, large_pairs, tile))
        refined_pairs = materialize(
            _refine_box_pairs(spots, large_pairs, squared_radius)
        )
        connected_dfs.append(refined_pairs.filter("is_sure").select(*_LINK).distinct())
        unresolved = materialize(
            salted_join(refined_pairs, connected_dfs[-1], _LINK, "left_anti")
        )


def _filter_to_paired_boxes(spots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the points whose box appears in at least one pair."""
    box_keys = pairs.selectExpr(
        *_LINK, "explode(array(piece_a, piece_b)) AS piece"
    ).distinct()
    return salted_join(spots, box_keys, _PIECE, "left_semi")


def _split(spots: DataFrame, pairs: DataFrame, tile: int) -> DataFrame:
    """Split each paired box into a 4 by 4 grid, unless its points already fit in a tile."""
    paired_points = _filter_to_paired_boxes(spots, pairs)
    boxes = paired_points.groupBy(*_PIECE).agg(
        F.count("*").alias("n"), *_bounding_box_aggregates()
    )
    grid_col, grid_row = (
        f"least(int(4 * try_divide({axis} - min_{axis}, max_{axis} - min_{axis})), 3)"
        for axis in XY
    )
    child_id_sql = (
        f"piece || hex(if(n > {tile}, 4 * {grid_col} + {grid_row}, 0)) AS piece"
    )
    return salted_join(spots, boxes, _PIECE).selectExpr(*_LINK, child_id_sql, *XY)


def _refine_box_pairs(
    spots: DataFrame, pairs: DataFrame, squared_radius: float
) -> DataFrame:
    """Expand each pair of parent boxes into the pairs of their child boxes that are within the radius."""
    boxes = spots.groupBy(*_PIECE).agg(
        F.count("*").alias("n"), *_bounding_box_aggregates()
    )
    box = F.struct(*boxes.drop(*_LINK).columns)
    parent_id = F.expr("left(piece, length(piece) - 1)")
    child_pairs = pairs
    for side in "ab":
        child_boxes = boxes.select(
            *_LINK, parent_id.alias(f"piece_{side}"), box.alias(side)
        )
        child_pairs = salted_join(
            child_pairs, child_boxes, [*_LINK, f"piece_{side}"], like=pairs
        )
    box_columns = (
        f"{side}.{name} AS {name}_{side}" for name in ("piece", "n") for side in "ab"
    )
    return _filter_box_pairs_in_radius(child_pairs, squared_radius).selectExpr(
        *_LINK, *box_columns, "is_sure"
    )


def _compared(spots: DataFrame, tiles: DataFrame, squared_radius: float) -> DataFrame:
    """Return the edge of each tile-sized box pair with neighbouring points, short-circuiting on the first match."""
    points_by_box = (
        _filter_to_paired_boxes(spots, tiles)
        .groupBy(*_PIECE)
        .agg(F.collect_list(F.struct(*XY)))
    )
    join_keys = [*_LINK, "piece_a", "piece_b"]

    def attach_points(side: str) -> DataFrame:
        side_keys = [*_LINK, f"piece_{side}"]
        return salted_join(
            tiles.select(*join_keys), points_by_box.toDF(*side_keys, side), side_keys
        ).repartition(estimate_join_tasks(spots), *join_keys)

    has_neighbours = F.exists(
        "a",
        lambda point_a: F.exists(
            "b", lambda point_b: _are_neighbours(point_a, point_b, squared_radius)
        ),
    )
    return (
        attach_points("a")
        .join(attach_points("b"), join_keys)
        .filter(has_neighbours)
        .select(*_LINK)
    )


def _find_points_near_other_box(
    core: DataFrame, pairs: DataFrame, squared_radius: float
) -> DataFrame:
    """For each ``side`` of each group pair, return the points within the radius of the other side's bounding box."""
    sides = pairs.selectExpr(
        "*", "stack(2, 'a', a.clump, b, 'b', b.clump, a) AS (side, clump, box)"
    ).drop("a", "b")
    spots = salted_join(core.select("clump", *XY), sides, ["clump"])
    min_distances = (
        F.expr(f"greatest(0, box.min_{axis} - {axis}, {axis} - box.max_{axis})")
        for axis in XY
    )
    dx, dy = (
        F.expr(f"box.min_{axis} / 2 + box.max_{axis} / 2 - {axis}") for axis in XY
    )
    return (
        spots.filter(_is_within_radius(*min_distances, squared_radius))
        .withColumn("to_middle", dx * dx + dy * dy)
        .drop("box")
    )
