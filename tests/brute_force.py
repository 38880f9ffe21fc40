"""Brute-force reference implementations of the iterative jobs. Too slow for real data, but easy to verify."""

import math
from collections import defaultdict
from collections.abc import Sequence
from statistics import fmean

import numpy as np

Point = Sequence[float]


def distance(point: Point, center: Point) -> float:
    return math.fsum((a - b) * (a - b) for a, b in zip(point, center))


def nearest(point: Point, centers: Sequence[Point]) -> int:
    return min(
        range(len(centers)), key=lambda cluster: distance(point, centers[cluster])
    )


def assign_to_centers(
    points: Sequence[Point], centers: Sequence[Point]
) -> list[list[Point]]:
    clusters = [[] for _ in centers]
    for point in points:
        clusters[nearest(point, centers)].append(point)
    return clusters


def mean(points: Sequence[Point]) -> tuple[float, ...]:
    return tuple(map(fmean, zip(*points)))


def update(
    points: Sequence[Point], centers: Sequence[Point], iterations: int = 1
) -> tuple[list[Point], list[list[Point]]]:
    """Run k-means iterations and return the final centers and the last iteration's clusters."""
    for _ in range(iterations):
        clusters = assign_to_centers(points, centers)
        centers = [
            mean(cluster) if cluster else tuple(map(float, center))
            for cluster, center in zip(clusters, centers)
        ]
    return centers, clusters


def cost(points: Sequence[Point], centers: Sequence[Point]) -> float:
    return math.fsum(
        distance(point, centers[nearest(point, centers)]) for point in points
    )


def replay_cells(mutations: Sequence[tuple]) -> list[tuple]:
    """Apply ``(op, row_key, family, qualifier, value, seq)`` mutations in ``seq`` order and return the final cells."""
    table = {}
    for op, key, family, qualifier, value, seq in sorted(
        mutations, key=lambda m: (m[5], m[0] == "delete", m[4] or "")
    ):
        if op == "put":
            table[key, family, qualifier] = value, seq
        else:
            table = {cell: version for cell, version in table.items() if cell[0] != key}
    return [(*cell, *version) for cell, version in table.items()]


def connected_components(adjacency: dict) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack.extend(adjacency[node])
    return components


def k_truss_edges(edges: Sequence[tuple], min_support: int) -> list[tuple]:
    """Iteratively prune edges below ``min_support`` and return ``(a, b, support, component)`` for the rest."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a] |= {b} - {a}
        adjacency[b] |= {a} - {b}
    while to_prune := [
        (a, b)
        for a in adjacency
        for b in adjacency[a]
        if len(adjacency[a] & adjacency[b]) < min_support
    ]:
        for a, b in to_prune:
            adjacency[a].remove(b)
    components = connected_components(adjacency)
    return [
        (a, b, len(adjacency[a] & adjacency[b]), components[a])
        for a in adjacency
        for b in adjacency[a]
        if a < b
    ]


def dbscan(
    points: Sequence[tuple], squared_radius: float, min_points: int
) -> list[tuple]:
    """Return ``(key, role, cluster)`` for each ``(key, x, y)`` point, computing all pairwise distances."""
    keys, xs, ys = map(np.array, zip(*points))
    with np.errstate(over="ignore"):
        neighbours = {
            key: keys[(xs - x) ** 2 + (ys - y) ** 2 <= squared_radius].tolist()
            for key, x, y in points
        }
    core = {key for key in neighbours if len(neighbours[key]) >= min_points}
    components = connected_components(
        {key: core.intersection(neighbours[key]) for key in core}
    )
    labels = {
        key: min(
            (components[other] for other in neighbours[key] if other in core),
            default=None,
        )
        for key in neighbours
    }
    return [
        (key, "core" if key in core else "noise" if label is None else "border", label)
        for key, label in labels.items()
    ]


def k_nearest_neighbours(points: Sequence[tuple], k: int) -> list[tuple]:
    """Return ``(key, rank, neighbour, squared_distance)`` rows for ``(key, x, y)`` points by exhaustive search."""
    keys, xs, ys = map(np.array, zip(*sorted(points)))
    rows = []
    for key, x, y in points:
        with np.errstate(over="ignore"):
            distances = (xs - x) * (xs - x) + (ys - y) * (ys - y)
        candidates = np.flatnonzero(
            distances <= np.partition(distances, min(k, len(keys) - 1))[: k + 1].max()
        )
        neighbours = [
            i
            for i in candidates[np.argsort(distances[candidates], kind="stable")]
            if keys[i] != key
        ]
        rows += [
            (key, rank, int(keys[i]), float(distances[i]))
            for rank, i in enumerate(neighbours[:k], 1)
        ]
    return rows


def maximal_bicliques(
    edges: Sequence[tuple], min_persons: int, min_friends: int
) -> list[tuple]:
    """Return each friend-list intersection with everyone whose list contains it, subject to both minimum sizes."""
    adjacency = defaultdict(frozenset)
    for person, friend in edges:
        adjacency[person] |= {friend}
    intersections = set()
    for friends in adjacency.values():
        candidates = [friends, *(friends & common for common in intersections)]
        intersections.update(
            common for common in candidates if len(common) >= min_friends
        )
    bicliques = (
        (common, [person for person in adjacency if common <= adjacency[person]])
        for common in intersections
    )
    return [
        (",".join(sorted(common)), ",".join(sorted(persons)), len(common), len(persons))
        for common, persons in bicliques
        if len(persons) >= min_persons
    ]
