"""Naive, quadratic reference implementations of the operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def haversine_m(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    sin_half_dlat = np.sin((lat2 - lat1) / 2)
    sin_half_dlon = np.sin((lon2 - lon1) / 2)
    h = sin_half_dlat**2 + np.cos(lat1) * np.cos(lat2) * sin_half_dlon**2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(h))


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        result.add(frozenset(component))
        unvisited -= component
    return result


def dbscan(
    positions: Sequence[tuple[float, float]],
    eps_m: float,
    min_points: int = 1,
    weights: Sequence[int] | None = None,
) -> list[tuple[tuple[float, float] | None, bool]]:
    """Return ``(label, is_core)`` for each position.

    The label is the cluster's smallest core position, or None for noise.
    """
    lat, lon = np.array(positions).T
    adjacency = haversine_m(lat[:, None], lon[:, None], lat, lon) <= eps_m
    is_core = adjacency @ np.array(weights or [1] * len(positions)) >= min_points
    labels = {}
    for members in components(
        np.argwhere(adjacency & is_core & is_core[:, None]).tolist()
    ):
        labels.update(dict.fromkeys(members, min(positions[i] for i in members)))
    return [
        (
            min(
                (labels[j] for j in np.flatnonzero(adjacency[i] & is_core)),
                default=None,
            ),
            bool(is_core[i]),
        )
        for i in range(len(positions))
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]
