"""Brute-force reference implementations of the geometry and graph algorithms."""

import json
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np


def metres(a, b) -> np.ndarray:
    """Return pairwise great-circle distances between the `(lon, lat)` points in `a` and `b`."""

    def to_unit_vectors(points):
        lon, lat = np.radians(np.asarray(points, float).reshape(-1, 2)).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    u = to_unit_vectors(a)[:, None]
    v = to_unit_vectors(b)[None]
    return (
        2
        * 6_371_008
        * np.arctan2(np.linalg.norm(u - v, axis=2), np.linalg.norm(u + v, axis=2))
    )


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group `(key, value)` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    components = set()
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            component.add(node := stack.pop())
            stack += neighbours.pop(node, [])
        components.add(frozenset(component))
    return components


def propagate_values(seeds: dict, neighbours: dict, combine) -> dict:
    """Propagate seed values breadth-first and return `{node: (hops, value)}`."""
    visited, hops = {node: (0, value) for node, value in seeds.items()}, 0
    while frontier := group_by_key(
        (neighbour, value)
        for node, (_, value) in visited.items()
        for neighbour in neighbours.get(node, ())
        if neighbour not in visited
    ):
        hops += 1
        visited |= {node: (hops, combine(values)) for node, values in frontier.items()}
    return visited


def parse_polygons(geojson: str) -> list:
    geometry = json.loads(geojson)
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def parse_edges(geojson: str) -> np.ndarray:
    """Return one `x1, y1, x2, y2` row per edge of a GeoJSON geometry."""
    rings = [ring for rings in parse_polygons(geojson) for ring in rings]
    return np.array(
        [[*a, *b] for ring in rings for a, b in pairwise(ring) if a != b], float
    )


def edge_y_intercepts(edges: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Return the y where each vertical line crosses each non-vertical edge, or NaN if it misses."""
    x1, y1, x2, y2 = edges[edges[:, 0] != edges[:, 2]].T
    x = xs[:, None]
    return np.where((x1 > x) != (x2 > x), y1 + (x - x1) / (x2 - x1) * (y2 - y1), np.nan)


def contains_points(edges: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Test each point by ray casting: it is inside if an odd number of edges lie above it."""
    return (edge_y_intercepts(edges, points[:, 0]) > points[:, 1:]).sum(axis=1) % 2 == 1


def non_overlapping_areas(shapes: list[np.ndarray]) -> list[float]:
    """Return each shape's area not covered by earlier shapes, using crossing-free vertical slabs."""
    vertices = [edges.reshape(-1, 2) for edges in shapes]
    mins, maxs = (
        np.array([bound(v, axis=0) for v in vertices]) for bound in (np.min, np.max)
    )
    areas = []
    for idx in range(len(shapes)):
        candidates = np.flatnonzero(
            ((mins[:idx] < maxs[idx]) & (mins[idx] < maxs[:idx])).all(axis=1)
        )
        layers = [shapes[k] - np.tile(mins[idx], 2) for k in (idx, *candidates)]
        x1, y1, x2, y2 = np.concatenate(layers).T
        a = (x1[:, None], y1[:, None])
        b = (x2[:, None], y2[:, None])
        start_side = side(a, b, (x1, y1))
        end_side = side(a, b, (x2, y2))
        i, j = np.nonzero((start_side * end_side < 0) & (start_side * end_side < 0).T)
        crossings = (
            x1[j] + (x2 - x1)[j] * start_side[i, j] / (start_side - end_side)[i, j]
        )
        slab_xs = np.unique(np.clip([*x1, *crossings], 0, maxs[idx, 0] - mins[idx, 0]))

        # Sweeping up a slab, a shape's edges alternate between entering and leaving it.
        intercepts = [
            np.sort(edge_y_intercepts(edges, (slab_xs[1:] + slab_xs[:-1]) / 2))
            for edges in layers
        ]
        deltas = [
            (-1) ** np.arange(ys.shape[1]) * (2 if k else 1)
            for k, ys in enumerate(intercepts)
        ]
        ys = np.hstack(intercepts)
        is_uncovered = np.cumsum(np.concatenate(deltas)[np.argsort(ys)], axis=1) == 1
        areas.append(
            np.diff(slab_xs)
            @ np.nansum(np.diff(np.sort(ys)) * is_uncovered[:, :-1], axis=1)
        )
    return areas


def side(a, b, point) -> float:
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def signed_area(ring: list) -> float:
    return sum(side(a, b, ring[0]) for a, b in pairwise(ring)) / 2


def clipped_area(ring: list, west: float, south: float, size: float) -> float:
    """Return the area of a ring within a square, using Sutherland-Hodgman clipping."""
    for axis, limit, sign in (
        (0, west, 1),
        (0, west + size, -1),
        (1, south, 1),
        (1, south + size, -1),
    ):
        clipped = []
        for a, b in pairwise(ring):
            a_inside, b_inside = (
                sign * (vertex[axis] - limit) >= 0 for vertex in (a, b)
            )
            if a_inside:
                clipped.append(a)
            if a_inside != b_inside:
                t = (limit - a[axis]) / (b[axis] - a[axis])
                clipped.append([p + t * (q - p) for p, q in zip(a, b)])
        ring = clipped + clipped[:1]
    return abs(signed_area(ring))


def square_union_area(centres: list[tuple], half_side: float) -> float:
    """Return the area of a union of axis-aligned squares, using coordinate compression."""
    xs, ys = (
        np.unique([c[axis] + d for c in centres for d in (-half_side, half_side)])
        for axis in (0, 1)
    )
    covered = np.zeros((len(xs) - 1, len(ys) - 1), bool)
    for x, y in centres:
        x_range = xs.searchsorted([x - half_side, x + half_side])
        y_range = ys.searchsorted([y - half_side, y + half_side])
        covered[slice(*x_range), slice(*y_range)] = True
    return float(np.diff(xs) @ covered @ np.diff(ys))


def distance_to_edges(points, edges) -> np.ndarray:
    """Return the planar distance from each point to its nearest edge `(x1, y1, x2, y2)`."""
    edges = np.asarray(edges, float)
    direction = edges[:, 2:] - edges[:, :2]
    offset = np.asarray(points, float)[:, None] - edges[:, :2]
    t = np.clip((offset * direction).sum(2) / (direction * direction).sum(1), 0, 1)
    return np.linalg.norm(offset - t[..., None] * direction, axis=2).min(1)


def any_edges_cross(edges) -> bool:
    """Return whether any two edges `(x1, y1, x2, y2)` cross."""
    x1, y1, x2, y2 = np.asarray(edges, float).T
    a = (x1[:, None], y1[:, None])
    b = (x2[:, None], y2[:, None])
    separates = np.sign(side(a, b, (x1, y1))) * np.sign(side(a, b, (x2, y2))) < 0
    return bool((separates & separates.T).any())


def mean_km(candidates, points) -> np.ndarray:
    """Return each candidate's weighted mean distance to the points `(lon, lat, weight)`."""
    points = np.asarray(points, float)
    return metres(candidates, points[:, :2]) @ points[:, 2] / points[:, 2].sum() / 1000


def min_mean_km(points) -> float:
    """Minimize `mean_km` by refining the best input or global grid point on ever finer grids."""
    global_grid = [
        (lon, lat) for lon in range(-180, 180, 6) for lat in range(-87, 90, 6)
    ]
    candidates = np.array([*(point[:2] for point in points), *global_grid], float)
    offsets = np.array(
        [(east, north) for east in range(-3, 4) for north in range(-3, 4)]
    )
    for step in 2 * 0.7 ** np.arange(50):
        candidates = candidates[mean_km(candidates, points).argmin()] + step * offsets
    return mean_km(candidates, points).min()
