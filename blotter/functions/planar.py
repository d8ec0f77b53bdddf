"""Planar geometry on plain arrays and structs, with x as longitude and y as latitude.

A shape is `array<array<array<array<double>>>>`: polygons, their rings (exterior first), vertices,
and `[x, y]`. An edge is a struct with the fields `x1, y1, x2, y2`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    flatten,
    forall,
    from_json,
    greatest,
    hypot,
    least,
    lit,
    signum,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from blotter.functions.parsing import ColumnOrName, as_column

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")

# Spark's JSON reader accepts these two non-standard extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_POLYGON_SCHEMA = "array<array<array<double>>>"
_MULTIPOLYGON_PATTERN = r"\[\s*\[\s*\[\s*\["


def parse_shape(geometry: ColumnOrName, is_multi: Column | None = None) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon, wrapping a Polygon in a single-element array.

    The JSON is parsed only once. Its type is inferred from the bracket nesting depth unless
    `is_multi` is provided.
    """
    geometry = as_column(geometry)

    def parse_coordinates(schema: str) -> Column:
        return from_json(geometry, f"coordinates {schema}", STRICT_JSON_OPTIONS)[
            "coordinates"
        ]

    is_multi = geometry.rlike(_MULTIPOLYGON_PATTERN) if is_multi is None else is_multi
    multipolygon = parse_coordinates(f"array<{_POLYGON_SCHEMA}>")
    return when(is_multi, multipolygon).when(
        geometry.isNotNull(), array(parse_coordinates(_POLYGON_SCHEMA))
    )


def has_valid_nesting(shape: Column) -> Column:
    """Check that a shape has no nulls at any level and every vertex has x and y. Never null."""

    def is_valid_vertex(vertex: Column) -> Column:
        return (array_size(vertex) >= 2) & forall(
            vertex, lambda value: value.isNotNull()
        )

    # `flatten` returns null if any polygon or ring is null.
    return coalesce(forall(flatten(flatten(shape)), is_valid_vertex), lit(False))


def ring_vertex_pairs(ring: ColumnOrName) -> Column:
    """Return a ring's consecutive vertex pairs as `array<struct<tail, head>>`."""
    n_pairs = greatest(array_size(ring) - 1, lit(0))
    tails = F.slice(ring, 1, n_pairs)
    heads = F.slice(ring, 2, n_pairs)
    return arrays_zip(tails.alias("tail"), heads.alias("head"))


def step_edge(step: Column) -> Column:
    """Convert one element of `ring_vertex_pairs` to an edge struct."""
    coords = (step["tail"][0], step["tail"][1], step["head"][0], step["head"][1])
    return struct(*(value.alias(name) for name, value in zip(EDGE_COLUMNS, coords)))


def ring_edges(ring: Column) -> Column:
    """Return a ring's directed edges as an array, in vertex order."""
    return transform(ring_vertex_pairs(ring), step_edge)


def edge_orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return the cross product: positive left of the edge, negative right, zero if collinear."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    return dx * (y - edge["y1"]) - dy * (x - edge["x1"])


def count_ray_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Count the edges crossed by a ray cast east from a point; null if the point is on an edge."""

    def count_crossing(edge: Column) -> Column:
        y1 = edge["y1"]
        y2 = edge["y2"]
        orientation = edge_orientation(edge, x, y)
        return (
            when(((y1 > y) & (y2 > y)) | ((y1 < y) & (y2 < y)), 0)
            .when(((edge["x1"] - x) * (edge["x2"] - x) <= 0) & (orientation == 0), None)
            .when(((y1 > y) != (y2 > y)) & ((orientation > 0) == (y2 > y1)), 1)
            .otherwise(0)
        )

    return aggregate(edges, lit(0), lambda acc, edge: acc + count_crossing(edge))


def is_point_in_shape(x: Column, y: Column, shape: Column) -> Column:
    """Check whether a point is strictly inside a shape, excluding its boundary and holes."""
    edges = flatten(transform(flatten(shape), ring_edges))
    return coalesce(count_ray_crossings(edges, x, y) % 2 == 1, lit(False))


def edges_cross(edge_a: Column, edge_b: Column) -> Column:
    """Check whether two edges intersect at a single point that is not an endpoint of either."""

    def separates_endpoints(edge: Column, other: Column) -> Column:
        start_sign = signum(edge_orientation(edge, other["x1"], other["y1"]))
        return start_sign * signum(edge_orientation(edge, other["x2"], other["y2"])) < 0

    def ranges_overlap(start_field: str, end_field: str) -> Column:
        mins = (least(edge[start_field], edge[end_field]) for edge in (edge_a, edge_b))
        maxes = (
            greatest(edge[start_field], edge[end_field]) for edge in (edge_a, edge_b)
        )
        return greatest(*mins) <= least(*maxes)

    # Check the bounding boxes first: it is cheaper and rules out disjoint collinear edges,
    # whose orientation signs are only floating-point noise.
    bboxes_overlap = ranges_overlap("x1", "x2") & ranges_overlap("y1", "y2")
    return (
        bboxes_overlap
        & separates_endpoints(edge_a, edge_b)
        & separates_endpoints(edge_b, edge_a)
    )


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Return the shortest planar distance from a point to an edge of non-zero length."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    offset_x = x - edge["x1"]
    offset_y = y - edge["y1"]
    projection = clamp(try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy))
    return hypot(offset_x - projection * dx, offset_y - projection * dy)


def clamp(value: Column) -> Column:
    """Clamp a value to the range [0, 1]."""
    return least(greatest(value, lit(0.0)), lit(1.0))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def signed_area(ring: Column) -> Column:
    """Return the signed area of a closed ring, positive if it is counter-clockwise.

    Uses a triangle fan from the ring's first vertex, which avoids the precision loss
    (catastrophic cancellation) of subtracting products of absolute coordinates.
    """
    x, y = ring[0][0], ring[0][1]
    return (
        _array_sum(
            transform(ring_edges(ring), lambda edge: edge_orientation(edge, x, y))
        )
        / 2
    )


def shape_area(shape: Column) -> Column:
    """Return the total area of a shape's polygons minus holes, regardless of winding order."""

    def area_contribution(ring: Column, ring_index: Column) -> Column:
        return F.abs(signed_area(ring)) * when(ring_index == 0, 1).otherwise(-1)

    return _array_sum(
        flatten(transform(shape, lambda polygon: transform(polygon, area_contribution)))
    )


def winding(ring: Column, ring_index: Column) -> Column:
    """Return +1 if the polygon's interior is left of the ring, else -1. Ring 0 is the exterior."""
    return when((signed_area(ring) > 0) == (ring_index == 0), 1).otherwise(-1)


def centroid(shape: Column) -> Column:
    """Return the area-weighted centroid of all polygons, excluding holes, as `struct<x, y>`."""
    x, y = shape[0][0][0][0], shape[0][0][0][1]
    zero_moments = array_repeat(lit(0.0), 3)

    def add_triangle(moments: Column, edge: Column) -> Column:
        area = edge_orientation(edge, x, y)
        sum_dx = (edge["x1"] - x) + (edge["x2"] - x)
        sum_dy = (edge["y1"] - y) + (edge["y2"] - y)
        return array(
            moments[0] + area, moments[1] + area * sum_dx, moments[2] + area * sum_dy
        )

    def ring_moments(ring: Column, ring_index: Column) -> Column:
        moments = aggregate(ring_edges(ring), zero_moments, add_triangle)
        return struct(moments.alias("moments"), (ring_index == 0).alias("is_outer"))

    def add_ring(total: Column, ring: Column) -> Column:
        sign = when((ring["moments"][0] > 0) == ring["is_outer"], 1).otherwise(-1)
        return zip_with(total, ring["moments"], lambda acc, value: acc + sign * value)

    def to_centroid(total: Column) -> Column:
        offset_x, offset_y = (try_divide(total[axis], 3 * total[0]) for axis in (1, 2))
        return struct((x + offset_x).alias("x"), (y + offset_y).alias("y"))

    rings = flatten(transform(shape, lambda polygon: transform(polygon, ring_moments)))
    return aggregate(rings, zero_moments, add_ring, to_centroid)
