"""Overlay arbitrary shapes to compute their union or resolve their overlaps.

All edges are split where they cross or touch (noding). Each resulting edge then has the same shapes
on its left, and on its right, along its whole length: those it bounds and those that contain its
midpoint. Unions and overlaps are aggregations over these rows, so no polygon clipping is needed
and no task has to hold an entire region.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log,
    posexplode,
    reverse,
    sequence,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blotter.functions.planar import (
    EDGE_COLUMNS,
    distance_to_edge,
    edges_cross,
    parse_shape,
    edge_orientation,
)
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import (
    cells_between,
    explode_edges,
    explode_rings,
    cancel_opposite_edges,
    extract_oriented_edges,
    reverse_edges_where,
    estimate_cell_size,
)
from blotter.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    self_join_on_keys,
)
from blotter.operators.rows import project_once
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
    scratch_tables,
)

# A vertex within this distance of an edge counts as on it: about 0.1 micrometres in degree units.
TOLERANCE = 1e-12
# A split can move an edge within the tolerance of another vertex. This converges in a few passes.
MAX_PASSES = 32
# Short edges are compared on finer grids. Each grid is this many times finer than the previous one.
GRID_STEP = 8
N_FINER_GRIDS = 6
# Ratio of a grid's cell width to the length of its edges, so that few edges span multiple cells.
CELL_SPAN = 2

# Estimated memory per row of a broadcast table.
_BYTES_PER_HASH = 32
_BYTES_PER_MERGE = 256


def split_edges(shapes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Split shapes (`layer, owner, geom`) into undirected edges that intersect only at endpoints.

    Each row has `layer`, `owner` and whether the owner is `on_left`. Layers are processed
    independently. `layer` and `owner` must be non-null, and each shape must be individually valid.
    """
    keys = ["layer", "owner"]
    # Repartition before exploding: shapes are far cheaper to shuffle than their edges.
    rings = explode_rings(shapes.repartition(*keys), keys, parse_shape("geom"))
    edges, metrics = materialize_measured(
        cancel_opposite_edges(extract_oriented_edges(rings, keys)).withColumn(
            "is_new", lit(True)
        ),
        size=estimate_cell_size(),
    )
    for pass_index in range(MAX_PASSES):
        with scratch_tables() as temp_tables:
            cell_edges = _assign_edges_to_cells(
                edges, metrics["size"] or 1.0, tolerance
            )
            pairs = _find_candidate_edge_pairs(
                _filter_cells_with_new_edges(cell_edges) if pass_index else cell_edges,
                tolerance,
            )
            intersections, counts = materialize_measured(
                _meetings(pairs, tolerance),
                n_meetings=count("*"),
                n_merges=count("end"),
            )
            next_edges = (
                _apply_split_pass(edges, intersections, **counts)
                if counts["n_meetings"]
                else None
            )
        if next_edges is None:
            release(*temp_tables)
            return edges.drop("is_new")
        previous_edges = edges
        edges = materialize(next_edges)
        release(previous_edges, *temp_tables)
    raise ValueError(
        f"The shapes have too much detail near the tolerance of {tolerance}."
    )


def compute_edge_coverage(edges: DataFrame) -> DataFrame:
    """Return a row per edge and `owner` whose shape is `on_left`, `on_right` or both.

    Expects the output of `split_edges`.
    """
    midpoints = (
        edges.select("layer", *EDGE_COLUMNS)
        .distinct()
        .withColumns(
            {"lon": (col("x1") + col("x2")) / 2, "lat": (col("y1") + col("y2")) / 2}
        )
    )
    shape_index = index_boundaries(
        edges.withColumnRenamed("layer", "its_layer"), ["its_layer", "owner"]
    )
    interior_edges = shape_index.join(midpoints).filter(
        col("layer") == col("its_layer")
    )
    keys = ["layer", "owner", *EDGE_COLUMNS]
    boundary_edges = edges.select(*keys, "on_left", (~col("on_left")).alias("on_right"))
    coverage = boundary_edges.union(interior_edges.select(*keys, lit(True), lit(True)))
    # Rounding error can put the midpoint of an edge just inside a shape that it bounds.
    side_aggs = (bool_and(side).alias(side) for side in ("on_left", "on_right"))
    # Partition by edge so that this and any downstream grouping by edge share one shuffle.
    return coverage.repartition("layer", *EDGE_COLUMNS).groupBy(*keys).agg(*side_aggs)


def compute_union_boundary(
    shapes: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the boundary of the union of each `layer`, directed with the interior on the left."""
    side_owners = _assign_side_owners(shapes, tolerance)
    boundary = side_owners.filter(col("left").isNull() | col("right").isNull())
    return materialize(
        reverse_edges_where(boundary, col("left").isNull()).select(
            "layer", *EDGE_COLUMNS
        )
    )


def resolve_overlaps(shapes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign each overlap to the minimum `owner` and return every owner's resulting boundary.

    Edges have the owner's area on their left, and neighbours have identical shared edges.
    """
    side_owners = _assign_side_owners(shapes, tolerance).filter(
        ~col("left").eqNullSafe(col("right"))
    )
    half_edges = side_owners.select(
        *EDGE_COLUMNS, posexplode(array("left", "right")).alias("side", "owner")
    )
    return materialize(
        reverse_edges_where(half_edges.dropna(), col("side") == 1).drop("side")
    )


def _assign_side_owners(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Return each split edge with the minimum owner on its `left` and `right`, or null if none."""
    min_owners = [
        F.min(when(col(f"on_{side}"), col("owner"))).alias(side)
        for side in ("left", "right")
    ]
    return (
        compute_edge_coverage(split_edges(shapes, tolerance))
        .groupBy("layer", *EDGE_COLUMNS)
        .agg(*min_owners)
    )


def _assign_edges_to_cells(
    edges: DataFrame, size: float, tolerance: float
) -> DataFrame:
    """Replicate each edge to every `cell` within the tolerance of its bounding box.

    An edge's home grid, flagged by `at_home`, is the finest one whose cells are comfortably larger
    than the edge. It is also replicated to all coarser grids. Using multiple resolutions keeps a
    highly detailed ring from skewing a single cell.
    """
    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    finest_level = floor(log(float(GRID_STEP), size / (x2 - x1 + F.abs(y2 - y1))))
    min_y, max_y = least(y1, y2), greatest(y1, y2)
    cell_width = CELL_SPAN * size / F.pow(float(GRID_STEP), "grid")
    return (
        edges.withColumn(
            "home", least(greatest(finest_level, lit(0)), lit(N_FINER_GRIDS))
        )
        .withColumn("grid", explode(sequence(lit(0), "home")))
        .withColumn(
            "cell_x", explode(cells_between(x1 - tolerance, x2 + tolerance, cell_width))
        )
        .withColumn(
            "cell_y",
            explode(cells_between(min_y - tolerance, max_y + tolerance, cell_width)),
        )
        # Hash collisions are harmless: they only add candidate pairs.
        .withColumn("cell", F.hash("layer", "grid", "cell_x", "cell_y"))
        .withColumn("at_home", col("grid") == col("home"))
        .select("cell", "layer", *EDGE_COLUMNS, "at_home", "is_new")
    )


def _filter_cells_with_new_edges(cell_edges: DataFrame) -> DataFrame:
    """Keep only the cells that contain a new edge, if a broadcast join can do the filtering."""
    cells, n_cells = materialize_with_count(
        cell_edges.filter("is_new").select("cell").distinct()
    )
    if not is_broadcastable(n_cells * _BYTES_PER_HASH):
        return cell_edges
    return cell_edges.join(broadcast(cells), "cell", "left_semi")


def _find_candidate_edge_pairs(cell_edges: DataFrame, tolerance: float) -> DataFrame:
    """Return `layer, edge, other_edge` for pairs that may intersect and include a new edge.

    The result may contain duplicates.
    """
    pairs = self_join_on_keys(cell_edges.repartition("cell").distinct(), ["cell"])
    edge, other = (
        struct(*(col(prefix + name).alias(name) for name in EDGE_COLUMNS))
        for prefix in ("", "other_")
    )

    def bbox_min_le_max(first: Column, second: Column) -> Column:
        min_y = least(first.y1, first.y2)
        max_y = greatest(second.y1, second.y2)
        x_in_range = first.x1 - tolerance <= second.x2 + tolerance
        return x_in_range & (min_y - tolerance <= max_y + tolerance)

    def either_has_flag(flag: str) -> Column:
        return col(flag) | col(f"other_{flag}")

    bboxes_overlap = bbox_min_le_max(edge, other) & bbox_min_le_max(other, edge)
    # A range predicate, unlike an equality, keeps `layer` out of the join keys.
    same_layer = col("layer").between(col("other_layer"), col("other_layer"))
    is_candidate = (
        either_has_flag("at_home")
        & either_has_flag("is_new")
        & bboxes_overlap
        & same_layer
        & (edge < other)
    )
    return pairs.filter(is_candidate).select(
        "layer", edge.alias("edge"), other.alias("other_edge")
    )


def _meetings(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Return `layer, edge, point, end` for each intersection that is not an endpoint of the edge.

    If the point nearly coincides with an endpoint, `end` is that endpoint and the two are to be
    merged. Otherwise `end` is null.
    """
    edge, other = col("edge"), col("other_edge")

    def get_endpoints(segment: Column) -> list[Column]:
        return [array(segment.x1, segment.y1), array(segment.x2, segment.y2)]

    def make_intersection(segment: Column, point: Column) -> Column:
        return struct(segment.alias("edge"), point.alias("point"))

    touches = [
        when(
            distance_to_edge(segment, endpoint[0], endpoint[1]) <= tolerance,
            make_intersection(segment, endpoint),
        )
        for segment, other_segment in ((edge, other), (other, edge))
        for endpoint in get_endpoints(other_segment)
    ]
    crosses = coalesce(*touches).isNull() & edges_cross(edge, other)
    crossing_point = when(crosses, _intersection_point(edge, other))
    candidates = pairs.filter(_may_intersect(edge, other, tolerance))
    with_crossings = project_once(
        candidates, "layer", "edge", "other_edge", at=crossing_point
    )
    intersections = array(
        *touches,
        make_intersection(edge, col("at")),
        make_intersection(other, col("at")),
    )
    point = col("point")
    new_points = (
        with_crossings.select("layer", inline(intersections))
        .filter(~point.isin(*get_endpoints(edge)))
        .distinct()
    )
    nearby_endpoints = (
        when(
            hypot(endpoint[0] - point[0], endpoint[1] - point[1]) <= 2 * tolerance,
            endpoint,
        )
        for endpoint in get_endpoints(edge)
    )
    return new_points.withColumn("end", coalesce(*nearby_endpoints))


def _may_intersect(edge: Column, other: Column, tolerance: float) -> Column:
    """Return a cheap prefilter for intersecting edges.

    It has no false negatives and rejects most of the many pairs that only share an endpoint.
    """
    may_touch, straddles = lit(False), lit(True)
    for segment, other_segment in ((edge, other), (other, edge)):
        length = segment.x2 - segment.x1 + F.abs(segment.y2 - segment.y1)
        # The second term allows for rounding error, which grows with the length.
        error_bound = length * (2 * tolerance + 1e-14 * length)
        endpoints = [
            (other_segment.x1, other_segment.y1),
            (other_segment.x2, other_segment.y2),
        ]
        orientations = [edge_orientation(segment, x, y) for x, y in endpoints]
        for (x, y), orientation in zip(endpoints, orientations):
            is_shared = ((x == segment.x1) & (y == segment.y1)) | (
                (x == segment.x2) & (y == segment.y2)
            )
            may_touch |= ~is_shared & (F.abs(orientation) <= error_bound)
        straddles &= signum(orientations[0]) * signum(orientations[1]) < 0
    return may_touch | straddles


def _intersection_point(edge: Column, other: Column) -> Column:
    """Return the point where two edges cross. It lies exactly on a horizontal or vertical edge."""
    start_orientation = edge_orientation(other, edge.x1, edge.y1)
    end_orientation = edge_orientation(other, edge.x2, edge.y2)
    fraction = try_divide(start_orientation, start_orientation - end_orientation)
    return array(
        *(
            when(other[start] == other[end], other[start]).otherwise(
                edge[start] + fraction * (edge[end] - edge[start])
            )
            for start, end in (("x1", "x2"), ("y1", "y2"))
        )
    )


def _apply_split_pass(
    edges: DataFrame, intersections: DataFrame, n_meetings: int, n_merges: int
) -> DataFrame:
    """Run one splitting pass. With few intersections, only the affected shapes are shuffled."""

    def split_and_cancel(subset: DataFrame) -> DataFrame:
        return cancel_opposite_edges(
            _split_at_intersections(subset, intersections, n_merges),
            is_new=bool_or("is_new"),
        )

    if not is_broadcastable(3 * n_meetings * _BYTES_PER_HASH):
        return split_and_cancel(edges)
    endpoint_hashes = [xxhash64("x1", "y1"), xxhash64("x2", "y2")]
    vertex_hashes = array(*endpoint_hashes, xxhash64(col("point")[0], col("point")[1]))
    affected_vertices = (
        intersections.select("edge.*", "point")
        .select(explode(vertex_hashes).alias("place"))
        .distinct()
    )
    keyed_edges = edges.withColumn("shape", xxhash64("layer", "owner"))
    vertices = keyed_edges.select(
        "shape", explode(array(*endpoint_hashes)).alias("place")
    )
    affected_shapes, n_shapes = materialize_with_count(
        vertices.join(broadcast(affected_vertices), "place", "left_semi")
        .select("shape")
        .distinct()
    )
    affected_shapes = broadcast_if_small(affected_shapes, n_shapes * _BYTES_PER_HASH)
    affected_edges, unaffected_edges = (
        keyed_edges.join(affected_shapes, "shape", how).drop("shape")
        for how in ("semi", "anti")
    )
    return split_and_cancel(affected_edges).unionByName(
        unaffected_edges.withColumn("is_new", lit(False))
    )


def _split_at_intersections(
    edges: DataFrame, intersections: DataFrame, n_merges: int
) -> DataFrame:
    """Return directed edges split at the intersections, snapping merged vertices to the smallest.

    An edge `is_new` if its source edge had an intersection or one of its endpoints was moved.
    """
    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    point = col("point")
    is_split = col("end").isNull()
    projection = (point[0] - x1) * (x2 - x1) + (point[1] - y1) * (y2 - y1)
    sorted_points = sort_array(collect_list(when(is_split, struct(projection, point))))[
        "point"
    ]
    points_by_edge = intersections.select("layer", "edge.*", "point", "end").groupBy(
        "layer", *EDGE_COLUMNS
    )
    start = array(array(x1, y1))
    end = array(array(x2, y2))
    path = concat(start, coalesce("cuts", array()), end)
    directed_path = when(col("on_left"), path).otherwise(reverse(path))
    paths = edges.join(
        points_by_edge.agg(sorted_points.alias("cuts")),
        ["layer", *EDGE_COLUMNS],
        "left",
    )
    paths = paths.withColumns(
        {"ring": directed_path, "is_new": col("cuts").isNotNull()}
    )
    segments = explode_edges(paths, ["layer", "owner", "is_new"])
    if not n_merges:
        return segments

    merges = intersections.filter(~is_split).groupBy(
        "layer", greatest("point", "end").alias("vertex")
    )
    merges = merges.agg(F.min(least("point", "end")).alias("target"))
    merges = broadcast_if_small(merges, n_merges * _BYTES_PER_MERGE)
    is_new = col("is_new") | col("target").isNotNull()
    for x, y in (("x1", "y1"), ("x2", "y2")):
        snapped_coords = {
            x: coalesce(col("target")[0], x),
            y: coalesce(col("target")[1], y),
        }
        segments = segments.withColumn("vertex", array(x, y)).join(
            merges, ["layer", "vertex"], "left"
        )
        segments = segments.withColumns({**snapped_coords, "is_new": is_new}).drop(
            "vertex", "target"
        )
    return segments.filter((x1 != x2) | (y1 != y2))
