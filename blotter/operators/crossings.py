"""Detect topology errors: self-intersecting rings, overlaps and unmatched vertices."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count_if,
    exists,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    stack,
    struct,
    transform,
)

from blotter.functions.planar import EDGE_COLUMNS, edges_cross, ring_edges
from blotter.operators.arrangement import split_edges, compute_edge_coverage
from blotter.operators.edges import (
    explode_cells,
    extract_shape_edges,
    normalize_edge_direction,
)
from blotter.operators.rows import union_by_name, prefix_columns, project_once
from blotter.operators.totals import with_group_totals
from blotter.workspace import materialize

# A ring with at most this many vertices is cheaper to check within its row than to shuffle.
MAX_SHORT_RING_SIZE = 24


def find_self_intersecting_rings(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of each `ring` in which two edges cross, possibly with duplicates.

    `keys` must uniquely identify a ring. Each long ring gets its own grid, with cells proportioned
    to its mean edge, and only edges in the same cell are compared. `rings` is scanned several times.
    """
    is_short = size("ring") <= MAX_SHORT_RING_SIZE
    short_rings, long_rings = (
        project_once(rings.filter(condition), *keys, edges=ring_edges(col("ring")))
        for condition in (is_short, ~is_short)
    )

    def crosses_later_edge(edge: Column, index: Column) -> Column:
        later_edges = F.slice("edges", index + 3, MAX_SHORT_RING_SIZE)
        return exists(later_edges, lambda other: edges_cross(edge, other))

    short_rings = short_rings.filter(
        array_contains(transform("edges", crosses_later_edge), True)
    )

    def mean_extent(extent_fn: Callable[[Column], Column]) -> Column:
        total = aggregate(
            "edges", lit(0.0), lambda acc, edge: acc + F.abs(extent_fn(edge))
        )
        return total / size("edges")

    with_extents = project_once(
        long_rings,
        *long_rings.columns,
        width=mean_extent(lambda edge: edge.x2 - edge.x1) + 1e-12,
        height=mean_extent(lambda edge: edge.y2 - edge.y1) + 1e-12,
        box_area=mean_extent(lambda edge: (edge.x2 - edge.x1) * (edge.y2 - edge.y1)),
    )
    # Scale up the cells, or one long diagonal among many short edges would cover a huge number.
    width, height = col("width"), col("height")
    scale = greatest(sqrt(col("box_area") / width / height), lit(1.0))
    edges = normalize_edge_direction(
        with_extents.select(*keys, "width", "height", "box_area", inline("edges"))
    )
    pairs = _pair_edges_by_cell(
        explode_cells(edges, width * scale, height * scale), keys
    )
    long_rings = pairs.filter(edges_cross(col("edge"), col("other_edge")))
    return short_rings.select(*keys).union(long_rings.select(*keys))


def find_coverage_errors(shapes: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return the keys of distinct shapes (`geom`) that do not align with their neighbours.

    `fault` is `overlap`, or `unmatched_vertex` where one shape has a vertex within `tolerance` of
    the interior of another's edge. The result may contain duplicates. `shapes` is scanned twice.
    """
    keyed_shapes = shapes.select(lit(0).alias("layer"), col(key).alias("owner"), "geom")
    edges = split_edges(keyed_shapes, tolerance)

    # An overlap between two shapes is bounded by edges that have both shapes on the same side.
    coverage = materialize(compute_edge_coverage(edges))
    overlap_flags = {side: count_if(f"on_{side}") > 1 for side in ("left", "right")}
    in_overlap = (col("on_left") & col("left")) | (col("on_right") & col("right"))
    overlapping = with_group_totals(coverage, EDGE_COLUMNS, **overlap_flags).filter(
        in_overlap
    )

    split_vertices, original_vertices = (
        df.select("owner", stack(lit(2), *EDGE_COLUMNS).alias("x", "y"))
        for df in (edges, extract_shape_edges(keyed_shapes, ["owner"]))
    )
    added_vertices = split_vertices.join(
        original_vertices, split_vertices.columns, "left_anti"
    ).select("x", "y")
    unmatched = split_vertices.join(added_vertices, ["x", "y"], "left_semi")
    return union_by_name(
        errors.select(col("owner").alias(key), lit(fault).alias("fault"))
        for errors, fault in ((overlapping, "overlap"), (unmatched, "unmatched_vertex"))
    )


def _pair_edges_by_cell(cell_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `edge` and `other_edge` for each pair of distinct edges with the same key and cell."""
    join_keys = [*keys, "cell_x", "cell_y"]
    edges = cell_edges.select(
        *join_keys, struct(*EDGE_COLUMNS).alias("edge")
    ).distinct()
    pairs = edges.join(
        prefix_columns(edges, "other_", but=join_keys).hint("merge"), join_keys
    )
    return pairs.filter(col("edge") < col("other_edge"))
