"""Represent shapes as edge tables, and regions as their boundary edges.

With one row per edge, merging shapes is an ordinary aggregation, and no region has to fit in a
single row or task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    when,
)

from blotter.functions.planar import (
    EDGE_COLUMNS,
    parse_shape,
    ring_vertex_pairs,
    step_edge,
    winding,
)
from blotter.functions.sphere import distance_km
from blotter.operators.rows import project_once


def explode_rings(shapes: DataFrame, keys: Sequence[str], shape: Column) -> DataFrame:
    """Return one row per ring: the keys, `polygon_index`, `ring_index` (0 is exterior) and `ring`."""
    polygons = shapes.select(*keys, posexplode(shape).alias("polygon_index", "polygon"))
    return polygons.select(
        *keys, "polygon_index", posexplode("polygon").alias("ring_index", "ring")
    )


def explode_edges(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per edge of `ring`, in the ring's direction, dropping zero-length edges."""
    vertex_pairs = rings.select(*keys, explode(ring_vertex_pairs("ring")).alias("step"))
    edges = vertex_pairs.select(*keys, step_edge(col("step")).alias("edge")).select(
        *keys, "edge.*"
    )
    return edges.filter((col("x1") != col("x2")) | (col("y1") != col("y2")))


def reverse_edges_where(edges: DataFrame, condition: Column) -> DataFrame:
    """Swap the endpoints of the edges that match the condition."""
    column_swaps = zip(EDGE_COLUMNS, ("x2", "y2", "x1", "y1"))
    return edges.withColumns(
        {
            name: when(condition, col(other)).otherwise(col(name))
            for name, other in column_swaps
        }
    )


def is_reversed_edge() -> Column:
    """Return whether an edge starts at its greater endpoint, comparing by x and then y."""
    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    return (x1 > x2) | ((x1 == x2) & (y1 > y2))


def normalize_edge_direction(edges: DataFrame) -> DataFrame:
    """Start every edge at its smaller endpoint, so that edges shared by neighbours compare equal."""
    return reverse_edges_where(edges, is_reversed_edge())


def extract_shape_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the undirected edges of each GeoJSON shape in the `geom` column, including holes."""
    return normalize_edge_direction(
        explode_edges(explode_rings(shapes, keys, parse_shape("geom")), keys)
    )


def extract_oriented_edges(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the edges of rings from `explode_rings`, directed with their shape on the left."""
    with_winding = project_once(
        rings, *keys, "ring", winding=winding(col("ring"), col("ring_index"))
    )
    edges = explode_edges(with_winding, [*keys, "winding"])
    return reverse_edges_where(edges, col("winding") < 0).drop("winding")


def cancel_opposite_edges(directed_edges: DataFrame, **aggregates: Column) -> DataFrame:
    """Cancel edges that run in opposite directions and match on all other columns.

    Expects edges directed as by `extract_oriented_edges`. The remaining edges are returned
    undirected, with whether their shape is `on_left`. Columns named in `aggregates` need not match
    and take the value of the given aggregate expression.
    """
    signed_edges = directed_edges.withColumn(
        "sign", when(is_reversed_edge(), -1).otherwise(1)
    )
    grouped = normalize_edge_direction(signed_edges).groupBy(
        directed_edges.drop(*aggregates).columns
    )
    totals = grouped.agg(
        F.sum("sign").alias("sign"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    remaining = totals.filter(col("sign") != 0)
    return remaining.withColumn("on_left", col("sign") > 0).drop("sign")


def dissolve(shapes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the shapes (`geom`) of each key into one region and return its boundary edges.

    An edge shared by two shapes is interior to the region and cancels out. Shapes must be identical
    or non-overlapping, and have the same vertices along a shared border, as census blocks do.
    """
    distinct_shapes = (
        shapes.filter(col("geom").isNotNull()).select(*keys, "geom").distinct()
    )
    edge_counts = (
        extract_shape_edges(distinct_shapes, keys).groupBy(*keys, *EDGE_COLUMNS).count()
    )
    return edge_counts.filter(col("count") % 2 == 1).drop("count")


def find_shared_edges(
    edges: DataFrame, owner: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per undirected edge and pair of owners `a < b` that share it within a key.

    Deduplicate identical shapes first. An edge has one shape on each side, so it then has only a
    few owners.
    """
    owners = edges.groupBy(*keys, *EDGE_COLUMNS).agg(
        sort_array(collect_set(owner)).alias("owners")
    )
    first_owners = owners.filter(F.size("owners") > 1).select(
        "*", posexplode("owners").alias("at", "a")
    )
    later_owners = F.slice("owners", col("at") + 2, F.size("owners"))
    return first_owners.select(
        *keys, *EDGE_COLUMNS, "a", explode(later_owners).alias("b")
    )


def edge_length_km() -> Column:
    """Return the great-circle distance between an edge's endpoints."""
    return distance_km(*EDGE_COLUMNS)


def cells_between(start: Column, end: Column, size: Column | float) -> Column:
    """Return the indices of the grid cells that an interval touches along one axis."""
    return sequence(floor(start / size), floor(end / size))


def explode_cells(
    edges: DataFrame, width: Column | float, height: Column | float
) -> DataFrame:
    """Replicate each edge to every grid cell (`cell_x`, `cell_y`) that its bounding box touches."""
    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    with_cell_x = edges.withColumn("cell_x", explode(cells_between(x1, x2, width)))
    return with_cell_x.withColumn("cell_y", explode(cells_between(y1, y2, height)))


def estimate_cell_size() -> Column:
    """Return an aggregate for the cell size at which `explode_cells` emits about 3 rows per edge."""
    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    width, height = F.abs(x2 - x1), F.abs(y2 - y1)
    return greatest(avg(width + height), sqrt(avg(width * height)))
