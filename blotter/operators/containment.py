"""Point-in-polygon joins implemented as equi-joins on grid cells.

A point is inside a region if a ray cast east from it crosses the boundary an odd number of times.
The index makes that test local to the point's own cell. Because a boundary is closed, the part
entirely east of a grid column consists of paths between the eastern endpoints of the edges that
exit the column eastwards. Such a path crosses the ray an odd number of times if and only if exactly
one of its endpoints is north of the point. Each cell therefore only needs to store

* `edges`: the edges that touch it,
* `exits`: the latitudes of the eastern endpoints of those that exit the column eastwards, and
* `exits_above`: the number of edges that exit the column entirely north of the cell.

The result is exact, the cost per point is independent of the region's size, and a cell without
edges needs no geometry at all. Small polygons are not worth splitting: each cell that one touches
stores all of its `edges` and its `bounds`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    octet_length,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from blotter.functions.planar import (
    EDGE_COLUMNS,
    parse_shape,
    count_ray_crossings,
    ring_edges,
)
from blotter.operators.edges import (
    explode_cells,
    estimate_cell_size,
    normalize_edge_direction,
)
from blotter.operators.joins import broadcast_if_small, is_broadcastable
from blotter.operators.rows import union_by_name, project_once
from blotter.workspace import materialize, materialize_measured, release

# Approximate width of a border cell, in typical edge lengths.
EDGES_PER_CELL_SIDE = 3
# Highly detailed boundaries get coarser cells to stay within this many interior cells per edge.
MAX_INTERIOR_CELLS_PER_EDGE = 32
# Polygons with at most this many edges are indexed without being split.
MAX_WHOLE_EDGES = 256
# An unsplit polygon is assigned to the finest grid whose cells are at least as wide as it is. Each
# grid's cells are this many times wider than those of the previous grid.
GRID_STEP = 16

_CELL_COLUMNS = ("cell_x", "cell_y")
_CELL_CONTENT_COLUMNS = ("edges", "exits", "exits_above")
_BYTES_PER_CELL = 128
_BYTES_PER_EDGE = 56


@dataclass(frozen=True)
class _GridIndex:
    """Index rows for a single cell size, with an upper bound on their memory footprint.

    Points outside `extent` (west, south, east, north) never match.
    """

    cells: DataFrame
    size: float
    n_bytes: int
    extent: Sequence[float] | None = None

    def match(
        self, points: DataFrame, how: str, include_boundary: bool = False
    ) -> DataFrame:
        """Join the points to the index rows of the regions that contain them."""
        x, y = col("lon"), col("lat")
        if self.extent and how in ("inner", "left_semi"):
            west, south, east, north = self.extent
            points = points.filter(x.between(west, east) & y.between(south, north))
        conditions = [
            col("cell_x") == floor(x / self.size),
            col("cell_y") == floor(y / self.size),
        ]
        crossings = count_ray_crossings(col("edges"), x, y)
        if "exits" in self.cells.columns:
            crossings += F.size(F.filter("exits", lambda exit_y: exit_y > y)) + col(
                "exits_above"
            )
        else:
            bbox = col("bounds")
            conditions.append(x.between(bbox.x1, bbox.x2) & y.between(bbox.y1, bbox.y2))
        is_inside = col("edges").isNull() | coalesce(
            crossings % 2 == 1, lit(include_boundary)
        )
        cells = broadcast_if_small(self.cells, self.n_bytes)
        return points.join(cells, [*conditions, is_inside], how).drop(
            *_CELL_COLUMNS, *_CELL_CONTENT_COLUMNS, "bounds"
        )


@dataclass(frozen=True)
class RegionIndex:
    """A grid-based spatial index for joining points to regions.

    Build one with `index_boundaries` or `index_shapes`. Points must have `lon` and `lat` columns.
    """

    grids: Sequence[_GridIndex]

    def stored(self) -> "RegionIndex":
        """Return a copy of the index with its cells materialized, for reuse across joins."""
        return RegionIndex(
            [replace(grid, cells=materialize(grid.cells)) for grid in self.grids]
        )

    def join(self, points: DataFrame, *, include_boundary: bool = False) -> DataFrame:
        """Join each point to the keys of every region whose interior contains it."""
        return union_by_name(
            grid.match(points, "inner", include_boundary) for grid in self.grids
        )

    def left_join(self, points: DataFrame) -> DataFrame:
        """Like `join`, but keep unmatched points and those without coordinates, with null keys."""
        if len(self.grids) == 1:
            return self.grids[0].match(points, "left")
        return self.join(points).unionByName(
            self.outside(points), allowMissingColumns=True
        )

    def mask(self, points: DataFrame) -> DataFrame:
        """Keep the points that lie in the interior of any region (semi join)."""
        return union_by_name(
            grid.match(RegionIndex(self.grids[:position]).outside(points), "left_semi")
            for position, grid in enumerate(self.grids)
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Keep the points that `mask` drops (anti join)."""
        for grid in self.grids:
            points = grid.match(points, "left_anti")
        return points


def index_boundaries(
    edges: DataFrame, keys: Sequence[str] = (), cell_size: float | None = None
) -> RegionIndex:
    """Index one region per combination of keys from its undirected boundary edges.

    `cell_size` only affects performance and is estimated from the edges by default.
    """
    # Bound the area: a region is no taller than the overall extent and no wider than half the
    # total width of its edges.
    south = F.min(least("y1", "y2"))
    north = F.max(greatest("y1", "y2"))
    edges, metrics = materialize_measured(
        edges.select(*keys, *EDGE_COLUMNS),
        n_edges=count("*"),
        extent=zeroifnull(estimate_cell_size()),
        most_area=zeroifnull((north - south) * F.sum(col("x2") - col("x1")) / 2),
        box=array(F.min("x1"), south, F.max("x2"), north),
        longest_key=zeroifnull(F.max(octet_length(concat_ws("", *keys)))),
    )
    size = cell_size or EDGES_PER_CELL_SIDE * metrics["extent"] or 1.0
    max_interior = (
        math.inf if cell_size else MAX_INTERIOR_CELLS_PER_EDGE * metrics["n_edges"]
    )
    bytes_per_cell = _BYTES_PER_CELL + metrics["longest_key"]
    bbox = metrics["box"]

    # Skip materializing and measuring the index if it is small even by these loose upper bounds.
    n_interior = math.ceil(metrics["most_area"] / size**2)
    n_edge_copies = math.ceil(metrics["n_edges"] * (2 + metrics["extent"] / size) ** 2)
    n_bytes = (
        n_interior + n_edge_copies
    ) * bytes_per_cell + n_edge_copies * _BYTES_PER_EDGE
    if n_interior <= max_interior and is_broadcastable(n_bytes):
        return RegionIndex(
            [
                _GridIndex(
                    _add_interior_cells(_build_border_cells(edges, keys, size)),
                    size,
                    n_bytes,
                    bbox,
                )
            ]
        )

    run_length = col("n_interior_below")
    cell_bytes = (run_length + 1) * bytes_per_cell + F.size("edges") * _BYTES_PER_EDGE
    while True:
        border_cells, metrics = materialize_measured(
            _build_border_cells(edges, keys, size),
            n_interior=F.sum(run_length),
            n_bytes=F.sum(cell_bytes),
        )
        if metrics["n_interior"] <= max_interior:
            return RegionIndex(
                [
                    _GridIndex(
                        _add_interior_cells(border_cells),
                        size,
                        metrics["n_bytes"],
                        bbox,
                    )
                ]
            )
        release(border_cells)
        size *= 2 * math.sqrt(metrics["n_interior"] / max_interior)


def index_shapes(shapes: DataFrame, key: str) -> RegionIndex:
    """Index each GeoJSON shape (`geom`) as a separate region.

    Polygons of very different sizes are assigned to different grids. Each is then replicated to at
    most four cells, and each cell holds few polygons in both dense and sparse areas.
    """
    polygons = shapes.select(key, explode(parse_shape("geom")).alias("polygon"))
    with_edges = project_once(
        polygons, key, edges=flatten(transform("polygon", ring_edges))
    )
    xs = col("edges.x1")
    ys = col("edges.y1")
    n_edges = F.size("edges")
    bbox = dict(
        zip(EDGE_COLUMNS, (array_min(xs), array_min(ys), array_max(xs), array_max(ys)))
    )
    span = greatest(col("x2") - col("x1"), col("y2") - col("y1"))
    with_bbox, metrics = materialize_measured(
        with_edges.withColumns(bbox).filter(span > 0),
        usual_span=exp(avg(log(span))),
        n_intricate=count_if(n_edges > MAX_WHOLE_EDGES),
    )

    base_cell_size = 2 * (metrics["usual_span"] or 1.0)
    level = ceil(log(float(GRID_STEP), span / base_cell_size))
    small_polygons = with_bbox.filter(n_edges <= MAX_WHOLE_EDGES).withColumn(
        "bounds", struct(*EDGE_COLUMNS)
    )
    bytes_by_level = small_polygons.groupBy(level).agg(
        4 * F.sum(n_edges * _BYTES_PER_EDGE + _BYTES_PER_CELL)
    )
    grids = []
    for grid_level, n_bytes in sorted(bytes_by_level.collect()):
        size = base_cell_size * GRID_STEP**grid_level
        cells = explode_cells(small_polygons.filter(level == grid_level), size, size)
        grids.append(_GridIndex(cells.drop(*EDGE_COLUMNS), size, n_bytes))
    if metrics["n_intricate"] or not grids:
        large_polygon_edges = with_bbox.filter(n_edges > MAX_WHOLE_EDGES).select(
            key, inline("edges")
        )
        grids += index_boundaries(
            normalize_edge_direction(large_polygon_edges), [key]
        ).grids
    return RegionIndex(grids)


def _add_interior_cells(border_cells: DataFrame) -> DataFrame:
    """Add the run of interior cells, which have no edges, below each `_build_border_cells` row."""
    y_offset = col("steps_down")
    exploded = border_cells.withColumn(
        "steps_down", explode(sequence(lit(0), "n_interior_below"))
    )
    content_columns = {
        name: when(y_offset == 0, col(name)) for name in _CELL_CONTENT_COLUMNS
    }
    cells = exploded.withColumns(
        {"cell_y": col("cell_y") - y_offset, **content_columns}
    )
    return cells.drop("steps_down", "n_interior_below")


def _build_border_cells(
    edges: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Return one row per region and border cell, with the length of the interior run below it."""
    exits_column = col("cell_x") < floor(col("x2") / size)
    in_lowest_cell = col("cell_y") == floor(least("y1", "y2") / size)
    cells = (
        explode_cells(edges, size, size)
        # Repartition so that the aggregation and the window share one shuffle.
        .repartition(*keys, "cell_x")
        .groupBy(*keys, *_CELL_COLUMNS)
        .agg(
            collect_list(struct(*EDGE_COLUMNS)).alias("edges"),
            collect_list(when(exits_column, col("y2"))).alias("exits"),
            count_if(exits_column & in_lowest_cell).alias("exits_ending"),
        )
    )
    north_to_south = Window.partitionBy(*keys, "cell_x").orderBy(desc("cell_y"))
    cumulative_exits = F.sum("exits_ending").over(north_to_south)
    gap = col("cell_y") - lead("cell_y").over(north_to_south) - 1
    return cells.select(
        *keys,
        *_CELL_COLUMNS,
        "edges",
        "exits",
        (cumulative_exits - col("exits_ending")).alias("exits_above"),
        zeroifnull(when(cumulative_exits % 2 == 1, gap)).alias("n_interior_below"),
    )
