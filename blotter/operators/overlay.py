"""Exact overlay areas, computed without constructing the union or intersection geometries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.planar import EDGE_COLUMNS, clamp, shape_area
from blotter.operators.edges import cells_between, explode_rings, extract_oriented_edges
from blotter.operators.ordered import OrderedGroups
from blotter.operators.rows import project_once


def square_union_area(
    centres: DataFrame, keys: Sequence[str], side_length: float
) -> DataFrame:
    """Return the number of distinct centres (`lon, lat`) and their squares' union `area` per key.

    Runs a sweep line over a grid with cell size `side_length`, where each square covers one corner
    of each of four cells. At any x within a cell, the covered region is a bottom strip and a top
    strip. Each is as tall as its tallest piece that has begun by x or ends after it. These heights
    are running maxima, so no pairwise comparison of squares is needed.
    """
    x = col("lon") / side_length
    y = col("lat") / side_length
    y_offset = y - floor(y)
    corners = [
        struct(lit(east).alias("east"), lit(north).alias("north"))
        for east in (0, 1)
        for north in (0, 1)
    ]
    pieces = (
        centres.select(*keys, "lon", "lat")
        .distinct()
        .select("*", inline(array(*corners)))
    )

    def max_height(east: int, north: int) -> Column:
        in_corner = (col("east") == east) & (col("north") == north)
        return F.max(when(in_corner, y_offset if north else 1 - y_offset))

    sweep_events = pieces.groupBy(
        *keys,
        (floor(x) + col("east")).alias("cell_x"),
        (floor(y) + col("north")).alias("cell_y"),
        (x - floor(x)).alias("cut"),
    ).agg(
        max_height(0, 0).alias("top_begins"),
        max_height(0, 1).alias("bottom_begins"),
        max_height(1, 0).alias("top_ends"),
        max_height(1, 1).alias("bottom_ends"),
        count_if(col("east") + col("north") == 0).alias("n_centres"),
    )
    cells = OrderedGroups(sweep_events, [*keys, "cell_x", "cell_y"], ["cut"])
    swept = cells.before(
        cells.rows,
        last_cut=(F.max, "cut"),
        top_begun=(F.max, "top_begins"),
        bottom_begun=(F.max, "bottom_begins"),
    )
    swept = cells.after(
        swept,
        next_cut=(F.min, "cut"),
        top_lasting=(F.max, "top_ends"),
        bottom_lasting=(F.max, "bottom_ends"),
    )

    def covered_height(*states: str) -> Column:
        top, bottom = (
            greatest(lit(0.0), *(f"{strip}_{state}" for state in states))
            for strip in ("top", "bottom")
        )
        return least(top + bottom, lit(1.0))

    interval_area = (col("cut") - zeroifnull("last_cut")) * covered_height(
        "begun", "ends", "lasting"
    )
    trailing_area = when(
        col("next_cut").isNull(), (1 - col("cut")) * covered_height("begun", "begins")
    )
    return swept.groupBy(*keys).agg(
        F.sum("n_centres").alias("n_centres"),
        (F.sum(interval_area + zeroifnull(trailing_area)) * side_length**2).alias(
            "area"
        ),
    )


def apportion_to_grid(shapes: DataFrame, cells_per_unit: int) -> DataFrame:
    """Distribute each row's `amount` over grid cells, weighted by their overlap with its `shape`.

    Returns `cell_x, cell_y, amount`. By Green's theorem, the overlap area is the sum, over the
    shape's edges, of the signed cell area below each edge. Edges are processed independently, and
    only the partial sums per cell are shuffled.
    """
    density = try_divide(col("amount"), shape_area(col("shape")) * cells_per_unit**2)
    rings = explode_rings(
        project_once(shapes, "shape", density=density), ["density"], col("shape")
    )
    # Edge contributions cancel out below a ring's lowest vertex, so those cells are skipped.
    min_y = array_min(transform("ring", lambda vertex: vertex[1]))
    edges = extract_oriented_edges(
        rings.withColumn("lowest", min_y), ["density", "lowest"]
    )
    edges = edges.withColumns(
        {name: col(name) * cells_per_unit for name in (*EDGE_COLUMNS, "lowest")}
    )

    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    cell_x, cell_y = col("cell_x"), col("cell_y")
    edges_by_cell_x = edges.filter(x1 != x2).withColumn(
        "cell_x", explode(cells_between(x1, x2, 1))
    )
    entry_x, exit_x = (least(greatest(x, cell_x), cell_x + 1) for x in (x1, x2))
    entry_y, exit_y = (y1 + (x - x1) / (x2 - x1) * (y2 - y1) for x in (entry_x, exit_x))
    clipped = edges_by_cell_x.select(
        "cell_x",
        "lowest",
        (col("density") * (entry_x - exit_x)).alias("per_height"),
        least(entry_y, exit_y).alias("low"),
        greatest(entry_y, exit_y).alias("high"),
    )
    cells = clipped.withColumn(
        "cell_y", explode(cells_between(col("lowest"), col("high"), 1))
    )
    mean_height = _mean_clamped(col("low") - cell_y, col("high") - cell_y)
    return cells.groupBy("cell_x", "cell_y").agg(
        F.sum(col("per_height") * mean_height).alias("amount")
    )


def _mean_clamped(low: Column, high: Column) -> Column:
    """Return the mean of a linear ramp from `low` to `high`, with its values clamped to [0, 1]."""
    integral_within = (clamp(high) - clamp(low)) * (clamp(high) + clamp(low)) / 2
    integral_above = greatest(high, lit(1.0)) - greatest(low, lit(1.0))
    return coalesce(
        try_divide(integral_within + integral_above, high - low), clamp(low)
    )
