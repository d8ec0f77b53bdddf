"""Nearest-neighbour joins: points to sites on the globe, and points to edges in the plane."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from blotter.functions.planar import EDGE_COLUMNS, distance_to_edge
from blotter.functions.sphere import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    distance_km,
    unit_vector,
    normalize_lon_lat,
)
from blotter.operators.edges import cells_between, explode_cells, estimate_cell_size
from blotter.operators.proximity import join_nearby, pair_distance_m
from blotter.operators.rows import union_by_name, project_once
from blotter.operators.totals import with_group_totals
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
)

# Up to this many sites are inlined in the query plan as a literal; larger sets use a grid join.
MAX_INLINE_SITES = 256
# The search radius grows by this factor on each retry for unmatched points.
RADIUS_GROWTH_FACTOR = 4

# Unit-sphere chords that differ by less than this (13 nanometres on Earth) are treated as equal.
_CHORD_TOLERANCE = 2e-15


class Sites:
    """Locations (`site, x, y`) for nearest-site assignment, evaluated once on construction.

    `rows` holds the sites with their lineage truncated, so an iterative algorithm can derive its
    next sites from them.
    """

    def __init__(self, sites: DataFrame):
        sites = sites.select("site", "x", "y")
        with_vectors = sites.withColumns(unit_vector("x", "y"))
        first_sites = with_vectors.orderBy("site").limit(MAX_INLINE_SITES + 1)
        json_rows = [
            row[0] for row in first_sites.select(to_json(struct("*"))).collect()
        ]
        if len(json_rows) > MAX_INLINE_SITES:
            self._inline, self.rows = None, materialize(sites)
        else:
            self._inline = from_json(
                lit(f"[{','.join(json_rows)}]"), ArrayType(with_vectors.schema)
            )
            one_row = sites.sparkSession.range(0, 1, 1, 1)
            self.rows = one_row.select(inline(self._inline)).select(*sites.columns)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `site` and `site_km` for the nearest site to each `lon, lat`.

        Ties are broken by the smallest `site`. The result is empty if there are no sites.
        """
        input_cols = points.columns
        if self._inline is None:
            nearest = _search_nearest_sites(
                points.select("lon", "lat").distinct(), self.rows
            )
            return points.join(nearest, ["lon", "lat"]).select(
                *input_cols, "site", "site_km"
            )

        with_vectors = project_once(points, *input_cols, **unit_vector("lon", "lat"))
        scored = project_once(
            with_vectors, *input_cols, scores=transform(self._inline, _squared_chord)
        )
        with_threshold = project_once(
            scored, *input_cols, "scores", limit=_tie_threshold(array_min("scores"))
        )
        nearest = F.filter(self._inline, lambda _, i: col("scores")[i] <= col("limit"))
        assigned = with_threshold.select(
            *input_cols, explode(F.slice(nearest, 1, 1)).alias("nearest")
        )
        site_km = distance_km("lon", "lat", "nearest.x", "nearest.y").alias("site_km")
        return assigned.select(*input_cols, "nearest.site", site_km)


def _squared_chord(site: Column) -> Column:
    """Return the squared chord length between a row's `u, v, w` and a site's.

    It is monotonic in great-circle distance and needs no trigonometry.
    """
    u, v, w = (F.pow(col(axis) - site[axis], 2) for axis in "uvw")
    return u + v + w


def _tie_threshold(min_score: Column) -> Column:
    """Return the largest squared chord length that still ties with `min_score`."""
    return F.pow(sqrt(min_score) + _CHORD_TOLERANCE, 2)


def _search_nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each point's nearest site, expanding the search radius for unmatched points."""
    quartiles = percentile_approx("lat", [0.25, 0.75])
    sites, metrics = materialize_measured(
        sites.groupBy(*normalize_lon_lat("x", "y")).agg(F.min("site").alias("site")),
        spacing=(quartiles[1] - quartiles[0]) * METRES_PER_DEGREE / sqrt(count("*")),
    )
    radius_m = max(2 * metrics["spacing"], 10.0)
    pending, n_pending = materialize_with_count(points)
    matches = []
    while not matches or (
        n_pending and radius_m < RADIUS_GROWTH_FACTOR * math.pi * EARTH_RADIUS_M
    ):
        matches.append(materialize(_find_nearest_within(pending, sites, radius_m)))
        searched = pending
        pending, n_pending = materialize_with_count(
            searched.join(matches[-1], ["lon", "lat"], "anti")
        )
        release(searched)
        radius_m *= RADIUS_GROWTH_FACTOR
    release(pending, sites)
    return union_by_name(matches)


def _find_nearest_within(
    points: DataFrame, sites: DataFrame, metres: float
) -> DataFrame:
    """Find each point's nearest site within `metres`.

    The join radius is padded by one metre so that all tied sites are considered.
    """
    site = struct(
        *(
            component.alias(axis)
            for axis, component in unit_vector("other_lon", "other_lat").items()
        )
    )
    pairs = join_nearby(points, sites, metres + 1).withColumns(
        unit_vector("lon", "lat")
    )
    scored = project_once(
        pairs,
        "lon",
        "lat",
        "other_site",
        score=_squared_chord(site),
        metres=pair_distance_m(),
    )
    with_threshold = with_group_totals(
        scored, ["lon", "lat"], limit=_tie_threshold(F.min("score"))
    )
    best = F.min(struct("other_site", "metres"))
    nearest = with_threshold.filter(col("score") <= col("limit")).groupBy("lon", "lat")
    nearest = nearest.agg(
        best.other_site.alias("site"), (best.metres / 1000).alias("site_km")
    )
    return nearest.filter(col("site_km") * 1000 <= metres)


def find_nearest_edge_owner(
    points: DataFrame,
    edges: DataFrame,
    owner_col: str,
    max_distance: float,
    tolerance: float,
) -> DataFrame:
    """Return `lon, lat, distance` and the owner of each distinct point's nearest edge.

    Distances are planar, and points with no edge within `max_distance` are dropped. Edges within
    `tolerance` of the nearest are tied, and ties are broken by the smallest owner. The search
    radius starts at the typical edge length and expands only for unmatched points, so dense shapes
    do not inflate the number of candidate pairs. `points` is read several times.
    """
    edges, metrics = materialize_measured(
        edges.select(owner_col, *EDGE_COLUMNS), extent=estimate_cell_size()
    )
    extent = metrics["extent"] or max_distance
    radius, matches = min(extent, max_distance), []
    while True:
        candidates = join_edges_within_distance(
            points, edges, radius + tolerance, max(2 * radius, extent)
        )
        candidates = materialize(
            candidates.groupBy("lon", "lat", owner_col).agg(F.min("gap").alias("gap"))
        )
        min_distances = candidates.groupBy("lon", "lat").agg(
            F.min("gap").alias("distance")
        )
        min_distances = min_distances.filter(col("distance") <= radius)
        tied = candidates.join(min_distances, ["lon", "lat"]).filter(
            col("gap") <= col("distance") + tolerance
        )
        matches.append(
            tied.groupBy("lon", "lat", "distance").agg(
                F.min(owner_col).alias(owner_col)
            )
        )
        if radius >= max_distance:
            return union_by_name(matches)
        points = points.join(min_distances, ["lon", "lat"], "left_anti")
        radius = min(radius * RADIUS_GROWTH_FACTOR, max_distance)


def join_edges_within_distance(
    points: DataFrame, edges: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Join each point to the edges within a planar `radius`, adding the distance as `gap`.

    The result may contain duplicate pairs.
    """
    lon, lat = col("lon"), col("lat")
    probes = points.select("lon", "lat")
    for name, centre in (("cell_x", lon), ("cell_y", lat)):
        cells = cells_between(centre - radius, centre + radius, cell_size)
        probes = probes.withColumn(name, explode(cells))
    pairs = probes.join(
        explode_cells(edges, cell_size, cell_size), ["cell_x", "cell_y"]
    )
    with_distance = project_once(
        pairs, *pairs.columns, gap=distance_to_edge(struct(*EDGE_COLUMNS), lon, lat)
    )
    return with_distance.filter(col("gap") <= radius)
