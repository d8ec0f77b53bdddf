"""Incident locations and city regions, the shared inputs of most spatial jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from blotter.functions.planar import centroid, parse_shape
from blotter.functions.records import (
    coordinates,
    has_numeric_coordinates,
    has_valid_location,
)
from blotter.operators.containment import RegionIndex, index_boundaries
from blotter.operators.edges import dissolve
from blotter.operators.rows import project_once, project_distinct
from blotter.operators.totals import count_by

# The city whose blocks make up the communities; the census also covers its neighbours.
CITY = "Los Angeles"
# Resolution of the incident grid. Each cell is about 400 m wide.
CELLS_PER_DEGREE = 256


def select_point_rows(
    incidents: DataFrame, /, *kept: str, **computed: Column
) -> DataFrame:
    """Select `lon`, `lat` and the given columns from rows with numeric coordinates."""
    return project_once(incidents, *kept, **coordinates(), **computed).filter(
        has_numeric_coordinates()
    )


def select_distinct_point_rows(
    incidents: DataFrame, /, *kept: str, **computed: Column
) -> DataFrame:
    """Like `select_point_rows`, but deduplicate the input rows."""
    return project_distinct(incidents, *kept, **coordinates(), **computed).filter(
        has_numeric_coordinates()
    )


def select_located_rows(
    incidents: DataFrame, /, *kept: str, **computed: Column
) -> DataFrame:
    """Select `lon`, `lat` and the given columns from rows with a valid location."""
    return project_once(incidents, *kept, **coordinates(), **computed).filter(
        has_valid_location()
    )


def select_distinct_located_rows(
    incidents: DataFrame, /, *kept: str, **computed: Column
) -> DataFrame:
    """Like `select_located_rows`, but deduplicate the input rows."""
    return project_distinct(incidents, *kept, **coordinates(), **computed).filter(
        has_valid_location()
    )


def count_by_location(incidents: DataFrame) -> DataFrame:
    """Count distinct rows per valid location as `lon, lat, n`, collapsing hot keys to one row."""
    return count_by(select_distinct_located_rows(incidents), "lon", "lat")


def grid_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return the `cell_x` and `cell_y` grid columns for a valid location."""
    return [
        floor(col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in (("lon", "cell_x"), ("lat", "cell_y"))
    ]


def with_centroids(shapes: DataFrame) -> DataFrame:
    """Add `lon, lat`, the centroid of each row's `geom`."""
    parsed = project_once(shapes, *shapes.columns, shape=parse_shape("geom"))
    centroids = project_once(parsed, *shapes.columns, centre=centroid(col("shape")))
    return centroids.withColumns({"lon": col("centre.x"), "lat": col("centre.y")}).drop(
        "centre"
    )


def city_shapes(blocks: DataFrame, city: str = CITY) -> DataFrame:
    """Return the city's blocks that have a non-null geometry."""
    return blocks.filter((col("city") == city) & col("geom").isNotNull())


def community_shapes(blocks: DataFrame, city: str = CITY) -> DataFrame:
    """Return the `city_shapes` that belong to a named community."""
    return city_shapes(blocks, city).filter(col("comm").isNotNull())


def build_community_index(blocks: DataFrame, city: str = CITY) -> RegionIndex:
    """Build a spatial index of the city's named communities, keyed by `comm`."""
    return index_boundaries(
        dissolve(community_shapes(blocks, city), ["comm"]), ["comm"]
    )
