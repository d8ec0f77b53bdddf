"""Community and city geometries, dissolved from census blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, greatest, least, size, zeroifnull

from blotter.functions.planar import EDGE_COLUMNS, parse_shape, shape_area
from blotter.operators.edges import (
    dissolve,
    edge_length_km,
    extract_shape_edges,
    find_shared_edges,
)
from blotter.operators.polygons import merge_polygons
from blotter.operators.simplify import simplify_outlines
from blotter.plans.places import CITY, city_shapes, community_shapes
from blotter.sources.files import Location
from blotter.sources.geojson import (
    to_feature_json,
    to_multipolygon_json,
    write_features,
)
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load
from blotter.workspace import materialize, resolve_output_dir


def community_outlines(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    city: str = CITY,
) -> DataFrame:
    """Write the boundary edges of each community, including those of interior rings.

    Overwrites `out/community_outlines`. The table can be passed to `index_boundaries`, so later
    containment tests do not need to dissolve the blocks again.
    """
    outlines = dissolve(
        city_shapes(load(spark, source, "census_blocks"), city), ["comm"]
    )
    return write_table(outlines, resolve_output_dir(spark, out, "community_outlines"))


def simplified_community_outlines(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    tolerance_deg: float = 0.001,
    city: str = CITY,
) -> DataFrame:
    """Write a simplified version of `community_outlines` for maps and cheaper containment tests.

    Every dropped vertex is within `tolerance_deg` of the new outline. Topology is preserved:
    neighbours keep identical edges along a shared border, and outlines stay closed and never
    cross. Overwrites `out/simplified_outlines`.
    """
    outlines = dissolve(
        city_shapes(load(spark, source, "census_blocks"), city), ["comm"]
    )
    simplified = simplify_outlines(outlines, "comm", tolerance_deg)
    return write_table(
        simplified, resolve_output_dir(spark, out, "simplified_outlines")
    )


def city_region_measures(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Dissolve the city's blocks into one region and compute its area, perimeter and bounding box."""
    shapes = (
        city_shapes(load(spark, source, "census_blocks"), city)
        .select("geom")
        .distinct()
    )
    areas = shapes.select(shape_area(parse_shape("geom")).alias("area"))
    edges_and_areas = (
        dissolve(shapes)
        .select(*EDGE_COLUMNS)
        .unionByName(areas, allowMissingColumns=True)
    )
    return edges_and_areas.agg(
        zeroifnull(F.sum("area")).alias("area_sq_deg"),
        count("x1").alias("n_boundary_edges"),
        zeroifnull(F.sum(edge_length_km())).alias("perimeter_km"),
        F.min("x1").alias("min_x"),
        F.min(least("y1", "y2")).alias("min_y"),
        F.max("x2").alias("max_x"),
        F.max(greatest("y1", "y2")).alias("max_y"),
    )


def community_polygon_export(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    city: str = CITY,
) -> DataFrame:
    """Export each community's region as a valid GeoJSON MultiPolygon for use in mapping tools.

    Overwrites `out/communities.geojsonl` with files containing one feature per line, each with a
    `COMM` property.
    """
    merged = merge_polygons(
        community_shapes(load(spark, source, "census_blocks"), city), "comm"
    )
    shape = col("shape")
    regions = materialize(
        merged.select(
            "comm",
            size(shape).alias("n_polygons"),
            (size(flatten(shape)) - size(shape)).alias("n_holes"),
            shape_area(shape).alias("area_sq_deg"),
            to_multipolygon_json(shape).alias("geojson"),
        )
    )
    feature = to_feature_json(col("geojson"), {"COMM": col("comm")})
    write_features(
        regions, feature, resolve_output_dir(spark, out, "communities.geojsonl")
    )
    return regions


def community_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of adjacent communities, in any city, and the length of each shared border.

    Communities that share only a corner are not adjacent.
    """
    shapes = (
        load(spark, source, "census_blocks").select("comm", "geom").dropna().distinct()
    )
    shared_edges = find_shared_edges(extract_shape_edges(shapes, ["comm"]), "comm")
    return shared_edges.groupBy(col("a").alias("comm_1"), col("b").alias("comm_2")).agg(
        count("*").alias("n_edges"), F.sum(edge_length_km()).alias("border_km")
    )
