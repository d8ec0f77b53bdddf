"""Load, validate and merge GeoJSON deliveries of census block revisions.

A file is usable if it is valid JSON and a FeatureCollection with a features array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    element_at,
    exists,
    flatten,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from blotter.operators.crossings import find_self_intersecting_rings
from blotter.operators.edges import explode_rings
from blotter.sources import geojson
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load
from blotter.workspace import materialize, resolve_output_dir

_FEATURE_KEY = ["file_id", "feature_no"]
_KNOWN_PROPERTIES = [*geojson.BLOCK_PROPERTIES, "NOTE"]
_FEATURE_COLUMNS = [
    *_FEATURE_KEY,
    "block_id",
    "comm",
    "city",
    "zcta10",
    "note",
    "pop_2010",
    "housing10",
    "geometry_type",
    "polygons",
]


def geojson_feature_load(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Flatten GeoJSON files into one row per feature, with properties as columns.

    A value of the wrong type becomes null and the rest of the feature still loads. Overwrites two
    tables in `out/feature_load`: `features`, which also has a column for each extra property found
    in the files, and `quarantine`, which lists the unusable files.
    """
    output_dir = resolve_output_dir(spark, out, "feature_load")
    exploded_df = materialize(
        geojson.explode_feature_collections(load(spark, source, "block_files"))
    )
    unusable_files_df = exploded_df.filter(~col("usable")).select(
        "file_id", "file_name", "delivered_at"
    )
    write_table(unusable_files_df, f"{output_dir}/quarantine")

    features_df = geojson.parse_features(exploded_df.filter("usable"))
    flattened_df = geojson.with_shapes(features_df).select(
        *_FEATURE_KEY,
        col("id").alias("block_id"),
        *geojson.block_attributes(),
        geojson.property_value("NOTE", "string").alias("note"),
        *geojson.infer_extra_property_columns(
            features_df, _KNOWN_PROPERTIES, _FEATURE_COLUMNS
        ),
        "geometry_type",
        "polygons",
    )
    return write_table(flattened_df, f"{output_dir}/features").select(*_FEATURE_COLUMNS)


def feature_geometry_check(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Validate delivered geometries and quarantine invalid ones before they reach a spatial job.

    `verdict` is the first applicable error among `missing`, `not_polygon`, `short_ring`,
    `open_ring`, `out_of_range` and `self_crossing`, or `ok` otherwise. Consecutive duplicate
    vertices and either winding order are allowed. Overwrites `out/feature_quarantine` with the
    invalid features.
    """
    exploded_df = geojson.explode_feature_collections(
        load(spark, source, "block_files")
    ).filter("usable")
    features_df = materialize(
        geojson.with_shapes(geojson.parse_features(exploded_df)).select(
            *_FEATURE_KEY,
            "file_name",
            "feature",
            "polygons",
            _basic_validation_error().alias("fault"),
        )
    )
    rings_df = explode_rings(
        features_df.filter(col("fault").isNull()), _FEATURE_KEY, col("polygons")
    )
    self_intersecting_df = find_self_intersecting_rings(
        rings_df, [*_FEATURE_KEY, "polygon_index", "ring_index"]
    )
    self_intersecting_df = self_intersecting_df.select(
        *_FEATURE_KEY, lit("self_crossing").alias("crossing")
    ).distinct()
    validated_df = features_df.join(
        materialize(self_intersecting_df), _FEATURE_KEY, "left"
    ).withColumn("verdict", coalesce("fault", "crossing", lit("ok")))
    invalid_df = validated_df.filter(col("verdict") != "ok")
    write_table(
        invalid_df.select(*_FEATURE_KEY, "file_name", "verdict", "feature"),
        resolve_output_dir(spark, out, "feature_quarantine"),
    )
    return validated_df.select(*_FEATURE_KEY, "verdict")


def block_revision_merge(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Upsert revisions into the census blocks, taking the latest non-null value of each attribute.

    Revisions are ordered by delivery time, file id and position; an unknown id inserts a new
    block. Overwrites two tables in `out/block_merge`: `blocks`, where census geometries are
    unchanged, and `quarantine`, which holds unusable files and features without an id.
    """
    exploded_df = geojson.explode_feature_collections(
        load(spark, source, "block_files")
    )
    has_id = col("id").isNotNull()
    features_df = materialize(
        geojson.parse_features(exploded_df)
        .withColumn("feature", when(~has_id, col("feature")))
        .select(*exploded_df.columns, "id", *geojson.block_attributes())
    )
    output_dir = resolve_output_dir(spark, out, "block_merge")
    reason = when(col("usable"), "no_id").otherwise("unusable_file").alias("reason")
    rejected_df = features_df.filter(~has_id).select(
        *_FEATURE_KEY, "file_name", reason, "feature"
    )
    write_table(rejected_df, f"{output_dir}/quarantine")

    attributes = [key.lower() for key in geojson.BLOCK_PROPERTIES]
    revision_order = struct("delivered_at", *_FEATURE_KEY)
    latest_value_aggs = [
        max_by(name, when(col(name).isNotNull(), revision_order)).alias(f"new_{name}")
        for name in attributes
    ]
    revisions_by_block = features_df.filter(has_id).groupBy(col("id").alias("block_id"))
    updates_df = revisions_by_block.agg(
        *latest_value_aggs, count("*").alias("n_revisions")
    )
    merged_df = load(spark, source, "census_blocks").join(
        updates_df, "block_id", "full"
    )
    blocks_df = merged_df.select(
        "block_id",
        *(coalesce(f"new_{name}", name).alias(name) for name in attributes),
        "geom",
        zeroifnull("n_revisions").alias("n_revisions"),
    )
    return write_table(blocks_df, f"{output_dir}/blocks").drop("geom")


def _basic_validation_error() -> Column:
    """Return a feature's first validation error detectable without comparing edges, or null."""
    rings = flatten("polygons")

    def is_out_of_range(vertex: Column) -> Column:
        return (F.abs(vertex[0]) > 180) | (F.abs(vertex[1]) > 90)

    return (
        when(col("geometry").isNull(), "missing")
        .when(zeroifnull(array_size(rings)) == 0, "not_polygon")
        .when(exists(rings, lambda ring: size(ring) < 4), "short_ring")
        .when(exists(rings, lambda ring: ring[0] != element_at(ring, -1)), "open_ring")
        .when(exists(flatten(rings), is_out_of_range), "out_of_range")
    )
