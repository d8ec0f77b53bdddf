"""Jobs on unvalidated draft blocks, which may have overlaps, slivers or duplicate borders.

Anything within 1e-12 degrees of an edge is treated as lying on it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    hypot,
    lit,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.planar import EDGE_COLUMNS, parse_shape, shape_area
from blotter.operators.arrangement import (
    TOLERANCE,
    resolve_overlaps,
    compute_union_boundary,
)
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import estimate_cell_size, normalize_edge_direction
from blotter.operators.nearest import join_edges_within_distance
from blotter.operators.polygons import trace_polygons
from blotter.operators.totals import sum_counts
from blotter.plans.blocks.shapes import BlockShapes
from blotter.plans.places import count_by_location
from blotter.sources import geojson
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize, resolve_output_dir

# Areas below this threshold (about ten square centimetres) are floating-point noise.
MIN_AREA_SQ_DEG = 1e-13


def draft_block_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the draft blocks with one column per feature property."""
    return geojson.with_property_columns(load(spark, source, "draft_blocks"))


def tract_case_map(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    by: str | None = "CT10",
) -> DataFrame:
    """Dissolve the draft blocks into tracts and export them with case counts as a map layer.

    `by` is the property or census column to group by. Blocks without it form one null tract, and
    an empty `by` merges all blocks. Overlapping areas count once, and gaps are preserved. A case
    counts in every tract whose interior contains it. Overwrites `out/tracts.geojsonl` with one
    feature per line, which can be read back as blocks.
    """
    blocks = load(spark, source, "draft_blocks").filter(col("geom").isNotNull())
    # Encode the key as JSON so that the null tract joins like any other key.
    layers = blocks.groupBy(
        to_json(array(_property_as_text(blocks, by))).alias("layer"), "geom"
    )
    boundary = compute_union_boundary(layers.agg(xxhash64("geom").alias("owner")))

    x1, y1, x2, y2 = map(col, EDGE_COLUMNS)
    perimeters = boundary.groupBy("layer").agg(
        F.sum(hypot(x2 - x1, y2 - y1)).alias("border_deg")
    )
    case_counts = _count_cases_inside(
        boundary, materialize(count_by_location(load_incidents(spark, source)))
    )
    regions = (
        trace_polygons(boundary, "layer")
        .join(perimeters, "layer")
        .join(case_counts, "layer", "left")
    )
    tracts = materialize(
        regions.select(
            from_json("layer", "array<string>")[0].alias("tract"),
            shape_area(col("shape")).alias("area_sq_deg"),
            "border_deg",
            zeroifnull("n").alias("n_cases"),
            geojson.to_multipolygon_json(col("shape")).alias("geojson"),
        )
    )
    properties = {name: col(name) for name in ("n_cases", "area_sq_deg", "border_deg")}
    if by:
        is_census_property = by.upper() in geojson.BLOCK_PROPERTIES
        properties[by.upper() if is_census_property else by] = col("tract")
    feature = geojson.to_feature_json(col("geojson"), properties)
    geojson.write_features(
        tracts, feature, resolve_output_dir(spark, out, "tracts.geojsonl")
    )
    return tracts


def block_overlap_repair(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Repair the draft blocks so that they have no overlaps and their vertices match.

    Overlapping areas are assigned to the smallest block id, and gaps are preserved. Blocks with
    identical geometry strings are treated as one. Returns each block's retained and lost area and
    its repaired geometry, which is null if no area remains. Overwrites `out/repaired_blocks` with
    the repaired block table, a drop-in replacement for the census blocks in any job.
    """
    blocks = load(spark, source, "draft_blocks")
    shapes = BlockShapes(blocks)
    drafts = shapes.table.select(
        lit(0).alias("layer"), col("node").alias("owner"), "geom"
    )
    resolved = drafts.join(
        trace_polygons(resolve_overlaps(drafts), "owner"), "owner", "left"
    )
    areas = resolved.withColumn(
        "kept", zeroifnull(shape_area(col("shape")))
    ).withColumn("lost", shape_area(parse_shape("geom")) - col("kept"))

    def null_if_below_min_area(area_col: str, value: Column) -> Column:
        return when(col(area_col) >= MIN_AREA_SQ_DEG, value)

    repairs = areas.select(
        col("owner").alias("node"),
        *(
            null_if_below_min_area(name, col(name)).alias(f"{name}_sq_deg")
            for name in ("kept", "lost")
        ),
        null_if_below_min_area(
            "kept", geojson.to_multipolygon_json(col("shape"))
        ).alias("repaired"),
    )
    repaired = shapes.hand_back(blocks, materialize(repairs)).withColumn(
        "geom", col("repaired")
    )
    write_table(
        repaired.select(blocks.columns),
        resolve_output_dir(spark, out, "repaired_blocks"),
    )
    area_cols = ["kept_sq_deg", "lost_sq_deg"]
    return repaired.select("block_id", *area_cols, "geom").fillna(0.0, area_cols)


def _property_as_text(blocks: DataFrame, name: str | None) -> Column:
    """Return a census column or extra property as a string, or null if `name` is empty."""
    if not name:
        return lit(None).cast("string")
    if name in blocks.columns or name in geojson.BLOCK_PROPERTIES:
        return col(name).cast("string")
    return from_json("properties", "map<string, string>")[name]


def _count_cases_inside(boundary: DataFrame, locations: DataFrame) -> DataFrame:
    """Count cases per layer as `layer, n`, excluding those within `TOLERANCE` of its boundary."""
    inside = index_boundaries(normalize_edge_direction(boundary), ["layer"]).join(
        locations
    )
    cell_size = boundary.agg(estimate_cell_size()).first()[0] or 1.0
    on_boundary = join_edges_within_distance(locations, boundary, TOLERANCE, cell_size)
    return sum_counts(
        inside.join(on_boundary, ["layer", "lon", "lat"], "left_anti"), "layer"
    )
