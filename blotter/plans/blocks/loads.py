"""Incident and population metrics at census block level, for any city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from blotter.functions.planar import parse_shape
from blotter.functions.ratios import per_capita
from blotter.functions.records import AGGRAVATED_ASSAULT, offence_contains
from blotter.operators.nearest import find_nearest_edge_owner
from blotter.operators.overlay import apportion_to_grid
from blotter.operators.rows import project_once
from blotter.plans.blocks.shapes import BlockShapes
from blotter.plans.places import (
    CELLS_PER_DEGREE,
    select_distinct_located_rows,
    count_by_location,
)
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize

# Planar distances that differ by at most this many degrees are treated as equal.
DISTANCE_TOLERANCE = 1e-12


def block_case_rates(
    spark: SparkSession, source: Source, *, phrase: str = AGGRAVATED_ASSAULT
) -> DataFrame:
    """Count cases, aggravated assaults and cases per thousand residents in every census block.

    Only points in the interior of the block's own geometry count; points on its edges do not.
    """
    cases = select_distinct_located_rows(
        load_incidents(spark, source), assault=offence_contains(phrase)
    )
    locations = cases.groupBy("lon", "lat").agg(
        count("*").alias("n_cases"), count_if("assault").alias("n_assaults")
    )
    blocks = load(spark, source, "census_blocks")
    shapes = BlockShapes(blocks)
    count_cols = ["n_cases", "n_assaults"]
    counts = (
        shapes.index()
        .join(locations)
        .groupBy("node")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    rate = per_capita(col("n_cases") * 1000, "pop_2010").alias("cases_per_1000")
    return (
        shapes.hand_back(blocks, counts)
        .fillna(0, count_cols)
        .select("block_id", *count_cols, rate)
    )


def nearest_block_snap(
    spark: SparkSession, source: Source, *, max_distance_deg: float = 1 / 512
) -> DataFrame:
    """Snap unmatched locations (those on a boundary or in a gap) to the nearest block.

    Ties are broken by smallest block id. A location with no block within `max_distance_deg` is
    returned with a null block id and distance.
    """
    locations = materialize(count_by_location(load_incidents(spark, source)))
    shapes = BlockShapes(load(spark, source, "census_blocks"))
    unmatched = materialize(shapes.index().outside(locations))
    nearest = find_nearest_edge_owner(
        unmatched, shapes.edges(), "node", max_distance_deg, DISTANCE_TOLERANCE
    )
    distance = col("distance")
    return unmatched.join(nearest, ["lon", "lat"], "left").select(
        "lon",
        "lat",
        "n",
        col("node").alias("block_id"),
        when(distance < DISTANCE_TOLERANCE, 0.0)
        .otherwise(distance)
        .alias("distance_deg"),
    )


def population_grid(
    spark: SparkSession,
    source: Source,
    *,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_population: float = 0.01,
) -> DataFrame:
    """Apportion each block's population to the incident grid by area weighting.

    Use this to convert `grid_hotspots` counts to rates. Cells below `min_population` are dropped.
    """
    populated_blocks = load(spark, source, "census_blocks").filter(col("pop_2010") > 0)
    shapes = populated_blocks.groupBy("geom").agg(F.sum("pop_2010").alias("amount"))
    cells = apportion_to_grid(
        project_once(shapes, "amount", shape=parse_shape("geom")), cells_per_degree
    )
    return cells.filter(col("amount") >= min_population).select(
        col("cell_x").cast("int"),
        col("cell_y").cast("int"),
        col("amount").alias("population"),
    )
