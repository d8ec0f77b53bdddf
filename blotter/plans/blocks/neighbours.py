"""Jobs on the census block adjacency graph, for any city.

Two blocks are neighbours if they share an edge (rook contiguity), which includes blocks with
identical geometries. Sharing only a corner does not count, and a multipolygon block is one node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, when, zeroifnull

from blotter.operators.arrangement import TOLERANCE
from blotter.operators.components import connected_components, with_component
from blotter.operators.crossings import find_coverage_errors
from blotter.operators.spread import spread
from blotter.operators.totals import sum_counts, with_group_totals
from blotter.plans.blocks.shapes import BlockShapes
from blotter.plans.lookups import income_by_zip
from blotter.plans.places import count_by_location
from blotter.sources.tables import Source, load, load_incidents


def block_topology_check(
    spark: SparkSession, source: Source, *, tolerance_deg: float = TOLERANCE
) -> DataFrame:
    """Validate that the blocks form a clean coverage, as dissolving and adjacency require.

    Each block with a geometry gets the first `verdict` that applies: `overlap`, `unmatched_vertex`
    (it and a neighbour use different vertices along their shared border) or `ok`. Identical
    geometries are valid. `block_overlap_repair` fixes both errors.
    """
    blocks = load(spark, source, "census_blocks").filter(col("geom").isNotNull())
    shapes = BlockShapes(blocks)
    errors = find_coverage_errors(shapes.table, "node", tolerance_deg)
    statuses = errors.groupBy("node").agg(F.min("fault").alias("verdict"))
    return shapes.hand_back(blocks, statuses).select("block_id", "verdict").fillna("ok")


def community_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Split each community into connected components to reveal exclaves and mislabelled blocks.

    `piece_id` is the smallest block id in the component.
    """
    blocks = load(spark, source, "census_blocks").dropna(subset=["comm", "geom"])
    shapes = BlockShapes(blocks, ["comm"], population=zeroifnull(F.sum("pop_2010")))
    components = connected_components(shapes.neighbours(within=["comm"]))
    component_totals = with_group_totals(
        with_component(
            shapes.table.select("node", "n_blocks", "population"), components, "node"
        ),
        ["component"],
        piece_id=F.min("node"),
        piece_blocks=F.sum("n_blocks"),
        piece_population=F.sum("population"),
    )
    return shapes.hand_back(blocks, component_totals).select(
        "block_id", "comm", "piece_id", "piece_blocks", "piece_population"
    )


def hot_block_rings(
    spark: SparkSession, source: Source, *, min_cases: int = 60
) -> DataFrame:
    """Compute each block's hop distance to the nearest hotspot block, for spillover analysis.

    A block is a hotspot if it contains at least `min_cases` cases. Ties are broken by smallest
    block id. Blocks with no reachable hotspot get nulls.
    """
    blocks = load(spark, source, "census_blocks").filter(col("geom").isNotNull())
    shapes = BlockShapes(blocks)
    counts = sum_counts(
        shapes.index().join(count_by_location(load_incidents(spark, source))), "node"
    )
    hotspots = counts.filter(col("n") >= min_cases).select(
        "node", col("node").alias("value")
    )
    propagated = spread(
        shapes.graph_nodes().join(hotspots, "node", "left"), shapes.neighbours(), "min"
    )
    # Hotspot blocks with identical geometries each report themselves as the nearest hotspot.
    nearest_hotspot_id = when(col("hops") == 0, col("block_id")).otherwise(col("value"))
    return shapes.hand_back(blocks, propagated).select(
        "block_id", "hops", nearest_hotspot_id.alias("hot_block_id")
    )


def block_income_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Impute income for blocks whose ZIP area has none by propagating it from their neighbours.

    A block takes the mean of its neighbours that got a value in an earlier round. `fill_round` is
    its hop distance to a block with a ZIP income; blocks that cannot reach one remain null.
    """
    incomes = income_by_zip(load(spark, source, "zip_income"))
    blocks = load(spark, source, "census_blocks").join(incomes, "zcta10", "left")
    blocks = blocks.withColumn("has_income", col("income").isNotNull())
    shapes = BlockShapes(blocks, ["has_income"], value=avg("income"))
    imputed = spread(shapes.graph_nodes(), shapes.neighbours(), "mean").filter(
        col("hops") > 0
    )
    return shapes.hand_back(blocks, imputed).select(
        "block_id",
        coalesce("income", "value").alias("income"),
        when(col("has_income"), 0).otherwise(col("hops")).alias("fill_round"),
    )
