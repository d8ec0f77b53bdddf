"""Spatial density and clustering of incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from blotter.functions.records import (
    AGGRAVATED_ASSAULT,
    occurrence_year,
    offence_contains,
)
from blotter.operators.components import connected_components, with_component
from blotter.operators.overlay import square_union_area
from blotter.operators.proximity import clique_cell, join_nearby, build_spanning_links
from blotter.operators.totals import sum_counts, count_by, with_group_totals
from blotter.plans.places import (
    CELLS_PER_DEGREE,
    grid_cell,
    select_distinct_located_rows,
    select_located_rows,
    count_by_location,
)
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize, materialize_measured


def grid_hotspots(
    spark: SparkSession, source: Source, *, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute a hotspot score for each non-empty grid cell.

    `z` is the Getis-Ord Gi* statistic over the non-empty cells in the 3x3 neighbourhood centred
    on the cell.
    """
    cells, global_stats = materialize_measured(
        count_by(
            select_distinct_located_rows(load_incidents(spark, source)),
            *grid_cell(cells_per_degree),
        ),
        n_cells=count("*"),
        mean=avg("n"),
        deviation=stddev_pop("n"),
    )
    # Explode each cell's count into the nine neighbourhoods that contain it to avoid a self-join.
    exploded = cells.withColumns({"own_x": col("cell_x"), "own_y": col("cell_y")})
    for axis in ("cell_x", "cell_y"):
        exploded = exploded.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    is_centre_cell = (col("cell_x") == col("own_x")) & (col("cell_y") == col("own_y"))
    neighbourhoods = exploded.groupBy("cell_x", "cell_y").agg(
        F.sum(when(is_centre_cell, col("n"))).alias("n"),
        F.sum("n").alias("local_n"),
        count("*").alias("size"),
    )

    size = col("size")
    n_cells = lit(global_stats["n_cells"])
    excess_count = col("local_n") - size * lit(global_stats["mean"])
    scale_factor = sqrt(try_divide(size * (n_cells - size), n_cells - 1))
    std_error = scale_factor * lit(global_stats["deviation"])
    scored = neighbourhoods.withColumn("z", try_divide(excess_count, std_error))
    return scored.filter(col("n").isNotNull()).drop("size")


def assault_zone_union(
    spark: SparkSession,
    source: Source,
    *,
    reach_deg: float = 0.001,
    phrase: str = AGGRAVATED_ASSAULT,
) -> DataFrame:
    """Compute the area of the union of square buffers around each year's aggravated assaults.

    Each buffer extends `reach_deg` east, west, north and south; overlapping areas count once.
    """
    assaults = load_incidents(spark, source).filter(offence_contains(phrase))
    centres = select_located_rows(assaults, year=occurrence_year()).dropna()
    union_areas = square_union_area(centres, ["year"], 2 * reach_deg)
    return union_areas.toDF("year", "n_locations", "area_sq_deg")


def location_density_clusters(
    spark: SparkSession, source: Source, *, metres: float = 100, min_cases: int = 30
) -> DataFrame:
    """Cluster incident locations with DBSCAN, separating dense regions of any shape from noise.

    A `core` point has at least `min_cases` cases within `metres`, a `border` point is within
    `metres` of a core point, and the rest are `noise`. A cluster's id is its smallest core point
    by longitude, then latitude. A border point near several clusters takes the smallest id.
    """
    locations = count_by_location(load_incidents(spark, source))
    locations = _with_core_flags(
        locations.withColumn("knit", clique_cell(metres)), metres, min_cases
    )
    cores = locations.filter("is_core")
    non_cores = locations.filter(~col("is_core"))

    links = build_spanning_links(
        cores.select("lon", "lat", col("knit").alias("node")), metres
    )
    clustered = with_component(cores, connected_components(links), "knit")
    labelled_cores = with_group_totals(
        clustered, ["component"], cluster=F.min(struct("lon", "lat"))
    )
    labelled_cores = materialize(
        labelled_cores.select("lon", "lat", "n", "is_core", "cluster")
    )

    nearby_cores = join_nearby(non_cores, labelled_cores, metres).groupBy("lon", "lat")
    border_points = nearby_cores.agg(F.min("other_cluster").alias("cluster"))
    non_cores = non_cores.join(border_points, ["lon", "lat"], "left").select(
        *labelled_cores.columns
    )
    role = when(col("is_core"), "core").when(col("cluster").isNotNull(), "border")
    return labelled_cores.union(non_cores).select(
        "lon",
        "lat",
        "n",
        role.otherwise("noise").alias("role"),
        col("cluster.lon").alias("cluster_lon"),
        col("cluster.lat").alias("cluster_lat"),
    )


def _with_core_flags(locations: DataFrame, metres: float, min_cases: int) -> DataFrame:
    """Add an `is_core` column that flags DBSCAN core points.

    Every location in a clique cell (`knit`) with at least `min_cases` cases is a core point. Only
    the remaining cells need a neighbour search, and since each has fewer than `min_cases`
    locations, that work is linear.
    """
    locations = materialize(
        with_group_totals(materialize(locations), ["knit"], n_knit=F.sum("n"))
    )
    sparse_locations = locations.filter(col("n_knit") < min_cases).select("lon", "lat")
    neighbours = join_nearby(sparse_locations, locations, metres).withColumnRenamed(
        "other_n", "n"
    )
    with_counts = locations.join(
        sum_counts(neighbours, "lon", "lat", name="n_near"), ["lon", "lat"], "left"
    )
    is_core = coalesce("n_near", "n_knit") >= min_cases
    return materialize(
        with_counts.select("lon", "lat", "n", "knit", is_core.alias("is_core"))
    )
