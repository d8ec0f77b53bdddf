"""Facility location analysis for police stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from blotter.functions.ratios import weighted_mean
from blotter.functions.records import area
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.nearest import Sites
from blotter.operators.ordered import number_rows
from blotter.operators.totals import count_by
from blotter.plans.lookups import station_buildings
from blotter.plans.places import select_distinct_located_rows, count_by_location
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize, release


def station_relocation(
    spark: SparkSession, source: Source, *, n_moves: int = 10, max_km: float = 500
) -> DataFrame:
    """Suggest station sites by running `n_moves` k-means iterations over the case locations.

    Sites are initialized at the existing buildings and numbered from west to east. A site with no
    assigned cases does not move. Cases more than `max_km` from every building are excluded, since
    their coordinates are invalid and would skew the centroids.
    """
    buildings = station_buildings(load(spark, source, "police_stations"))
    sites = Sites(
        number_rows(buildings.select("x", "y").distinct(), ["x", "y"], "site")
    )
    locations = sites.assign(count_by_location(load_incidents(spark, source)))
    locations = materialize(
        locations.filter(col("site_km") <= max_km).select("lon", "lat", "n")
    )

    for _ in range(n_moves):
        new_coords = {"x": coalesce("mean_lon", "x"), "y": coalesce("mean_lat", "y")}
        previous_sites = sites
        sites = Sites(
            _aggregate_by_nearest_site(sites, locations).withColumns(new_coords)
        )
        release(previous_sites.rows)
    return _aggregate_by_nearest_site(sites, locations).select(
        col("site").cast("int").alias("site_no"),
        col("x").alias("lon"),
        col("y").alias("lat"),
        "n",
        "avg_distance_km",
    )


def area_median_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the geometric median of each police area's cases.

    The result minimizes the mean distance to the cases to within 0.1%. Unlike the centroid, it is
    robust to outliers caused by invalid coordinates.
    """
    cases = select_distinct_located_rows(
        load_incidents(spark, source), area=area()
    ).dropna()
    medians = compute_geometric_medians(count_by(cases, "area", "lon", "lat"), "area")
    return medians.withColumnRenamed("mean_km", "avg_distance_km")


def _aggregate_by_nearest_site(sites: Sites, locations: DataFrame) -> DataFrame:
    """Return every site with the count, centroid and mean distance of the cases nearest to it."""
    with_all_sites = sites.assign(locations).unionByName(
        sites.rows, allowMissingColumns=True
    )
    return with_all_sites.groupBy("site").agg(
        F.max("x").alias("x"),
        F.max("y").alias("y"),
        zeroifnull(F.sum("n")).alias("n"),
        weighted_mean("lon", "n").alias("mean_lon"),
        weighted_mean("lat", "n").alias("mean_lat"),
        weighted_mean("site_km", "n").alias("avg_distance_km"),
    )
