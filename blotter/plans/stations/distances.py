"""Great-circle distances from incidents and residents to police stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    percentile_approx,
    when,
    zeroifnull,
)

from blotter.functions.ratios import per_capita, weighted_mean
from blotter.functions.records import has_raw_coordinates, division
from blotter.functions.sphere import distance_km
from blotter.operators.nearest import Sites
from blotter.operators.ranking import top
from blotter.operators.totals import count_by
from blotter.plans.lookups import division_buildings, with_station_km
from blotter.plans.places import (
    select_distinct_located_rows,
    select_located_rows,
    count_by_location,
    select_point_rows,
    with_centroids,
)
from blotter.sources.tables import Source, load, load_incidents


def station_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's mean incident-to-station distance, ordered by descending count.

    Uses the station of the incident's own division, even if another is nearer. Each row of the
    first extract counts once per building in its division. Rows missing a coordinate are excluded.
    """
    incidents = load(spark, source, "incidents_a").filter(has_raw_coordinates())
    points = select_point_rows(incidents, "area_name", division=division())
    pairs = points.join(
        division_buildings(load(spark, source, "police_stations")), "division"
    )
    area_stats = pairs.groupBy("area_name").agg(
        avg(distance_km("lon", "lat", "x", "y")).alias("avg_distance_km"),
        count("*").alias("n"),
    )
    return area_stats.orderBy(desc("n"), "area_name")


def farthest_incidents(
    spark: SparkSession, source: Source, *, n: int = 20
) -> DataFrame:
    """Return the `n` records farthest from their division's station, to flag coordinate outliers."""
    incidents = _load_rows_with_station_km(spark, source, "dr_no")
    records = incidents.groupBy("dr_no").agg(F.max("station_km").alias("distance_km"))
    return top(records, [desc("distance_km"), "dr_no"], n).select(
        "rank", "dr_no", "distance_km"
    )


def approx_distance_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each division's p50, p90 and p99 distance from an incident to its own station.

    Each task keeps one small quantile sketch per division. An estimate's rank is off by at most
    `rank_error` times the division's row count. Duplicate rows are included.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "station_km", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    by_division = _load_rows_with_station_km(spark, source).groupBy("division")
    return by_division.agg(
        count("*").alias("n"),
        *(estimates[index].alias(f"p{p}_km") for index, p in enumerate(percentiles)),
    )


def nearest_station_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each case to its nearest station and aggregate counts and distances by division.

    Divisions with no assigned cases are included with a count of 0.
    """
    sites = _division_sites(load(spark, source, "police_stations"))
    assigned = sites.assign(count_by_location(load_incidents(spark, source)))
    with_all_sites = assigned.unionByName(
        sites.rows.select("site"), allowMissingColumns=True
    )
    return with_all_sites.groupBy(col("site").alias("division")).agg(
        zeroifnull(F.sum("n")).alias("n"),
        weighted_mean("site_km", "n").alias("avg_distance_km"),
        F.max("site_km").alias("max_distance_km"),
    )


def station_reassignment_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count cases by own division and nearest division, with the mean distance to each station.

    Ties are resolved in favour of the case's own division.
    """
    stations = load(spark, source, "police_stations")
    cases = select_distinct_located_rows(
        load_incidents(spark, source), division=division()
    )
    location_counts = with_station_km(
        count_by(cases, "division", "lon", "lat"), stations
    )
    assigned = _division_sites(stations).assign(location_counts)
    is_own_nearest = col("station_km") <= col("site_km")
    return assigned.groupBy(
        col("division").alias("own_division"),
        when(is_own_nearest, col("division"))
        .otherwise(col("site"))
        .alias("nearest_division"),
    ).agg(
        F.sum("n").alias("n"),
        weighted_mean("station_km", "n").alias("avg_own_km"),
        weighted_mean("site_km", "n").alias("avg_nearest_km"),
    )


def station_catchment_population(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the population nearest to each division's stations and its mean distance to them.

    All residents of a census block are assumed to live at its centroid.
    """
    blocks = load(spark, source, "census_blocks").filter(col("geom").isNotNull())
    shapes = blocks.groupBy("geom").agg(
        count("*").alias("n_blocks"), zeroifnull(F.sum("pop_2010")).alias("residents")
    )
    assigned = _division_sites(load(spark, source, "police_stations")).assign(
        with_centroids(shapes)
    )
    resident_km = F.sum(col("site_km") * col("residents"))
    return assigned.groupBy(col("site").alias("division")).agg(
        F.sum("n_blocks").alias("n_blocks"),
        F.sum("residents").alias("population"),
        per_capita(resident_km, F.sum("residents")).alias("avg_resident_km"),
    )


def _division_sites(stations: DataFrame) -> Sites:
    return Sites(division_buildings(stations).withColumnRenamed("division", "site"))


def _load_rows_with_station_km(
    spark: SparkSession, source: Source, *kept: str
) -> DataFrame:
    incidents = select_located_rows(
        load_incidents(spark, source), *kept, division=division()
    )
    return with_station_km(incidents, load(spark, source, "police_stations"))
