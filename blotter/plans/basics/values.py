"""Raw values alongside column function outputs, for the older extract and the census blocks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, size

from blotter.functions.parsing import (
    parse_integer,
    parse_money,
    parse_number,
    parse_timestamp,
)
from blotter.functions.planar import parse_shape, is_point_in_shape
from blotter.functions.ratios import per_capita, percent
from blotter.functions.records import age_group, division, is_closed, occurrence_year
from blotter.functions.sphere import distance_m, point
from blotter.operators.edges import explode_rings
from blotter.operators.rows import flatten, project_once
from blotter.plans.communities.income import block_income_join
from blotter.plans.incidents.closures import closure_count_aggs
from blotter.plans.lookups import division_buildings
from blotter.plans.places import select_point_rows, with_centroids
from blotter.sources import geojson
from blotter.sources.tables import Source, load


def _select_raw_and_computed(
    spark: SparkSession, source: Source, *raw: str, **computed: Column
) -> DataFrame:
    return (
        load(spark, source, "incidents_a")
        .withColumns(computed)
        .select("dr_no", *raw, *computed)
    )


def cast_int(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the victim's age as an integer."""
    return _select_raw_and_computed(
        spark, source, "vict_age", age=parse_integer("vict_age")
    )


def cast_double(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the coordinates as finite doubles."""
    return _select_raw_and_computed(
        spark, source, "lon", "lat", x=parse_number("lon"), y=parse_number("lat")
    )


def bucket_age(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket each victim into an age group."""
    return _select_raw_and_computed(spark, source, "vict_age", age_group=age_group())


def parse_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the report and occurrence dates as UTC timestamps."""
    timestamp_cols = {
        "reported_at": parse_timestamp("date_rptd"),
        "occurred_at": parse_timestamp("date_occ"),
    }
    return _select_raw_and_computed(
        spark, source, "date_rptd", "date_occ", **timestamp_cols
    )


def extract_year(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the calendar year from the occurrence date."""
    return _select_raw_and_computed(spark, source, "date_occ", year=occurrence_year())


def parse_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the household income of each block's ZIP area as a number."""
    incomes = load(spark, source, "zip_income").withColumn(
        "median_income", parse_money("estimated_median_income")
    )
    joined = load(spark, source, "census_blocks").join(
        incomes, col("zcta10") == col("zip_code")
    )
    return joined.select("block_id", "estimated_median_income", "median_income")


def upper_case(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the area name to upper case to derive the join key for the station lookup."""
    return _select_raw_and_computed(spark, source, "area_name", division=division())


def fill_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Fill each block's null population and housing unit counts with 0."""
    count_cols = ["pop_2010", "housing10"]
    return (
        load(spark, source, "census_blocks")
        .select("block_id", *count_cols)
        .fillna(0, count_cols)
    )


def ratio_and_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of each area's rows that are closed cases."""
    by_area = _select_raw_and_computed(
        spark, source, "area_name", closed=is_closed()
    ).groupBy("area_name")
    return by_area.agg(*closure_count_aggs()).withColumn(
        "closed_pct", percent("n_closed", "n_cases")
    )


def round_half_up(spark: SparkSession, source: Source) -> DataFrame:
    """Round the percentages from `ratio_and_scale` half up to two decimal places."""
    return ratio_and_scale(spark, source).withColumn(
        "closed_pct", F.round("closed_pct", 2)
    )


def guarded_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each block's per capita income, or null if the block has no residents."""
    income = per_capita(col("housing10") * col("median_income"), "pop_2010")
    return block_income_join(spark, source).select(
        "block_id", income.alias("income_per_capita")
    )


def explode_array(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each block into its rings with their vertex counts; ring 0 is an exterior ring."""
    rings = explode_rings(
        load(spark, source, "census_blocks"), ["block_id"], parse_shape("geom")
    )
    return rings.withColumn("n_vertices", size("ring")).drop("ring")


def flatten_struct(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the nested place names of each source feature into top-level columns."""
    features = geojson.explode_feature_collections(
        load(spark, source, "block_files")
    ).filter("usable")
    parsed_feature = from_json(
        "feature", "properties struct<COMM: string, CITY: string, ZCTA10: string>"
    )
    places = project_once(
        features, "file_id", "feature_no", properties=parsed_feature["properties"]
    )
    flattened = flatten(places, "properties")
    return flattened.toDF(*map(str.lower, flattened.columns))


def make_point(spark: SparkSession, source: Source) -> DataFrame:
    """Build each incident's (lon, lat) point; both fields are null unless both are numeric."""
    point_col = point(parse_number("lon"), parse_number("lat"))
    return flatten(
        project_once(load(spark, source, "incidents_a"), "dr_no", point=point_col),
        "point",
    )


def point_within(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each block contains its centroid, which can then anchor its map label."""
    centroids = with_centroids(
        load(spark, source, "census_blocks").dropna(subset="geom")
    )
    is_inside = is_point_in_shape(col("lon"), col("lat"), parse_shape("geom"))
    return centroids.select("block_id", "lon", "lat", is_inside.alias("inside"))


def sphere_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute great-circle distance in metres from each incident to each building in its division."""
    points = select_point_rows(
        load(spark, source, "incidents_a"), "dr_no", division=division()
    )
    joined = points.join(
        division_buildings(load(spark, source, "police_stations")), "division"
    )
    return joined.select(
        "dr_no", "division", distance_m("lon", "lat", "x", "y").alias("metres")
    )
