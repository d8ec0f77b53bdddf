"""Equi-joins and spatial joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.records import division, is_closed, occurrence_year
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import dissolve
from blotter.operators.joins import join_with_strategy
from blotter.operators.totals import count_by
from blotter.plans.lookups import household_incomes
from blotter.plans.places import (
    CITY,
    city_shapes,
    build_community_index,
    select_point_rows,
)
from blotter.sources.tables import Source, load


def join_inner_equi(spark: SparkSession, source: Source) -> DataFrame:
    """Join each census block to the raw income rows for its ZIP area."""
    incomes = load(spark, source, "zip_income")
    joined_df = load(spark, source, "census_blocks").join(
        incomes, col("zcta10") == col("zip_code")
    )
    return joined_df.select("block_id", "zcta10", "zip_code", "estimated_median_income")


def join_inner_using(spark: SparkSession, source: Source) -> DataFrame:
    """Join the two extracts' row counts by area, keeping areas present in both."""
    older_counts, newer_counts = (
        count_by(
            load(spark, source, f"incidents_{suffix}"), "area_name", name=f"n_{suffix}"
        )
        for suffix in "ab"
    )
    return older_counts.join(newer_counts, "area_name")


def join_left_multi_key(spark: SparkSession, source: Source) -> DataFrame:
    """Left join total case counts to closed case counts by year and area; null keys never match."""
    incidents = load(spark, source, "incidents_a").withColumn("year", occurrence_year())
    join_keys = ["year", "area_name"]
    closed_counts = count_by(incidents.filter(is_closed()), *join_keys, name="n_closed")
    return count_by(incidents, *join_keys, name="n_cases").join(
        closed_counts, join_keys, "left"
    )


def join_left_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Left join incidents to every label for their descent code; unmatched rows get null."""
    descent_codes = load(spark, source, "descent_codes")
    joined_df = load(spark, source, "incidents_a").join(
        descent_codes, "vict_descent", "left"
    )
    return joined_df.select("dr_no", "vict_descent", "vict_descent_full")


def join_left_computed_key(spark: SparkSession, source: Source) -> DataFrame:
    """Left join incidents to every station whose division matches the upper-cased area name."""
    stations = load(spark, source, "police_stations")
    joined_df = load(spark, source, "incidents_a").join(
        stations, division() == stations.division, "left"
    )
    return joined_df.select("dr_no", "area_name", "division", "x", "y")


def join_point_in_region(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Join each incident to every community whose interior contains its point."""
    points = select_point_rows(load(spark, source, "incidents_a"), "dr_no")
    return build_community_index(load(spark, source, "census_blocks"), city).join(
        points
    )


def join_point_in_mask(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Keep the incidents inside the city's dissolved boundary."""
    city_index = index_boundaries(
        dissolve(city_shapes(load(spark, source, "census_blocks"), city))
    )
    return city_index.mask(
        select_point_rows(load(spark, source, "incidents_a"), "dr_no")
    )


def join_strategy_hint(
    spark: SparkSession, source: Source, *, strategy: str = "shuffle_hash"
) -> DataFrame:
    """Join block counts to incomes by ZIP area with a forced strategy, to compare query plans."""
    block_counts = count_by(
        load(spark, source, "census_blocks"), "zcta10", name="n_blocks"
    )
    incomes = household_incomes(load(spark, source, "zip_income"))
    return join_with_strategy(block_counts, incomes, "zcta10", strategy)
