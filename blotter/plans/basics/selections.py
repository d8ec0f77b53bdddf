"""Projections and filters. Incidents are read from the older extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.parsing import parse_integer
from blotter.functions.records import (
    AGGRAVATED_ASSAULT,
    has_raw_coordinates,
    date_contains_year,
    is_closed,
    occurrence_year,
    offence_contains,
)
from blotter.operators.rows import project_once
from blotter.plans.places import CITY
from blotter.sources.tables import Source, load


def project_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the record number, offence and victim age columns."""
    return load(spark, source, "incidents_a").select("dr_no", "crm_cd_desc", "vict_age")


def derive_column(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the victim's age as an integer and add the year of occurrence."""
    derived_cols = {"vict_age": parse_integer("vict_age"), "year": occurrence_year()}
    return load(spark, source, "incidents_a").withColumns(derived_cols)


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the census block attributes to descriptive column names."""
    column_mapping = {
        "comm": "community",
        "zcta10": "zip_code",
        "pop_2010": "population",
        "housing10": "housing_units",
    }
    return (
        load(spark, source, "census_blocks")
        .drop("geom")
        .withColumnsRenamed(column_mapping)
    )


def drop_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the columns that identify an exact location, if present."""
    return load(spark, source, "incidents_a").drop(
        "address", "cross_street", "lat", "lon"
    )


def filter_contains(
    spark: SparkSession, source: Source, *, phrase: str = AGGRAVATED_ASSAULT
) -> DataFrame:
    """Keep the rows whose offence description contains `phrase` (case-sensitive)."""
    filtered_df = load(spark, source, "incidents_a").filter(offence_contains(phrase))
    return filtered_df.select("dr_no", "crm_cd_desc")


def filter_year_text(
    spark: SparkSession, source: Source, *, year: int = 2010
) -> DataFrame:
    """Keep the rows whose occurrence date string contains `year`, even if it cannot be parsed."""
    return (
        load(spark, source, "incidents_a")
        .filter(date_contains_year(year))
        .select("dr_no", "date_occ")
    )


def filter_equals(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Keep the census blocks whose city exactly matches `city`."""
    return load(spark, source, "census_blocks").filter(col("city") == city).drop("geom")


def filter_missing_coords(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the rows where either coordinate is null or the string `0`."""
    filtered_df = load(spark, source, "incidents_a").filter(has_raw_coordinates())
    return filtered_df.select("dr_no", "lon", "lat")


def filter_not_in(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the closed cases: rows with a non-null status that is not an open status."""
    return (
        load(spark, source, "incidents_a")
        .filter(is_closed())
        .select("dr_no", "status_desc")
    )


def filter_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the rows with a non-null victim descent."""
    filtered_df = load(spark, source, "incidents_a").filter(
        col("vict_descent").isNotNull()
    )
    return filtered_df.select("dr_no", "vict_descent")


def filter_range(
    spark: SparkSession, source: Source, *, youngest: int = 18, oldest: int = 24
) -> DataFrame:
    """Keep the victims within an inclusive age range."""
    ages = project_once(
        load(spark, source, "incidents_a"), "dr_no", age=parse_integer("vict_age")
    )
    return ages.filter(col("age").between(youngest, oldest))


def filter_conjunction(
    spark: SparkSession, source: Source, *, year: int = 2015
) -> DataFrame:
    """Keep the rows whose occurrence date contains `year` and whose victim descent is not null."""
    condition = date_contains_year(year) & col("vict_descent").isNotNull()
    victims = load(spark, source, "incidents_a").filter(condition)
    return victims.select("dr_no", "date_occ", "vict_descent")
