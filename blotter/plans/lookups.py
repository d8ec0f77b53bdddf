"""The three lookup tables, cleaned for joining. Their raw keys are not guaranteed to be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, collect_set, struct, transform

from blotter.functions.parsing import parse_money, parse_number
from blotter.functions.sphere import distance_km
from blotter.operators.rows import project_once


def household_incomes(zip_income: DataFrame) -> DataFrame:
    """Return every income row as `zcta10, median_income`, with null for unparseable amounts."""
    return zip_income.select(
        col("zip_code").alias("zcta10"),
        parse_money("estimated_median_income").alias("median_income"),
    )


def income_by_zip(zip_income: DataFrame) -> DataFrame:
    """Return the mean of the parseable incomes per ZIP area, as `zcta10, income`."""
    incomes = household_incomes(zip_income)
    return incomes.groupBy("zcta10").agg(avg("median_income").alias("income"))


def with_descent(df: DataFrame, descent_codes: DataFrame) -> DataFrame:
    """Add `descent`, the minimum label for each row's code, without dropping or duplicating rows."""
    labels = descent_codes.groupBy("vict_descent").agg(
        F.min("vict_descent_full").alias("descent")
    )
    return df.join(labels, "vict_descent", "left").select(*df.columns, "descent")


def station_buildings(stations: DataFrame) -> DataFrame:
    """Return the station rows that have numeric coordinates, as `division, x, y`."""
    buildings = project_once(
        stations, "division", x=parse_number("x"), y=parse_number("y")
    )
    return buildings.dropna(subset=["x", "y"])


def division_buildings(stations: DataFrame) -> DataFrame:
    """Return the `station_buildings` that have a non-null division."""
    return station_buildings(stations).filter(col("division").isNotNull())


def with_station_km(
    points: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `station_km`, the distance from `lon, lat` to the nearest station in the row's `division`.

    Rows whose division has no station building are dropped, or get null with `how="left"`.
    """
    buildings_by_division = (
        division_buildings(stations)
        .groupBy("division")
        .agg(collect_set(struct("x", "y")).alias("buildings"))
    )
    distances = transform(
        "buildings", lambda site: distance_km("lon", "lat", site.x, site.y)
    )
    joined = points.join(buildings_by_division, "division", how)
    return joined.select(*points.columns, array_min(distances).alias("station_km"))
