"""Approximate location statistics from bounded-size sketches. Duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from blotter.functions.records import occurrence_year
from blotter.operators.frequent import find_heavy_hitters
from blotter.plans.places import select_located_rows
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import resolve_output_dir

# A sketch retains 2 ** 14 hashes: at most 128 KiB, with a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def approx_distinct_locations(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Estimate the number of distinct incident locations by year, by area, by both and overall.

    Writes one sketch per year and area to `out/location_sketches` and computes all totals from the
    stored sketches. A theta sketch retains the smallest hashes, so row order and duplicates do not
    affect the estimates.
    """
    located_df = select_located_rows(
        load_incidents(spark, source), "area_name", year=occurrence_year()
    ).dropna()
    sketches_df = located_df.groupBy("year", "area_name").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64("lon", "lat"), SKETCH_SIZE_LOG2).alias("sketch"),
    )
    return roll_up_sketches(
        write_table(sketches_df, resolve_output_dir(spark, out, "location_sketches"))
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge stored sketches from one or more runs into estimates with all subtotals."""
    merged_sketch = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return sketches_df.cube("year", "area_name").agg(
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(merged_sketch).alias("approx_locations"),
    )


def approx_frequent_locations(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter locations, such as default coordinates.

    Returns every location with at least `min_share` of all rows. Counts may be underestimated by
    up to a quarter of that share, so locations slightly below the threshold may also be included.
    """
    return find_heavy_hitters(
        select_located_rows(load_incidents(spark, source)), min_share, min_share / 4
    )
