"""Unions, aggregations, ranking and sorting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from blotter.functions.parsing import parse_integer
from blotter.functions.records import PLURAL_AGE_GROUPS, age_group, occurrence_year
from blotter.operators.distinct import deduplicate_rows
from blotter.operators.edges import dissolve
from blotter.operators.polygons import merge_polygons
from blotter.operators.ranking import top_and_bottom_n, top_n_by_group
from blotter.operators.rows import project_once
from blotter.operators.totals import sum_counts, count_by
from blotter.plans.communities.income import block_income_join
from blotter.plans.places import CITY, city_shapes
from blotter.sources.geojson import to_multipolygon_json
from blotter.sources.tables import Source, load, load_incidents


def union_all(spark: SparkSession, source: Source) -> DataFrame:
    """Union both extracts by column position, keeping duplicates."""
    return load_incidents(spark, source)


def union_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Union both extracts by column position and deduplicate on all columns."""
    return deduplicate_rows(load_incidents(spark, source))


def distinct_rows(
    spark: SparkSession, source: Source, *, table: str = "incidents_a"
) -> DataFrame:
    """Deduplicate a table on all columns."""
    return deduplicate_rows(load(spark, source, table))


def count_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of both extracts."""
    return count_by(load_incidents(spark, source))


def count_by_key(
    spark: SparkSession, source: Source, *, key: str = "crm_cd_desc"
) -> DataFrame:
    """Count the rows of both extracts by `key`, including null values."""
    return count_by(load_incidents(spark, source), key)


def count_by_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of both extracts by year of occurrence and area."""
    return count_by(
        load_incidents(spark, source), occurrence_year().alias("year"), "area_name"
    )


def sum_avg_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total population, total housing units and mean income for each listed ZIP area."""
    blocks_by_zip = block_income_join(spark, source).groupBy("zcta10")
    return blocks_by_zip.agg(
        F.sum("pop_2010").alias("population"),
        F.sum("housing10").alias("housing_units"),
        avg("median_income").alias("avg_income"),
    )


def avg_count_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's row count and mean victim age, ignoring unparseable ages in the mean."""
    incidents_by_area = load_incidents(spark, source).groupBy("area_name")
    return incidents_by_area.agg(
        avg(parse_integer("vict_age")).alias("avg_age"), count("*").alias("n")
    )


def reduce_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Count the victims of all offences by age group."""
    victims = project_once(
        load_incidents(spark, source), age_group=age_group(PLURAL_AGE_GROUPS)
    )
    return sum_counts(victims.withColumn("n", lit(1)), "age_group")


def dissolve_by_key(
    spark: SparkSession, source: Source, *, key: str = "city", as_shapes: bool = False
) -> DataFrame:
    """Dissolve census blocks into one region per `key` value, returned as boundary edges.

    With `as_shapes`, return one row per non-null key instead, with a GeoJSON MultiPolygon in `geom`.
    """
    blocks = load(spark, source, "census_blocks")
    if not as_shapes:
        return dissolve(blocks, [key])
    return merge_polygons(blocks, key).select(
        key, to_multipolygon_json(col("shape")).alias("geom")
    )


def dissolve_all(spark: SparkSession, source: Source, *, city: str = CITY) -> DataFrame:
    """Dissolve all of the city's blocks into one region, returned as boundary edges."""
    return dissolve(city_shapes(load(spark, source, "census_blocks"), city))


def window_row_number(spark: SparkSession, source: Source) -> DataFrame:
    """Rank areas within each year by descending incident count."""
    rank_window = Window.partitionBy("year").orderBy(
        desc("n"), asc_nulls_last("area_name")
    )
    return count_by_keys(spark, source).withColumn(
        "rank", row_number().over(rank_window)
    )


def top_n_per_group(spark: SparkSession, source: Source, *, n: int = 3) -> DataFrame:
    """Return the `n` most populous blocks per community, breaking ties by lowest block ID."""
    blocks = load(spark, source, "census_blocks").select("comm", "block_id", "pop_2010")
    return top_n_by_group(
        blocks, ["comm"], [desc_nulls_last("pop_2010"), "block_id"], n
    )


def sort_desc(spark: SparkSession, source: Source) -> DataFrame:
    """Sort all census blocks by descending population, with nulls last."""
    blocks = load(spark, source, "census_blocks").select("block_id", "comm", "pop_2010")
    return blocks.orderBy(desc_nulls_last("pop_2010"), "block_id")


def sorted_head(spark: SparkSession, source: Source, *, n: int = 20) -> DataFrame:
    """Return the `n` most frequent offences."""
    offence_counts = count_by(load_incidents(spark, source), "crm_cd_desc")
    return offence_counts.orderBy(desc("n"), asc_nulls_last("crm_cd_desc")).limit(n)


def top_bottom_k(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Return the `k` most (`top`) and `k` least (`bottom`) populous communities."""
    blocks_by_community = load(spark, source, "census_blocks").groupBy("comm")
    populations = blocks_by_community.agg(F.sum("pop_2010").alias("population"))
    return top_and_bottom_n(populations, "population", "comm", k)
