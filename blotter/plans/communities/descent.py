"""Victim descent breakdowns by community income level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, floor, lit, zeroifnull

from blotter.functions.records import date_contains_year
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import dissolve
from blotter.operators.ordered import OrderedGroups
from blotter.operators.totals import sum_counts, count_by
from blotter.plans.communities.income import get_rankable_communities
from blotter.plans.lookups import with_descent
from blotter.plans.places import (
    CITY,
    build_community_index,
    community_shapes,
    select_distinct_point_rows,
    select_point_rows,
)
from blotter.sources.tables import Source, load, load_incidents, preload

N_INCOME_BANDS = 5


def descent_profile_top(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2015,
    k: int = 3,
    city: str = CITY
) -> DataFrame:
    """Count one year's victims by descent in the top `k` communities by per capita income.

    The communities are dissolved first, so a point on a border between two of them is included.
    Rows of the first extract are not deduplicated, and each counts once per matching lookup row.
    """
    return _build_descent_profile(
        spark, source, desc("income_per_capita"), year, k, city
    )


def descent_profile_bottom(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2015,
    k: int = 3,
    city: str = CITY
) -> DataFrame:
    """Count one year's victims by descent in the bottom `k` communities by per capita income.

    Follows the same rules as `descent_profile_top`.
    """
    return _build_descent_profile(
        spark, source, asc("income_per_capita"), year, k, city
    )


def descent_by_income_quintile(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Count victims by descent and community income quintile (1 is lowest) across all years."""
    source = preload(spark, source, "census_blocks")
    ordered = OrderedGroups(
        get_rankable_communities(spark, source, city), [], ["income_per_capita", "comm"]
    )
    quintile = (
        floor(zeroifnull("n_poorer") * N_INCOME_BANDS / ordered.n_rows).cast("int") + 1
    )
    quintiles = ordered.before(ordered.rows, n_poorer=(F.sum, lit(1))).select(
        "comm", quintile.alias("quintile")
    )

    victims = select_distinct_point_rows(
        load_incidents(spark, source), "vict_descent"
    ).dropna()
    matched = build_community_index(load(spark, source, "census_blocks"), city).join(
        victims
    )
    counts = count_by(matched, "comm", "vict_descent").join(quintiles, "comm")
    labelled = with_descent(counts, load(spark, source, "descent_codes"))
    profile = sum_counts(labelled, "quintile", "descent", name="n_victims")
    quintile_window = Window.partitionBy("quintile")
    return profile.withColumn(
        "share", col("n_victims") / F.sum("n_victims").over(quintile_window)
    )


def _build_descent_profile(
    spark: SparkSession,
    source: Source,
    income_order: Column,
    year: int,
    k: int,
    city: str,
) -> DataFrame:
    source = preload(spark, source, "census_blocks")
    selected_communities = (
        get_rankable_communities(spark, source, city)
        .orderBy(income_order, "comm")
        .limit(k)
    )
    shapes = community_shapes(load(spark, source, "census_blocks"), city)
    region_index = index_boundaries(
        dissolve(shapes.join(selected_communities, "comm", "left_semi"))
    )

    victim_filter = date_contains_year(year) & col("vict_descent").isNotNull()
    victims = select_point_rows(
        load(spark, source, "incidents_a").filter(victim_filter), "vict_descent"
    )
    counts_by_code = count_by(region_index.mask(victims), "vict_descent")
    labelled = counts_by_code.join(
        load(spark, source, "descent_codes"), "vict_descent", "left"
    )
    profile = sum_counts(
        labelled, col("vict_descent_full").alias("descent"), name="n_victims"
    )
    return profile.orderBy(desc("n_victims"), asc_nulls_last("descent"))
