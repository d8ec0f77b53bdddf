"""Jobs that assign incidents to communities with a point-in-polygon join.

A community's region is the union of its blocks within the city. Only interior points match: this
includes edges between two of the community's own blocks, but excludes its boundary and holes.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    floor,
    from_json,
    lit,
    stddev_pop,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from blotter.figures import report
from blotter.functions.ratios import per_capita
from blotter.functions.records import (
    area,
    coordinates,
    date_contains_year,
    has_valid_location,
    occurrence_year,
)
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import dissolve
from blotter.operators.joins import join_null_safe, join_with_strategy
from blotter.operators.ranking import top_n_by_group, with_rank_counts
from blotter.operators.rows import project_distinct
from blotter.operators.totals import sum_counts, count_by, with_group_totals
from blotter.plans.communities.income import community_income, get_rankable_communities
from blotter.plans.places import (
    CITY,
    city_shapes,
    build_community_index,
    community_shapes,
    select_distinct_point_rows,
    select_point_rows,
)
from blotter.sources.tables import Source, load, load_incidents, preload
from blotter.workspace import materialize, materialize_with_count, materialize_measured


def community_case_counts(
    spark: SparkSession, source: Source, *, year: int = 2010, city: str = CITY
) -> DataFrame:
    """Count one year's incidents inside each community of the city.

    Uses every row of the first extract whose date string contains the year, including duplicates.
    Blocks without a community name form one region with a null name.
    """
    shapes = city_shapes(load(spark, source, "census_blocks"), city)
    region_index = index_boundaries(dissolve(shapes, ["comm"]), ["comm"])
    points = select_point_rows(
        load(spark, source, "incidents_a").filter(date_contains_year(year))
    )
    return sum_counts(
        region_index.join(count_by(points, "lon", "lat")), "comm", name="n_cases"
    )


def community_income_vs_crime(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2010,
    city: str = CITY,
    strategy: str | None = None,
) -> DataFrame:
    """Compare per capita income and incident rates by community, highest income first.

    Inner-joins `community_income` and `community_case_counts`, so a community needs a name, an
    income row and a case to appear. Reports the number of matched communities.
    """
    source = preload(spark, source, "census_blocks")
    incomes = community_income(spark, source, strategy=strategy)
    case_counts = community_case_counts(spark, source, year=year, city=city)
    joined = join_with_strategy(incomes, case_counts, "comm", strategy).select(
        "comm",
        "population",
        "income_per_capita",
        "n_cases",
        try_divide("n_cases", "population").alias("cases_per_capita"),
    )
    joined, n_communities = materialize_with_count(joined)
    report(communities=n_communities)
    return joined.orderBy(desc_nulls_last("income_per_capita"), "comm")


def approx_community_case_counts(
    spark: SparkSession,
    source: Source,
    *,
    tolerance_deg: float = 0.0002,
    city: str = CITY,
) -> DataFrame:
    """Approximate raw row counts per community; only points near a boundary can be misassigned.

    Points are snapped to a grid, moving less than `tolerance_deg`, and pre-aggregated. Shuffle
    size and containment tests then scale with the city's area, not the number of incidents.
    """
    cell_size = 0.99 * math.sqrt(2) * tolerance_deg
    snapped_coords = [
        ((floor(col(axis) / cell_size) + 0.5) * cell_size).alias(axis)
        for axis in ("lon", "lat")
    ]
    grid_counts = count_by(
        select_point_rows(load_incidents(spark, source)), *snapped_coords
    )
    blocks = load(spark, source, "census_blocks")
    matched = build_community_index(blocks, city).join(grid_counts).select("comm", "n")
    zero_counts = community_shapes(blocks, city).select("comm", lit(0).alias("n"))
    return sum_counts(matched.union(zero_counts), "comm", name="approx_cases")


def city_mask_coverage(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Count each area's cases inside the dissolved city, outside it, and with no valid location."""
    cases = project_distinct(
        load_incidents(spark, source), "area_name", **coordinates()
    )
    locations = materialize(count_by(cases, "area_name", "lon", "lat"))
    city_index = index_boundaries(
        dissolve(city_shapes(load(spark, source, "census_blocks"), city))
    )
    inside_counts = sum_counts(
        city_index.mask(locations.filter(has_valid_location())),
        "area_name",
        name="n_inside",
    )
    totals = locations.groupBy("area_name").agg(
        F.sum("n").alias("n_all"),
        F.sum(when(has_valid_location(), col("n")).otherwise(0)).alias("n_located"),
    )
    n_inside = zeroifnull("n_inside")
    return join_null_safe(totals, inside_counts, ["area_name"], "left").select(
        "area_name",
        n_inside.alias("n_inside"),
        (col("n_located") - n_inside).alias("n_outside"),
        (col("n_all") - col("n_located")).alias("n_unlocated"),
    )


def community_yearly_rates(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Compute each community's cases per thousand residents and its rank for every year.

    Tied rates share a rank. A community without residents has a null rate and rank.
    """
    blocks = load(spark, source, "census_blocks")
    communities = (
        blocks.filter((col("city") == city) & col("comm").isNotNull())
        .groupBy("comm")
        .agg(
            zeroifnull(F.sum("pop_2010")).alias("population"),
            count("geom").alias("n_shapes"),
        )
        .filter(col("n_shapes") > 0)
    )
    counts, _ = _yearly_counts(load_incidents(spark, source), blocks, communities, city)
    rate = per_capita(col("n_cases") * 1000, "population")
    prev_year_window = Window.partitionBy("comm").orderBy("year").rangeBetween(-1, -1)
    return with_rank_counts(counts, ["year"], -rate, "standing").select(
        "comm",
        "year",
        "n_cases",
        "population",
        rate.alias("cases_per_1000"),
        (col("standing.n_below") + 1).cast("int").alias("rank"),
        (col("n_cases") - F.sum("n_cases").over(prev_year_window)).alias("n_change"),
    )


def income_crime_correlation(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Compute the yearly correlation between communities' per capita income and case rate.

    Returns the Pearson and Spearman coefficients, both null if either variable is constant.
    """
    source = preload(spark, source, "census_blocks")
    counts, years = _yearly_counts(
        load_incidents(spark, source),
        load(spark, source, "census_blocks"),
        get_rankable_communities(spark, source, city),
        city,
    )
    income = col("income_per_capita")
    rate = col("n_cases") / col("population")
    # Unpivot so that both measures are ranked in one pass, each in its own group.
    measures = counts.unpivot(
        ["year", "comm"],
        [income.alias("income"), rate.alias("rate")],
        "measure",
        "value",
    )
    ranked = with_rank_counts(measures, ["year", "measure"], col("value"), "standing")
    mean_rank = col("standing.n_below") + (col("standing.n_equal") + 1) / 2

    def pivot_measure(measure: str, value: Column) -> Column:
        return F.max(when(col("measure") == measure, value))

    pivoted = ranked.groupBy("year", "comm").agg(
        *(pivot_measure(name, col("value")).alias(name) for name in ("income", "rate")),
        *(
            pivot_measure(name, mean_rank).alias(f"{name}_rank")
            for name in ("income", "rate")
        ),
    )
    # Keep every year in the output, even if no community can be ranked.
    pivoted = pivoted.unionByName(years, allowMissingColumns=True)
    return pivoted.groupBy("year").agg(
        count("comm").alias("n_communities"),
        _correlation("income", "rate").alias("pearson"),
        _correlation("income_rank", "rate_rank").alias("spearman"),
    )


def community_top_offences(
    spark: SparkSession, source: Source, *, n: int = 3, city: str = CITY
) -> DataFrame:
    """List each community's `n` most frequent offences and how over-represented they are.

    `location_quotient` is the offence's share in the community divided by its share across all
    communities.
    """
    cases = select_distinct_point_rows(
        load_incidents(spark, source), "crm_cd_desc"
    ).dropna()
    matched = build_community_index(load(spark, source, "census_blocks"), city).join(
        cases
    )
    counts, metrics = materialize_measured(
        count_by(matched, "comm", "crm_cd_desc"), n=F.sum("n")
    )
    share = col("n") / col("n_in_community")
    overall_share = col("n_of_offence") / lit(metrics["n"])
    return (
        top_n_by_group(counts, ["comm"], [desc("n"), "crm_cd_desc"], n)
        .join(sum_counts(counts, "comm", name="n_in_community"), "comm")
        .join(sum_counts(counts, "crm_cd_desc", name="n_of_offence"), "crm_cd_desc")
        .withColumns({"share": share, "location_quotient": share / overall_share})
        .select("comm", "rank", "crm_cd_desc", "n", "share", "location_quotient")
    )


def area_community_crosswalk(
    spark: SparkSession, source: Source, *, city: str = CITY
) -> DataFrame:
    """Build a case-weighted crosswalk to reallocate metrics between police areas and communities."""
    cases = select_distinct_point_rows(
        load_incidents(spark, source), area=area()
    ).dropna()
    matched = build_community_index(load(spark, source, "census_blocks"), city).join(
        cases
    )
    counts = materialize(count_by(matched, "area", "comm"))
    with_area_totals = with_group_totals(counts, ["area"], n_in_area=F.sum("n"))
    return with_area_totals.join(
        sum_counts(counts, "comm", name="n_in_community"), "comm"
    ).select(
        "area",
        "comm",
        "n",
        (col("n") / col("n_in_area")).alias("share_of_area"),
        (col("n") / col("n_in_community")).alias("share_of_comm"),
    )


def _yearly_counts(
    incidents: DataFrame, blocks: DataFrame, communities: DataFrame, city: str
) -> tuple[DataFrame, DataFrame]:
    """Return zero-filled `n_cases` per community and year, and the distinct years in the data."""
    cases = select_distinct_point_rows(incidents, year=occurrence_year()).dropna()
    locations, metrics = materialize_measured(
        count_by(cases, "lon", "lat", "year"), years=to_json(collect_set("year"))
    )
    counts = sum_counts(
        build_community_index(blocks, city).join(locations),
        "comm",
        "year",
        name="n_cases",
    )
    year = explode(from_json(lit(metrics["years"]), "array<int>")).alias("year")
    community_years = communities.select("*", year).join(
        counts, ["comm", "year"], "left"
    )
    return materialize(
        community_years.fillna({"n_cases": 0})
    ), blocks.sparkSession.range(1).select(year)


def _correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson coefficient. Spark's `corr` raises in ANSI mode on a constant column."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(both_vary, try_divide(covar_pop(x_col, y_col), stddev_product))
