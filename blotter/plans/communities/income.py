"""Per capita income by community, derived from census blocks and household income by ZIP area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from blotter.functions.ratios import per_capita
from blotter.operators.joins import join_with_strategy
from blotter.operators.ranking import top_and_bottom_n
from blotter.plans.lookups import household_incomes
from blotter.plans.places import CITY, community_shapes
from blotter.sources.tables import Source, load


def block_income_join(
    spark: SparkSession, source: Source, *, strategy: str | None = None
) -> DataFrame:
    """Join household income to each census block, optionally forcing a join strategy.

    This is an inner join on ZIP area: a block is dropped if its ZIP area has no income row, and
    duplicated if it has several.
    """
    incomes = household_incomes(load(spark, source, "zip_income"))
    joined = join_with_strategy(
        load(spark, source, "census_blocks"), incomes, "zcta10", strategy
    )
    return joined.select(
        "block_id", "comm", "zcta10", "pop_2010", "housing10", "median_income"
    )


def community_income(
    spark: SparkSession, source: Source, *, strategy: str | None = None
) -> DataFrame:
    """Estimate each community's per capita income as housing units * mean income / population.

    Aggregates the rows of `block_income_join` across all cities. The mean is unweighted and
    ignores unparseable incomes.
    """
    block_incomes = block_income_join(spark, source, strategy=strategy)
    totals = block_incomes.groupBy("comm").agg(
        F.sum("pop_2010").alias("population"),
        F.sum("housing10").alias("housing_units"),
        avg("median_income").alias("avg_income"),
    )
    total_income = col("housing_units") * col("avg_income")
    return totals.withColumn(
        "income_per_capita", per_capita(total_income, "population")
    )


def get_rankable_communities(
    spark: SparkSession, source: Source, city: str
) -> DataFrame:
    """Return `comm, population, income_per_capita` for communities that can be ranked by income.

    These have a non-null per capita income and a region within the city.
    """
    incomes = community_income(spark, source).dropna(subset="income_per_capita")
    shapes = community_shapes(load(spark, source, "census_blocks"), city)
    city_incomes = incomes.join(shapes.select("comm").distinct(), "comm")
    return city_incomes.select("comm", "population", "income_per_capita")


def income_extreme_communities(
    spark: SparkSession, source: Source, *, k: int = 3, city: str = CITY
) -> DataFrame:
    """Return the city's `k` highest-income (`top`) and lowest-income (`bottom`) communities."""
    incomes = get_rankable_communities(spark, source, city).select(
        "comm", "income_per_capita"
    )
    return top_and_bottom_n(incomes, "income_per_capita", "comm", k)
