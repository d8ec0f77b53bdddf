"""Victim demographics for aggravated assault."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when, zeroifnull

from blotter.figures import report
from blotter.functions.records import (
    AGE_GROUP_LOWER_BOUNDS,
    AGE_GROUPS,
    AGGRAVATED_ASSAULT,
    PLURAL_AGE_GROUPS,
    age_group,
    occurrence_year,
    offence_contains,
)
from blotter.operators.rows import classify, project_once, project_distinct
from blotter.operators.totals import count_by
from blotter.plans.lookups import with_descent
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize_measured

AGE_COLUMNS = ("children", "young_adult", "adult", "elderly", "unknown_age")


def age_group_counts(
    spark: SparkSession,
    source: Source,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    group_starts: Sequence[int] = AGE_GROUP_LOWER_BOUNDS,
    report_total: bool = True,
) -> DataFrame:
    """Rank victim age groups by number of aggravated assaults, counting duplicate rows once.

    Other offences pass through the same shuffle under a null group, so the total number of
    distinct rows is reported without a second scan. If `report_total` is false, they are filtered
    out at the scan instead.
    """
    age_group_expr = when(offence_contains(phrase), age_group(AGE_GROUPS, group_starts))
    incidents_df = load_incidents(spark, source)
    input_df = (
        incidents_df if report_total else incidents_df.filter(offence_contains(phrase))
    )
    counts_df = count_by(
        project_distinct(input_df, age_group=age_group_expr), "age_group"
    )
    if report_total:
        counts_df, metrics = materialize_measured(
            counts_df, distinct_rows=zeroifnull(F.sum("n"))
        )
        report(**metrics)
    return counts_df.filter(col("age_group").isNotNull()).orderBy(
        desc("n"), "age_group"
    )


def age_group_counts_all_rows(
    spark: SparkSession,
    source: Source,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    group_starts: Sequence[int] = AGE_GROUP_LOWER_BOUNDS,
) -> DataFrame:
    """Rank victim age groups by number of aggravated assaults, without deduplicating rows.

    Reads only two columns and reports the number of matching rows.
    """
    assaults_df = load_incidents(spark, source).filter(offence_contains(phrase))
    age_groups_df = project_once(
        assaults_df, age_group=age_group(PLURAL_AGE_GROUPS, group_starts)
    )
    counts_df, metrics = materialize_measured(
        count_by(age_groups_df, "age_group"), matching_rows=zeroifnull(F.sum("n"))
    )
    report(**metrics)
    return counts_df.orderBy(desc("n"), "age_group")


def classify_rows(
    spark: SparkSession,
    source: Source,
    *,
    rule: Column | str | None = None,
    label: str = "age_group",
) -> DataFrame:
    """Add a label column to the incidents using `rule`, which defaults to the victim's age group.

    `rule` is a Column or a SQL expression over the raw columns.
    """
    rule = age_group(PLURAL_AGE_GROUPS) if rule is None else rule
    return classify(load_incidents(spark, source), rule, label)


def victim_age_descent_table(
    spark: SparkSession, source: Source, *, phrase: str = AGGRAVATED_ASSAULT
) -> DataFrame:
    """Cross-tabulate each year's aggravated-assault victims by descent and age group.

    Unmapped codes are grouped under a null descent. Rows without a code or a date are excluded.
    """
    assaults_df = load_incidents(spark, source).filter(offence_contains(phrase))
    victims_df = project_distinct(
        assaults_df, "vict_descent", year=occurrence_year(), age_group=age_group()
    ).dropna()
    age_count_aggs = [
        count_if(col("age_group") == label).alias(name)
        for label, name in zip(AGE_GROUPS, AGE_COLUMNS)
    ]
    labelled_df = with_descent(victims_df, load(spark, source, "descent_codes"))
    return labelled_df.groupBy("year", "descent").agg(
        *age_count_aggs, count("*").alias("n")
    )
