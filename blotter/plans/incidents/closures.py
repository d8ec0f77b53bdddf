"""Case closure rates by police area. All jobs count duplicate rows once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from blotter.figures import report
from blotter.functions.parsing import TIMESTAMP_PATTERN
from blotter.functions.ratios import percent
from blotter.functions.records import OPEN_STATUSES, is_closed, occurrence_year
from blotter.operators.distinct import deduplicate_rows
from blotter.operators.ranking import top_n_by_group
from blotter.operators.rows import project_once, project_distinct
from blotter.operators.totals import with_group_totals
from blotter.schema import EXTRACTS
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load_incidents
from blotter.sources.views import run_sql
from blotter.workspace import materialize, resolve_output_dir

CLOSURE_RANKING_SQL = """
WITH cases AS (
    SELECT DISTINCT
        row_key_1,
        row_key_2,
        CASE WHEN date_occ RLIKE :date_pattern
             THEN year(try_to_date(left(date_occ, 10), 'MM/dd/yyyy')) END AS year,
        area_name,
        NOT array_contains(:open_statuses, status_desc) AS closed
    FROM incidents
),
rates AS (
    SELECT
        year,
        area_name,
        CASE WHEN year IS NULL OR area_name IS NULL THEN 0
             ELSE round(count_if(closed) / count(*) * 100, 2) END AS closed_pct
    FROM cases
    GROUP BY year, area_name
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name NULLS LAST) AS rank
    FROM rates
)
SELECT * FROM ranked WHERE rank <= :n ORDER BY year NULLS LAST, rank
"""


def top_closure_areas(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return the `n` areas with the highest closure rate in each year.

    Undated cases are excluded. Cases with a null area form a group whose rate is set to 0.
    """
    incidents_df = load_incidents(spark, source)
    return _rank_areas_by_closure_rate(
        project_distinct(incidents_df, "area_name", **_outcome_columns(open_statuses)),
        n,
    )


def top_closure_areas_sql(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Compute the yearly closure ranking in Spark SQL, querying the extracts as named tables.

    Unlike `top_closure_areas`, this ranks on the rate rounded to two decimal places and keeps
    undated cases under a null year, where every rate is set to 0.
    """
    parameters = {
        "date_pattern": TIMESTAMP_PATTERN,
        "open_statuses": list(open_statuses),
        "n": n,
    }
    return run_sql(
        spark, source, CLOSURE_RANKING_SQL, tables=EXTRACTS, parameters=parameters
    )


def top_closure_areas_parquet(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_files: int | None = None,
    n: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Write the deduplicated raw rows to Parquet and compute `top_closure_areas` from that copy.

    Overwrites `out/incident_copy` and reports its row count. Pass `n_files=1` to compact it into
    a single file.
    """
    deduplicated_df = deduplicate_rows(load_incidents(spark, source))
    stored_df = write_table(
        deduplicated_df,
        resolve_output_dir(spark, out, "incident_copy"),
        n_files=n_files,
    )
    report(stored_rows=stored_df.count())
    return _rank_areas_by_closure_rate(
        project_once(stored_df, "area_name", **_outcome_columns(open_statuses)), n
    )


def closure_rollup(
    spark: SparkSession, source: Source, *, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Compute closure rates by year and area, with subtotals by year, by area and overall.

    Null years and areas are treated as regular groups; `level` distinguishes them from subtotals.
    """
    cases_df = project_distinct(
        load_incidents(spark, source), "area_name", **_outcome_columns(open_statuses)
    )
    # Pre-aggregate the cases because the cube expands each input row into four.
    counts_df = cases_df.groupBy("year", "area_name").agg(*closure_count_aggs())
    level_names = lit(["year_area", "year", "area", "all"])
    totals_df = counts_df.cube("year", "area_name").agg(
        get(level_names, grouping_id().cast("int")).alias("level"),
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_closed").alias("n_closed"),
    )
    closure_rate = percent("n_closed", "n_cases").alias("closed_pct")
    return totals_df.select(
        "level", "year", "area_name", "n_cases", "n_closed", closure_rate
    )


def adjusted_closure_rates(
    spark: SparkSession, source: Source, *, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Compare each area's observed yearly closures with the number expected for its offence mix.

    Expected closures use that year's city-wide rate for each offence, so a ratio above 1 is not
    explained by offences that are easier to close.
    """
    cases_df = project_distinct(
        load_incidents(spark, source),
        "area_name",
        "crm_cd_desc",
        **_outcome_columns(open_statuses),
    ).dropna(subset=["year", "area_name"])
    counts_df = materialize(
        cases_df.groupBy("year", "area_name", "crm_cd_desc").agg(*closure_count_aggs())
    )
    offence_rates_df = with_group_totals(
        counts_df,
        ["year", "crm_cd_desc"],
        offence_rate=F.sum("n_closed") / F.sum("n_cases"),
    )
    area_totals_df = offence_rates_df.groupBy("year", "area_name").agg(
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_closed").alias("n_closed"),
        F.sum(col("n_cases") * col("offence_rate")).alias("expected_closed"),
    )
    return area_totals_df.withColumn(
        "closure_ratio", try_divide("n_closed", "expected_closed")
    )


def closure_count_aggs() -> list[Column]:
    """Return the `n_cases` and `n_closed` aggregate expressions for rows with a `closed` flag."""
    return [count("*").alias("n_cases"), count_if("closed").alias("n_closed")]


def top_areas_by_closure_rate(rates_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows per year by `closed_pct`, breaking ties by area name."""
    order_by = [desc("closed_pct"), asc_nulls_last("area_name")]
    return top_n_by_group(rates_df, ["year"], order_by, n)


def _outcome_columns(open_statuses: Sequence[str]) -> dict[str, Column]:
    return {"year": occurrence_year(), "closed": is_closed(open_statuses)}


def _rank_areas_by_closure_rate(cases_df: DataFrame, n: int) -> DataFrame:
    counts_df = (
        cases_df.dropna(subset="year")
        .groupBy("year", "area_name")
        .agg(*closure_count_aggs())
    )
    closure_rate = when(col("area_name").isNull(), 0.0).otherwise(
        percent("n_closed", "n_cases")
    )
    rates_df = counts_df.select("year", "area_name", closure_rate.alias("closed_pct"))
    return top_areas_by_closure_rate(rates_df, n).orderBy("year", "rank")
