"""Table reads, Parquet writes and SQL queries over named tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.records import occurrence_year
from blotter.operators.totals import count_by
from blotter.schema import EXTRACTS
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load, load_incidents
from blotter.sources.views import run_sql
from blotter.workspace import resolve_output_dir

STATUS_COUNTS_SQL = """
SELECT area_name, status_desc, count(*) AS n
FROM (SELECT * FROM incidents_a UNION ALL SELECT * FROM incidents_b)
GROUP BY area_name, status_desc
"""

LEADING_OFFENCE_SQL = """
WITH ranked AS (
    SELECT
        area_name,
        crm_cd_desc,
        count(*) AS n,
        row_number() OVER (
            PARTITION BY area_name ORDER BY count(*) DESC, crm_cd_desc NULLS LAST
        ) AS place
    FROM incidents_a
    GROUP BY area_name, crm_cd_desc
)
SELECT area_name, crm_cd_desc, n FROM ranked WHERE place = 1
"""


def scan_parquet(
    spark: SparkSession, source: Source, *, table: str = "incidents_a"
) -> DataFrame:
    """Read an input table without transforming it."""
    return load(spark, source, table)


def sink_parquet(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "incidents_b",
    out: Location | None = None
) -> DataFrame:
    """Write an input table to Parquet, overwriting `out/TABLE`, and read it back."""
    return write_table(
        load(spark, source, table), resolve_output_dir(spark, out, table)
    )


def sink_single_file(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Write the row counts by year and area to a single Parquet file in `out/yearly_counts`."""
    counts = count_by(
        load_incidents(spark, source), occurrence_year().alias("year"), "area_name"
    )
    return write_table(
        counts, resolve_output_dir(spark, out, "yearly_counts"), n_files=1
    )


def sql_over_views(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows by area and status, using SQL over the extracts as named tables."""
    return run_sql(spark, source, STATUS_COUNTS_SQL, tables=EXTRACTS)


def sql_cte(spark: SparkSession, source: Source) -> DataFrame:
    """Find each area's most frequent offence in the older extract, using a SQL CTE."""
    return run_sql(spark, source, LEADING_OFFENCE_SQL, tables=["incidents_a"])
