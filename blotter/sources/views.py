"""Expose the input tables as temporary views for Spark SQL queries."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.rows import with_row_key
from blotter.schema import EXTRACTS
from blotter.sources.tables import Source, available_tables, load


def register_views(
    spark: SparkSession, source: Source, tables: Sequence[str] | None = None
) -> None:
    """Register tables as temporary views, defaulting to all tables in the source.

    If both extracts are included, their union is also registered as `incidents`, with the extra
    columns `row_key_1` and `row_key_2`. `SELECT DISTINCT` over these two and the required columns
    deduplicates rows without shuffling the other columns.
    """
    names = available_tables(spark, source) if tables is None else tables
    views = {name: load(spark, source, name) for name in names}
    if all(name in views for name in EXTRACTS):
        views["incidents"] = with_row_key(
            views["incidents_a"].union(views["incidents_b"])
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    source: Source,
    query: str,
    *,
    tables: Sequence[str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the source's tables, binding `parameters` to its `:name` markers."""
    register_views(spark, source, tables)
    return spark.sql(query, args=dict(parameters or {}))
