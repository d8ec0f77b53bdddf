"""Load a job's input tables from any supported source.

Every job takes a `source`, which is either

* a directory containing `NAME.parquet` for each table, with the schemas in `blotter.schema`, or
* a mapping from table names to DataFrames or paths. A path may contain Parquet or the table's raw
  format: CSV with headers for extracts and lookups, GeoJSON for blocks, or a directory of files
  for deliveries.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.schema import LOOKUP_COLUMNS, SCHEMAS
from blotter.sources import csv, files, geojson

Source = files.Location | Mapping[str, files.Location | DataFrame]

_RAW_READERS = {
    "incidents_a": csv.read_extract,
    "incidents_b": csv.read_extract,
    "extract_lines": csv.read_lines,
    "census_blocks": geojson.read_blocks,
    "draft_blocks": geojson.read_draft_blocks,
    "block_files": geojson.read_files,
    **{
        name: partial(csv.read_lookup, columns=columns)
        for name, columns in LOOKUP_COLUMNS.items()
    },
}


def load(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load the named table from `source`."""
    if not isinstance(source, Mapping):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    if name not in source:
        raise ValueError(
            f"This job reads the table {name!r}, which the source does not name."
        )
    df_or_path = source[name]
    if isinstance(df_or_path, DataFrame):
        return df_or_path
    if name not in _RAW_READERS or files.is_parquet(spark, df_or_path):
        return spark.read.parquet(str(df_or_path))
    return _RAW_READERS[name](spark, df_or_path)


def preload(spark: SparkSession, source: Source, name: str) -> Source:
    """Return a mapping source with one table already loaded, for jobs that load it repeatedly.

    A directory source is returned unchanged.
    """
    return (
        {**source, name: load(spark, source, name)}
        if isinstance(source, Mapping)
        else source
    )


def available_tables(spark: SparkSession, source: Source) -> list[str]:
    """Return the names of the tables available in `source`."""
    if isinstance(source, Mapping):
        return list(source)
    return [name for name in SCHEMAS if files.exists(spark, f"{source}/{name}.parquet")]


def load_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Union both extracts by column position, since their headers may differ."""
    return load(spark, source, "incidents_a").union(load(spark, source, "incidents_b"))


def load_tagged_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Union both extracts, appending a `source` column set to `a` or `b`."""
    older, newer = (
        load(spark, source, f"incidents_{tag}").withColumn("source", lit(tag))
        for tag in "ab"
    )
    return older.union(newer)
