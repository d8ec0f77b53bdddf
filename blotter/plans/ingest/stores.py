"""Incident tables and exports, each deduplicated on all raw columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
    xxhash64,
)

from blotter.functions.parsing import parse_integer, parse_timestamp
from blotter.functions.records import (
    age_group,
    coordinates,
    division,
    has_valid_location,
    occurrence_day,
    occurrence_year,
)
from blotter.operators.containment import RegionIndex
from blotter.operators.distinct import reduce_duplicate_skew
from blotter.operators.joins import join_null_safe
from blotter.operators.ordered import number_rows
from blotter.operators.rows import ROW_KEY, project_once, with_row_key
from blotter.operators.totals import count_by
from blotter.plans.lookups import with_descent, with_station_km
from blotter.plans.places import CITY, build_community_index
from blotter.sources.csv import write_csv
from blotter.sources.files import Location
from blotter.sources.parquet import append_new_keys, write_table
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize, resolve_output_dir

# Spark pads file numbers to five digits, so only this many files sort correctly by name.
MAX_EXPORT_FILES = 100_000
# Locations with more rows than this are salted across all tasks to avoid skew.
MAX_SPOT_ROWS = 50_000


def typed_incident_store(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Build a typed incident table, partitioned by year, for downstream analyses.

    Rows are deduplicated on the raw strings before parsing. Unparseable values become null and
    their rows are kept, so undated rows go to the null partition. Overwrites `out/typed_incidents`
    and returns the main columns of the written table.
    """
    typed_df = (
        load_incidents(spark, source)
        .distinct()
        .withColumns(
            {
                "date_rptd": parse_timestamp("date_rptd"),
                "date_occ": parse_timestamp("date_occ"),
                "vict_age": parse_integer("vict_age"),
                **coordinates(),
                "year": occurrence_year(),
            }
        )
    )
    stored_df = write_table(
        typed_df,
        resolve_output_dir(spark, out, "typed_incidents"),
        partition_by=["year"],
    )
    return stored_df.select(
        "dr_no",
        "year",
        "date_rptd",
        "date_occ",
        "area_name",
        "crm_cd_desc",
        "vict_age",
        "status_desc",
        "lat",
        "lon",
    )


def append_extract(extract_df: DataFrame, store_path: Location) -> DataFrame:
    """Append new raw rows to a year-partitioned table and return the updated table.

    The row key is stored with each row, so a load compares two numbers instead of every column.
    """
    keyed_df = with_row_key(extract_df).withColumn("year", occurrence_year())
    return append_new_keys(keyed_df, store_path, ROW_KEY, "year")


def incremental_extract_append(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Append both extracts to `out/incident_store` and return yearly counts for the second load.

    Loads are idempotent: duplicate rows are skipped, partitions with no new rows are left
    untouched, and an interrupted load can safely be rerun.
    """
    store_path = resolve_output_dir(spark, out, "incident_store")
    older_df = load(spark, source, "incidents_a")
    newer_df = load(spark, source, "incidents_b").toDF(*older_df.columns)
    before_counts = materialize(
        count_by(append_extract(older_df, store_path), "year", name="n_before")
    )
    incoming_counts = count_by(
        newer_df, occurrence_year().alias("year"), name="n_offered"
    )
    yearly_counts = count_by(
        append_extract(newer_df, store_path), "year", name="n_after"
    )
    for counts in (before_counts, incoming_counts):
        yearly_counts = join_null_safe(yearly_counts, counts, ["year"], "left")
    return yearly_counts.fillna(0, ["n_before", "n_offered"]).select(
        "year",
        "n_before",
        "n_offered",
        (col("n_after") - col("n_before")).alias("n_added"),
        "n_after",
    )


def sorted_incident_export(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_files: int | None = None,
) -> DataFrame:
    """Export all incidents as CSV files with headers, globally sorted and numbered newest first.

    Rows are sorted by date and time (descending, unparseable values last), then by record number.
    When the files are read in name order, `row_no` is consecutive from 1. Overwrites
    `out/incident_export` and returns the row numbers with their sort keys.
    """
    incidents_df = load_incidents(spark, source)
    reduced_df, n_tasks = reduce_duplicate_skew(incidents_df)
    keyed_df = reduced_df.withColumns(
        {
            "occ_date": occurrence_day(),
            "occ_time": parse_integer("time_occ"),
            # Allows a large group of rows with equal sort keys to be split across files.
            "tie_break": xxhash64(*incidents_df.columns),
        }
    )
    sort_keys = [
        desc_nulls_last("occ_date"),
        desc_nulls_last("occ_time"),
        "dr_no",
        "tie_break",
    ]
    n_partitions = min(n_files or n_tasks, MAX_EXPORT_FILES)
    numbered_df = number_rows(
        keyed_df, sort_keys, "row_no", n_partitions, distinct=True
    )
    output_dir = resolve_output_dir(spark, out, "incident_export")
    write_csv(numbered_df.select("row_no", *incidents_df.columns), output_dir)
    return numbered_df.select("row_no", "dr_no", "occ_date", "occ_time")


def incident_enrichment(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    city: str = CITY,
) -> DataFrame:
    """Enrich each incident with its age group, descent, community and station distance.

    Lookups never drop or duplicate rows; unmatched lookups yield null. `station_km` is the distance
    to the nearest station in the incident's division. Overwrites `out/enriched` with the raw and
    enrichment columns, and returns `dr_no` and the enrichment columns from the written table.
    """
    incidents_df = load_incidents(spark, source)
    communities = build_community_index(load(spark, source, "census_blocks"), city)
    parsed_df = project_once(
        _deduplicate_with_community(incidents_df, communities),
        "vict_descent",
        "comm",
        raw=struct(*incidents_df.columns),
        age_group=age_group(),
        division=division(),
        **coordinates(),
    ).withColumns(
        {axis: when(has_valid_location(), col(axis)) for axis in ("lon", "lat")}
    )
    enriched_df = with_descent(parsed_df, load(spark, source, "descent_codes"))
    enriched_df = with_station_km(
        enriched_df, load(spark, source, "police_stations"), "left"
    )
    enrichment_cols = ["age_group", "descent", "comm", "station_km"]
    output_df = enriched_df.select("raw.*", *enrichment_cols)
    return write_table(output_df, resolve_output_dir(spark, out, "enriched")).select(
        "dr_no", *enrichment_cols
    )


def _deduplicate_with_community(
    incidents_df: DataFrame, communities: RegionIndex
) -> DataFrame:
    """Deduplicate raw rows and add `comm`, the first community by name containing each location.

    Only distinct locations are joined to the spatial index. The wide rows are shuffled once, by
    location, and that partitioning serves both the deduplication and the community join.
    """
    reduced_df, n_tasks = reduce_duplicate_skew(incidents_df)
    location_cols = ["lon", "lat"]
    points_df = project_once(
        count_by(reduced_df, *location_cols),
        "n",
        text=struct(*location_cols),
        **coordinates(),
    )
    points_df = points_df.withColumns(
        {axis: when(has_valid_location(), col(axis)) for axis in location_cols}
    )
    joined_df = (
        communities.left_join(points_df)
        .select("text.*", "n", "comm")
        .toDF("x", "y", "n", "comm")
    )
    locations_df = materialize(
        joined_df.groupBy("x", "y", "n").agg(
            F.min("comm").alias("comm"), lit(0).alias("whole")
        )
    )

    hot_keys_df = locations_df.filter(col("n") > MAX_SPOT_ROWS).select(
        "x", "y", struct("comm")
    )
    hot_keys_df = hot_keys_df.toDF(*location_cols, "busy")
    needs_salt = col("busy").isNotNull() | col("lon").isNull() | col("lat").isNull()
    salt = when(needs_salt, F.hash(*incidents_df.columns)).otherwise(0)
    partition_keys = [*location_cols, "share"]
    salted_df = reduced_df.join(
        broadcast(hot_keys_df), location_cols, "left"
    ).withColumn("share", salt)
    deduplicated_df = salted_df.repartition(n_tasks, *partition_keys).distinct()
    join_conditions = [
        col(left_key) == col(right_key)
        for left_key, right_key in zip(partition_keys, ("x", "y", "whole"))
    ]
    return deduplicated_df.join(
        locations_df.hint("shuffle_hash"), join_conditions, "left"
    ).select(*incidents_df.columns, coalesce("busy.comm", "comm").alias("comm"))
