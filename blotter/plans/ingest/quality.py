"""Data quality checks for issues that would silently drop rows or skew the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.parsing import parse_day, parse_integer, parse_number
from blotter.functions.records import division, has_valid_location, occurrence_day
from blotter.operators.joins import join_null_safe
from blotter.operators.rows import union_by_name, project_once
from blotter.operators.totals import count_by
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load, load_incidents, load_tagged_incidents
from blotter.workspace import materialize, resolve_output_dir

MAX_AGE = 120


def _parsed_columns() -> dict[str, Column]:
    return {
        "occurred": occurrence_day(),
        "reported": parse_day("date_rptd"),
        "age": parse_integer("vict_age"),
        "x": parse_number("lon"),
        "y": parse_number("lat"),
    }


def _quality_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition on the raw columns and `_parsed_columns`."""
    return {
        "bad_date_occ": col("occurred").isNull(),
        "bad_date_rptd": col("reported").isNull(),
        "reported_early": col("reported") < col("occurred"),
        "bad_age": col("age").isNull() | ~col("age").between(0, MAX_AGE),
        "no_area": col("area_name").isNull(),
        "no_status": col("status_desc").isNull(),
        "not_located": ~has_valid_location(col("x"), col("y")),
    }


def incident_quality_report(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Count rule violations per extract and rule, and quarantine the failing rows.

    A single pass overwrites both partitions of `out/checked_incidents`: `quality=clean` and
    `quality=quarantine`. Rows keep their raw columns, plus `source` and `broken_rules`. Duplicate
    rows are counted separately.
    """
    incidents = load_tagged_incidents(spark, source)
    rules = _quality_rules()
    parsed = project_once(incidents, *incidents.columns, **_parsed_columns())
    violations = array(
        *(when(condition, rule).otherwise("") for rule, condition in rules.items())
    )
    quality = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated = parsed.select(
        *incidents.columns, array_remove(violations, "").alias("broken_rules")
    )
    stored = write_table(
        validated.withColumn("quality", quality),
        resolve_output_dir(spark, out, "checked_incidents"),
        partition_by=["quality"],
    )

    # Include both extracts so that an empty one is still reported, with zero counts.
    extracts = spark.range(1).select(explode(lit(["a", "b"])).alias("source"))
    violation_counts = count_by(stored, "source", "broken_rules")
    by_rule = violation_counts.unionByName(
        extracts, allowMissingColumns=True
    ).withColumn("rule", explode(lit(list(rules))))
    n_failed = when(array_contains("broken_rules", col("rule")), col("n"))
    return by_rule.groupBy("source", "rule").agg(
        zeroifnull(F.sum("n")).alias("n_rows"),
        zeroifnull(F.sum(n_failed)).alias("n_failed"),
    )


def extract_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate record numbers and the columns in which their rows differ.

    `n_versions` is 1 when the rows are exact duplicates. Values are compared by their 64-bit
    hashes to avoid shuffling long strings.
    """
    incidents = load_tagged_incidents(spark, source)
    value_cols = [name for name in incidents.columns if name not in ("dr_no", "source")]
    record_counts = incidents.groupBy("dr_no").agg(
        *(count_if(col("source") == tag).alias(f"n_{tag}") for tag in "ab")
    )
    duplicate_keys = materialize(record_counts.filter(col("n_a") + col("n_b") > 1))
    hashed = incidents.select(
        "dr_no", *(xxhash64(name).alias(name) for name in value_cols)
    )
    versions = join_null_safe(hashed, duplicate_keys, ["dr_no"]).distinct()
    differing_cols = [when(F.min(name) != F.max(name), name) for name in value_cols]
    return versions.groupBy(*duplicate_keys.columns).agg(
        count("*").alias("n_versions"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )


def unmatched_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find join keys whose rows a lookup would silently drop or duplicate, with their row counts.

    Lists each station, descent and income key that does not match exactly one lookup row.
    """
    incidents = load_incidents(spark, source)
    lookups = {
        "station": (incidents.select(division()), "police_stations", "division"),
        "descent": (incidents.select("vict_descent"), "descent_codes", "vict_descent"),
        "income": (
            load(spark, source, "census_blocks").select("zcta10"),
            "zip_income",
            "zip_code",
        ),
    }
    keys = union_by_name(
        df.toDF("lookup_key").withColumns(
            {"lookup": lit(name), "is_listed": lit(is_listed)}
        )
        for name, (foreign_keys, table, column) in lookups.items()
        for df, is_listed in (
            (foreign_keys, False),
            (load(spark, source, table).select(column), True),
        )
    )
    key_counts = keys.groupBy("lookup", "lookup_key").agg(
        count_if(~col("is_listed")).alias("n_rows"),
        count_if(col("is_listed") & col("lookup_key").isNotNull()).alias("n_matches"),
    )
    return key_counts.filter((col("n_rows") > 0) & (col("n_matches") != 1))
