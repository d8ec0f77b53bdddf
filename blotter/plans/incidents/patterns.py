"""Duplicate report detection, method code co-occurrence and stratified audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from blotter.functions.parsing import parse_minute_of_day
from blotter.functions.records import occurrence_day, occurrence_year
from blotter.operators.co_occurrence import find_frequent_pairs
from blotter.operators.joins import join_null_safe
from blotter.operators.ranking import top_n_by_group
from blotter.operators.rows import (
    ROW_KEY,
    prefix_columns,
    project_once,
    project_distinct,
    with_row_key,
)
from blotter.operators.totals import count_by
from blotter.plans.places import select_located_rows
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize

# Raw columns that must match, in addition to location and day, for two reports to be duplicates.
EVENT_DETAILS = ("crm_cd_desc", "vict_age", "vict_sex", "vict_descent")
# Skewed keys are salted into blocks of about this size; each pair of blocks has its own join key.
REPORTS_PER_BLOCK = 256


def probable_duplicate_reports(
    spark: SparkSession, source: Source, *, max_minutes: int = 30
) -> DataFrame:
    """Find pairs of record numbers that probably describe the same event.

    Pairs match on location, day, offence and victim, and are at most `max_minutes` apart. The join
    key includes a time bucket of that length, so candidate pairs stay proportional to matches even
    at busy locations. Skewed keys are salted to distribute their pairs across all tasks.
    """
    located_df = select_located_rows(
        load_incidents(spark, source),
        "dr_no",
        *EVENT_DETAILS,
        day=occurrence_day(),
        minute=parse_minute_of_day("time_occ"),
    ).dropna(subset=["day", "minute"])
    keyed_df = with_row_key(located_df, ["lon", "lat", "day", *EVENT_DETAILS])
    reports_df = materialize(keyed_df.select(*ROW_KEY, "dr_no", "minute").distinct())
    skewed_keys_df = count_by(reports_df, *ROW_KEY).filter(col("n") > REPORTS_PER_BLOCK)
    reports_df = join_null_safe(reports_df, skewed_keys_df, ROW_KEY, "left")
    n_blocks = ceil(coalesce("n", lit(1)) / REPORTS_PER_BLOCK)
    first_bucket, last_bucket = (
        floor((col("minute") + offset) / (max_minutes + 1))
        for offset in (0, max_minutes)
    )
    join_keys = [*ROW_KEY, "slot", "earlier_block", "later_block"]

    def salt_and_repartition(
        time_bucket: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted_df = (
            reports_df.withColumn("slot", time_bucket)
            .withColumn(salt_col, pmod(xxhash64("dr_no"), n_blocks))
            .withColumn(replica_col, explode(sequence(lit(0), n_blocks - 1)))
        )
        # An explicit count stops AQE from coalescing partitions that are small only before the join.
        return salted_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys
        )

    earlier_df = salt_and_repartition(
        explode(sequence(first_bucket, last_bucket)), "earlier_block", "later_block"
    )
    later_df = salt_and_repartition(first_bucket, "later_block", "earlier_block")
    gap_minutes = col("later_minute") - col("minute")
    dr_no = col("dr_no")
    later_dr_no = col("later_dr_no")
    is_ordered_pair = when(gap_minutes == 0, dr_no < later_dr_no).otherwise(
        dr_no != later_dr_no
    )
    return (
        earlier_df.join(prefix_columns(later_df, "later_", but=join_keys), join_keys)
        .filter(gap_minutes.between(0, max_minutes) & is_ordered_pair)
        .groupBy(
            least("dr_no", "later_dr_no").alias("dr_no_1"),
            greatest("dr_no", "later_dr_no").alias("dr_no_2"),
        )
        .agg(F.min(gap_minutes).alias("minutes_apart"))
    )


def method_code_pairs(
    spark: SparkSession, source: Source, *, min_cases: int = 5
) -> DataFrame:
    """Find frequently co-occurring pairs of method codes and compute their lift.

    `lift` is 1 for codes that are independent among cases with at least one code.
    """
    cases_df = project_distinct(load_incidents(spark, source), "mocodes").dropna()
    code_lists_df = cases_df.select(
        array_remove(split("mocodes", " "), "").alias("items")
    )
    lift_numerator = col("n_both").cast("double") * col("n_lists")
    return find_frequent_pairs(code_lists_df, min_cases).select(
        col("item_1").alias("code_1"),
        col("item_2").alias("code_2"),
        "n_both",
        "n_1",
        "n_2",
        (lift_numerator / (col("n_1").cast("double") * col("n_2"))).alias("lift"),
    )


def stratified_case_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of record numbers, stratified by year and area, with weights.

    Records are ranked by a seeded hash, so row order, duplicates, partitioning and task retries
    do not affect the sample. The weights in each stratum sum to its size.
    """
    stratum_cols = ["year", "area_name"]
    records_df = project_once(
        load_incidents(spark, source), "area_name", "dr_no", year=occurrence_year()
    )
    population_df = records_df.filter(
        col("year").isNotNull() & col("area_name").isNotNull()
    ).distinct()
    sampling_hash = xxhash64(lit(seed), *stratum_cols, "dr_no")
    sample_df = top_n_by_group(
        population_df, stratum_cols, [sampling_hash, "dr_no"], per_stratum, "draw_no"
    )
    stratum_sizes_df = count_by(population_df, *stratum_cols, name="stratum_size")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample_df.join(stratum_sizes_df, stratum_cols).select(
        *stratum_cols, "draw_no", "dr_no", "stratum_size", weight.alias("weight")
    )
