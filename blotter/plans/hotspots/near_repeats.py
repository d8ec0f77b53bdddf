"""Near-repeat analysis: offences of the same type that occur close together in space and time.

An event is a distinct combination of record number, offence, day and location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from blotter.functions.records import occurrence_day
from blotter.operators.components import connected_components
from blotter.operators.joins import join_null_safe
from blotter.operators.proximity import build_spanning_links, sum_nearby_counts
from blotter.operators.totals import count_by, with_group_totals
from blotter.plans.places import select_located_rows
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize

_OFFENCE_KEY = ["crm_cd_desc"]
_EVENT_KEY = [*_OFFENCE_KEY, "day", "lon", "lat"]


def near_repeat_counts(
    spark: SparkSession, source: Source, *, metres: float = 200, days: int = 14
) -> DataFrame:
    """Count near-repeat events by offence and year.

    A precursor is an event with the same offence from another record, within `metres` and 1 to
    `days` days earlier. `n_repeats` counts events with a precursor, and `n_pairs` counts
    event-precursor pairs. Events are pre-aggregated by location and day, so a busy location
    contributes one row per offence and day.
    """
    events_df = _extract_distinct_events(load_incidents(spark, source))
    lookback_range = (-days, -1)
    event_counts_df = materialize(count_by(events_df, *_EVENT_KEY))
    precursor_counts_df = materialize(
        sum_nearby_counts(
            event_counts_df, metres, keys=_OFFENCE_KEY, days=lookback_range
        )
    )

    # These counts include self-matches with earlier versions of the same record. Few records have
    # any, so they are computed separately and subtracted.
    record_key = ["dr_no", *_OFFENCE_KEY]
    redated_flags_df = events_df.groupBy(*record_key).agg(
        (F.min("day") < F.max("day")).alias("is_redated")
    )
    versions_df = join_null_safe(
        events_df, redated_flags_df.filter("is_redated"), record_key, "left_semi"
    )
    versions_df = materialize(versions_df.withColumn("n", lit(1)))
    self_matches_df = sum_nearby_counts(
        versions_df, metres, keys=record_key, days=lookback_range
    )
    self_matches_df = self_matches_df.select(
        *_EVENT_KEY, col("n_near").alias("n_own")
    ).join(precursor_counts_df, _EVENT_KEY)

    n = col("n")
    n_precursors = col("n_near")
    n_self_matches = col("n_own")
    zero = lit(0)
    group_cols = [*_OFFENCE_KEY, year("day")]
    metric_cols = ["n_events", "n_repeats", "n_pairs"]
    contributions_df = (
        event_counts_df.select(*group_cols, n, zero, zero)
        .union(precursor_counts_df.select(*group_cols, zero, n, n * n_precursors))
        .union(
            self_matches_df.select(
                *group_cols,
                zero,
                -(n_self_matches == n_precursors).cast("int"),
                -n_self_matches
            )
        )
        .toDF(*_OFFENCE_KEY, "year", *metric_cols)
    )
    return contributions_df.groupBy(*_OFFENCE_KEY, "year").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def near_repeat_chains(
    spark: SparkSession, source: Source, *, metres: float = 200, days: int = 14
) -> DataFrame:
    """Link records with the same offence within `metres` and `days` of each other into chains.

    Each chain is a connected component, identified by its smallest record number. Unlinked
    records are excluded.
    """
    events_df = _extract_distinct_events(
        load_incidents(spark, source)
    ).withColumnRenamed("dr_no", "node")
    components_df = connected_components(
        build_spanning_links(events_df, metres, keys=_OFFENCE_KEY, days=days)
    )
    date_ranges_df = events_df.groupBy("node").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    chains_df = with_group_totals(
        materialize(date_ranges_df.join(components_df, "node")),
        ["component"],
        chain_id=F.min("node"),
        chain_size=count("*"),
        first_day=F.min("first"),
        last_day=F.max("last"),
    )
    return chains_df.select(
        col("node").alias("dr_no"), "chain_id", "chain_size", "first_day", "last_day"
    )


def _extract_distinct_events(incidents_df: DataFrame) -> DataFrame:
    located_df = select_located_rows(
        incidents_df, "dr_no", *_OFFENCE_KEY, day=occurrence_day()
    )
    return materialize(located_df.dropna().distinct())
