"""Streaming jobs that process extract files as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lag, lit, when

from blotter.functions.records import (
    AGGRAVATED_ASSAULT,
    age_group,
    occurrence_day,
    occurrence_month,
    offence_contains,
)
from blotter.operators.rows import ROW_KEY, union_by_name, with_row_key
from blotter.plans.places import (
    CITY,
    build_community_index,
    select_located_rows,
    select_point_rows,
)
from blotter.schema import EXTRACTS
from blotter.sources.files import Location
from blotter.sources.tables import Source, load
from blotter.streaming.inputs import deduplicate_stream, open_stream, run_batches
from blotter.streaming.tables import BatchTable, KeyedStateStore
from blotter.workspace import resolve_output_dir

_LOCATION_KEY = ["lon", "lat"]


def stream_age_group_counts(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
    phrase: str = AGGRAVATED_ASSAULT,
) -> DataFrame:
    """Incrementally update `age_group_counts` as overlapping extract files arrive.

    Duplicate rows are counted once, no matter how late they arrive. The state holds one 16-byte key
    per distinct assault. Each micro-batch writes to `out/age_groups/counts`.
    """
    output_dir = resolve_output_dir(spark, out, "age_groups")
    older, newer = (
        open_stream(spark, source, name, output_dir, n_batches) for name in EXTRACTS
    )
    assaults = with_row_key(older.union(newer).filter(offence_contains(phrase)))
    cases = deduplicate_stream(
        assaults.select(*ROW_KEY, age_group().alias("age_group")), list(ROW_KEY)
    )
    counts = BatchTable(spark, f"{output_dir}/counts", "age_group string, n bigint")

    def process_batch(new_cases: DataFrame, batch_id: int) -> None:
        increments = new_cases.select("age_group", lit(1).alias("n"))
        counts.accumulate(increments, ["age_group"], batch_id)

    run_batches(cases, output_dir, process_batch)
    return counts.snapshot()


def stream_community_monthly_counts(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
    city: str = CITY,
) -> DataFrame:
    """Spatially join the newer extract's rows to communities and maintain monthly counts.

    Rows are not deduplicated, and late rows count toward their month of occurrence. The spatial
    index is built once per run rather than per batch. Each micro-batch updates
    `out/community_months/counts`.
    """
    output_dir = resolve_output_dir(spark, out, "community_months")
    community_index = build_community_index(
        load(spark, source, "census_blocks"), city
    ).stored()
    counts = BatchTable(
        spark, f"{output_dir}/counts", "comm string, month_start date, n_cases bigint"
    )
    group_cols = ["comm", "month_start"]

    def process_batch(points: DataFrame, batch_id: int) -> None:
        increments = community_index.join(points).select(
            *group_cols, lit(1).alias("n_cases")
        )
        counts.accumulate(increments, group_cols, batch_id)

    incidents = open_stream(spark, source, "incidents_b", output_dir, n_batches)
    run_batches(
        select_point_rows(incidents, month_start=occurrence_month()).dropna(),
        output_dir,
        process_batch,
    )
    return counts.snapshot()


def stream_location_episodes(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
    max_gap_days: int = 7,
    min_records: int = 2,
) -> DataFrame:
    """Sessionize the newer extract's incidents into episodes per location, including late data.

    An episode continues while consecutive incident days are at most `max_gap_days` apart. Each
    micro-batch recomputes all episodes for the affected locations and writes them to
    `out/location_episodes/episodes`, superseding their earlier ones, so a late row can extend an
    episode or merge two.
    """
    output_dir = resolve_output_dir(spark, out, "location_episodes")
    report_store = KeyedStateStore(
        spark,
        f"{output_dir}/reports",
        _LOCATION_KEY,
        lambda reports: reports.distinct(),
    )
    episodes = BatchTable(
        spark,
        f"{output_dir}/episodes",
        "lon double, lat double, first_day date, last_day date, n_records bigint",
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        history = union_by_name(report_store.add(reports, batch_id))
        days = history.select(*_LOCATION_KEY, "day").distinct()
        updated_episodes = (
            history.join(
                _with_episode_start(days, max_gap_days), [*_LOCATION_KEY, "day"]
            )
            .groupBy(*_LOCATION_KEY, "first_day")
            .agg(
                F.max("day").alias("last_day"),
                count_distinct("dr_no").alias("n_records"),
            )
        )
        episodes.write(
            updated_episodes.filter(col("n_records") >= min_records), batch_id
        )

    incidents = open_stream(spark, source, "incidents_b", output_dir, n_batches)
    run_batches(
        select_located_rows(incidents, "dr_no", day=occurrence_day()).dropna(),
        output_dir,
        process_batch,
    )
    return episodes.current(_LOCATION_KEY)


def _with_episode_start(days: DataFrame, max_gap_days: int) -> DataFrame:
    """Add `first_day`, the start date of each row's episode.

    The input has at most one row per location and day, which bounds the window partition size.
    """
    window = Window.partitionBy(*_LOCATION_KEY).orderBy("day")
    continues_episode = datediff("day", lag("day").over(window)) <= max_gap_days
    with_starts = days.withColumn(
        "first_day", when(continues_episode, None).otherwise(col("day"))
    )
    return with_starts.withColumn("first_day", F.max("first_day").over(window))
