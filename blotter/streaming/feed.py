"""Streaming jobs on the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from blotter.functions.parsing import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_day,
    utc_midnight,
)
from blotter.functions.ratios import percent
from blotter.functions.records import division, is_closed, is_delete, occurrence_year
from blotter.operators.rows import union_by_name, project_once
from blotter.operators.totals import with_group_totals
from blotter.plans.incidents.closures import top_areas_by_closure_rate
from blotter.plans.ingest.changes import VERSION_COLUMNS
from blotter.plans.lookups import with_station_km
from blotter.plans.places import select_located_rows
from blotter.schema import SCHEMAS
from blotter.sources.files import Location
from blotter.sources.parquet import append_new_keys, read_table
from blotter.sources.tables import Source, load
from blotter.streaming.inputs import (
    max_row_changelog,
    deduplicate_stream,
    open_stream,
    run_batches,
)
from blotter.streaming.tables import BatchTable, KeyedStateStore
from blotter.workspace import resolve_output_dir

OVERDUE_HOURS = 72


def is_overdue(hours: float = OVERDUE_HOURS) -> Column:
    """Return whether a message first arrived more than `hours` after its change was made."""
    return seconds_between("changed_at", "received_at") > hours * 3600


def stream_feed_archive(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Archive each message exactly once, partitioned by UTC arrival date, and return daily counts.

    A duplicate keeps its original arrival time, so each batch is deduplicated only against the
    partitions it touches. Keys are looked up in the archive itself, `out/feed_archive/archive`, so
    no streaming state grows with the feed.
    """
    output_dir = resolve_output_dir(spark, out, "feed_archive")
    archive_path = f"{output_dir}/archive"
    feed = open_stream(spark, source, "incident_feed", output_dir, n_batches)
    dated_feed = feed.withColumn("received_date", utc_day("received_at"))

    def archive_batch(messages: DataFrame, _: int) -> None:
        append_new_keys(
            messages, archive_path, ["feed_id"], "received_date", gather=True
        )

    run_batches(dated_feed, output_dir, archive_batch)
    by_date = read_table(spark, archive_path, dated_feed.schema).groupBy(
        "received_date"
    )
    return by_date.agg(
        count("*").alias("n_messages"),
        count_distinct("dr_no").alias("n_records"),
        count_if(is_delete()).alias("n_deletes"),
        count_if(is_overdue()).alias("n_late"),
    )


def stream_top_closure_areas(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
    n: int = 3,
) -> DataFrame:
    """Incrementally maintain each year's top `n` areas by closure rate from the change feed.

    Only the latest message for each record counts. When a case is closed, reopened, moved or
    deleted, its old row is retracted from the totals and its new row is added, which avoids a full
    recomputation. Each batch writes to `out/closure_ranking/ranking`.
    """
    output_dir = resolve_output_dir(spark, out, "closure_ranking")
    group_keys = ["year", "area_name"]
    totals = BatchTable(
        spark,
        f"{output_dir}/totals",
        "year int, area_name string, n_cases bigint, n_closed bigint",
    )
    ranking = BatchTable(
        spark,
        f"{output_dir}/ranking",
        "year int, rank int, area_name string, n_cases bigint, closed_pct double",
    )

    def process_batch(changelog: DataFrame, batch_id: int) -> None:
        sign = col("sign")
        deltas = changelog.dropna(subset=group_keys).select(
            *group_keys,
            sign.alias("n_cases"),
            (sign * col("closed").cast("int")).alias("n_closed"),
        )
        area_totals = totals.accumulate(deltas, group_keys, batch_id).filter(
            col("n_cases") > 0
        )
        rates = area_totals.withColumn("closed_pct", percent("n_closed", "n_cases"))
        ranking.write(top_areas_by_closure_rate(rates, n), batch_id)

    feed = open_stream(spark, source, "incident_feed", output_dir, n_batches)
    # A delete becomes a tombstone row with a null year, which excludes it from every total.
    year = when(~is_delete(), occurrence_year())
    messages = project_once(
        feed, "dr_no", *VERSION_COLUMNS, "area_name", year=year, closed=is_closed()
    )
    messages = messages.withColumn("changed_at", unix_micros("changed_at"))
    run_batches(max_row_changelog(messages, "dr_no"), output_dir, process_batch)
    return ranking.snapshot()


def stream_station_distance_windows(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
    window_days: int = 7,
) -> DataFrame:
    """Compute each division's message count and mean station distance over sliding windows.

    A window starts at every UTC midnight and spans `window_days` days. Messages are deduplicated,
    and overdue ones are routed to `out/distance_windows/overdue` instead of being counted. Windows
    are aggregated from stored daily totals.
    """
    output_dir = resolve_output_dir(spark, out, "distance_windows")
    stations = load(spark, source, "police_stations")
    overdue = BatchTable(spark, f"{output_dir}/overdue", SCHEMAS["incident_feed"])
    daily_totals = BatchTable(
        spark, f"{output_dir}/days", "division string, day date, n bigint, km double"
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        try:
            overdue.write(messages.filter(is_overdue()), batch_id)
            on_time = messages.filter(~is_overdue() & ~is_delete())
            points = select_located_rows(
                on_time, division=division(), day=utc_day("changed_at")
            )
            deltas = with_station_km(points, stations).select(
                "division", "day", lit(1).alias("n"), col("station_km").alias("km")
            )
            daily_totals.accumulate(deltas, ["division", "day"], batch_id)
        finally:
            messages.unpersist()

    feed = open_stream(spark, source, "incident_feed", output_dir, n_batches)
    run_batches(deduplicate_stream(feed, ["feed_id"]), output_dir, process_batch)

    days_back = explode(sequence(lit(0), lit(window_days - 1)))
    window_start = utc_midnight(date_sub("day", "days_back")).alias("window_start")
    windows = (
        daily_totals.snapshot()
        .withColumn("days_back", days_back)
        .groupBy("division", window_start)
    )
    return windows.agg(
        F.sum("n").alias("n"), (F.sum("km") / F.sum("n")).alias("avg_distance_km")
    )


def stream_time_to_closure(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Compute the time from each case's first open message to its first subsequent closing message.

    Each batch writes the affected records to `out/time_to_closure/cases`, so a late-arriving
    message corrects an earlier row. Deletes and messages without a status are ignored.
    """
    output_dir = resolve_output_dir(spark, out, "time_to_closure")
    state_store = KeyedStateStore(
        spark, f"{output_dir}/messages", ["dr_no"], _prune_messages
    )
    cases = BatchTable(
        spark,
        f"{output_dir}/cases",
        "dr_no string, area_name string, opened_at timestamp, closed_at timestamp, "
        "days_to_close double",
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        cases.write(
            _compute_closure_times(union_by_name(state_store.add(messages, batch_id))),
            batch_id,
        )

    feed = open_stream(spark, source, "incident_feed", output_dir, n_batches)
    status_updates = feed.filter(~is_delete() & col("status_desc").isNotNull())
    messages = status_updates.select(
        "dr_no", *VERSION_COLUMNS, "area_name", is_closed().alias("closed")
    )
    run_batches(messages, output_dir, process_batch)
    return cases.current(["dr_no"])


def _with_first_open_message(messages: DataFrame) -> DataFrame:
    """Add each record's first open message as `opening`, and flag later messages as `is_later`."""
    version = struct(*VERSION_COLUMNS)
    first_open = F.min(
        when(~col("closed"), struct(version.alias("version"), "area_name"))
    )
    with_opening = with_group_totals(messages, ["dr_no"], opening=first_open)
    return with_opening.withColumn("is_later", version > col("opening.version"))


def _prune_messages(messages: DataFrame) -> DataFrame:
    """Keep only the messages that can still affect a record's time to closure.

    Late data can only move the opening earlier, so it is enough to keep the first open message,
    all closing messages before it and the first closing message after it.
    """
    is_early_close = col("closed") & ~coalesce("is_later", lit(False))
    grouped = _with_first_open_message(messages).groupBy(
        "dr_no", "closed", when(is_early_close, struct(*VERSION_COLUMNS))
    )
    earliest = grouped.agg(F.min(struct(*VERSION_COLUMNS, "area_name")).alias("first"))
    return earliest.select("dr_no", "first.*", "closed")


def _compute_closure_times(messages: DataFrame) -> DataFrame:
    with_opening = _with_first_open_message(messages).dropna(subset="opening")
    is_later_close = col("closed") & col("is_later")
    cases = with_opening.groupBy(
        "dr_no",
        col("opening.area_name").alias("area_name"),
        col("opening.version.changed_at").alias("opened_at"),
    ).agg(F.min(when(is_later_close, col("changed_at"))).alias("closed_at"))
    elapsed_seconds = seconds_between("opened_at", "closed_at")
    return cases.withColumn("days_to_close", elapsed_seconds / SECONDS_PER_DAY)
