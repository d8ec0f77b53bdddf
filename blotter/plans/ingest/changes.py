"""Merge the change data capture (CDC) feed into current-state and status history tables.

Each record's messages are ordered by `changed_at`, then `feed_id`, regardless of late or
duplicate delivery.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from blotter.functions.records import is_closed, is_delete
from blotter.operators.ordered import OrderedGroups
from blotter.operators.rows import max_row_per_key
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA, SCHEMAS
from blotter.sources.files import Location
from blotter.sources.parquet import append_rows, read_table, write_table
from blotter.sources.tables import Source, load, load_tagged_incidents
from blotter.workspace import resolve_output_dir

VERSION_COLUMNS = ("changed_at", "feed_id")


def get_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each record."""
    return max_row_per_key(messages_df, ["dr_no"], VERSION_COLUMNS)


class CurrentRecords:
    """A merge-on-read table holding the current row of every record.

    It has two parts: `start`, the base snapshot from the extracts, and `changes`, a log of the
    messages that supersede it. A merge only appends to the log, so it has no cost for unchanged
    records and a partial failure cannot corrupt the table. Deletes are retained as tombstones so
    that an older, late-arriving message cannot restore a deleted record.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self._spark = spark
        self._start = f"{path}/start"
        self._changes = f"{path}/changes"

    def start_from(self, incidents_df: DataFrame) -> None:
        """Overwrite the base snapshot with one row per record.

        Deduplication prefers the later `source`, then closed cases, then the greatest row by value.
        """
        candidates_df = incidents_df.select(
            *INCIDENT_COLUMNS, "source", is_closed().alias("closed")
        )
        deduplicated_df = max_row_per_key(
            candidates_df, ["dr_no"], ["source", "closed"]
        )
        write_table(deduplicated_df.drop("closed"), self._start)

    def merge(self, messages_df: DataFrame) -> None:
        """Merge a batch of messages, ignoring any that are not newer than the stored version."""
        stored_versions_df = self._stored_changes().select(
            col("dr_no").alias("stored_dr_no"),
            struct(*VERSION_COLUMNS).alias("stored_version"),
        )
        is_stale = (col("dr_no") == col("stored_dr_no")) & (
            struct(*VERSION_COLUMNS) <= col("stored_version")
        )
        append_rows(
            get_latest_messages(messages_df).join(
                stored_versions_df, is_stale, "left_anti"
            ),
            self._changes,
        )

    def read(self) -> DataFrame:
        """Return the raw columns of every current record and its `source`: `a`, `b` or `feed`."""
        upserts_df = get_latest_messages(self._stored_changes()).filter(~is_delete())
        return self._untouched().union(
            upserts_df.select(*INCIDENT_COLUMNS, lit("feed"))
        )

    def compact_into(self, path: Location) -> "CurrentRecords":
        """Copy the table to a new directory, dropping superseded rows to make reads cheaper."""
        compacted = CurrentRecords(self._spark, path)
        self._untouched().write.parquet(compacted._start)
        get_latest_messages(self._stored_changes()).write.parquet(compacted._changes)
        return compacted

    def _untouched(self) -> DataFrame:
        schema = StructType.fromDDL(f"{INCIDENT_SCHEMA}, source string")
        snapshot_df = read_table(self._spark, self._start, schema)
        return snapshot_df.join(self._stored_changes(), "dr_no", "left_anti")

    def _stored_changes(self) -> DataFrame:
        return read_table(
            self._spark, self._changes, StructType.fromDDL(SCHEMAS["incident_feed"])
        )


def incident_upsert(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the change feed into the extracts to maintain the current row of every record.

    The feed is merged in `n_batches` equal intervals of arrival time; the batch count does not
    affect the result. Returns the table as read back from `out/current_records`.
    """
    table = CurrentRecords(spark, resolve_output_dir(spark, out, "current_records"))
    table.start_from(load_tagged_incidents(spark, source))

    feed_df = load(spark, source, "incident_feed")
    received_at = col("received_at")
    min_micros, max_micros = feed_df.agg(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    if min_micros is not None:
        boundaries = (
            min_micros + (max_micros + 1 - min_micros) * batch // n_batches
            for batch in range(n_batches + 1)
        )
        for start, end in pairwise(
            timestamp_micros(lit(boundary)) for boundary in boundaries
        ):
            table.merge(feed_df.filter((received_at >= start) & (received_at < end)))
    return table.read()


def case_status_history(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each record's status from the change feed.

    A validity period ends when the status changes or the record is deleted; `valid_to` is null for
    the current period. Among a record's messages with the same `changed_at`, only the highest
    `feed_id` is kept. Overwrites `out/status_history`.
    """
    status = when(~is_delete(), col("status_desc"))
    state = struct(is_delete().alias("deleted"), status.alias("status_desc"))
    messages_df = load(spark, source, "incident_feed").select(
        "dr_no", *VERSION_COLUMNS, state.alias("state")
    )
    deduplicated_df = max_row_per_key(messages_df, ["dr_no", "changed_at"], ["feed_id"])

    record_groups = OrderedGroups(deduplicated_df, ["dr_no"], ["changed_at"])
    sequenced_df = record_groups.before(
        record_groups.rows, previous=(F.max, struct("changed_at", "state"))
    )
    sequenced_df = record_groups.after(sequenced_df, n_later=(F.sum, lit(1)))
    transitions_df = sequenced_df.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    )
    transitions_df = transitions_df.withColumn("n_from_here", zeroifnull("n_later") + 1)
    periods_df = record_groups.after(
        transitions_df, next=(F.min, struct("changed_at", "n_from_here"))
    )
    history_df = periods_df.filter(~col("state.deleted")).select(
        "dr_no",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        "state.status_desc",
        (col("n_from_here") - zeroifnull("next.n_from_here")).alias("n_messages"),
    )
    return write_table(history_df, resolve_output_dir(spark, out, "status_history"))
