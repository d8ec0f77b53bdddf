"""Test that streaming jobs resume from checkpoints without losing or duplicating records."""

import csv

import pyarrow.parquet as pq
import pytest

from blotter.jobs import discover_jobs
from blotter.schema import INCIDENT_COLUMNS, SCHEMAS
from blotter.sources.tables import load
from blotter.streaming import extracts, feed, inputs, tables
from blotter.streaming.inputs import read_file_stream
from blotter.streaming.tables import BatchTable, KeyedStateStore
from tests.building import (
    ASSAULT,
    make_arrow_table,
    incident,
    make_feed_message,
    format_timestamp,
    write_tables,
)
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    select,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = ("incidents_a", "incidents_b", "incident_feed")


def list_committed_batches(out):
    return sorted(out.glob("*/progress/commits/[0-9]*"))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward, tmp_path, name
):
    source = {table: awkward / f"{table}.parquet" for table in SCHEMAS}
    out = tmp_path / "out"

    def write_part_and_run(part):
        for table in STREAMED_TABLES:
            rows = pq.read_table(awkward / f"{table}.parquet")
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(rows[part::2], tmp_path / table / f"{part}.parquet")
            source[table] = read_file_stream(spark, tmp_path / table, table)
        return STREAMING_JOBS[name](spark, source, out=out)

    write_part_and_run(1)
    # Delete the commit log entry so the first batch appears incomplete and is replayed.
    (commit_path,) = list_committed_batches(out)
    for path in commit_path.parent.iterdir():
        path.unlink()
    assert_matches_reference_sql(write_part_and_run(0), awkward, name)
    assert len(list_committed_batches(out)) == 2


def test_table_replay_publishes_output_after_each_batch(spark, awkward, tmp_path):
    first_run_rows = collect_rows(
        extracts.stream_age_group_counts(spark, awkward, out=tmp_path, n_batches=4)
    )
    assert_same_rows(
        extracts.stream_age_group_counts(spark, awkward, out=tmp_path), first_run_rows
    )
    assert (
        len(list_committed_batches(tmp_path))
        == len(list(tmp_path.glob("age_groups/counts/batch=*")))
        == 4
    )


def test_parquet_directory_is_streamed_without_copying(spark, awkward, tmp_path):
    input_dir = tmp_path / "parts"
    out = tmp_path / "out"
    load(spark, awkward, "incident_feed").repartition(4).write.parquet(str(input_dir))
    source = {
        "incident_feed": input_dir,
        "police_stations": awkward / "police_stations.parquet",
    }
    result_df = feed.stream_station_distance_windows(
        spark, source, out=out, n_batches=2
    )
    assert_matches_reference_sql(result_df, awkward, "stream_station_distance_windows")
    # Batches are split by size, and two files can slightly exceed half of the total bytes.
    assert (
        len(list_committed_batches(out)) in (2, 3)
        and not (out / "distance_windows/inbox").exists()
    )

    late_query = "SELECT feed_id FROM {messages} WHERE received_at > changed_at + INTERVAL 72 HOURS"
    late_df = spark.read.parquet(str(out / "distance_windows/overdue"))
    assert_same_rows(late_df.select("feed_id"), select(awkward, late_query))


@pytest.mark.parametrize("n_first_files", [1, 2, 3])
def test_new_files_are_ingested_regardless_of_initial_file_count(
    spark, awkward, tmp_path, n_first_files
):
    messages = pq.read_table(awkward / "incident_feed.parquet")
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    for parts in (range(n_first_files), range(n_first_files, 4)):
        for part in parts:
            pq.write_table(messages[part::4], input_dir / f"{part}.parquet")
        result_df = feed.stream_feed_archive(
            spark, {"incident_feed": input_dir}, out=tmp_path
        )
    assert_matches_reference_sql(result_df, awkward, "stream_feed_archive")


def test_new_csv_files_are_ingested(spark, empty, tmp_path):
    source = {
        "incidents_a": empty / "incidents_a.parquet",
        "incidents_b": tmp_path / "deliveries",
    }
    source["incidents_b"].mkdir()
    for age in (30, 70):
        row = incident(age, crm_cd_desc=ASSAULT, mocodes="two\nlines", vict_age=age)
        with (source["incidents_b"] / f"{age}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([INCIDENT_COLUMNS, row.values()])
        result_df = extracts.stream_age_group_counts(spark, source, out=tmp_path)
    assert_same_rows(result_df, [("Adult", 1), ("Elderly", 1)])


def test_batch_size_is_limited_by_max_bytes(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_BATCH_BYTES", 1)
    load(spark, awkward, "incident_feed").repartition(3).write.parquet(
        str(tmp_path / "feed")
    )
    feed.stream_feed_archive(
        spark, {"incident_feed": tmp_path / "feed"}, out=tmp_path, n_batches=1
    )
    assert len(list_committed_batches(tmp_path)) == 3


def test_small_batches_read_bounded_subset_of_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 100)
    rows_read = []
    original_read = KeyedStateStore._read

    def read_spy(*args):
        df = original_read(*args)
        rows_read[-1] += df.count()
        return df

    monkeypatch.setattr(KeyedStateStore, "_read", read_spy)
    state_store = KeyedStateStore(
        spark, str(tmp_path), ["id"], lambda df: df.distinct()
    )
    state_store.add(spark.range(3000), 0)
    for batch_id in range(1, 21):
        rows_read.append(0)
        batch_df = spark.createDataFrame(
            make_arrow_table("id bigint", [(batch_id,), (5000 + batch_id // 2,)])
        )
        _, previous_df = state_store.add(batch_df, batch_id)
        expected_ids = (
            {batch_id, 5000 + batch_id // 2}
            if batch_id % 2 and batch_id > 1
            else {batch_id}
        )
        assert {row.id for row in previous_df.collect()} == expected_ids
    assert max(rows_read) < 350


def test_file_stream_reads_csv_with_header(spark, tmp_path):
    rows = [
        incident(1, crm_cd_desc=ASSAULT),
        incident(2, crm_cd_desc=ASSAULT, vict_age=70),
    ]
    with (tmp_path / "delivery.csv").open("w", newline="") as file:
        csv.writer(file).writerows([INCIDENT_COLUMNS, *(row.values() for row in rows)])
    source = {
        t: read_file_stream(spark, tmp_path, t, file_format="csv")
        for t in STREAMED_TABLES[:2]
    }
    assert_same_rows(
        extracts.stream_age_group_counts(spark, source), [("Adult", 1), ("Elderly", 1)]
    )


def test_accumulate_raises_when_previous_batch_is_missing(spark, tmp_path):
    totals = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(FileNotFoundError, match="batch=4"):
        totals.accumulate(spark.range(3), [], batch_id=5)


def run_with_late_rows(spark, job, base_dir, table, initial_rows, late_rows):
    """Return a job's results before and after late rows are written to its input directory."""
    source = write_tables(base_dir / "town", **{table: initial_rows})
    out = base_dir / "out"
    before = collect_rows(job(spark, source, out=out, n_batches=1))
    (input_dir,) = out.glob(f"*/inbox/{table}")
    pq.write_table(
        make_arrow_table(SCHEMAS[table], late_rows), input_dir / "late.parquet"
    )
    return before, collect_rows(job(spark, source, out=out, n_batches=1))


def test_late_row_merges_two_episodes(spark, tmp_path):
    rows = [
        incident(day, date_occ=format_timestamp(2020, 1, day))
        for day in (1, 2, 16, 17, 9)
    ]
    job = extracts.stream_location_episodes
    results = run_with_late_rows(
        spark, job, tmp_path, "incidents_b", rows[:4], rows[4:]
    )
    before, after = (
        sorted((first.day, last.day, n) for *_, first, last, n in r) for r in results
    )
    assert (before, after) == ([(1, 2, 2), (16, 17, 2)], [(1, 17, 5)])


def test_late_open_event_corrects_published_closure(spark, tmp_path):
    initial_rows = [
        make_feed_message(2, 1, 24, status_desc="Arrest"),
        make_feed_message(3, 1, 48),
    ]
    late_rows = [make_feed_message(1, 1, 12, area_name="South")]
    results = run_with_late_rows(
        spark,
        feed.stream_time_to_closure,
        tmp_path,
        "incident_feed",
        initial_rows,
        late_rows,
    )
    assert [[(row[1], row[4]) for row in rows] for rows in results] == [
        [("North", None)],
        [("South", 0.5)],
    ]


def test_ranking_retracts_reassigned_and_deleted_cases(spark, tmp_path):
    initial_rows = [
        make_feed_message(1, 1, 5, status_desc="Arrest"),
        make_feed_message(2, 2, 5, area_name="East"),
    ]
    late_rows = [
        make_feed_message(3, 1, 6, area_name="South"),
        make_feed_message(4, 2, 6, op="delete"),
        make_feed_message(5, 2, 4),
    ]
    results = run_with_late_rows(
        spark,
        feed.stream_top_closure_areas,
        tmp_path,
        "incident_feed",
        initial_rows,
        late_rows,
    )
    assert_same_rows(results[0], [(2010, 1, "North", 1, 100), (2010, 2, "East", 1, 0)])
    assert_same_rows(results[1], [(2010, 1, "South", 1, 0)])


def test_ranking_keeps_one_state_row_per_record(spark, tmp_path):
    initial_rows = [
        make_feed_message(1, 1, 5),
        make_feed_message(2, 2, 5),
        make_feed_message(2**60 + 1, 1, 6, area_name="South"),
    ]
    late_rows = [
        make_feed_message(2**60, 1, 6, area_name="West"),
        make_feed_message(2, 2, 5),
    ]
    results = run_with_late_rows(
        spark,
        feed.stream_top_closure_areas,
        tmp_path,
        "incident_feed",
        initial_rows,
        late_rows,
    )
    assert_same_rows(results[1], [(2010, 1, "North", 1, 0), (2010, 2, "South", 1, 0)])
    ranking_dir = tmp_path / "out/closure_ranking"
    assert not (ranking_dir / "records").exists()
    assert spark.read.load(str(ranking_dir / "progress"), "statestore").count() == 2
