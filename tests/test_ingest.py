"""Test the output of the ingestion jobs and their behaviour on reruns."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from blotter.plans.ingest import changes, deliveries, features, quality, stores
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.csv import read_lines
from blotter.sources.geojson import read_blocks
from blotter.sources.tables import load
from tests.building import (
    feature_collection_json,
    make_df,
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
    run_reference_sql,
)

RAW_COLUMNS_SQL = ", ".join(INCIDENT_COLUMNS)


def stored(spark, path):
    return spark.read.parquet(str(path))


def test_csv_load_overwrites_table_and_quarantine(spark, awkward, sample, tmp_path):
    deliveries.csv_extract_load(spark, sample, out=tmp_path)
    deliveries.csv_extract_load(spark, awkward, out=tmp_path)
    loaded_rows = select(
        awkward,
        f"SELECT {RAW_COLUMNS_SQL} FROM {{csv_extract_load}} WHERE outcome = 'loaded'",
    )
    assert_same_rows(stored(spark, tmp_path / "csv_load/incidents"), loaded_rows)
    rejected_rows = select(
        awkward,
        "SELECT file_name, line_text, outcome FROM {judged_lines} "
        "WHERE outcome IN ('malformed', 'no_dr_no')",
    )
    quarantine_df = stored(spark, tmp_path / "csv_load/quarantine")
    assert_same_rows(
        quarantine_df.select("file_name", "line_text", "reason"), rejected_rows
    )


def test_csv_deliveries_are_read_from_a_directory(spark, awkward, tmp_path):
    query = "SELECT file_name, list(line_text ORDER BY line_no) FROM extract_lines GROUP BY ALL"
    for file_name, lines in select(awkward, query):
        (tmp_path / file_name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    source = {"extract_lines": tmp_path}
    assert_matches_reference_sql(
        deliveries.csv_delivery_audit(spark, source), awkward, "csv_delivery_audit"
    )
    expected = [row[1:] for row in run_reference_sql(awkward, "csv_extract_load")]
    assert_same_rows(
        deliveries.csv_extract_load(spark, source).drop("line_id"), expected
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines_df = read_lines(session, tmp_path).select("line_no", "line_text")
    assert_same_rows(lines_df, [(number, str(number)) for number in range(1, 3001)])


def test_property_schemas_are_merged_across_geojson_files(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "feature_load"
    input_dir.mkdir()
    properties = {
        "COMM": "Elm",
        "comm": "lower",
        "Area km": 1,
        "FLAG": True,
        "TRACT": 7,
    }
    (input_dir / "a 1.geojson").write_text(
        feature_collection_json({"id": 1, "properties": properties}), "utf-8-sig"
    )
    (input_dir / "b.geojson").write_text(
        feature_collection_json({"id": 2, "properties": {"Area km": 2.5}})
    )
    (input_dir / "cut.geojson").write_text(feature_collection_json({})[:-4])

    features.geojson_feature_load(spark, {"block_files": input_dir}, out=tmp_path)
    features_df = stored(spark, output_dir / "features").select(
        "file_id", "comm", "comm_2", "area_km", "flag", "tract"
    )
    assert [dtype for _, dtype in features_df.dtypes[3:]] == [
        "double",
        "boolean",
        "bigint",
    ]
    assert_same_rows(
        features_df,
        [(1, "Elm", "lower", 1.0, True, 7), (2, None, None, 2.5, None, None)],
    )
    assert collect_rows(
        stored(spark, output_dir / "quarantine").select("file_name")
    ) == [("cut.geojson",)]


def test_property_column_count_is_not_limited(spark, tmp_path):
    properties = {f"p{number}": number for number in range(520)}
    (tmp_path / "wide.geojson").write_text(
        feature_collection_json({"id": 1, "properties": properties})
    )
    features.geojson_feature_load(
        spark, {"block_files": tmp_path / "wide.geojson"}, out=tmp_path
    )
    row = stored(spark, tmp_path / "feature_load/features").first().asDict()
    assert properties.items() <= row.items()


def test_quoted_newline_does_not_split_a_record(spark, tmp_path):
    rows = [incident(1, premis_desc='two\nlines, "quoted"'), incident(2)]
    with (tmp_path / "extract.csv").open("w", newline="") as file:
        csv.writer(file).writerows([INCIDENT_COLUMNS, *(row.values() for row in rows)])
    extract_df = load(spark, {"incidents_a": tmp_path}, "incidents_a")
    assert_same_rows(extract_df, [tuple(row.values()) for row in rows])


def test_read_blocks_raises_on_malformed_geojson(spark, tmp_path):
    (tmp_path / "cut.geojson").write_text(feature_collection_json({})[:-4])
    with pytest.raises(
        PySparkException, match="cut.geojson is not a GeoJSON FeatureCollection"
    ):
        read_blocks(spark, tmp_path)


def test_invalid_geometries_are_quarantined_with_their_verdict(
    spark, awkward, tmp_path
):
    features.feature_geometry_check(spark, awkward, out=tmp_path)
    invalid_rows = select(
        awkward, "SELECT * FROM {feature_geometry_check} WHERE verdict <> 'ok'"
    )
    assert len({verdict for _, _, verdict in invalid_rows}) == 6
    quarantine_df = stored(spark, tmp_path / "feature_quarantine")
    assert_same_rows(
        quarantine_df.select("file_id", "feature_no", "verdict"), invalid_rows
    )


def test_block_revision_merge_is_idempotent_and_preserves_geometries(
    spark, awkward, tmp_path
):
    features.block_revision_merge(spark, awkward, out=tmp_path)
    rerun_df = features.block_revision_merge(spark, awkward, out=tmp_path)
    assert_matches_reference_sql(rerun_df, awkward, "block_revision_merge")
    geometries_df = (
        stored(spark, tmp_path / "block_merge/blocks")
        .select("block_id", "geom")
        .dropna()
    )
    assert_same_rows(
        geometries_df,
        select(awkward, "SELECT block_id, geom FROM census_blocks WHERE geom > ''"),
    )
    quarantine_df = stored(spark, tmp_path / "block_merge/quarantine")
    reason_counts = Counter(row.reason for row in quarantine_df.collect())
    rows_without_id = select(
        awkward, "SELECT * FROM {geojson_feature_load} WHERE block_id IS NULL"
    )
    assert reason_counts == {"unusable_file": 6, "no_id": len(rows_without_id)}


def test_typed_store_is_fully_overwritten_and_partitioned_by_year(
    spark, awkward, tiny, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    stores.typed_incident_store(session, awkward, out=tmp_path)
    stores.typed_incident_store(session, tiny, out=tmp_path)
    typed_df = stored(spark, tmp_path / "typed_incidents")
    assert typed_df.columns == [*INCIDENT_COLUMNS, "year"]
    assert_same_rows(
        typed_df.groupBy("year").count(), [(2010, 9), (2015, 3), (None, 1)]
    )
    assert stored(spark, tmp_path / "typed_incidents/year=2015").count() == 3


def test_append_writes_only_partitions_with_new_rows_and_resumes_a_partial_load(
    spark, tmp_path
):
    initial_rows = [
        incident(1),
        incident(1),
        incident(2, date_occ=format_timestamp(2011)),
        incident(3, date_occ=None),
    ]
    all_rows = [
        *initial_rows,
        incident(2, date_occ=format_timestamp(2011), vict_age=9),
        incident(4, date_occ=format_timestamp(2012)),
    ]

    def append(rows):
        store_df = stores.append_extract(make_df(spark, "incidents_a", rows), tmp_path)
        return sorted(row.dr_no for row in store_df.collect()), set(
            tmp_path.rglob("*.parquet")
        )

    _, files_before = append(initial_rows)
    append(all_rows[:-1])
    record_ids, files_after = append(all_rows)
    assert record_ids == ["1", "2", "2", "3", "4"]
    assert files_before < files_after and {
        path.parent.name for path in files_after - files_before
    } == {"year=2011", "year=2012"}
    assert append(all_rows) == (record_ids, files_after)


def test_append_does_not_commit_leftover_files_from_a_killed_load(spark, tmp_path):
    extract_df = make_df(spark, "incidents_a", [incident(1), incident(2)])
    # A completed task's output is staged at this path until the whole job commits.
    stores.append_extract(
        extract_df, tmp_path / "_temporary/0/task_202501010000_0001_m_000000"
    )
    assert stores.append_extract(extract_df, tmp_path).count() == 2


def test_exported_files_are_sorted_and_preserve_all_values(spark, awkward, tmp_path):
    stores.sorted_incident_export(spark, awkward, out=tmp_path, n_files=7)
    numbered_rows = collect_rows(
        stores.sorted_incident_export(spark, awkward, out=tmp_path, n_files=5)
    )
    rows, paths = [], sorted(tmp_path.glob("incident_export/*.csv"))
    for path in paths:
        with path.open(newline="", encoding="utf-8") as file:
            header, *file_rows = csv.reader(file, quoting=csv.QUOTE_NOTNULL)
        assert header == ["row_no", *INCIDENT_COLUMNS]
        rows += file_rows
    assert len(paths) == 5
    assert [(int(row[0]), row[1]) for row in rows] == sorted(
        row[:2] for row in numbered_rows
    )
    assert_same_rows(
        [tuple(row[1:]) for row in rows], run_reference_sql(awkward, "union_distinct")
    )


def test_enriched_table_preserves_raw_columns(spark, awkward, tmp_path):
    stores.incident_enrichment(spark, awkward, out=tmp_path)
    enriched_df = stored(spark, tmp_path / "enriched")
    assert enriched_df.columns == [
        *INCIDENT_COLUMNS,
        "age_group",
        "descent",
        "comm",
        "station_km",
    ]
    assert_same_rows(
        enriched_df.select(*INCIDENT_COLUMNS),
        run_reference_sql(awkward, "union_distinct"),
    )


def test_invalid_rows_are_written_separately_with_their_rule_violations(
    spark, tmp_path
):
    invalid_incident = incident(
        2, vict_age=121, date_rptd=format_timestamp(2009), lat=0
    )
    data_dir = write_tables(
        tmp_path / "town", incidents_a=[incident(1)] * 2, incidents_b=[invalid_incident]
    )
    quality.incident_quality_report(spark, data_dir, out=tmp_path)
    valid_rows, invalid_rows = (
        collect_rows(
            stored(spark, partition_dir).select("dr_no", "source", "broken_rules")
        )
        for partition_dir in sorted(tmp_path.glob("checked_incidents/quality=*"))
    )
    assert valid_rows == [("1", "a", [])] * 2
    assert invalid_rows == [("2", "b", ["reported_early", "bad_age", "not_located"])]


def test_late_and_replayed_messages_do_not_change_current_records(spark, tmp_path):
    table = changes.CurrentRecords(spark, tmp_path)
    initial_df = make_df(spark, "incidents_a", map(incident, (1, 2, 3)))
    table.start_from(initial_df.withColumn("source", lit("a")))

    def merge(*messages):
        table.merge(make_df(spark, "incident_feed", messages))
        return {row.dr_no: (row.vict_age, row.source) for row in table.read().collect()}

    batch = [
        make_feed_message(5, 1, 10, vict_age=None),
        make_feed_message(6, 2, 10, op="delete"),
        make_feed_message(7, 4, 10),
    ]
    expected = {"1": (None, "feed"), "3": ("30", "a"), "4": ("30", "feed")}
    assert merge(*batch) == expected
    assert (
        merge(
            *batch,
            make_feed_message(9, 1, 9),
            make_feed_message(4, 1, 10),
            make_feed_message(8, 2, 9),
        )
        == expected
    )
    assert pq.read_table(tmp_path / "changes").num_rows == len(batch)
    assert merge(make_feed_message(1, 2, 11, vict_age=5)) == expected | {
        "2": ("5", "feed")
    }

    assert merge(make_feed_message(10, 2, 12, op="delete")) == expected
    table = table.compact_into(tmp_path / "compact")
    assert pq.read_table(tmp_path / "compact/changes").num_rows == len(batch)
    assert merge(make_feed_message(1, 2, 11, vict_age=5)) == expected


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="'census_blocks'"):
        load(spark, {}, "census_blocks")
