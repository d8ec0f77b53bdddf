"""Test the physical plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand, spark_partition_id, when

from blotter import workspace
from blotter.jobs import discover_jobs
from blotter.operators import joins
from blotter.operators.components import connected_components
from blotter.operators.rows import union_by_name
from blotter.operators.totals import with_group_totals
from blotter.plans.ingest import stores
from blotter.plans.places import build_community_index
from blotter.sources import files
from blotter.sources.tables import load
from tests.building import incident, write_tables

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skew_sensitive(spark):
    """Return a session with auto-broadcast off and an AQE skew threshold of a few thousand rows."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize(
    "name",
    [
        "top_closure_areas",
        "community_case_counts",
        "descent_profile_top",
        "station_distance",
        "nearest_station_summary",
        "block_case_rates",
        "probable_duplicate_reports",
        "population_grid",
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(spark, tiny, plan_of, name):
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan_of(JOBS[name](spark, tiny))
    )


def test_year_filter_and_projection_are_pushed_down_to_scan(spark, tiny, plan_of):
    plan = plan_of(JOBS["community_case_counts"](spark, tiny))
    assert "StringContains(date_occ,2010)" in plan
    assert "ReadSchema: struct<date_occ:string,lat:string,lon:string>" in plan


def test_deduplication_parses_once_per_scan_and_shuffles_only_required_columns(
    spark, tiny, plan_of
):
    plan = plan_of(JOBS["top_closure_areas"](spark, tiny))
    assert plan.count("RLIKE") == plan.count("ReadSchema") == 2
    first_shuffle = re.search(r"hashpartitioning\((.*)\)", plan)[1]
    shuffle_keys = re.findall(r"(\w+)#", first_shuffle)
    assert sorted(shuffle_keys) == [
        "area_name",
        "closed",
        "row_key_1",
        "row_key_2",
        "year",
    ]
    assert "WindowGroupLimit" in plan


def test_enrichment_scans_and_shuffles_incidents_once(
    spark, tiny, plan_of, monkeypatch
):
    monkeypatch.setattr(stores, "write_table", lambda df, path: df)
    plan = plan_of(stores.incident_enrichment(spark, tiny))
    assert len(re.findall(r"ReadSchema: .*lat:string", plan)) == 2
    assert len(re.findall(r"hashpartitioning\(.*(dr_no|lon)#", plan)) == 1


def test_group_totals_join_splits_skewed_partition(skew_sensitive, plan_of):
    key = when(col("id") % 3 > 0, col("id"))
    df = skew_sensitive.range(60_000, numPartitions=4).withColumns(
        {"key": key, "load": rand(1)}
    )
    result_df = with_group_totals(df, ["key"], n=count("*")).agg(
        F.max("n"), F.sum("load")
    )
    assert result_df.collect()[0][0] == 20_000
    assert "skew=true" in plan_of(result_df, "simple")


def test_spatial_join_splits_skewed_partition_when_index_is_too_large_to_broadcast(
    skew_sensitive, tiny, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lon = when(col("id") % 3 == 0, 1.5).otherwise(col("id") + 10.0)
    points_df = skew_sensitive.range(60_000, numPartitions=4).withColumns(
        {"lon": lon, "lat": lit(1.5), "load": rand(1)}
    )
    joined_df = build_community_index(load(skew_sensitive, tiny, "census_blocks")).join(
        points_df
    )
    result_df = joined_df.groupBy("comm").agg(count("*"), F.sum("load"))
    assert [row[:2] for row in result_df.collect()] == [("A", 20_000)]
    assert "skew=true" in plan_of(result_df, "simple")


def test_left_join_keeps_null_coordinates_and_splits_skewed_partition(
    skew_sensitive, tiny, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lon = when(col("id") % 3 > 0, col("id") + 10.0)
    points_df = skew_sensitive.range(60_000, numPartitions=4).withColumns(
        {"lon": lon, "lat": lit(1.5), "load": rand(1)}
    )
    joined_df = build_community_index(
        load(skew_sensitive, tiny, "census_blocks")
    ).left_join(points_df)
    result_df = joined_df.groupBy("comm").agg(count("*"), F.sum("load"))
    assert [row[:2] for row in result_df.collect()] == [(None, 60_000)]
    assert "skew=true" in plan_of(result_df, "simple")


def test_materialize_writes_to_configured_shared_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(workspace.SHARED_DIR_CONF_KEY, str(tmp_path))
    written_files = workspace.materialize(session.range(3)).inputFiles()
    assert written_files and all(str(tmp_path) in path for path in written_files)


def test_cluster_requires_shared_dir():
    def make_cluster_session(warehouse_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_cluster_session("file:/home/me/spark-warehouse"))
    assert workspace.get_shared_dir(
        make_cluster_session("hdfs:///warehouse")
    ).startswith("hdfs:///warehouse/")


def test_release_deletes_only_intermediate_tables(spark, tiny):
    source_df = load(spark, tiny, "incidents_a")
    with workspace.scratch_tables() as scratch:
        path, *_ = workspace.materialize(source_df).inputFiles()
    workspace.release(source_df, *scratch, *scratch)
    assert not files.exists(spark, path) and source_df.count() > 0


def test_connected_components_releases_intermediate_tables(spark):
    with workspace.scratch_tables() as scratch:
        links_df = spark.range(40).select(
            col("id").alias("a"), (col("id") + 1).alias("b")
        )
        labels_df = connected_components(links_df, max_task_links=10)
    assert len(scratch) > 4
    assert [
        table for table in scratch if files.exists(spark, table.inputFiles()[0])
    ] == [labels_df]


def test_duplicate_report_pairs_are_distributed_across_partitions(
    skew_sensitive, tmp_path, monkeypatch
):
    rows = [incident(number, time_occ=1200 + number % 3) for number in range(1500)]
    group_by_inputs = []
    df_class = type(skew_sensitive.range(0))
    original_group_by = df_class.groupBy
    monkeypatch.setattr(
        df_class,
        "groupBy",
        lambda df, *cols: group_by_inputs.append(df) or original_group_by(df, *cols),
    )
    source = write_tables(tmp_path, incidents_a=rows)
    result_df = JOBS["probable_duplicate_reports"](skew_sensitive, source)
    partition_ids_df = group_by_inputs[-1].select(spark_partition_id().alias("task"))
    partition_sizes = [n for _, n in partition_ids_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == result_df.count() == 1500 * 1499 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_area_from_location_has_no_skewed_join_keys(spark, sample, monkeypatch):
    key_count_dfs, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def join_spy(left, right, on, *how):
        key_count_dfs.extend(side.groupBy(on).count() for side in (left, right))
        return original_join(left, right, on, *how)

    monkeypatch.setattr(df_class, "join", join_spy)
    n_locations = JOBS["area_from_location"](spark, sample).count()
    counts_df = union_by_name(side.select("count") for side in key_count_dfs)
    assert counts_df.agg(F.max("count")).first()[0] <= 256 < n_locations / 4
