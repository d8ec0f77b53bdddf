"""Test that approximate aggregates and samples stay within their documented error bounds."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
from pyspark.sql.functions import col, floor, least, lit

from blotter.plans.communities.cases import approx_community_case_counts
from blotter.plans.hotspots.locations import (
    approx_distinct_locations,
    approx_frequent_locations,
    roll_up_sketches,
)
from blotter.plans.incidents.patterns import stratified_case_sample
from blotter.plans.stations.distances import approx_distance_quantiles
from blotter.sources.tables import load_incidents
from tests import brute_force
from tests.building import format_timestamp
from tests.comparing import assert_same_rows, collect_rows, select, run_reference_sql


def test_distinct_locations_from_stored_sketches(spark, tables, tmp_path):
    exact_counts = select(
        tables,
        "SELECT year, area_name, count(*), count(DISTINCT (x, y)) FROM {delivered} "
        "WHERE located AND year IS NOT NULL AND area_name IS NOT NULL "
        "GROUP BY CUBE (year, area_name)",
    )
    # A sketch is exact until it reaches capacity, and these tables are too small to fill it.
    assert_same_rows(
        approx_distinct_locations(spark, tables, out=tmp_path), exact_counts
    )
    sketches_df = spark.read.parquet(str(tmp_path / "location_sketches"))
    assert_same_rows(roll_up_sketches(sketches_df), exact_counts)


def test_saturated_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    row_id = col("id")
    df = spark.range(120_000).select(
        lit(format_timestamp(2020)).alias("date_occ"),
        least(row_id % 6, lit(1)).cast("string").alias("area_name"),
        (1 + row_id % 400 / 1000).cast("string").alias("lon"),
        (1 + floor(row_id / 400) / 1000).cast("string").alias("lat"),
    )
    estimates, estimates_with_duplicates = (
        {
            row[1]: row[3]
            for row in collect_rows(approx_distinct_locations(spark, source))
        }
        for source in (
            {"incidents_a": df.coalesce(1), "incidents_b": df.limit(0)},
            {"incidents_a": df.repartition(3, "lat"), "incidents_b": df},
        )
    )
    assert estimates == estimates_with_duplicates
    assert (
        abs(estimates[None] - 120_000) <= 6000 and abs(estimates["0"] - 20_000) <= 1000
    )


def test_distance_quantiles_are_within_their_rank_error(spark, tables):
    query = "SELECT division, km FROM {delivered} JOIN {spot_divisions} USING (x, y, division)"
    distances = brute_force.group_by_key(
        select(tables, f"{query} WHERE located ORDER BY km")
    )
    result = collect_rows(approx_distance_quantiles(spark, tables))
    assert {row[0]: row[1] for row in result} == {
        name: len(km) for name, km in distances.items()
    }
    for division, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = distances[division][
                max(math.floor((quantile - 0.002) * n), 1) - 1
            ]
            upper_bound = distances[division][
                min(math.ceil((quantile + 0.002) * n), n) - 1
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_frequent_locations_have_no_false_negatives(spark, tables):
    exact_counts = Counter(select(tables, "SELECT x, y FROM {delivered} WHERE located"))
    total = exact_counts.total()
    estimates = {
        (lon, lat): rest
        for lon, lat, *rest in collect_rows(approx_frequent_locations(spark, tables))
    }
    assert estimates.keys() >= {
        location for location, n in exact_counts.items() if n >= 0.001 * total
    }
    for location, (estimate, n_total) in estimates.items():
        assert n_total == total
        assert (
            abs(estimate - exact_counts[location])
            <= 0.0005 * total
            <= exact_counts[location]
        )


def test_approx_community_counts_are_exact_except_near_borders(spark, tables):
    locations = select(
        tables,
        "SELECT x, y, count(*) FROM {delivered} WHERE x + y IS NOT NULL GROUP BY ALL",
    )
    points = [row[:2] for row in locations]
    weights = np.array([row[2] for row in locations])
    point_communities = set(run_reference_sql(tables, "spot_communities"))
    outlines = brute_force.group_by_key(
        (comm, edge) for comm, *edge in run_reference_sql(tables, "community_outlines")
    )
    estimates = dict(collect_rows(approx_community_case_counts(spark, tables)))
    assert estimates.keys() == outlines.keys() - {None}
    for comm, estimate in estimates.items():
        near_border = brute_force.distance_to_edges(points, outlines[comm]) <= 0.0002
        inside = np.array([(*point, comm) in point_communities for point in points])
        interior_count = weights[inside & ~near_border].sum()
        assert interior_count <= estimate <= interior_count + weights[near_border].sum()


def test_sample_is_stratified_weighted_and_unbiased(spark, tables):
    population = select(
        tables,
        "SELECT DISTINCT year, area_name, dr_no FROM {delivered} "
        "WHERE year IS NOT NULL AND area_name IS NOT NULL ORDER BY dr_no",
    )
    strata = brute_force.group_by_key((row[:2], row[2]) for row in population)
    samples_by_stratum = brute_force.group_by_key(
        (row[:2], row[2:])
        for row in collect_rows(stratified_case_sample(spark, tables))
    )
    assert samples_by_stratum.keys() == strata.keys()
    relative_ranks = []
    for stratum, record_ids in strata.items():
        draw_numbers, sampled_ids, stratum_sizes, weights = zip(
            *samples_by_stratum[stratum]
        )
        n = min(20, len(record_ids))
        assert (
            sorted(draw_numbers) == list(range(1, n + 1)) and len(set(sampled_ids)) == n
        )
        assert set(zip(stratum_sizes, weights)) == {
            (len(record_ids), len(record_ids) / n)
        }
        relative_ranks += [
            (record_ids.index(dr_no) + 0.5) / len(record_ids) for dr_no in sampled_ids
        ]
    assert abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_on_partitioning_or_duplicates(spark, awkward):
    incidents_df = load_incidents(spark, awkward)
    shuffled_source = {
        "incidents_a": incidents_df.repartition(3, "lat"),
        "incidents_b": incidents_df,
    }
    sampled_rows = collect_rows(stratified_case_sample(spark, awkward, seed=5))
    assert_same_rows(
        stratified_case_sample(spark, shuffled_source, seed=5), sampled_rows
    )
    assert set(collect_rows(stratified_case_sample(spark, awkward, seed=6))) != set(
        sampled_rows
    )
