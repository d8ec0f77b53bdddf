"""Test station relocation and area median points."""

import numpy as np
import pytest
from blotter.plans.stations.siting import area_median_points, station_relocation
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, select, run_reference_sql


def test_station_relocation_matches_ten_weighted_kmeans_iterations(spark, tables):
    sites = np.array(
        select(tables, "SELECT DISTINCT sx, sy FROM {buildings} ORDER BY ALL")
    )
    locations = np.array(run_reference_sql(tables, "locations"), float)
    locations = locations[brute_force.metres(locations[:, :2], sites).min(1) <= 500_000]
    points = locations[:, :2]
    weights = locations[:, 2]
    for _ in range(10):
        nearest = brute_force.metres(points, sites).argmin(1)
        for site in np.unique(nearest):
            sites[site] = np.average(
                points[nearest == site], 0, weights[nearest == site]
            )

    distances_km = brute_force.metres(points, sites) / 1000
    expected = []
    for site, position in enumerate(sites.tolist()):
        is_assigned = distances_km.argmin(1) == site
        mean_km = (
            np.average(distances_km[is_assigned, site], weights=weights[is_assigned])
            if is_assigned.any()
            else None
        )
        expected.append((site + 1, *position, int(weights[is_assigned].sum()), mean_km))
    relocated_df = station_relocation(spark, tables)
    assert [dtype for _, dtype in relocated_df.dtypes] == [
        "int",
        "double",
        "double",
        "bigint",
        "double",
    ]
    assert_same_rows(relocated_df, expected, tolerance=1e-7)


def test_median_points_are_within_tolerance_of_optimum(spark, tables):
    query = "SELECT area, x, y, count(*) FROM {cases} WHERE located AND area IS NOT NULL GROUP BY ALL"
    points_by_area = brute_force.group_by_key(
        (area, point) for area, *point in select(tables, query)
    )
    medians = collect_rows(area_median_points(spark, tables))
    assert sorted(row[0] for row in medians) == sorted(points_by_area)
    for area, n, lon, lat, mean_km in medians:
        assert n == sum(point[2] for point in points_by_area[area])
        assert mean_km == pytest.approx(
            brute_force.mean_km([(lon, lat)], points_by_area[area]).item()
        )
        assert mean_km <= brute_force.min_mean_km(points_by_area[area]) * 1.001
