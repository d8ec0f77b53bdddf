"""Test operators against brute force, lowering size limits to exercise large-input code paths."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from blotter.operators import (
    co_occurrence,
    components,
    containment,
    joins,
    nearest,
    ordered,
    proximity,
)
from blotter.operators.containment import index_boundaries
from blotter.operators.crossings import find_self_intersecting_rings
from blotter.operators.edges import dissolve
from blotter.operators.frequent import find_heavy_hitters
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.overlay import square_union_area
from blotter.operators.rows import project_distinct
from blotter.plans.places import build_community_index, community_shapes
from blotter.sources.tables import load
from tests import brute_force
from tests.building import box, make_df, polygon
from tests.comparing import assert_same_rows, collect_rows, select, run_reference_sql
from tests.towns import BLOCK_DEG


@pytest.fixture
def rng():
    return random.Random(11)


def random_points(rng, n, spread_deg):
    """Generate points around a city, across the equator and antimeridian, and at the North Pole."""
    points = [(180.0, 0.0), (-180.0, 0.0), (0.0, 90.0)]
    for _ in range(n):
        dx = rng.uniform(-spread_deg, spread_deg)
        dy = rng.uniform(-spread_deg, spread_deg)
        choices = [(-118 + dx, 34 + dy), (dx % 360 - 180, dy)]
        points.append(rng.choice([*choices, (rng.uniform(-180, 180), 90 - abs(dy))]))
    return points


def labels_to_components(labels_df):
    return set(
        map(
            frozenset,
            brute_force.group_by_key(
                (c, node) for node, c in collect_rows(labels_df)
            ).values(),
        )
    )


def test_row_keys_distinguish_nulls_empty_strings_and_shifted_values(spark):
    rows = list(product([None, "", "a", "b", "ab"], repeat=3))
    duplicated_df = make_df(spark, "x string, y string, z string", rows * 2)
    assert project_distinct(duplicated_df, "x").count() == len(rows)


@pytest.mark.parametrize(
    "cell_size", [BLOCK_DEG / 4, BLOCK_DEG * 0.37, BLOCK_DEG, 10.0]
)
def test_containment_is_exact_at_any_cell_size_without_broadcast(
    spark, awkward, monkeypatch, cell_size
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    outlines_df = dissolve(
        community_shapes(load(spark, awkward, "census_blocks")), ["comm"]
    )
    points_df = make_df(
        spark,
        "lon double, lat double",
        [*run_reference_sql(awkward, "spots"), (1e300, -1e300)],
    )
    joined_df = index_boundaries(outlines_df, ["comm"], cell_size).join(points_df)
    assert_same_rows(joined_df, run_reference_sql(awkward, "spot_communities"))


def test_index_size_does_not_exceed_broadcast_size_estimate(spark, tables):
    (grid,) = build_community_index(load(spark, tables, "census_blocks")).grids
    assert joins.is_broadcastable(grid.n_bytes)
    assert grid.cells.toArrow().nbytes <= grid.n_bytes


def test_index_subdivides_only_complex_shapes(spark, awkward, monkeypatch):
    monkeypatch.setattr(containment, "MAX_WHOLE_EDGES", 4)
    index = containment.index_shapes(load(spark, awkward, "census_blocks"), "block_id")
    joined_df = index.join(
        make_df(spark, "lon double, lat double", run_reference_sql(awkward, "spots"))
    )
    expected = select(
        awkward, "SELECT x, y, block_id FROM {spot_regions} WHERE kind = 'block'"
    )
    assert_same_rows(joined_df, expected)


def test_index_uses_separate_grids_for_different_shape_scales(spark):
    shapes = [(x, polygon(box(x, 0, x + 1, 1))) for x in range(30)]
    shapes += [
        (-1, polygon(box(0, 1, 5000, 5000))),
        (-2, polygon(box(-0.001, 0, 0, 0.001))),
    ]
    index = containment.index_shapes(
        make_df(spark, "id int, geom string", shapes), "id"
    )
    assert len(index.grids) == 3
    assert sum(grid.cells.count() for grid in index.grids) <= 4 * len(shapes)

    inside = [(7.5, 0.5, 7), (4999, 2, -1), (-0.0005, 0.0005, -2)]
    outside = [(7.5, 1), (-1, -1)]
    points_df = make_df(spark, "lon double, lat double", inside * 2 + outside)
    assert_same_rows(index.join(points_df), inside * 2)
    assert_same_rows(index.mask(points_df), [point[:2] for point in inside * 2])
    assert_same_rows(index.outside(points_df), outside)
    assert_same_rows(
        index.left_join(points_df), inside * 2 + [(*point, None) for point in outside]
    )


def test_index_uses_coarser_cells_for_high_resolution_boundary(spark):
    angles = np.linspace(0, 2 * np.pi, 20_000, endpoint=False)
    circle = np.stack([np.cos(angles), np.sin(angles)], axis=1).tolist()
    index = index_boundaries(
        dissolve(make_df(spark, "geom string", [(polygon(circle + circle[:1]),)]))
    )
    assert np.pi / index.grids[0].size ** 2 < 32 * len(circle)
    points_df = make_df(
        spark,
        "lon double, lat double",
        [(0, 0), (0.7071, 0.7071), (0.7072, 0.7072), (1, 0)],
    )
    assert_same_rows(index.mask(points_df), [(0, 0), (0.7071, 0.7071)])


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, rng, monkeypatch, node_type
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 60)
    links = [*pairwise(range(400)), *((1000, leaf) for leaf in range(1001, 1300))]
    links += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    links = [
        tuple(map({"bigint": int, "string": str}[node_type], link)) for link in links
    ]
    degenerate_links = [(links[0][0], None), (links[0][0], links[0][0]), *links[:9]]
    labels_df = components.connected_components(
        make_df(spark, f"a {node_type}, b {node_type}", links + degenerate_links)
    )
    assert labels_to_components(labels_df) == brute_force.connected_components(
        (a, b) for a, b in links if a != b
    )


def test_running_totals_carry_across_slices_of_skewed_group(spark, rng, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 100)
    rows = [
        (rng.choice([None, None, 1, rng.randrange(40)]), pos, rng.randrange(99))
        for pos in range(600)
    ]
    groups = ordered.OrderedGroups(
        make_df(spark, "key int, at int, value int", rows), ["key"], ["at"]
    )
    assert (
        groups.rows.groupBy("key", "slice_no").count().agg(F.max("count")).first()[0]
        <= 100
    )

    totals_df = groups.after(
        groups.before(groups.rows, total=(F.sum, "value")), least=(F.min, "value")
    )
    expected = []
    for group_rows in brute_force.group_by_key((row[0], row) for row in rows).values():
        values = [value for _, _, value in group_rows]
        suffix_mins = [
            min(values[index + 1 :], default=None) for index in range(len(values))
        ]
        expected += zip(
            (pos for _, pos, _ in group_rows), [None, *accumulate(values)], suffix_mins
        )
    assert_same_rows(totals_df.select("at", "total", "least"), expected)


def test_row_numbers_are_contiguous_across_slices(spark, rng):
    values = rng.sample(range(10_000), 500)
    df = make_df(spark, "value int", [(value,) for value in values])
    numbered_df = ordered.number_rows(df, [desc("value")], "row_no", n_slices=7)
    assert collect_rows(numbered_df) == list(enumerate(sorted(values, reverse=True), 1))


def test_proximity_join_matches_brute_force_worldwide(spark, rng):
    points = random_points(rng, 400, 0.005)
    df = make_df(
        spark, "id int, lon double, lat double", [(i, *p) for i, p in enumerate(points)]
    )
    expected = np.argwhere(brute_force.metres(points, points) <= 150).tolist()
    assert_same_rows(
        proximity.join_nearby(df, df, 150).select("id", "other_id"), expected
    )


@pytest.mark.parametrize("max_comparisons", [proximity.MAX_COMPARISONS, 2])
def test_spanning_links_preserve_connected_components(
    spark, rng, monkeypatch, max_comparisons
):
    monkeypatch.setattr(proximity, "MAX_COMPARISONS", max_comparisons)
    clustered_points = [
        (
            np.clip(lon + rng.gauss(0, 1e-4), -180, 180),
            min(lat + rng.gauss(0, 1e-4), 90),
        )
        for lon, lat in random_points(rng, 120, 0.005)
        for _ in range(rng.choice([1, 12]))
    ]
    points = sorted(set(clustered_points))
    df = make_df(
        spark,
        "node int, lon double, lat double",
        [(i, *p) for i, p in enumerate(points)],
    )
    links = collect_rows(proximity.build_spanning_links(df, 100).distinct())
    nearby_pairs = np.argwhere(brute_force.metres(points, points) <= 100).tolist()
    self_loops = [(node, node) for node in range(len(points))]
    assert brute_force.connected_components(
        links + self_loops
    ) == brute_force.connected_components(nearby_pairs)
    assert len(links) < 2 * len(points)


def test_nearby_counts_match_brute_force_in_dense_cells(spark, rng, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_COMPARISONS", 4)
    dense_points = [(rng.gauss(-118, 5e-4), rng.gauss(34, 5e-4)) for _ in range(400)]
    points = dense_points + random_points(rng, 200, 0.004)
    weights, days = (np.array([rng.randrange(1, 4) for _ in points]) for _ in range(2))
    rows = [
        (*point, int(n), date(2020, 1, day))
        for point, n, day in zip(points, weights, days)
    ]
    points_df = make_df(spark, "lon double, lat double, n bigint, day date", rows)
    is_nearby = (brute_force.metres(points, points) <= 100) & (
        days - days[:, None] == -1
    )
    expected = [
        (*row, int(total)) for row, total in zip(rows, is_nearby @ weights) if total
    ]
    assert_same_rows(
        proximity.sum_nearby_counts(points_df, 100, days=(-1, -1)), expected
    )


def test_self_intersection_check_scales_to_large_ring_with_long_diagonal(spark):
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.linspace(0.8, 3.9, 50_000)]
    spiked_arc = [*arc[:30_000], [0.9, -0.9], *arc[30_000:]]
    rings = [("sound", [*arc, arc[0]]), ("twisted", [*spiked_arc, arc[0]])]
    intersecting_df = find_self_intersecting_rings(
        make_df(spark, "id string, ring array<array<double>>", rings), ["id"]
    )
    assert set(collect_rows(intersecting_df)) == {("twisted",)}


@pytest.mark.parametrize("max_inline", [256, 5])
def test_finds_nearest_site_below_and_above_inline_limit(
    spark, rng, monkeypatch, max_inline
):
    monkeypatch.setattr(nearest, "MAX_INLINE_SITES", max_inline)
    site_coords = [(-118 + rng.random(), 34 + rng.random()) for _ in range(20)] * 2 + [
        (355.0, 170.0)
    ]
    points = random_points(rng, 100, 1.0)
    sites = nearest.Sites(
        make_df(
            spark,
            "site int, x double, y double",
            [(i, *p) for i, p in enumerate(site_coords)],
        )
    )
    distances_km = brute_force.metres(points, site_coords) / 1000
    expected = [
        (*point, int(row.argmin()), row.min())
        for point, row in zip(points, distances_km)
    ]
    assert_same_rows(
        sites.assign(make_df(spark, "lon double, lat double", points * 2)), expected * 2
    )


def test_equidistant_point_is_assigned_to_lowest_site_id(spark):
    sites_df = make_df(
        spark,
        "site string, x double, y double",
        [("B", 1, 5), ("A", 3, 5), ("C", 5, 5)],
    )
    points_df = make_df(
        spark, "lon double, lat double", product([2, 4], np.linspace(1, 9, 50))
    )
    assigned_df = (
        nearest.Sites(sites_df).assign(points_df).select("lon", "site").distinct()
    )
    assert_same_rows(assigned_df, [(2, "A"), (4, "A")])


@pytest.mark.parametrize("n_far_sites", [0, 300])
def test_tie_breaking_is_independent_of_site_count(spark, n_far_sites):
    rows = [(f"far {i}", 10 + i / 7, 34 + i / 100) for i in range(n_far_sites)]
    rows += [("B", -118.31, 34.05), ("A", -118.27, 34.05), ("C", -118.23, 34.05)]
    equidistant_points = product([-118.29, -118.25], np.linspace(34.01, 34.09, 40))
    sites = nearest.Sites(make_df(spark, "site string, x double, y double", rows))
    assigned_df = sites.assign(
        make_df(spark, "lon double, lat double", equidistant_points)
    )
    assert_same_rows(assigned_df.groupBy("site").count(), [("A", 80)])


def test_finds_nearest_edge_by_expanding_search_radius(spark, rng):
    edges = [
        (x, y, x + 0.01, y + 0.02)
        for x, y in ((rng.random(), rng.random()) for _ in range(60))
    ]
    points = [(rng.uniform(-1, 2), rng.uniform(-1, 2)) for _ in range(300)]
    nearest_df = nearest.find_nearest_edge_owner(
        make_df(spark, "lon double, lat double", points),
        make_df(
            spark,
            "id int, x1 double, y1 double, x2 double, y2 double",
            [(i, *e) for i, e in enumerate(edges * 2)],
        ),
        "id",
        max_distance=0.4,
        tolerance=1e-12,
    )
    distances = np.stack(
        [brute_force.distance_to_edges(points, [edge]) for edge in edges], axis=1
    )
    expected = [
        (*p, row.min(), int(row.argmin()))
        for p, row in zip(points, distances)
        if row.min() <= 0.4
    ]
    assert_same_rows(nearest_df, expected)


def test_square_union_area_with_dense_cell(spark, rng, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 200)
    centres = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in (0.2, 4)
        for _ in range(150)
    ]
    centres += [(x, y) for x in (8.0, 9.0, 9.5) for y in (8.0, 9.0)] * 2
    area_df = square_union_area(
        make_df(spark, "lon double, lat double", centres), [], 1.0
    )
    assert_same_rows(area_df, [(306, brute_force.square_union_area(centres, 0.5))])


def test_frequent_pair_counts_are_exact_for_long_lists(spark, rng, monkeypatch):
    monkeypatch.setattr(co_occurrence, "SHORT_LIST", 4)
    lists = [
        rng.choices(range(25), k=rng.choice([0, 1, 3, 4, 9, 30])) for _ in range(40)
    ]
    lists += [[*items, 100 + index] for index, items in enumerate(lists[:9])] + lists[
        :5
    ]
    pair_counts = Counter(
        pair for items in lists for pair in combinations(sorted(set(items)), 2)
    )
    item_counts = Counter(item for items in lists for item in set(items))
    n_lists = sum(map(bool, lists))
    expected = [
        (a, b, n, item_counts[a], item_counts[b], n_lists)
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    df = make_df(spark, "items array<int>", [(items,) for items in [*lists, None]])
    assert_same_rows(co_occurrence.find_frequent_pairs(df, 3), expected)


def test_heavy_hitter_error_bounds_hold_when_counters_are_exhausted(spark):
    values = np.random.default_rng(3).zipf(1.2, 60_000).tolist()
    df = make_df(spark, "value bigint", [(value,) for value in values]).repartition(2)
    estimates = {
        value: (n, total)
        for value, n, total in collect_rows(find_heavy_hitters(df, 0.02, 0.005))
    }
    for value, n in Counter(values).items():
        if value in estimates:
            assert 900 <= estimates[value][0] <= n <= estimates[value][0] + 300
            assert estimates[value][1] == 60_000
        else:
            assert n < 1200


def test_geometric_medians_handle_edge_cases(spark, rng):
    groups = {
        "single": [(10.0, 20.0, 5)],
        "nearly balanced pair": [(10.0, 20.0, 1001), (10.5, 20.0, 1000)],
        "busy spot wins": [
            (1.0, 1.0, 50),
            *((1 + rng.random(), rng.random(), 1) for _ in range(49)),
        ],
        "busy spot loses": [
            (0.0, 1.0, 30),
            *((5 + rng.random() / 99, 1.0, 1) for _ in range(40)),
        ],
        "triangle": [(0.0, 1.0, 1), (1.0, 1.0, 1), (0.5, 1.9, 1)],
        "antimeridian": [(179.9, 1.0, 1), (-179.9, 1.0, 1), (180.0, 1.2, 1)],
        "two clusters": [
            (x + rng.gauss(0, 0.01), rng.gauss(9, 0.01), 1) for x in [0] * 51 + [3] * 49
        ],
        "whole globe": [
            (rng.uniform(-180, 180), rng.uniform(-90, 90), 1) for _ in range(40)
        ],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    medians = collect_rows(
        compute_geometric_medians(
            make_df(spark, "name string, lon double, lat double, n bigint", rows),
            "name",
        )
    )
    assert {row[0] for row in medians} == set(groups)
    for name, n, lon, lat, mean_km in medians:
        assert n == sum(point[2] for point in groups[name])
        assert mean_km == pytest.approx(
            brute_force.mean_km([(lon, lat)], groups[name]).item(), abs=1e-9
        )
        assert mean_km <= brute_force.min_mean_km(groups[name]) * 1.001, name
