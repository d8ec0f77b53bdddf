"""Test jobs that build or measure shapes against brute force and geometry validity rules."""

import json
import math
from collections import Counter
from itertools import pairwise, product

import pytest

from blotter.operators import chains, simplify
from blotter.plans.blocks.loads import population_grid
from blotter.plans.blocks.neighbours import block_topology_check
from blotter.plans.communities.outlines import (
    community_polygon_export,
    simplified_community_outlines,
)
from blotter.plans.hotspots.density import assault_zone_union
from blotter.sources.geojson import read_blocks
from tests import brute_force
from tests.building import box, polygon, write_tables
from tests.comparing import assert_same_rows, collect_rows, select, run_reference_sql
from tests.towns import CITY


def write_block_tables(output_dir, shapes):
    blocks = [
        (i, comm, CITY, None, 1, 1, geojson) for i, (comm, geojson) in enumerate(shapes)
    ]
    return write_tables(output_dir, census_blocks=blocks)


def group_edges_by_community(edges):
    return brute_force.group_by_key((comm, tuple(edge)) for comm, *edge in edges)


def test_population_is_apportioned_by_clipped_area(spark, tables):
    expected = Counter()
    for geojson, population in select(
        tables, "SELECT geom, pop_2010 FROM census_blocks WHERE pop_2010 > 0"
    ):
        cell_areas = Counter()
        for rings in brute_force.parse_polygons(geojson) if geojson else ():
            for index, ring in enumerate(rings):
                cell_ranges = (
                    range(math.floor(min(v) * 256), math.ceil(max(v) * 256))
                    for v in zip(*ring)
                )
                for x, y in product(*cell_ranges):
                    area = brute_force.clipped_area(ring, x / 256, y / 256, 1 / 256)
                    cell_areas[x, y] += -area if index else area
        expected.update(
            {
                cell: population * area / cell_areas.total()
                for cell, area in cell_areas.items()
            }
        )
    cells = [
        (*cell, population)
        for cell, population in expected.items()
        if population >= 0.01
    ]
    assert_same_rows(population_grid(spark, tables), cells, tolerance=1e-7)


def test_zone_union_counts_overlapping_area_once(spark, tables):
    query = "SELECT DISTINCT year, x, y FROM {delivered} WHERE located AND assault AND year IS NOT NULL"
    points_by_year = brute_force.group_by_key(
        (year, (x, y)) for year, x, y in select(tables, query)
    )
    expected = [
        (y, len(points), brute_force.square_union_area(points, 0.001))
        for y, points in points_by_year.items()
    ]
    assert_same_rows(assault_zone_union(spark, tables), expected)


def test_exported_polygons_are_valid_and_match_outlines(spark, tables, tmp_path):
    exported = collect_rows(community_polygon_export(spark, tables, out=tmp_path))
    outlines = group_edges_by_community(run_reference_sql(tables, "community_outlines"))
    assert sorted(row[0] for row in exported) == sorted(outlines.keys() - {None})
    for comm, n_polygons, n_holes, area, geojson in exported:
        polygons = brute_force.parse_polygons(geojson)
        rings = [ring for polygon_rings in polygons for ring in polygon_rings]
        assert (n_polygons, n_holes) == (len(polygons), len(rings) - len(polygons))
        assert area == pytest.approx(sum(map(brute_force.signed_area, rings)))
        edges = [
            (*min(segment), *max(segment))
            for ring in rings
            for segment in pairwise(ring)
        ]
        assert sorted(edges) == sorted(outlines[comm])
        for polygon_rings in polygons:
            for index, ring in enumerate(polygon_rings):
                assert (
                    ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
                )
                assert (brute_force.signed_area(ring) > 0) == (index == 0)

    features = read_blocks(spark, tmp_path / "communities.geojsonl").collect()
    written = {row.comm: json.loads(row.geom) for row in features}
    assert written == {row[0]: json.loads(row[-1]) for row in exported}


def test_polygons_and_holes_touching_at_vertex_stay_separate(spark, tmp_path):
    layouts = {
        "checkers": (["x.", ".x"], 2, 0),
        "hole touching the shell": (["xx.", "x.x", "xxx"], 1, 1),
        "two holes touching": (["xxxx", "x.xx", "xx.x", "xxxx"], 1, 2),
        "ring of corners": ([".x.", "x.x", ".x."], 4, 0),
        "island in a lake": (["xxxxx", "x...x", "x.x.x", "x...x", "xxxxx"], 2, 1),
    }
    shapes = [
        (name, polygon(box(10 * i + x, y, 10 * i + x + 1, y + 1)))
        for i, (name, (lines, _, _)) in enumerate(layouts.items())
        for y, line in enumerate(lines)
        for x, char in enumerate(line)
        if char == "x"
    ]
    expected = [
        (name, *counts, "".join(lines).count("x"))
        for name, (lines, *counts) in layouts.items()
    ]
    assert_same_rows(
        community_polygon_export(spark, write_block_tables(tmp_path, shapes)).drop(
            "geojson"
        ),
        expected,
    )


def test_topology_check_passes_valid_blocks(spark, tables):
    expected = select(
        tables, "SELECT block_id, 'ok' FROM census_blocks WHERE geom IS NOT NULL"
    )
    assert_same_rows(block_topology_check(spark, tables), expected)


def test_topology_check_reports_each_error_type(spark, tmp_path):
    neighbour_cases = [
        ("ok", box(4, 0, 8, 4)),
        ("ok", box(4, 4, 8, 8)),
        ("ok", box(0, 0, 4, 4)),
        ("overlap", box(0, 0, 4, 4)[::-1]),
        ("overlap", box(3, 3, 5, 5)),
        ("overlap", box(1, 1, 2, 2)),
        ("overlap", [[0, 0], [4, 0], [2, 1], [0, 0]]),
        ("unmatched_vertex", box(4, 0, 8, 3)),
    ]
    blocks = [
        (status, polygon([[x + 20 * i, y] for x, y in ring]))
        for i, (status, neighbour) in enumerate(neighbour_cases)
        for ring in (box(0, 0, 4, 4), neighbour)
    ]
    result_df = block_topology_check(spark, write_block_tables(tmp_path, blocks))
    assert_same_rows(
        result_df, [(block_id, status) for block_id, (status, _) in enumerate(blocks)]
    )


def test_topology_check_reports_every_overlapped_block(spark, tmp_path):
    cells = list(product(range(5), range(5)))
    contained = [("overlap", box(x, y, x + 1, y + 1)) for x, y in cells]
    crossed = [
        ("overlap" if y == 2 else "ok", box(x + 10, y, x + 11, y + 1)) for x, y in cells
    ]
    overlays = [("overlap", box(-1, -1, 6, 6)), ("overlap", box(9.5, 2.4, 15.5, 2.6))]
    blocks = [
        (status, polygon(ring)) for status, ring in contained + crossed + overlays
    ]
    result_df = block_topology_check(spark, write_block_tables(tmp_path, blocks))
    assert_same_rows(
        result_df, [(block_id, status) for block_id, (status, _) in enumerate(blocks)]
    )


def test_long_ring_is_traced_and_simplified_in_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(chains, "MAX_TILE_LINKS", 200)
    monkeypatch.setattr(simplify, "MAX_RUN_EDGES", 100)
    # The zigzag crosses every tile, so adjacent edges rarely fall in the same tile.
    zigzag = [[9 + y % 7 if y % 2 else 1 + y % 5, y] for y in range(600)]
    ring = [[0, 0], *zigzag, *([0, y] for y in range(599, -1, -1))]
    source = write_block_tables(tmp_path, [("comb", polygon(ring))])
    ((*_, geojson),) = community_polygon_export(spark, source).collect()
    ((traced,),) = brute_force.parse_polygons(geojson)
    start = traced.index([0, 0])
    assert traced[start:-1] + traced[: start + 1] == ring

    simplified = collect_rows(simplified_community_outlines(spark, source))
    vertex_degrees = Counter(
        vertex
        for _, *edge in simplified
        for vertex in (tuple(edge[:2]), tuple(edge[2:]))
    )
    assert set(vertex_degrees.values()) == {2} and len(simplified) < 620
    assert vertex_degrees.keys() >= set(map(tuple, zigzag))


def test_simplified_outlines_preserve_topology_and_stay_within_tolerance(spark, tables):
    original = group_edges_by_community(run_reference_sql(tables, "community_outlines"))
    simplified = group_edges_by_community(
        collect_rows(simplified_community_outlines(spark, tables, tolerance_deg=0.002))
    )
    assert simplified.keys() == original.keys()
    assert sum(map(len, simplified.values())) < sum(map(len, original.values()))
    assert not brute_force.any_edges_cross(
        [edge for edges in simplified.values() for edge in edges]
    )

    def get_vertex_degrees(edges):
        return Counter(vertex for edge in edges for vertex in (edge[:2], edge[2:]))

    retained_vertices = get_vertex_degrees(
        edge for edges in simplified.values() for edge in edges
    ).keys()
    for comm, edges in simplified.items():
        assert len(set(edges)) == len(edges)
        assert all(n % 2 == 0 for n in get_vertex_degrees(edges).values())
        assert (
            get_vertex_degrees(edges).keys()
            == get_vertex_degrees(original[comm]).keys() & retained_vertices
        )
        assert (
            brute_force.distance_to_edges(
                list(get_vertex_degrees(original[comm])), edges
            ).max()
            <= 0.002
        )


def test_simplification_does_not_enclose_neighbouring_polygon(spark, tmp_path):
    def make_notched_ring(x_offset):
        vertices = [(0, 0), (4, 0), (5, 0.5), (6, 0), (10, 0), (10, 9), (0, 9), (0, 0)]
        return [[x_offset + x, y] for x, y in vertices]

    shapes = [
        ("bay", polygon(make_notched_ring(0))),
        ("empty bay", polygon(make_notched_ring(20))),
    ]
    source = write_block_tables(
        tmp_path, [*shapes, ("island", polygon(box(4.9, 0.1, 5.1, 0.2)))]
    )
    simplified = group_edges_by_community(
        collect_rows(simplified_community_outlines(spark, source, tolerance_deg=1.0))
    )
    assert {comm: len(edges) for comm, edges in simplified.items()} == {
        "bay": 7,
        "empty bay": 4,
        "island": 4,
    }
