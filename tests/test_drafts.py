"""Test dissolving and repairing overlapping blocks against a brute-force sweep over all edges."""

import json
import math
import random

import numpy as np
import pytest

from blotter.plans.basics.summaries import dissolve_by_key
from blotter.plans.blocks.drafts import (
    block_overlap_repair,
    draft_block_table,
    tract_case_map,
)
from blotter.plans.blocks.neighbours import block_topology_check
from tests import brute_force
from tests.building import (
    box,
    feature_collection_json,
    incident,
    multipolygon_json,
    polygon,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, select, run_reference_sql


@pytest.fixture(scope="module")
def jumble(tmp_path_factory):
    """Write shapes on a coarse decimal grid, so that many edges and intersections coincide."""
    rng = random.Random(4)

    def to_lon_lat(ring):
        return [[-118.3 + x / 1000, 34.1 + y / 1000] for x, y in ring][
            :: rng.choice([1, -1])
        ]

    triangles = [
        [(rng.randrange(9), rng.randrange(9)) for _ in range(3)] for _ in range(30)
    ]
    shapes = [
        polygon(to_lon_lat([*t, t[0]])) for t in triangles if brute_force.side(*t)
    ]
    shapes += [
        polygon(to_lon_lat(box(10, 0, 16, 6)), to_lon_lat(box(11, 1, 15, 5))),
        multipolygon_json(
            [to_lon_lat(box(12, 2, 13, 3))], [to_lon_lat(box(13, 3, 15, 4))]
        ),
        polygon(to_lon_lat(box(16 + 1e-6, 0, 18, 3))),
        polygon(to_lon_lat(box(16 - 1e-6, 3, 18, 6))),
        polygon(to_lon_lat(box(18 + 2e-10, 1, 19, 5))),
        shapes[0],
        None,
    ]
    tract_properties = [
        '{"CT10":"01"}',
        '{"SHEET":2,"CT10":"1"}',
        '{"CT10":null}',
        "{}",
        None,
    ]
    blocks = [
        (
            i,
            "A",
            None,
            None,
            i,
            1,
            shape,
            tract_properties[i % 5 if i < len(shapes) - 7 else 0],
        )
        for i, shape in enumerate(shapes)
    ]
    locations = to_lon_lat([(x / 2, y / 2) for x in range(40) for y in range(18)])
    incidents = [incident(i, lon=x, lat=y) for i, (x, y) in enumerate(locations)]
    return write_tables(
        tmp_path_factory.mktemp("jumble"), draft_blocks=blocks, incidents_a=incidents
    )


@pytest.fixture(params=["jumble", "sample"])
def drafts(request):
    return request.getfixturevalue(request.param)


def assert_valid_geometry(geojson, area):
    rings = [
        (i, ring)
        for rings in brute_force.parse_polygons(geojson)
        for i, ring in enumerate(rings)
    ]
    for i, ring in rings:
        assert ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
        assert (brute_force.signed_area(ring) > 0) == (i == 0)
    assert sum(brute_force.signed_area(ring) for _, ring in rings) == pytest.approx(
        area, abs=1e-15
    )


def test_tracts_are_the_unions_of_their_blocks(spark, drafts, tmp_path):
    query = "SELECT DISTINCT properties ->> 'CT10', geom FROM draft_blocks WHERE geom IS NOT NULL"
    tracts = brute_force.group_by_key(
        (t, brute_force.parse_edges(g)) for t, g in select(drafts, query)
    )
    locations = np.array(run_reference_sql(drafts, "locations"), float)
    dissolved = collect_rows(tract_case_map(spark, drafts, out=tmp_path))
    assert sorted(str(row[0]) for row in dissolved) == sorted(map(str, tracts))
    for tract, area, perimeter, n_cases, geojson in dissolved:
        assert area == pytest.approx(
            sum(brute_force.non_overlapping_areas(tracts[tract])), 1e-9, 1e-14
        )
        assert_valid_geometry(geojson, area)
        edges = brute_force.parse_edges(geojson)
        assert perimeter == pytest.approx(
            sum(math.dist(edge[:2], edge[2:]) for edge in edges)
        )
        contained = locations[brute_force.contains_points(edges, locations[:, :2])]
        assert (
            n_cases
            == contained[
                brute_force.distance_to_edges(contained[:, :2], edges) > 1e-12, 2
            ].sum()
        )

        # A shared edge that was not dissolved would also have a block on its right side.
        directions = edges[:, 2:] - edges[:, :2]
        right_normals = (
            directions[:, ::-1]
            * [1, -1]
            / np.linalg.norm(directions, axis=1, keepdims=True)
        )
        exterior_points = edges[:, :2] + directions / 2 + 2e-12 * right_normals
        assert not any(
            brute_force.contains_points(block, exterior_points).any()
            for block in tracts[tract]
        )

    source = {
        name: drafts / f"{name}.parquet" for name in ("incidents_a", "incidents_b")
    }
    round_trip_df = tract_case_map(
        spark, source | {"draft_blocks": tmp_path / "tracts.geojsonl"}
    )
    assert_same_rows(round_trip_df.drop("geojson"), [row[:4] for row in dissolved])


def test_overlap_is_assigned_to_the_lowest_block_id(spark, drafts, tmp_path):
    blocks = select(drafts, "SELECT block_id, geom FROM draft_blocks ORDER BY block_id")
    edges_by_geom = {geom: brute_force.parse_edges(geom) for _, geom in blocks if geom}
    kept_areas = dict(
        zip(
            edges_by_geom,
            brute_force.non_overlapping_areas(list(edges_by_geom.values())),
        )
    )
    repaired = sorted(collect_rows(block_overlap_repair(spark, drafts, out=tmp_path)))
    assert [row[0] for row in repaired] == [block_id for block_id, _ in blocks]
    for (_, geom), (_, kept_area, lost_area, repaired_geom) in zip(blocks, repaired):
        total_area = (
            brute_force.non_overlapping_areas([edges_by_geom[geom]])[0] if geom else 0
        )
        expected = [
            a * (a >= 1e-13)
            for a in (kept_areas.get(geom, 0), total_area - kept_areas.get(geom, 0))
        ]
        assert [kept_area, lost_area] == pytest.approx(expected, 1e-9, 1e-14)
        assert (repaired_geom is None) == (kept_area == 0)
        if repaired_geom:
            assert_valid_geometry(repaired_geom, kept_area)

    repaired_df = spark.read.parquet(str(tmp_path / "repaired_blocks"))
    original_attributes = select(drafts, "SELECT * EXCLUDE (geom) FROM draft_blocks")
    assert_same_rows(repaired_df.drop("geom"), original_attributes)
    topology_df = block_topology_check(spark, {"census_blocks": repaired_df})
    assert_same_rows(topology_df, [(row[0], "ok") for row in repaired if row[3]])


@pytest.fixture
def overlapping_file(tmp_path):
    block_properties = [
        {"COMM": "A", "CT10": "007", "Land Use": "park"},
        {"COMM": "A", "SHEET": 4},
    ]
    features = [
        {
            "id": i,
            "properties": properties,
            "geometry": json.loads(polygon(box(i, i, i + 2, i + 2))),
        }
        for i, properties in enumerate(block_properties)
    ]
    (tmp_path / "blocks.geojson").write_text(feature_collection_json(*features))
    return tmp_path / "blocks.geojson"


@pytest.mark.parametrize(
    ("by", "expected"),
    [
        ("Land Use", [("park", 4, 8), (None, 4, 8)]),
        ("COMM", [("A", 7, 12)]),
        ("", [(None, 7, 12)]),
    ],
)
def test_geojson_blocks_dissolve_by_any_property(
    spark, empty, overlapping_file, by, expected
):
    source = {
        name: empty / f"{name}.parquet" for name in ("incidents_a", "incidents_b")
    }
    dissolved_df = tract_case_map(
        spark, source | {"draft_blocks": overlapping_file}, by=by
    )
    assert_same_rows(
        dissolved_df.select("tract", "area_sq_deg", "border_deg"), expected
    )


def test_every_geojson_property_becomes_a_column(spark, overlapping_file):
    blocks_df = draft_block_table(spark, {"draft_blocks": overlapping_file})
    assert_same_rows(
        blocks_df.select("block_id", "comm", "ct10", "land_use", "sheet"),
        [(0, "A", "007", "park", None), (1, "A", None, None, 4)],
    )
    source = {"census_blocks": overlapping_file}
    ((tract, geojson),) = dissolve_by_key(
        spark, source, key="ct10", as_shapes=True
    ).collect()
    assert (tract, brute_force.parse_polygons(geojson)) == ("007", [[box(0, 0, 2, 2)]])
