"""Test that edge splitting only reprocesses regions that changed in the previous pass."""

from blotter.operators import arrangement
from tests.building import box, make_df, polygon


def test_later_passes_skip_unchanged_regions(spark, monkeypatch):
    unchanged_rings = [box(x, y, x + 1, y + 1) for x in range(20, 26) for y in range(6)]
    rings = [box(0, 0, 2, 2), box(1, 1, 3, 3), *unchanged_rings]
    shapes = [(0, owner, polygon(ring)) for owner, ring in enumerate(rings)]
    max_x_per_pass = []
    find_intersections = arrangement._meetings

    def intersections_spy(pairs_df, tolerance):
        max_x_per_pass.append(max(row.edge.x2 for row in pairs_df.collect()))
        return find_intersections(pairs_df, tolerance)

    monkeypatch.setattr(arrangement, "_meetings", intersections_spy)
    edges_df = arrangement.split_edges(
        make_df(spark, "layer int, owner int, geom string", shapes)
    )
    assert edges_df.count() == 4 * len(rings) + 4
    assert max_x_per_pass == [26, 3]
