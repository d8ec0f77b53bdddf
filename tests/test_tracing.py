"""Test that tracing short boundaries in a single pass yields the same rings as tiled tracing."""

import random
from itertools import product

from blotter.operators import chains
from blotter.operators.polygons import merge_polygons
from tests.building import box, make_df, polygon
from tests.measuring import count_exchanges, stored_plans


def test_short_boundaries_are_traced_without_shuffling_links(spark, monkeypatch):
    rng = random.Random(5)
    cells = [cell for cell in product(range(9), repeat=2) if rng.random() < 0.7]
    rows = [("wide", polygon(box(x, y, x + 1, y + 1))) for x, y in cells]
    shapes_df = make_df(
        spark, "name string, geom string", [*rows, ("one", polygon(box(0, 0, 1, 1)))]
    )

    def trace_rings():
        return {
            name: sorted(
                sorted(sorted(zip(ring, ring[1:])) for ring in rings) for rings in shape
            )
            for name, shape in merge_polygons(shapes_df, "name").collect()
        }

    with stored_plans(spark) as plans:
        untiled_result = trace_rings()
    assert not any(count_exchanges(plan, "next") for plan in plans)
    assert any(len(rings) > 1 for rings in untiled_result["wide"])
    monkeypatch.setattr(chains, "MAX_TILE_LINKS", 60)
    assert trace_rings() == untiled_result
