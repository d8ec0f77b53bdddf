"""Test spatiotemporal spanning links and shuffle reuse when building them."""

import random
import re
from datetime import date, timedelta
from itertools import combinations

from blotter.functions.sphere import METRES_PER_DEGREE
from blotter.operators import proximity
from tests import brute_force
from tests.building import make_df
from tests.measuring import get_query_plan


def test_neighbouring_cells_are_joined_in_single_shuffle(spark, monkeypatch):
    rng = random.Random(3)
    offsets = [(rng.uniform(0, 6000), rng.randrange(300)) for _ in range(400)]
    rows = [
        (node, 1.0, 1 + north_m / METRES_PER_DEGREE, date(2020, 1, 1) + timedelta(day))
        for node, (north_m, day) in enumerate(offsets)
    ]
    captured_dfs = []
    original_materialize = proximity.materialize_measured
    monkeypatch.setattr(
        proximity,
        "materialize_measured",
        lambda pairs_df, **metrics: captured_dfs.append(pairs_df)
        or original_materialize(pairs_df, **metrics),
    )
    points_df = make_df(spark, "node bigint, lon double, lat double, day date", rows)
    links = (
        proximity.build_spanning_links(points_df, 200, days=14)
        .filter("a != b")
        .collect()
    )
    nearby_pairs = [
        (a, b)
        for (a, offset_a), (b, offset_b) in combinations(enumerate(offsets), 2)
        if abs(offset_a[0] - offset_b[0]) <= 200
        and abs(offset_a[1] - offset_b[1]) <= 14
    ]
    actual, expected = (
        sorted(map(sorted, brute_force.connected_components(pairs)))
        for pairs in (links, nearby_pairs)
    )
    assert actual == expected
    captured_dfs[0].collect()
    assert re.search(
        r"\) ReusedExchange .*\nOutput .*\bbucket#", get_query_plan(captured_dfs[0])
    )
