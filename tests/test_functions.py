"""Table-driven tests for column functions. The invalid values are malformed on purpose."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from blotter.functions import parsing, planar, records
from blotter.functions.sphere import EARTH_RADIUS_M, distance_m
from tests import brute_force
from tests.building import box, make_df, multipolygon_json, polygon
from tests.comparing import collect_rows

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    ".",
    "x",
    "1 2",
    "\t1",
    "1\n",
    "٣",
    "1d",
    "1f",
    "0x1p3",
    "1,000",
]
INVALID_DATES = [
    None,
    "02/30/2020 12:00:00 AM",
    "02/29/2021 12:00:00 AM",
    "13/01/2020 12:00:00 AM",
    "01/01/0000 12:00:00 AM",
    "01/01/2020 00:00:00 AM",
    "01/01/2020 13:00:00 PM",
    "01/01/2020 12:60:00 AM",
    "01/01/2020 12:00:00 am",
    "01/01/2020 12:00:00 AM ",
    "1/1/2020 12:00:00 AM",
    "01/01/2020",
    "2020-01-01T00:00:00",
]
PARSER_CASES = {
    parsing.parse_integer: {
        " 24 ": 24,
        "065": 65,
        "-3": -3,
        "+7": 7,
        "2147483647": 2**31 - 1,
    }
    | dict.fromkeys([*INVALID_NUMBERS, "17.5", "17.0", "1e2", "2147483648"]),
    parsing.parse_number: {
        " 34.10 ": 34.1,
        "-.5": -0.5,
        "5.": 5.0,
        "1e2": 100.0,
        "0": 0.0,
    }
    | dict.fromkeys([*INVALID_NUMBERS, "NaN", "Infinity", "-inf", "1e999"]),
    parsing.parse_money: {"$51,230": 51230.0, " $1,000.50 ": 1000.5, "7": 7.0}
    | dict.fromkeys([None, "---", "$240,000+", "$"]),
    parsing.parse_day: {"02/29/2020 11:59:59 PM": date(2020, 2, 29)}
    | dict.fromkeys(INVALID_DATES),
    parsing.parse_timestamp: {
        "03/08/2020 12:00:00 AM": datetime(2020, 3, 8),
        "03/08/2020 02:30:00 AM": datetime(2020, 3, 8, 2, 30),
        "03/08/2020 12:00:01 PM": datetime(2020, 3, 8, 12, 0, 1),
    }
    | dict.fromkeys(INVALID_DATES),
    parsing.parse_minute_of_day: {"0000": 0, "2359": 1439}
    | dict.fromkeys([None, "930", "2400", "1275", " 930", "noon"]),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsing_is_strict_regardless_of_session_config(spark, read, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = make_df(session, "text string", [(text,) for text in PARSER_CASES[read]])
    assert dict(collect_rows(df.select("text", read("text")))) == PARSER_CASES[read]


def test_age_group_boundaries(spark):
    group_index_by_age = {
        "-1": 0,
        "0": 0,
        "17": 0,
        "18": 1,
        "24": 1,
        "25": 2,
        "64": 2,
        "65": 3,
        "17.5": 4,
        None: 4,
    }
    df = make_df(spark, "vict_age string", [(age,) for age in group_index_by_age])
    expected = {
        age: records.AGE_GROUPS[index] for age, index in group_index_by_age.items()
    }
    assert dict(collect_rows(df.select("vict_age", records.age_group()))) == expected


POINTS = st.tuples(st.floats(-180, 180), st.floats(-90, 90))


@settings(max_examples=10, deadline=None, derandomize=True)
@given(pairs=st.lists(st.tuples(POINTS, POINTS), min_size=20, max_size=40))
def test_distance_is_symmetric_and_matches_vector_formula(spark, pairs):
    df = make_df(
        spark, "a double, b double, c double, d double", [(*p, *q) for p, q in pairs]
    )
    distances_df = df.select(
        distance_m(*"abcd"), distance_m(*"cdab"), distance_m(*"abab")
    )
    for (forward, reverse, self_distance), (p, q) in zip(
        collect_rows(distances_df), pairs
    ):
        assert (forward, self_distance) == (reverse, 0)
        assert forward == pytest.approx(
            brute_force.metres(p, q).item(), rel=1e-7, abs=1e-6
        )


def test_distance_handles_antipodes_and_null_coordinates(spark):
    pairs = [(10.0, lat / 7, -170.0, -lat / 7) for lat in range(600)] + [
        (1.0, 2.0, None, 3.0)
    ]
    df = make_df(spark, "a double, b double, c double, d double", pairs)
    *antipodal_rows, (null_distance,) = collect_rows(df.select(distance_m(*"abcd")))
    assert [metres for (metres,) in antipodal_rows] == pytest.approx(
        [math.pi * EARTH_RADIUS_M] * 600
    )
    assert null_distance is None


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    start=st.integers(0, 3),
    outer_step=st.sampled_from([1, -1]),
    hole_step=st.sampled_from([1, -1]),
)
def test_shape_functions_ignore_winding_and_starting_vertex(
    spark, start, outer_step, hole_step
):
    outer = box(0, 0, 4, 4)
    outer = (outer[start:-1] + outer[: start + 1])[::outer_step]
    geojson = multipolygon_json(
        [outer, box(1, 1, 2, 2)[::hole_step]], [[[6, 0], [8, 0], [6, 3], [6, 0]]]
    )
    expected = dict.fromkeys([(3, 3), (0.5, 1), (0.5, 2), (6.5, 1)], True)
    expected |= dict.fromkeys(
        [(1.5, 1.5), (1, 1.5), (0, 2), (4, 4), (2, 0), (7, 1.5), (-1, 4)], False
    )
    df = make_df(spark, "x double, y double", expected).withColumn(
        "shape", planar.parse_shape(lit(geojson))
    )
    shape = col("shape")
    result_df = df.select("x", "y", planar.is_point_in_shape(col("x"), col("y"), shape))
    assert {
        (x, y): is_inside for x, y, is_inside in collect_rows(result_df)
    } == expected
    area, centroid = df.select(planar.shape_area(shape), planar.centroid(shape)).first()
    assert area == 18
    assert tuple(centroid) == pytest.approx(((32 - 1.5 + 20) / 18, (32 - 1.5 + 3) / 18))


def test_tiny_shape_far_from_origin_preserves_precision(spark):
    side = 2.0**-24
    shape = planar.parse_shape(
        lit(polygon(box(-118.25, 34.0, -118.25 + side, 34.0 + side)))
    )
    area, centroid = (
        spark.range(1).select(planar.shape_area(shape), planar.centroid(shape)).first()
    )
    assert (area, *centroid) == (side**2, -118.25 + side / 2, 34.0 + side / 2)
