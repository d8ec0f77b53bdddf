"""Synthetic test datasets: a small hand-verifiable town and a randomized town of edge cases."""

import json
import random
from datetime import timedelta
from itertools import product

from blotter.schema import INCIDENT_COLUMNS
from tests.building import (
    ASSAULT,
    FEED_START,
    box,
    feature_collection_json,
    incident,
    make_feed_message,
    multipolygon_json,
    polygon,
    format_timestamp,
)

CITY = "Los Angeles"


def make_tiny_town() -> dict[str, list]:
    """Build four communities: A and B are adjacent, C is a multipolygon, D has no income row."""

    def make_incident(dr_no, year, area, offence, age, descent, status, lon, lat):
        return incident(
            dr_no,
            date_occ=format_timestamp(year) if year else "pending",
            area_name=area,
            crm_cd_desc=offence,
            vict_age=age,
            vict_descent=descent,
            status_desc=status,
            lon=lon,
            lat=lat,
        )

    inside_a = make_incident(
        1, 2010, "North", ASSAULT, 17, "H", "Adult Arrest", 1.5, 1.5
    )
    between_blocks_of_a = make_incident(
        2, 2010, "North", ASSAULT, 18, "W", "Invest Cont", 2.0, 1.5
    )
    on_border_of_a_and_b = make_incident(
        3, 2010, "South", ASSAULT, 24, "H", "Adult Arrest", 3.0, 1.5
    )
    in_hole_of_b = make_incident(
        4, 2010, "South", ASSAULT, 25, None, "Juv Arrest", 3.5, 1.5
    )
    in_b_outside_city = make_incident(
        8, 2010, "East", "THEFT", 30, "H", "Invest Cont", 4.5, 1.5
    )
    return {
        "incidents_a": [
            inside_a,
            between_blocks_of_a,
            on_border_of_a_and_b,
            in_hole_of_b,
            make_incident(5, 2010, "East", ASSAULT, 64, "W", "UNK", 3.2, 1.5),
            make_incident(6, 2010, "West", ASSAULT, 65, "W", None, 3.5, 3.5),
            make_incident(7, 2010, "North", ASSAULT, 0, "H", "Adult Other", 0, 0),
            in_b_outside_city,
            make_incident(
                9, 2015, "North", "THEFT", 40, "H", "Adult Arrest", 1.5, 1.25
            ),
            make_incident(
                10, 2015, "South", ASSAULT, None, "Z", "Invest Cont", 3.2, 1.25
            ),
            make_incident(
                11, 2015, "South", "THEFT", 50, None, "Adult Arrest", 3.2, 1.75
            ),
            make_incident(12, 2010, "West", "THEFT", 33, "W", "Invest Cont", 5.5, 1.5),
        ],
        "incidents_b": [
            inside_a,
            make_incident(
                13, None, "North", ASSAULT, -1, "H", "Adult Arrest", 1.5, 1.5
            ),
        ],
        "census_blocks": [
            (1, "A", CITY, "1", 100, 40, polygon(box(1, 1, 2, 2))),
            (2, "A", CITY, "2", 100, 10, polygon(box(2, 1, 3, 2))),
            (
                3,
                "B",
                CITY,
                "2",
                50,
                25,
                polygon(box(3, 1, 4, 2), box(3.4, 1.4, 3.6, 1.6)),
            ),
            (4, "B", "Elsewhere", "2", 50, 25, polygon(box(4, 1, 5, 2))),
            (
                5,
                "C",
                CITY,
                "3",
                0,
                0,
                multipolygon_json([box(1, 3, 2, 4)], [box(3, 3, 4, 4)]),
            ),
            (6, "D", CITY, "9", 10, 5, polygon(box(5, 1, 6, 2))),
        ],
        "zip_income": [
            ("1", None, "$40,000"),
            ("2", None, "$60,000"),
            ("3", None, "---"),
        ],
        "police_stations": [
            ("NORTH", "1.5", "2.5", None),
            ("SOUTH", "3.0", "1.5", None),
        ],
        "descent_codes": [("H", "Hispanic"), ("W", "White")],
    }


# Grid dimensions for the edge-case town. The block size in degrees is a power of two, so points
# can lie exactly on block corners, edges and diagonals without floating-point error.
BLOCKS_PER_SIDE = 8
BLOCK_DEG = 1 / 512
HOT_SPOT = (2.25, 2.125)


def _grid_to_lon_lat(x: float, y: float) -> list[float]:
    return [-118.25 + x * BLOCK_DEG, 34.0 + y * BLOCK_DEG]


def make_edge_case_town(seed: int = 7) -> dict[str, list]:
    """Generate random tables with nulls, duplicates, dirty strings, irregular shapes and skew.

    Each key type has one hot key.
    """
    rng = random.Random(seed)
    rows_a = [
        incident(_random_record_number(rng), **_generate_crime_fields(rng))
        for _ in range(700)
    ]
    rows_b = [
        incident(_random_record_number(rng), **_generate_crime_fields(rng))
        for _ in range(500)
    ]
    rows_b += [row | {"dr_no": f"{row['dr_no']}x"} for row in rng.sample(rows_a, 60)]
    rows_b += [row | {"status_desc": "Cleared"} for row in rng.sample(rows_a, 40)]
    blocks = _generate_census_blocks(rng)
    stations = [
        (name, *map(str, _grid_to_lon_lat(x, y)), None)
        for name, x, y in [
            ("NORTH", 1.13, 6.71),
            ("NORTH", 5.37, 7.19),
            ("SOUTH", 3.29, 1.07),
            ("SOUTH", 3.29, 1.07),
            ("PEÑA", 6.83, 2.41),
            ("ANNEX", 6.83, 2.41),
            ("REMOTE", 900.1, 900.2),
            (None, 4.03, 4.11),
        ]
    ]
    return {
        "incidents_a": rows_a + rows_a[:30] + rows_a[:1] * 200,
        "incidents_b": rows_b + rng.sample(rows_a, 50),
        "incident_feed": _generate_feed_messages(rng),
        "extract_lines": _generate_csv_lines(rng),
        "census_blocks": blocks,
        "block_files": _generate_geojson_files(rng, blocks),
        "zip_income": [
            ("01", None, "$41,001"),
            ("02", None, " $62,507.50 "),
            ("02", None, "$70,013"),
            ("03", None, "---"),
            ("04", None, "$240,000+"),
            ("5", None, "$1"),
            ("06", None, "93019"),
            (None, None, "$5"),
        ],
        "police_stations": [*stations, ("EAST", "tbd", None, None)],
        "descent_codes": [
            ("H", "Hill"),
            ("H", "Hill"),
            ("W", "Wood"),
            ("W", "Hill"),
            ("P", None),
        ],
    }


def _random_record_number(rng: random.Random) -> int:
    return 0 if rng.random() < 0.3 else rng.randrange(900)


def _generate_crime_fields(rng: random.Random) -> dict:
    def inject_noise(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def random_date():
        year = rng.choice([2010, 2011, 2015, 2021, 2022, 2023])
        ts = format_timestamp(year, rng.choice([1, 2, 12]), rng.randrange(1, 29))
        return inject_noise(
            ts,
            [
                None,
                "2015-01-02",
                format_timestamp(2010, 2, 30),
                ts.lower(),
                ts[:-2] + "PM",
            ],
        )

    grid_point = (
        HOT_SPOT if rng.random() < 0.3 else [rng.randrange(-6, 40) / 4 for _ in "xy"]
    )
    lon, lat = _grid_to_lon_lat(*grid_point)
    return {
        "date_rptd": random_date(),
        "date_occ": random_date(),
        "time_occ": inject_noise(
            f"{rng.randrange(24):02}{rng.randrange(60):02}", [None, "930", "2400"]
        ),
        "area_name": inject_noise(
            rng.choice(["North", "South", "Peña"]), [None, "north", "South ", "East"]
        ),
        "crm_cd_desc": inject_noise(
            rng.choice([ASSAULT, "THEFT", "FRAUD"]), [None, ASSAULT.lower(), 'A "B"']
        ),
        "mocodes": inject_noise(
            " ".join(rng.choices("abcdef", k=rng.randrange(5))), [None, " a  b "]
        ),
        "vict_age": inject_noise(
            rng.randrange(-2, 90), [None, "17.5", " 24", "065", "x", "121", "9" * 12]
        ),
        "vict_descent": inject_noise(rng.choice("HWP"), [None, "h", "Z"]),
        "status_desc": inject_noise(
            rng.choice(["Invest Cont", "Arrest"]), [None, "UNK", "UNK "]
        ),
        "lon": inject_noise(
            lon, [None, "0", "0.0", "NaN", f" {lon}0 ", f"{lon}d", -lon, 181]
        ),
        "lat": inject_noise(lat, [f"{lat}00"] * 6 + ["0", "n/a", "1e999", 91]),
    }


def _generate_census_blocks(rng: random.Random) -> list[tuple]:
    def make_ring(vertices):
        vertices = [_grid_to_lon_lat(*vertex) for vertex in vertices[:-1]][
            :: rng.choice([1, -1])
        ]
        start = rng.randrange(len(vertices))
        return (
            vertices[start:]
            + vertices[: start + 1]
            + vertices[start : start + rng.randrange(2)]
        )

    shapes = []
    for x, y in product(range(BLOCKS_PER_SIDE), repeat=2):
        square = box(x, y, x + 1, y + 1)
        shape_selector = rng.random()
        hole = box(x + 0.25, y + 0.25, x + 0.75, y + 0.75)
        if (x, y) == tuple(map(int, HOT_SPOT)):
            shapes.append([make_ring(square)])
        elif shape_selector < 0.2:
            shapes += [
                [make_ring(square[:3] + square[:1])],
                [make_ring(square[2:] + square[2:3])],
            ]
        elif shape_selector < 0.4:
            shapes += [[make_ring(square), make_ring(hole)], [make_ring(hole)]][
                : rng.choice([1, 2])
            ]
        elif shape_selector < 0.93:
            shapes.append([make_ring(square)])
    island, exclave = ([make_ring(box(x, -1.5, x + 1, -0.5))] for x in (0, 3))
    geometries = [polygon(island[0]), multipolygon_json(shapes[0], exclave), None, None]
    geometries += [polygon(*shape) for shape in shapes[1:]]
    geometries += rng.sample(geometries, 6) + [geometries[20]] * 30
    return [
        (
            block_id,
            rng.choice(
                ["Big"] * 9 + ["Ash", "Elm", "Fir", "Oak", "Yew", "Éa", " ", None]
            ),
            rng.choice([CITY] * 12 + ["LOS ANGELES", None]),
            rng.choice(["01", "02", "06"] + ["03", "04", "05", None] * 3),
            rng.choice([0, None, *range(5, 300, 13)]),
            rng.choice([None, *range(3, 90, 7)]),
            geometry,
        )
        for block_id, geometry in zip(
            rng.sample(range(2**60, 2**60 + 999), len(geometries)), geometries
        )
    ]


def _generate_feed_messages(rng: random.Random) -> list[dict]:
    messages = [
        make_feed_message(
            feed_id,
            _random_record_number(rng) % 90 * 11,
            hour=rng.randrange(0, 96, 3),
            op=rng.choice(["upsert"] * 6 + ["delete", "DELETE"]),
            delay=rng.choice([0, 1, 30, 72, 72.001]),
            **_generate_crime_fields(rng),
        )
        for feed_id in range(400)
    ]
    messages += rng.sample(messages, 40) + messages[:1] * 100
    return rng.sample(messages, len(messages))


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    """Generate raw CSV lines, many of them intentionally malformed."""
    header = (
        ",".join(INCIDENT_COLUMNS).upper().replace("_", " ").replace("DR NO", "DR_NO")
    )
    record = "7" + "," * 19
    lines = [
        header,
        f"\N{BYTE ORDER MARK}{header.lower()}",
        '" dr_no ",other',
        "",
        " ",
        record,
        record + ",",
        record[:-1],
        record[1:],
        '""' + record[1:],
        record + '"open',
        record + 'in"side',
        record + '"a"b',
        record + '"a, ""b"" "',
        record + '""""',
        record + " back\\slash ",
        record + '"' + 'long "" text, ' * 5000 + '"',
    ]
    files = [[first_line, *rng.choices(lines, k=12)] for first_line in lines[:7]] + [
        lines
    ]
    rows = [
        (f"f{i}.csv", line_no, line)
        for i, file_lines in enumerate(files)
        for line_no, line in enumerate(file_lines, 2)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_geojson_files(rng: random.Random, blocks: list[tuple]) -> list[tuple]:
    """Generate raw GeoJSON files, many of them intentionally malformed."""
    square = box(0, 0, 1, 1)
    zigzag_ring = [[x / 8, x % 2] for x in range(60)] + [[8, -1], [0, -1], [0, 0]]
    geometries = [
        None,
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon"},
        {"type": "Polygon", "coordinates": []},
        {"type": "Polygon", "coordinates": square},
        {"coordinates": [[square]], "type": "Polygon"},
        {"type": "MultiPolygon", "coordinates": [square]},
        {"coordinates": [[square], [box(2, 2, 3, 3)]], "type": "MultiPolygon"},
        *(
            {"type": "Polygon", "coordinates": [ring]}
            for ring in (
                square,
                square[:2] + square[1:],
                square[:3],
                square[:4],
                [["0", "0"], *square[1:]],
                [[0, None], *square[1:]],
                box(0, 0, 1, 91),
                [[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]],
                [[0, 0], [4, 0], [4, 2], [2, 0], [0, 2], [0, 0]],
                zigzag_ring,
                zigzag_ring[:40] + [[5, -2]] + zigzag_ring[41:],
            )
        ),
    ]

    def make_feature(geometry):
        candidates = {
            "COMM": ["Né", "Elm", None],
            "CITY": [CITY, None],
            "ZCTA10": ["01", None],
            "POP_2010": [3, 44, 5.0, "6", "n/a", None, [1]],
            "HOUSING10": [0, -2, True],
            "NOTE": ['say "hi"'],
        }
        properties = {
            key: rng.choice(v) for key, v in candidates.items() if rng.random() < 0.7
        }
        block_id = rng.choice(
            [block[0] for block in blocks[:5]] + [1, 2, "3", 4.5, None]
        )
        return {"geometry": geometry, "id": block_id, "properties": properties or None}

    full_collection = feature_collection_json(*map(make_feature, geometries))
    bodies = [
        full_collection,
        full_collection[:-9],
        full_collection + " trailing",
        full_collection.replace('"type"', "'type'"),
        f"[{full_collection}]",
        feature_collection_json(),
        feature_collection_json({}, None),
        json.dumps({"type": "FeatureCollection", "features": {}}),
        json.dumps({"type": "Feature", **make_feature(None)}),
        *(
            feature_collection_json(*map(make_feature, rng.sample(geometries, 6)))
            for _ in range(5)
        ),
    ]
    return [
        (
            file_id,
            f"r{file_id}.geojson",
            FEED_START + timedelta(days=rng.randrange(2)),
            body,
        )
        for file_id, body in enumerate(bodies)
    ]
