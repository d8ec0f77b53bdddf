"""End-to-end tests of the main analyses on a hand-verifiable dataset, as Parquet and raw files."""

import csv
import json

import pytest

from blotter.operators.joins import JOIN_STRATEGIES
from blotter.plans.communities import cases, descent, income
from blotter.plans.incidents import closures, victims
from blotter.plans.stations import distances
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.geojson import BLOCK_PROPERTIES
from tests.building import (
    feature_collection_json,
    make_df,
    incident,
    format_timestamp,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.towns import make_tiny_town

EXPECTED_CLOSURE_RANKING = [
    (2010, "South", 100.0, 1),
    (2010, "North", 2 / 3 * 100, 2),
    (2010, "East", 0.0, 3),
    (2015, "North", 100.0, 1),
    (2015, "South", 50.0, 2),
]


def write_csv(path, header, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = make_tiny_town()
    header = [name.replace("_", " ").title() for name in INCIDENT_COLUMNS]
    features = [
        {
            "properties": dict(zip(BLOCK_PROPERTIES, block[1:])),
            "geometry": json.loads(block[-1]),
        }
        for block in tables["census_blocks"]
    ]
    (raw_dir / "blocks.geojson").write_text(feature_collection_json(*features))
    rows_a, rows_b = (
        [row.values() for row in tables[name]]
        for name in ("incidents_a", "incidents_b")
    )
    stations = [(x, y, 7, name, "here") for name, x, y, _ in tables["police_stations"]]
    return {
        "incidents_a": write_csv(raw_dir / "a.csv", header, rows_a),
        "incidents_b": write_csv(
            raw_dir / "b.csv", [*header[:-2], "Y COORD", "X COORD "], rows_b
        ),
        "census_blocks": raw_dir / "blocks.geojson",
        "zip_income": write_csv(
            raw_dir / "income.csv",
            ["Zip Code", "Community", "Estimated Median Income"],
            tables["zip_income"],
        ),
        "police_stations": write_csv(
            raw_dir / "s.csv", ["X", "Y", "FID", "DIVISION", "SITE"], stations
        ),
        "descent_codes": write_csv(
            raw_dir / "codes.csv", ["Code", "Label"], tables["descent_codes"]
        ),
    }


@pytest.fixture(params=["tiny", "raw_files"])
def source(request):
    return request.getfixturevalue(request.param)


def test_age_group_counts_deduplicates_rows(spark, source, figures):
    expected = [
        ("Children", 3),
        ("Adult", 2),
        ("Young Adult", 2),
        ("Elderly", 1),
        ("Unknown", 1),
    ]
    assert collect_rows(victims.age_group_counts(spark, source)) == expected
    assert figures() == {"distinct_rows": 13}
    assert (
        collect_rows(victims.age_group_counts(spark, source, report_total=False))
        == expected
    )


def test_age_group_counts_all_rows_keeps_duplicates_and_first_rows(
    spark, source, figures
):
    expected = [
        ("Children", 4),
        ("Adults", 2),
        ("Young Adults", 2),
        ("Elderly", 1),
        ("Unknown", 1),
    ]
    assert collect_rows(victims.age_group_counts_all_rows(spark, source)) == expected
    assert figures() == {"matching_rows": 10}


def test_closure_ranking_breaks_ties_by_name(spark, source):
    assert (
        collect_rows(closures.top_closure_areas(spark, source))
        == EXPECTED_CLOSURE_RANKING
    )


def test_sql_closure_ranking_rounds_rates_and_includes_null_year(spark, source):
    rounded = [
        (year, area, round(rate, 2), rank)
        for year, area, rate, rank in EXPECTED_CLOSURE_RANKING
    ]
    assert collect_rows(closures.top_closure_areas_sql(spark, source)) == [
        *rounded,
        (None, "North", 0, 1),
    ]


def test_parquet_copy_is_overwritten_with_single_file(spark, source, tmp_path, figures):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    closures.top_closure_areas_parquet(spark, source, out=tmp_path, n_files=3)
    rerun_df = closures.top_closure_areas_parquet(
        spark, source, out=tmp_path, n_files=1
    )
    assert collect_rows(rerun_df) == EXPECTED_CLOSURE_RANKING
    assert figures() == {"stored_rows": 13}
    (part_file,) = (tmp_path / "incident_copy").glob("*.parquet")
    assert unrelated_file.exists()
    assert spark.read.parquet(str(part_file)).dtypes == [
        (name, "string") for name in INCIDENT_COLUMNS
    ]


def test_community_income_includes_blocks_from_all_cities(spark, source):
    expected = [
        ("A", 200, 50, 50000, 12500),
        ("B", 100, 50, 60000, 30000),
        ("C", 0, 0, None, None),
    ]
    assert_same_rows(income.community_income(spark, source), expected)


def test_community_case_counts_includes_only_interior_points(spark, source):
    expected = [("A", 2), ("B", 1), ("C", 1), ("D", 1)]
    assert_same_rows(cases.community_case_counts(spark, source), expected)


def test_income_vs_crime_sorts_by_income_descending(spark, source, figures):
    expected = [
        ("B", 100, 30000, 1, 0.01),
        ("A", 200, 12500, 2, 0.01),
        ("C", 0, None, 1, None),
    ]
    assert collect_rows(cases.community_income_vs_crime(spark, source)) == expected
    assert figures() == {"communities": 3}


def test_descent_profiles_for_highest_and_lowest_income_communities(spark, source):
    assert collect_rows(descent.descent_profile_top(spark, source, k=1)) == [(None, 1)]
    assert collect_rows(descent.descent_profile_bottom(spark, source, k=1)) == [
        ("Hispanic", 1)
    ]


def test_station_distance_sorts_by_incident_count_descending(spark, source):
    result = [
        (area, round(km, 4), count)
        for area, km, count in collect_rows(distances.station_distance(spark, source))
    ]
    assert result == [("South", 31.6921, 4), ("North", 124.8311, 3)]


def test_descent_profile_includes_point_on_border_between_selected_communities(
    spark, tmp_path
):
    on_border = incident(1, date_occ=format_timestamp(2015), vict_descent="W", lon=3.0)
    source = write_tables(tmp_path, **make_tiny_town() | {"incidents_a": [on_border]})
    assert collect_rows(descent.descent_profile_top(spark, source, k=2)) == [
        ("White", 1)
    ]


@pytest.mark.parametrize(
    ("strategy", "operator"),
    list(
        zip(
            JOIN_STRATEGIES,
            ["BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "Cartesian"],
        )
    ),
)
def test_forced_join_strategy_changes_plan_but_not_result(
    spark, tiny, capsys, strategy, operator
):
    joined_df = income.block_income_join(spark, tiny, strategy=strategy)
    joined_df.explain()
    assert operator in capsys.readouterr().out
    assert_same_rows(joined_df, collect_rows(income.block_income_join(spark, tiny)))


def test_oversized_broadcast_falls_back_to_sort_merge_join(
    spark, tiny, capsys, monkeypatch
):
    monkeypatch.setattr("blotter.operators.joins.MAX_BROADCAST_BYTES", 10)
    income.block_income_join(spark, tiny, strategy="broadcast").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_unknown_join_strategy_raises(spark, tiny):
    with pytest.raises(ValueError, match="Unknown join strategy"):
        income.block_income_join(spark, tiny, strategy="fastest")


def test_classify_rows_accepts_custom_rule_and_label(spark):
    incidents_df = make_df(
        spark, "incidents_a", [incident(1, weapon_desc="BAT"), incident(2)]
    )
    source = {"incidents_a": incidents_df, "incidents_b": incidents_df.limit(0)}
    labelled_df = victims.classify_rows(
        spark, source, rule="weapon_desc IS NOT NULL", label="armed"
    )
    assert labelled_df.columns == [*INCIDENT_COLUMNS, "armed"]
    assert_same_rows(labelled_df.select("dr_no", "armed"), [("1", True), ("2", False)])
    with pytest.raises(ValueError, match="would replace"):
        victims.classify_rows(spark, source, label="LAT")


def test_wide_extracts_map_columns_by_header_and_deduplicate_with_extra_columns(
    spark, tmp_path
):
    header = ["DR_NO", "AREA ", "Crm Cd Desc", "Vict Age", "Cross Street"]
    row = [1, "07", "AGGRAVATED ASSAULT", 70]
    source = {
        "incidents_a": write_csv(
            tmp_path / "a.csv", header, [[*row, "ELM"], [*row, "OAK"]]
        ),
        "incidents_b": write_csv(tmp_path / "b.csv", list("vwxyz"), [[*row, "OAK"]]),
    }
    assert collect_rows(victims.age_group_counts(spark, source)) == [("Elderly", 2)]
