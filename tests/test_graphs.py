"""Test graph jobs over blocks, locations and records against brute-force implementations."""

from statistics import fmean

import numpy as np

from blotter.operators import ordered
from blotter.plans.blocks.neighbours import block_income_fill, hot_block_rings
from blotter.plans.hotspots.density import location_density_clusters
from blotter.plans.hotspots.near_repeats import near_repeat_chains
from blotter.plans.ingest.changes import case_status_history
from tests import brute_force
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    select,
    run_reference_sql,
)


def get_block_neighbours(tables):
    return brute_force.group_by_key(
        select(tables, "SELECT block_id, neighbour FROM {block_neighbours}")
    )


def test_hop_count_to_nearest_hot_block(spark, tables):
    hot_blocks = select(
        tables, "SELECT block_id, block_id FROM {block_case_rates} WHERE n_cases >= 60"
    )
    reached = brute_force.propagate_values(
        dict(hot_blocks), get_block_neighbours(tables), min
    )
    blocks_with_geom = select(
        tables, "SELECT block_id FROM census_blocks WHERE geom IS NOT NULL"
    )
    assert max(hops for hops, _ in reached.values()) > 2
    expected = [
        (block_id, *reached.get(block_id, (None, None)))
        for (block_id,) in blocks_with_geom
    ]
    assert_same_rows(hot_block_rings(spark, tables), expected)


def test_missing_income_is_imputed_from_neighbouring_blocks(spark, tables):
    incomes = select(
        tables,
        "SELECT block_id, avg(median_income) FROM census_blocks LEFT JOIN {incomes} USING (zcta10) "
        "GROUP BY ALL",
    )
    seeds = {block_id: income for block_id, income in incomes if income is not None}
    reached = brute_force.propagate_values(seeds, get_block_neighbours(tables), fmean)
    expected = [
        (block_id, *reached.get(block_id, (None, None))[::-1])
        for block_id, _ in incomes
    ]
    assert_same_rows(block_income_fill(spark, tables), expected)


def test_density_clusters_match_brute_force_dbscan(spark, tables):
    locations = run_reference_sql(tables, "locations")
    points = [location[:2] for location in locations]
    adjacency = brute_force.metres(points, points) <= 100
    is_core = adjacency @ np.array([n for _, _, n in locations]) >= 30
    clusters = brute_force.connected_components(
        np.argwhere(adjacency & is_core & is_core[:, None]).tolist()
    )
    cluster_labels = {
        core: min(points[member] for member in cluster)
        for cluster in clusters
        for core in cluster
    }

    expected = []
    for index, location in enumerate(locations):
        candidate_labels = [
            cluster_labels[core] for core in np.flatnonzero(adjacency[index] & is_core)
        ]
        role = "core" if is_core[index] else "border" if candidate_labels else "noise"
        expected.append((*location, role, *min(candidate_labels, default=(None, None))))
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(location_density_clusters(spark, tables), expected)


def test_near_repeat_chains_match_brute_force_components(spark, tables):
    days_by_record = brute_force.group_by_key(
        select(tables, "SELECT dr_no, day FROM {offence_events}")
    )
    expected = []
    for chain in brute_force.connected_components(
        select(tables, "SELECT dr_no, other_dr_no FROM {near_events}")
    ):
        chain_days = [day for dr_no in chain for day in days_by_record[dr_no]]
        expected += [
            (dr_no, min(chain), len(chain), min(chain_days), max(chain_days))
            for dr_no in chain
        ]
    assert_same_rows(near_repeat_chains(spark, tables), expected)


def test_status_history_when_a_record_spans_multiple_slices(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 20)
    assert_matches_reference_sql(
        case_status_history(spark, awkward), awkward, "case_status_history"
    )
