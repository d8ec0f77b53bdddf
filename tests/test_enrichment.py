"""Test that enrichment shuffles the wide rows only once, regardless of the spatial index size."""

from blotter.operators import joins
from blotter.plans.ingest import stores
from tests.building import box, incident, polygon, write_tables
from tests.measuring import count_exchanges, stored_plans


def test_rows_are_shuffled_once_when_index_is_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(stores, "MAX_SPOT_ROWS", 5)
    blocks = [
        (1, "West", "Los Angeles", None, 1, 1, polygon(box(1, 1, 2, 2))),
        (2, "East", "Los Angeles", None, 1, 1, polygon(box(2, 1, 3, 2))),
        (3, "Twin", "Los Angeles", None, 1, 1, polygon(box(2, 1, 3, 2))),
    ]
    lon_comm_pairs = [(1.5, "West")] * 6 + [(9, None)] * 6
    lon_comm_pairs += [
        ("1.50", "West"),
        (2.5, "East"),
        (2, None),
        (None, None),
        ("x", None),
    ]
    rows = [incident(f"{n:02}", lon=lon) for n, (lon, _) in enumerate(lon_comm_pairs)]
    data_dir = write_tables(
        tmp_path, census_blocks=blocks, incidents_a=rows, incidents_b=rows
    )
    with stored_plans(spark) as plans:
        enriched_df = stores.incident_enrichment(spark, data_dir).orderBy("dr_no")
    assert [row.comm for row in enriched_df.collect()] == [
        comm for _, comm in lon_comm_pairs
    ]
    wide_column_pattern = "(?:raw|status_desc)"
    assert sum(count_exchanges(plan, wide_column_pattern) for plan in plans) == 1
