"""Test that the sorted export shuffles the wide rows only once."""

from blotter.plans.ingest.stores import sorted_incident_export
from tests.building import incident, write_tables
from tests.measuring import count_exchanges, stored_plans


def test_deduplicates_and_sorts_in_one_shuffle(spark, tmp_path):
    rows = [incident(n, time_occ=n) for n in range(300)]
    data_dir = write_tables(tmp_path, incidents_a=rows, incidents_b=rows[::3])
    with stored_plans(spark) as plans:
        exported_df = sorted_incident_export(spark, data_dir).select(
            "row_no", "occ_time"
        )
    assert sorted(exported_df.collect()) == [(n + 1, 299 - n) for n in range(300)]
    assert sum(count_exchanges(plan, "status_desc") for plan in plans) == 1
