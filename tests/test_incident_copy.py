"""Test that each task writing the Parquet copy of the incidents handles a bounded row count."""

import pyarrow.parquet as pq

from blotter.operators import distinct
from blotter.plans.incidents.closures import top_closure_areas_parquet
from tests.building import incident, write_tables


def test_parquet_copy_respects_task_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distinct, "TASK_ROWS", 100)
    rows = [incident(n) for n in range(1000)]
    data_dir = write_tables(tmp_path / "town", incidents_a=rows, incidents_b=rows)
    assert top_closure_areas_parquet(spark, data_dir, out=tmp_path).collect() == [
        (2010, "North", 0, 1)
    ]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("incident_copy/*.parquet")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) <= 100
