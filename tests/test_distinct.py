"""Test that deduplication bounds the number of rows per task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from blotter.operators import distinct
from blotter.plans.basics import summaries
from tests.building import incident, write_tables


@pytest.fixture
def crowded(tmp_path, monkeypatch):
    """Write 2,000 distinct rows, all duplicated and one heavily skewed, and limit tasks to 100 rows."""
    monkeypatch.setattr(distinct, "TASK_ROWS", 100)
    rows = [incident(n // 2, lon=None if n % 2 else 1.5) for n in range(2000)]
    return write_tables(
        tmp_path, incidents_a=rows * 2 + rows[:1] * 500, incidents_b=rows[:50]
    )


def assert_no_skew(df, partition_id):
    partition_sizes = [
        size
        for _, size in df.select(partition_id.alias("at"))
        .groupBy("at")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(set(df.collect())) == 2000
    assert max(partition_sizes) <= 100


def test_distinct_rows_bounds_partition_size(spark, crowded):
    assert_no_skew(summaries.distinct_rows(spark, crowded), spark_partition_id())


def test_deduplicates_skewed_row_before_shuffle(spark, crowded):
    reduced_df, _ = distinct.reduce_duplicate_skew(
        spark.read.parquet(str(crowded / "incidents_a.parquet"))
    )
    assert reduced_df.count() == 2 * 1999 + 1


def test_union_distinct_bounds_partition_size(spark, crowded):
    assert_no_skew(summaries.union_distinct(spark, crowded), spark_partition_id())
