"""Deduplicate rows on all columns, with a bounded number of rows per task.

A plain `distinct` first aggregates a whole input split in a hash table, where wide rows take many
times their stored size. That only pays off for heavily duplicated rows, so all other rows are
shuffled without map-side aggregation, into a number of partitions scaled to the row count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

from blotter.operators.totals import count_by

TASK_ROWS = 250_000

# Expected number of sampled rows per `TASK_ROWS` input rows.
_SAMPLE_ROWS_PER_TASK = 200


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns by value. `rows` is scanned several times."""
    reduced_rows, n_partitions = reduce_duplicate_skew(rows)
    quoted_columns = ["`{}`".format(name.replace("`", "``")) for name in rows.columns]
    return reduced_rows.repartition(n_partitions, *quoted_columns).distinct()


def reduce_duplicate_skew(rows: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate only the rows frequent enough to cause skew.

    Returns the remaining rows and the number of partitions they need. Both are based on a sample,
    which never affects the set of distinct rows.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / TASK_ROWS)
    row_hash = xxhash64("*")
    sample_counts = count_by(
        rows.sample(fraction, seed=0).select(row_hash.alias("row")), "row"
    )
    is_frequent = col("n") > fraction * TASK_ROWS
    skewed_hashes, n_unskewed = sample_counts.agg(
        collect_list(when(is_frequent, col("row"))),
        zeroifnull(F.sum(when(~is_frequent, col("n")))),
    ).first()
    if skewed_hashes:
        is_skewed = row_hash.isin(skewed_hashes)
        rows = rows.filter(~is_skewed).union(rows.filter(is_skewed).distinct())
    n_partitions = math.ceil(n_unskewed / fraction / TASK_ROWS)
    return rows, max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism)
