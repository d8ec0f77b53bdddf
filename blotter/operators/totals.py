"""Counts and aggregations by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.operators.joins import join_null_safe


def count_by(rows: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def sum_counts(counts: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Roll up counts to coarser keys by summing the `n` column."""
    return counts.groupBy(*keys).agg(F.sum("n").alias(name))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    Unlike a window function, this never moves an entire group into one task. It reads `rows`
    twice, so materialize the input first if it is expensive to compute.
    """
    totals_df = rows.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return join_null_safe(rows, totals_df, keys)
