"""Top-N selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lit,
    struct,
    zeroifnull,
)

from blotter.operators.joins import join_null_safe
from blotter.operators.ordered import OrderedGroups
from blotter.operators.totals import count_by


def top_n_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Spark keeps only `n` rows per group in each task before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def top(
    df: DataFrame, order: Sequence[Column | str], n: int, name: str = "rank"
) -> DataFrame:
    """Return the top `n` rows overall, numbered from 1. Only those rows are sorted and numbered."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(name, row_number)


def top_and_bottom_n(df: DataFrame, measure: str, tie_break: str, n: int) -> DataFrame:
    """Return the top and bottom `n` rows by non-null `measure`, with `side` and `rank` columns."""
    non_null_df = df.filter(col(measure).isNotNull())
    top_df, bottom_df = (
        top(non_null_df, [direction(measure), asc_nulls_last(tie_break)], n).select(
            lit(side).alias("side"), "rank", *df.columns
        )
        for side, direction in (("top", desc), ("bottom", asc))
    )
    return top_df.union(bottom_df)


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add `struct<n_below, n_equal>`, counting the group's rows with a lower and an equal value.

    Any kind of rank can be derived from these counts. The struct is null where the value is null.
    Supports groups of any size; `df` is read twice.
    """
    with_value_df = df.withColumn("ranked_value", value)
    value_counts = count_by(
        with_value_df.dropna(subset="ranked_value"),
        *keys,
        "ranked_value",
        name="n_equal",
    )
    groups = OrderedGroups(value_counts, keys, ["ranked_value"])
    rank_counts = groups.before(groups.rows, n_below=(F.sum, "n_equal")).select(
        *keys,
        "ranked_value",
        struct(zeroifnull("n_below").alias("n_below"), "n_equal").alias(name),
    )
    return join_null_safe(
        with_value_df, rank_counts, [*keys, "ranked_value"], "left"
    ).drop("ranked_value")
