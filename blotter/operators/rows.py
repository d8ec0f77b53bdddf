"""Row-level transformations: projection, labelling and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

ROW_KEY = ("row_key_1", "row_key_2")


def project_once(rows: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
    """Select the `kept` and `computed` columns, evaluating each expression once per row.

    After a plain `select`, Catalyst inlines an expression into every downstream filter on it, so a
    date or coordinate is re-parsed for each predicate. A single-row generator blocks this predicate
    pushdown. Filters on `kept` columns are still pushed down to the scan.
    """
    projected_df = rows.select(
        *kept, *(expr.alias(name) for name, expr in computed.items())
    )
    return (
        projected_df.select(*kept, inline(array(struct(*computed))))
        if computed
        else projected_df
    )


def with_row_key(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add `ROW_KEY`, a null-safe 128-bit hash of the given columns (all by default).

    The probability of any collision among a trillion distinct rows is about 1e-15. The hash is not
    cryptographic, so this does not hold for adversarial input.
    """
    quoted_cols = [
        "`{}`".format(name.replace("`", "``")) for name in columns or rows.columns
    ]
    # Spark's hash skips nulls, so include a null flag for each column.
    hash_args = ", ".join([*quoted_cols, *(f"isnull({name})" for name in quoted_cols)])
    hash_cols = {
        name: F.expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(ROW_KEY)
    }
    return rows.withColumns(hash_cols)


def project_distinct(rows: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
    """Deduplicate on all input columns and project the result with `project_once`.

    Rows that differ only in unselected columns are preserved, but only the row key and the
    projected columns are shuffled.
    """
    return (
        project_once(with_row_key(rows), *ROW_KEY, *kept, **computed)
        .distinct()
        .drop(*ROW_KEY)
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`, then by the other columns, with nulls lowest.

    Uses an aggregate, so skewed keys are partially aggregated before the shuffle.
    """
    remaining_cols = [name for name in rows.columns if name not in (*keys, *order)]
    max_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *remaining_cols)).alias("greatest")
    )
    return flatten(max_df, "greatest").select(*rows.columns)


def classify(rows: DataFrame, rule: Column | str, label: str) -> DataFrame:
    """Add a column named `label` with the result of `rule`, a Column or SQL expression."""
    if label.lower() in (name.lower() for name in rows.columns):
        raise ValueError(
            f"The label {label!r} would replace a column of the same name."
        )
    return rows.withColumn(label, F.expr(rule) if isinstance(rule, str) else rule)


def flatten(rows: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    return rows.select(
        *(f"{name}.*" if name == struct_col else name for name in rows.columns)
    )


def prefix_columns(rows: DataFrame, prefix: str, but: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in `but`, to disambiguate a self-join."""
    return rows.toDF(*(name if name in but else prefix + name for name in rows.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
