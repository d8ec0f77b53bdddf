"""Equi-join helpers.

Most jobs join without hints. Spark then broadcasts a side only if its size is below
`spark.sql.autoBroadcastJoinThreshold`. Otherwise it shuffles both sides and relies on adaptive
query execution (AQE) to split skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
MAX_BROADCAST_BYTES = 64 * 2**20


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether `n_bytes` is small enough to broadcast to every executor."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if `n_bytes` is within the limit, and a sort-merge join otherwise."""
    return broadcast(rows) if is_broadcastable(n_bytes) else rows.hint("merge")


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | list[str],
    strategy: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join using one of `JOIN_STRATEGIES`, or let Spark choose if `strategy` is None.

    The strategy does not affect the result. `broadcast` measures the right side first and falls
    back to a sort-merge join if it is too large.
    """
    if strategy == "broadcast":
        n_bytes = right.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        right = broadcast_if_small(right, n_bytes or 0)
    elif strategy in JOIN_STRATEGIES:
        right = right.hint(strategy)
    elif strategy is not None:
        raise ValueError(
            f"Unknown join strategy {strategy!r}; choose from {JOIN_STRATEGIES}."
        )
    return left.join(right, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from the left side.

    Both sides are reshuffled even if one was just grouped by the keys. This lets AQE split skewed
    keys, so also use this function to join rows to their own group aggregates.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def self_join_on_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join on `keys`, prefixing the right side's non-key columns with `other_`.

    Both sides reuse one shuffle, provided downstream steps select and filter their columns in the
    same way.
    """
    other_cols = [
        col(f"other.{name}").alias(f"other_{name}") for name in rows.drop(*keys).columns
    ]
    joined = rows.alias("own").join(rows.hint("merge").alias("other"), list(keys))
    return joined.select(*(f"own.{name}" for name in rows.columns), *other_cols)
