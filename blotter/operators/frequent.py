"""Approximate heavy hitters, computed in a single pass with bounded memory."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from blotter.workspace import materialize_measured


def find_heavy_hitters(df: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Return rows whose share is at least `min_share`, with `approx_n` and the exact `n_total`.

    Each task keeps a Misra-Gries summary of `1 / max_error` counters, and only the summaries are
    shuffled. Counts are never overestimated, and are underestimated by at most `max_error` of the
    total row count. The result therefore includes every row that reaches `min_share` and none
    below `min_share - max_error`. The input must not contain nulls.
    """
    if not 0 < max_error < min_share:
        raise ValueError(
            "The error must be positive and below the share that is looked for."
        )
    keys = df.columns
    n_counters = math.ceil(1 / max_error)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, n_seen = None, 0
        for batch in batches:
            n_seen += len(batch)
            counts = pd.concat([counters, batch.assign(approx_n=1)])
            counts = counts.groupby(keys, as_index=False, sort=False).sum()
            counters = counts.nlargest(n_counters + 1, "approx_n")
            if len(counters) > n_counters:
                counters["approx_n"] -= counters["approx_n"].iloc[-1]
        if n_seen:
            yield counters.assign(n_seen=[n_seen] + [0] * (len(counters) - 1))

    schema = StructType([*df.schema]).add("approx_n", "long").add("n_seen", "long")
    summaries, metrics = materialize_measured(
        df.mapInPandas(summarize_partition, schema), n=zeroifnull(F.sum("n_seen"))
    )
    merged = summaries.groupBy(*keys).agg(F.sum("approx_n").alias("approx_n"))
    heavy_hitters = merged.where(
        col("approx_n") >= (min_share - max_error) * metrics["n"]
    )
    return heavy_hitters.withColumn("n_total", lit(metrics["n"]).cast("bigint"))
