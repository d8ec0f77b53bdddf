"""Order linked edges into paths and rings of any length (distributed list ranking).

The edges are partitioned into tiles of bounded size. Each tile orders its links by pointer doubling
and contracts every subpath to a single link. Those links are the input to the next pass, so no task
has to hold the whole of a long ring.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.planar import EDGE_COLUMNS
from blotter.workspace import materialize_with_count, materialize_measured, release

MAX_TILE_LINKS = 250_000
# Sentinel `next` value for the last edge of a path. Real ids are never negative.
NO_LINK = -1

_ORDERED_SCHEMA = """id bigint, chain bigint, position bigint, ends_path boolean, next bigint,
    length bigint, region bigint, x1 double, y1 double, x2 double, y2 double"""


def order_chains(edges: DataFrame) -> DataFrame:
    """Return `id, chain, position` for edges with an `id`, a `next` id and a numeric `region`.

    `chain` is the id of the chain's first edge, and positions are zero-based. A ring that fits in
    one tile starts at its smallest vertex. Regions and coordinates only serve to co-locate linked
    edges.
    """
    links, n_links = materialize_with_count(
        edges.select(
            "id", "next", lit(1).cast("bigint").alias("length"), "region", *EDGE_COLUMNS
        )
    )
    pass_results, n_open = [], 1
    while n_open:
        ordered, metrics = materialize_measured(
            _partition_by_tile(links, n_links, seed=len(pass_results)).mapInPandas(
                _order_tile, _ORDERED_SCHEMA
            ),
            n_links=count_if("ends_path"),
            n_open=count_if(col("ends_path") & (col("next") != NO_LINK)),
        )
        release(links)
        pass_results.append(ordered.select("id", "chain", "position"))
        links = (
            ordered.where("ends_path")
            .withColumn("id", col("chain"))
            .select(links.columns)
        )
        n_links = metrics["n_links"]
        n_open = metrics["n_open"]

    positions = pass_results.pop()
    for local_positions in reversed(pass_results):
        positions = local_positions.join(
            positions.toDF("chain", "whole", "start"), "chain", "left"
        ).select(
            "id",
            coalesce("whole", "chain").alias("chain"),
            (col("position") + zeroifnull("start")).alias("position"),
        )
    return positions


def _partition_by_tile(links: DataFrame, n_links: int, seed: int) -> DataFrame:
    """Range-partition the links, with one partition per tile.

    Each link is keyed by whichever of its two endpoints has the smaller hash. About a third of the
    endpoints then receive both of their links, so every pass makes progress even if linked edges
    are far apart.
    """
    tail, head = (
        struct(col(x_col).alias("x"), col(id_col).alias("link"))
        for x_col, id_col in (("x1", "id"), ("x2", "next"))
    )
    use_head = xxhash64(lit(seed), "next") < xxhash64(lit(seed), "id")
    partition_key = when(use_head & (col("next") != NO_LINK), head).otherwise(tail)
    return links.repartitionByRange(
        max(1, math.ceil(n_links / MAX_TILE_LINKS)), "region", partition_key
    )


def _order_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        yield order_links(
            pd.concat(frames).sort_values([*EDGE_COLUMNS, "id"], ignore_index=True)
        )


def order_links(links: pd.DataFrame) -> pd.DataFrame:
    """Compute each link's chain and position.

    The last link of a path also represents the whole path contracted to a single link.
    """
    ids = links["id"].to_numpy()
    lengths = links["length"].to_numpy()
    row_idx = np.arange(len(links))
    next_idx = pd.Index(ids).get_indexer(links["next"])
    prev_idx = row_idx.copy()
    prev_idx[next_idx[next_idx >= 0]] = row_idx[next_idx >= 0]
    doubling_steps = range(len(links).bit_length())

    # A ring has no first link, so break the cycle at the link with the smallest index.
    min_idx, ancestor_idx = row_idx, prev_idx
    for _ in doubling_steps:
        min_idx = np.minimum(min_idx, min_idx[ancestor_idx])
        ancestor_idx = ancestor_idx[ancestor_idx]
    first_idx = np.where(
        (prev_idx[ancestor_idx] != ancestor_idx) & (min_idx == row_idx),
        row_idx,
        prev_idx,
    )

    position = np.where(first_idx == row_idx, 0, lengths[first_idx])
    for _ in doubling_steps:
        position, first_idx = position + position[first_idx], first_idx[first_idx]
    start_coords = {axis: links[axis].to_numpy()[first_idx] for axis in ("x1", "y1")}
    return links.assign(
        chain=ids[first_idx],
        position=position,
        ends_path=next_idx < 0,
        length=position + lengths,
        **start_coords,
    )
