"""Build valid MultiPolygons from boundary edges, for tools that need rings rather than edges."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.planar import EDGE_COLUMNS, parse_shape, signed_area
from blotter.operators import chains
from blotter.operators.chains import order_chains, order_links
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import (
    explode_edges,
    explode_rings,
    cancel_opposite_edges,
    extract_oriented_edges,
    reverse_edges_where,
    normalize_edge_direction,
)
from blotter.operators.totals import count_by
from blotter.workspace import materialize, materialize_measured, release, scratch_tables

# Target number of edges per task for boundaries that fit in one tile and are traced locally.
MAX_EDGES_PER_TASK = 100_000


def merge_polygons(shapes: DataFrame, key: str) -> DataFrame:
    """Return the union of the geometries (`geom`) for each non-null key as `shape`.

    The geometries must meet the preconditions of `dissolve`. Shared interior edges cancel out in a
    shuffle.
    """
    distinct_shapes = shapes.select(key, "geom").dropna().distinct()
    edges = cancel_opposite_edges(
        extract_oriented_edges(
            explode_rings(distinct_shapes, [key], parse_shape("geom")), [key]
        )
    )
    boundary = materialize(reverse_edges_where(edges, ~col("on_left")))
    polygons = trace_polygons(boundary, key)
    release(boundary)
    return polygons


def trace_polygons(boundary: DataFrame, key: str) -> DataFrame:
    """Return the `shape` to the left of each key's boundary edges. Keys must not be null.

    Each connected component of the interior becomes one polygon. Its exterior ring comes first and
    runs counter-clockwise, holes run clockwise, and no ring touches itself. A boundary that fits in
    one tile is traced after a single shuffle. A larger one is ordered tile by tile and is collected
    only to build the output row. `boundary` is read several times.
    """
    edges = boundary.select(key, *EDGE_COLUMNS)
    is_large = col("n") > chains.MAX_TILE_LINKS
    with scratch_tables() as temp_tables:
        edge_counts, metrics = materialize_measured(
            count_by(edges, key),
            n_long=count_if(is_large),
            n_other_edges=zeroifnull(F.sum(when(~is_large, col("n")))),
        )
        large_keys = broadcast(edge_counts.where(is_large).select(key))
        rings = _build_rings_local(
            edges.join(large_keys, key, "left_anti"), key, metrics["n_other_edges"]
        )
        if metrics["n_long"]:
            rings = rings.union(
                _build_rings_distributed(edges.join(large_keys, key, "left_semi"), key)
            )
    ring_cols = {
        "chain": monotonically_increasing_id(),
        "area": signed_area(col("ring")),
    }
    rings = materialize(rings.withColumns(ring_cols))
    release(*temp_tables)

    sorted_rings = sort_array(collect_list(struct(col("area") < 0, "ring")))["ring"]
    polygons = (
        rings.join(_assign_holes_to_shells(rings, key), "chain", "left")
        # Repartition by key so that both aggregations share one shuffle.
        .repartition(key)
        .groupBy(key, coalesce("shell", "chain"))
        .agg(sorted_rings.alias("polygon"))
    )
    return polygons.groupBy(key).agg(sort_array(collect_list("polygon")).alias("shape"))


def _build_rings_local(edges: DataFrame, key: str, n_edges: int) -> DataFrame:
    """Return each closed `ring` with its key, for boundaries that each fit in a single task."""

    def trace_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield _trace_rings(pa.Table.from_batches(batch_list), key)

    output_template = edges.select(
        key, lit(None).cast("array<array<double>>").alias("ring")
    )
    n_tasks = max(1, math.ceil(n_edges / MAX_EDGES_PER_TASK))
    return edges.repartition(n_tasks, key).mapInArrow(
        trace_partition, output_template.schema
    )


def _trace_rings(edges: pa.Table, key: str) -> pa.RecordBatch:
    """Trace the rings in one partition, starting each at its lexicographically smallest vertex."""
    edges = edges.sort_by([(name, "ascending") for name in (key, *EDGE_COLUMNS)])
    links = (
        edges.select(list(EDGE_COLUMNS))
        .to_pandas()
        .assign(id=np.arange(len(edges)), length=1)
    )
    keys = edges[key].combine_chunks()
    outlines = _chain_edges_local(
        links, keys.dictionary_encode().indices.to_numpy(), inside=True
    )
    ring_edges = _chain_edges_local(links, outlines["chain"].to_numpy(), inside=False)

    order = np.lexsort((ring_edges["position"], ring_edges["chain"]))
    first_edge_ids, lengths = np.unique(ring_edges["chain"], return_counts=True)
    closed_ring_indices = np.insert(order, np.cumsum(lengths), first_edge_ids)
    vertices = pa.FixedSizeListArray.from_arrays(
        links[["x1", "y1"]].to_numpy()[closed_ring_indices].ravel(), 2
    )
    offsets = pa.array(np.append(0, np.cumsum(lengths + 1)), pa.int32())
    rings = pa.ListArray.from_arrays(offsets, vertices.cast(pa.list_(pa.float64())))
    return pa.record_batch({key: keys.take(first_edge_ids), "ring": rings})


def _chain_edges_local(
    links: pd.DataFrame, group_ids: np.ndarray, inside: bool
) -> pd.DataFrame:
    """Chain edges like `_chain_edges_distributed`, but in memory. Link IDs must be row indices."""
    x1, y1, x2, y2 = (links[name].to_numpy() for name in EDGE_COLUMNS)
    # Each edge appears once per endpoint: all incoming edges first, then all outgoing edges.
    vertex = np.array([np.append(y2, y1), np.append(x2, x1), np.tile(group_ids, 2)])
    angle = np.arctan2(np.append(y1 - y2, y2 - y1), np.append(x1 - x2, x2 - x1))
    order = np.lexsort((-angle if inside else angle, *vertex))
    vertex_starts = np.flatnonzero(
        np.append(True, np.diff(vertex[:, order]).any(axis=0))
    )
    successors = np.empty_like(order)
    successors[order] = np.roll(order, -1)
    successors[order[np.roll(vertex_starts, -1) - 1]] = order[vertex_starts]
    return order_links(links.assign(next=successors[: len(links)] % len(links)))


def _build_rings_distributed(edges: DataFrame, key: str) -> DataFrame:
    """Return each closed `ring` with its key, for boundaries of any size."""
    edges = materialize(edges.withColumn("id", monotonically_increasing_id()))
    # Traversing along the interior separates components that touch at a point. Traversing along
    # the exterior then separates the rings of each component.
    outlines = materialize(
        edges.join(_chain_edges_distributed(edges, key, key, inside=True), "id")
    )
    ring_edges = edges.join(
        _chain_edges_distributed(outlines, key, "chain", inside=False), "id"
    )
    vertices = sort_array(
        collect_list(struct("position", array("x1", "y1").alias("at")))
    )
    rings = ring_edges.groupBy(key, "chain").agg(vertices["at"].alias("ring"))
    return rings.select(key, concat("ring", F.slice("ring", 1, 1)).alias("ring"))


def _chain_edges_distributed(
    edges: DataFrame, key: str, group_col: str, inside: bool
) -> DataFrame:
    """Link each edge to its successor at its end vertex and return `id, chain, position`.

    Among edges with the same `group_col` value, the successor is the next one clockwise when
    traversing along the interior (`inside`), and the next one counter-clockwise otherwise.
    """
    incident_edges = edges.withColumn("arrives", explode(lit([True, False])))
    is_incoming, (x1, y1, x2, y2) = col("arrives"), map(col, EDGE_COLUMNS)
    vertex = when(is_incoming, array(x2, y2)).otherwise(array(x1, y1))
    angle = when(is_incoming, atan2(y1 - y2, x1 - x2)).otherwise(
        atan2(y2 - y1, x2 - x1)
    )
    vertex_window = Window.partitionBy(group_col, vertex).orderBy(
        -angle if inside else angle
    )
    successor_id = coalesce(
        lead("id").over(vertex_window), first("id").over(vertex_window)
    )
    linked = incident_edges.withColumns({"next": successor_id, "region": xxhash64(key)})
    return order_chains(linked.where(is_incoming))


def _assign_holes_to_shells(rings: DataFrame, key: str) -> DataFrame:
    """Map each hole (`chain`) to the smallest enclosing exterior ring (`shell`) with its key."""

    def first_edge_midpoint(axis: int) -> Column:
        return (col("ring")[0][axis] + col("ring")[1][axis]) / 2

    holes = rings.where(col("area") < 0).select(
        col(key).alias("hole_key"),
        "chain",
        first_edge_midpoint(0).alias("lon"),
        first_edge_midpoint(1).alias("lat"),
    )
    shells = rings.where(col("area") > 0).withColumnRenamed("chain", "shell")
    shells = shells.join(
        holes.select("hole_key"), col(key) == col("hole_key"), "left_semi"
    )
    shell_cols = [key, "shell", "area"]
    index = index_boundaries(
        normalize_edge_direction(explode_edges(shells, shell_cols)), shell_cols
    )
    enclosing_shells = index.join(holes).where(col(key) == col("hole_key"))
    return enclosing_shells.groupBy("chain").agg(min_by("shell", "area").alias("shell"))
