"""Simplify region boundaries without introducing gaps or overlaps between neighbours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from blotter.functions.planar import EDGE_COLUMNS
from blotter.operators.chains import NO_LINK, order_chains
from blotter.operators.containment import index_boundaries
from blotter.operators.edges import (
    explode_edges,
    reverse_edges_where,
    normalize_edge_direction,
)
from blotter.workspace import materialize, release, scratch_tables

# Borders are simplified in runs of at most this many edges to bound the row size.
MAX_RUN_EDGES = 2048


def simplify_outlines(outlines: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Replace multi-edge boundary segments with chords that stay within `tolerance` of them.

    A shared border is simplified once with the Douglas-Peucker algorithm and reused by both
    regions. Junction vertices are preserved. A chord is rejected if any other vertex lies between
    it and the original segment, so no edges cross and no island ends up on the other side.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")

    @arrow_udf("array<array<array<double>>>")
    def split_runs_udf(runs: pa.Array) -> pa.Array:
        return _split_into_segments(runs, tolerance)

    with scratch_tables() as temp_tables:
        owners = sort_array(collect_set(struct(key))).alias("owners")
        edges = outlines.groupBy(*EDGE_COLUMNS).agg(owners)
        edges = materialize(edges.withColumn("edge_no", monotonically_increasing_id()))
        paths = _runs(edges).select(
            "owners", explode(split_runs_udf("run")).alias("path")
        )
    segments = materialize(paths.withColumn("stretch", monotonically_increasing_id()))
    vertices = materialize(
        edges.select(stack(lit(2), *EDGE_COLUMNS).alias("lon", "lat")).distinct()
    )
    release(*temp_tables)

    chord = array(element_at("path", 1), element_at("path", -1))
    simplified_path = when(col("blocked"), col("path")).otherwise(chord)
    flagged_df = segments.join(
        _flag_blocked_segments(segments, vertices), "stretch", "left"
    )
    return normalize_edge_direction(
        explode_edges(
            flagged_df.select(inline("owners"), simplified_path.alias("ring")), [key]
        )
    )


def _runs(edges: DataFrame) -> DataFrame:
    """Return `owners, run`: the border vertices between junctions, in runs of bounded length.

    Edges are undirected, so each border is traversed in both directions and only one is kept.
    """
    duplicated_edges = edges.withColumn("way", explode(lit([0, 1])))
    directed_edges = reverse_edges_where(duplicated_edges, col("way") == 1)
    directed_edges = directed_edges.withColumn("id", 2 * col("edge_no") + col("way"))
    # At a vertex with exactly two incoming edges, each edge's successor is the other's reverse.
    incoming_window = Window.partitionBy("x2", "y2")
    successor_id = (
        bit_xor("id").over(incoming_window).bitwiseXOR(col("id")).bitwiseXOR(1)
    )
    next_id = when(count("*").over(incoming_window) == 2, successor_id).otherwise(
        NO_LINK
    )
    chain_positions = order_chains(
        directed_edges.withColumns({"next": next_id, "region": xxhash64("owners")})
    )

    edge_struct = struct("chain", "position", "owners", *EDGE_COLUMNS)
    deduplicated_edges = (
        directed_edges.join(chain_positions, "id")
        .groupBy("edge_no")
        .agg(F.min(edge_struct).alias("step"))
    )
    tail = array("x1", "y1").alias("tail")
    head = array("x2", "y2").alias("head")
    endpoints = struct("position", tail, head)
    runs = (
        deduplicated_edges.select("step.*")
        .groupBy("owners", "chain", floor(col("position") / MAX_RUN_EDGES))
        .agg(sort_array(collect_list(endpoints)).alias("steps"))
    )
    return runs.select(
        "owners", concat(F.slice("steps.tail", 1, 1), "steps.head").alias("run")
    )


def _flag_blocked_segments(segments: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return `stretch, blocked`, flagging segments that enclose another vertex with their chord."""
    rings = segments.filter(size("path") > 2).select(
        "stretch",
        size("path").alias("n_own"),
        concat("path", F.slice("path", 1, 1)).alias("ring"),
    )
    keys = ["stretch", "n_own"]
    index = index_boundaries(normalize_edge_direction(explode_edges(rings, keys)), keys)
    contained_vertices = index.join(vertices, include_boundary=True).groupBy("stretch")
    return contained_vertices.agg((count("*") > F.max("n_own")).alias("blocked"))


def _split_into_segments(runs: pa.Array, tolerance: float) -> pa.Array:
    """Split runs with vectorized Douglas-Peucker until every segment is within `tolerance`.

    Every run is split at least once and every closed loop twice, so no ring collapses to a line.
    """
    vertices = runs.flatten()
    points = vertices.flatten().to_numpy().reshape(-1, 2)
    run_offsets = runs.offsets.to_numpy() - runs.offsets[0].as_py()
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    required_splits = 1 + (points[first] == points[last]).all(axis=1)
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        required_splits = required_splits[has_interior]
        farthest_indices, distances = _find_farthest_vertices(points, first, last)
        should_split = (required_splits > 0) | (distances > tolerance)
        split_indices = farthest_indices[should_split]
        keep_mask[split_indices] = True
        first = np.append(first[should_split], split_indices)
        last = np.append(split_indices, last[should_split])
        required_splits = np.tile(required_splits[should_split] - 1, 2)

    kept_indices = np.flatnonzero(keep_mask)
    first = np.setdiff1d(kept_indices, run_offsets[1:] - 1)
    last = np.setdiff1d(kept_indices, run_offsets[:-1])
    vertex_indices, _, segment_offsets = _expand_ranges(first, last)
    paths = pa.ListArray.from_arrays(
        segment_offsets.astype(np.int32), vertices.take(vertex_indices)
    )
    return pa.ListArray.from_arrays(
        first.searchsorted(run_offsets).astype(np.int32), paths
    )


def _find_farthest_vertices(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior vertex farthest from each segment's chord."""
    interior_indices, segment_ids, offsets = _expand_ranges(first + 1, last - 1)
    displacement = points[interior_indices] - points[first[segment_ids]]
    chord = (points[last] - points[first])[segment_ids]
    chord_length_sq = (chord * chord).sum(axis=1)
    projection = np.clip(
        (displacement * chord).sum(axis=1)
        / np.where(chord_length_sq > 0, chord_length_sq, 1),
        0,
        1,
    )
    distances = np.linalg.norm(displacement - projection[:, None] * chord, axis=1)
    farthest = np.lexsort((-distances, segment_ids))[offsets[:-1]]
    return interior_indices[farthest], distances[farthest]


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand inclusive ranges into concatenated values, each value's range ID and range offsets."""
    offsets = np.append(0, np.cumsum(last - first + 1))
    range_ids = np.repeat(np.arange(len(first)), np.diff(offsets))
    return (
        np.arange(offsets[-1]) - offsets[range_ids] + first[range_ids],
        range_ids,
        offsets,
    )
