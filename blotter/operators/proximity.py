"""Spatial proximity joins on geographic points.

Points must have `lon` and `lat` within the valid ranges. Aggregate rows with the same coordinates
before joining, so cost depends on the density of distinct locations, not the row count at each.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    datediff,
    explode,
    floor,
    hypot,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    stack,
    struct,
    unix_date,
    when,
    xxhash64,
)

from blotter.functions.sphere import METRES_PER_DEGREE, SphereGrid, distance_m
from blotter.operators.joins import self_join_on_keys
from blotter.operators.rows import union_by_name, prefix_columns
from blotter.workspace import materialize, materialize_measured

# Size of grid cells and time slots, as a multiple of the search distance. Larger values replicate
# each point less but produce more candidate pairs.
CELL_SPAN = 3
# Maximum number of point-by-point comparisons for a bounding box. Above this, it is subdivided.
MAX_COMPARISONS = 256

_OTHER_PREFIX = "other_"


def pair_distance_m() -> Column:
    """Return the distance in metres between the two points of a `join_nearby` row."""
    return distance_m("lon", "lat", "other_lon", "other_lat")


def join_nearby(
    points: DataFrame,
    others: DataFrame,
    metres: float,
    *,
    keys: Sequence[str] = (),
    days: tuple[int, int] | None = None,
    margin: Column | None = None,
) -> DataFrame:
    """Join each point to the `others` within `metres`, prefixing their columns with `other_`.

    Pairs must also match on `keys`. With `days = (min_days, max_days)`, both sides need a `day`
    column and `other_day - day` must be in that range. `margin` extends the search radius per
    point, in metres.
    """
    grid = SphereGrid(CELL_SPAN * metres)
    lon, lat = col("lon"), col("lat")
    search_radius = lit(float(metres)) if margin is None else margin + metres
    grid_row = col("grid_row")
    probe_df = (
        points.withColumn("grid_row", explode(grid.rows_within(lat, search_radius)))
        .withColumn(
            "grid_column",
            explode(grid.columns_within(grid_row, lon, lat, search_radius)),
        )
        .select(
            *points.columns,
            grid.cell_at(grid_row, col("grid_column")).alias("grid_cell"),
        )
    )
    indexed_df = others.withColumn("grid_cell", grid.cell_of(lon, lat))
    join_keys = [*keys, "grid_cell"]
    # Evaluate cheap predicates first to reject most candidates before the trigonometry.
    is_candidate = (
        F.abs(col("other_lat") - lat) * METRES_PER_DEGREE <= search_radius + 1
    )

    if days is not None:
        min_days, max_days = days
        slot_days = CELL_SPAN * max(abs(min_days), abs(max_days), 1)
        first_slot, own_slot, last_slot = (
            floor((unix_date("day") + d) / slot_days) for d in (min_days, 0, max_days)
        )
        probe_df = probe_df.withColumn(
            "time_slot", explode(sequence(first_slot, last_slot))
        )
        indexed_df = indexed_df.withColumn("time_slot", own_slot)
        join_keys.append("time_slot")
        is_candidate = (
            datediff("other_day", "day").between(min_days, max_days) & is_candidate
        )

    # A single hashed join key lets Spark use radix sort. `keys` are compared with range predicates
    # to keep them out of the sort key; distance and day are checked exactly anyway.
    bucket = xxhash64(*join_keys).alias("bucket")
    key_conditions = [
        col(key).between(col(_OTHER_PREFIX + key), col(_OTHER_PREFIX + key))
        for key in keys
    ]
    indexed_df = prefix_columns(
        indexed_df.select(*others.columns, bucket), _OTHER_PREFIX
    ).hint("merge")
    pairs = probe_df.select(*points.columns, bucket).join(
        indexed_df,
        [
            col("bucket") == col("other_bucket"),
            is_candidate,
            *key_conditions,
            pair_distance_m() <= search_radius,
        ],
    )
    return pairs.drop("bucket", "other_bucket", *(_OTHER_PREFIX + key for key in keys))


def clique_cell(metres: float) -> Column:
    """Return a point's grid cell, sized so all points in a cell are within `metres` of each other."""
    return SphereGrid(metres / 1.5).cell_of(col("lon"), col("lat"))


def sum_nearby_counts(
    locations: DataFrame,
    metres: float,
    *,
    keys: Sequence[str] = (),
    days: tuple[int, int] | None = None,
) -> DataFrame:
    """Sum `n` over each location's neighbours, as defined by `join_nearby`, into `n_near`.

    Locations with no neighbours are omitted. Dense bounding boxes avoid point-by-point comparison:
    a box entirely within the search radius contributes its total, and is subdivided only for
    locations whose search circle partially overlaps it.

    `locations` must be deduplicated and is read several times.
    """
    boxes = _Boxes.cover(locations, metres, [*keys, *([] if days is None else ["day"])])
    dense_boxes, metrics = materialize_measured(
        boxes.summaries(n=F.sum("n")).filter(col("size") > MAX_COMPARISONS),
        radius=F.max("radius"),
    )
    join_neighbours = partial(
        join_nearby, locations, metres=metres, keys=keys, days=days
    )
    if metrics["radius"] is None:
        match_dfs = [join_neighbours(locations)]
    else:
        sparse_points = boxes.members.join(dense_boxes, "box", "left_anti").select(
            *locations.columns
        )
        pairs = join_neighbours(dense_boxes, margin=lit(metrics["radius"]))
        match_dfs = [
            join_neighbours(sparse_points),
            *_resolve_nearby_weights(pairs, boxes, locations.columns),
        ]
    weights = union_by_name(
        df.select(*locations.columns, "other_n") for df in match_dfs
    )
    return weights.groupBy(*locations.columns).agg(F.sum("other_n").alias("n_near"))


def build_spanning_links(
    points: DataFrame,
    metres: float,
    *,
    keys: Sequence[str] = (),
    days: int | None = None,
) -> DataFrame:
    """Build links `a, b` between `node` values that preserve the proximity graph's components.

    Points are neighbours if they are at most `metres` and `days` apart and match on `keys`. The
    link count is linear in the number of points regardless of density: points in the same clique
    cell and day form a box that needs no comparisons, and two boxes need only one link. Their
    bounds usually determine whether they are connected. Otherwise, small boxes are compared point
    by point and dense boxes are subdivided first.

    `points` is read several times.
    """
    boxes = _Boxes.cover(points, metres, [*keys, *([] if days is None else ["day"])])
    box_summaries = materialize(boxes.summaries(a=F.min("node")))
    pairs = _candidate_box_pairs(box_summaries, metres, keys, days)
    pairs = pairs.withColumnRenamed("other_a", "b").filter(col("a") != col("b"))

    slack = col("radius") + col("other_radius")
    is_small = col("size").cast("double") * col("other_size") <= MAX_COMPARISONS
    classify_pairs = partial(
        _classify_pairs_by_distance,
        kept=["a", "b", "box"],
        metres=metres,
        slack=slack,
        is_small=is_small,
    )
    near_pairs, small_pairs, dense_pairs = classify_pairs(pairs)

    # Most boxes hold a single point and are in no unresolved pair, so they can be skipped below.
    endpoints = stack(lit(2), "box", "a", "other_box", "b").alias("box", "a")
    unresolved_dfs = [
        df.select(endpoints) for df in (small_pairs, dense_pairs) if df is not None
    ]
    boxes_to_expand = union_by_name(
        [box_summaries.filter(col("size") > 1).select("box", "a"), *unresolved_dfs]
    )
    members = boxes.members.select("box", "node", "lon", "lat")
    members = materialize(members.join(boxes_to_expand.distinct(), "box"))
    boxes = replace(boxes, members=members)
    links = [members.select("a", col("node").alias("b"))]
    while True:
        links.append(near_pairs.select("a", "b"))
        if small_pairs is not None:
            coords = boxes.members.select("box", "lon", "lat")
            point_pairs = small_pairs.join(coords, "box").join(
                prefix_columns(coords, _OTHER_PREFIX), "other_box"
            )
            links.append(
                point_pairs.filter(pair_distance_m() <= metres)
                .select("a", "b")
                .distinct()
            )
        if dense_pairs is None:
            return union_by_name(links)
        boxes = boxes.cut()
        child_boxes = materialize(boxes.summaries())
        near_pairs, small_pairs, dense_pairs = classify_pairs(
            dense_pairs.join(near_pairs, ["a", "b"], "left_anti")
            .withColumnsRenamed({"box": "parent", "other_box": "other_parent"})
            .join(child_boxes, "parent")
            .join(prefix_columns(child_boxes, _OTHER_PREFIX), "other_parent")
        )


def _candidate_box_pairs(
    box_summaries: DataFrame, metres: float, keys: Sequence[str], days: int | None
) -> DataFrame:
    """Return a superset of the box pairs that contain neighbouring points, possibly with duplicates.

    Each box is buffered by half the distance, so neighbouring boxes share a grid cell. This needs
    less than half the replication of buffering one side by the full distance.
    """
    grid = SphereGrid(CELL_SPAN * metres)
    grid_row = col("grid_row")
    lon = col("lon")
    lat = col("lat")
    search_radius = col("radius") + metres / 2
    flattened_df = box_summaries.select("box.*", "lon", "lat", "radius", "size", "a")
    exploded_df = flattened_df.withColumn(
        "grid_row", explode(grid.rows_within(lat, search_radius))
    )
    exploded_df = exploded_df.withColumn(
        "grid_column", explode(grid.columns_within(grid_row, lon, lat, search_radius))
    )
    join_keys = [*keys, grid.cell_at(grid_row, col("grid_column"))]
    lat_distance_m = F.abs(col("other_lat") - lat) * METRES_PER_DEGREE
    is_candidate = lat_distance_m <= metres + col("radius") + col("other_radius") + 1

    if days is not None:
        slot_days = CELL_SPAN * max(days, 1)
        own_slot, last_slot = (
            floor((unix_date("day") + d) / slot_days) for d in (0, days)
        )
        exploded_df = exploded_df.select(
            "*", posexplode(sequence(own_slot, last_slot)).alias("ahead", "time_slot")
        )
        join_keys.append("time_slot")
        # Match two boxes only in the later box's own time slot.
        is_own_slot = least("ahead", "other_ahead") == 0
        is_candidate = (
            (F.abs(datediff("other_day", "day")) <= days) & is_own_slot & is_candidate
        )

    indexed_df = exploded_df.withColumn("bucket", xxhash64(*join_keys))
    pairs = self_join_on_keys(
        indexed_df.drop("grid_row", "grid_column", "time_slot"), ["bucket"]
    )
    box_fields = box_summaries.select("box.*").columns
    box_structs = {
        f"{prefix}box": struct(*(col(prefix + name).alias(name) for name in box_fields))
        for prefix in ("", _OTHER_PREFIX)
    }
    pairs = pairs.filter(is_candidate).withColumns(box_structs)
    for key in keys:
        pairs = pairs.filter(
            col(key).between(col(_OTHER_PREFIX + key), col(_OTHER_PREFIX + key))
        )
    return pairs.filter(col("box") > col("other_box"))


@dataclass(frozen=True)
class _Boxes:
    """Points (`members`) grouped by `box`, with the `shared` columns that are constant per box."""

    members: DataFrame
    shared: Sequence[str]
    metres: float
    depth: int = 0

    @classmethod
    def cover(
        cls, points: DataFrame, metres: float, group_cols: Sequence[str]
    ) -> "_Boxes":
        """Assign points to one box per group and clique cell."""
        box = struct(*group_cols, clique_cell(metres).alias("cell"))
        return cls(points.withColumn("box", box), group_cols, metres)

    def cut(self) -> "_Boxes":
        """Subdivide into boxes a quarter as wide, recording the current box as `parent`."""
        cells_per_degree = 4 ** (self.depth + 1) * METRES_PER_DEGREE / self.metres
        cell_indices = [
            floor(col(axis) * cells_per_degree).alias(axis) for axis in ("lon", "lat")
        ]
        members = self.members.withColumns(
            {"parent": col("box"), "box": struct("box", *cell_indices)}
        )
        return _Boxes(members, ["parent"], self.metres, self.depth + 1)

    def summaries(self, **aggregations: Column) -> DataFrame:
        """Return each box's centre, bounding `radius`, point count (`size`) and `aggregations`."""
        min_abs_lat = radians(F.min(F.abs("lat")))
        width = (F.max("lon") - F.min("lon")) * cos(min_abs_lat)
        half_diagonal = hypot(width, F.max("lat") - F.min("lat")) * (
            METRES_PER_DEGREE / 2
        )
        return self.members.groupBy("box", *self.shared).agg(
            *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in ("lon", "lat")),
            (half_diagonal * 1.000001).alias("radius"),
            count("*").alias("size"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )


def _classify_pairs_by_distance(
    pairs: DataFrame,
    kept: Sequence[str],
    metres: float,
    slack: Column,
    is_small: Column,
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Classify pairs by centre distance plus or minus `slack`, dropping those fully out of range.

    Returns the pairs fully within range, the unresolved small pairs and the unresolved dense
    pairs. Each of the last two is None if empty.
    """
    category = when(pair_distance_m() + slack <= metres, "near").when(is_small, "small")
    candidates = pairs.filter(pair_distance_m() - slack <= metres)
    classified_df, counts = materialize_measured(
        candidates.select(
            *kept, "other_box", category.otherwise("crowded").alias("kind")
        ),
        **{name: count_if(col("kind") == name) for name in ("small", "crowded")},
    )
    near_pairs, small_pairs, dense_pairs = (
        classified_df.filter(col("kind") == name).drop("kind")
        for name in ("near", "small", "crowded")
    )
    return (
        near_pairs,
        small_pairs if counts["small"] else None,
        dense_pairs if counts["crowded"] else None,
    )


def _resolve_nearby_weights(
    pairs: DataFrame, boxes: _Boxes, location_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Resolve location-box pairs into the weights (`other_n`) within range of each location."""
    is_small = col("other_size") <= MAX_COMPARISONS
    while True:
        near_pairs, small_pairs, dense_pairs = _classify_pairs_by_distance(
            pairs,
            [*location_cols, "other_n"],
            boxes.metres,
            col("other_radius"),
            is_small,
        )
        yield near_pairs
        if small_pairs is not None:
            members = prefix_columns(
                boxes.members.select("box", "lon", "lat", "n"), _OTHER_PREFIX
            )
            point_pairs = small_pairs.drop("other_n").join(members, "other_box")
            yield point_pairs.filter(pair_distance_m() <= boxes.metres)
        if dense_pairs is None:
            return
        boxes = boxes.cut()
        child_boxes = prefix_columns(
            materialize(boxes.summaries(n=F.sum("n"))), _OTHER_PREFIX
        )
        unresolved_pairs = dense_pairs.select(
            *location_cols, col("other_box").alias("other_parent")
        )
        pairs = unresolved_pairs.join(child_boxes, "other_parent")
