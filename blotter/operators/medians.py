"""Geometric medians on the sphere: the point that minimizes each group's mean distance.

Each pass over the data computes the exact mean distance to each group's current estimate, and
aggregates the locations into log-polar cells that are narrow near the estimate and wider farther
out. This summary has a bounded size and closely approximates the group, so the search for a better
estimate runs on the summary alone. Two passes are usually enough.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count_if,
    floor,
    greatest,
    lit,
    log,
    radians,
    sin,
    struct,
)

from blotter.functions.sphere import EARTH_RADIUS_M, distance_m, unit_vector
from blotter.operators.rows import union_by_name, project_once
from blotter.workspace import materialize, materialize_measured, release

# Sector count and minimum ring radius of the log-polar grid. All rings have the same proportions.
N_SECTORS = 128
SMALLEST_RING_M = 1e-6
# An estimate has converged once the predicted gain is below this fraction of the mean distance.
MIN_GAIN = 2e-4
# The search evaluates this many cells of a summary, then runs Weiszfeld from the best few.
N_CANDIDATE_CELLS = 128
N_STARTS = 4
N_DESCENT_STEPS = 300


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return `n, lon, lat, mean_km` per non-null key, for points (`lon, lat`) weighted by `n`."""
    points = materialize(points.select(key, "lon", "lat", "n"))
    max_weight_point = F.max(struct("n", "lon", "lat"))
    estimates = points.groupBy(key).agg(
        max_weight_point.lon.alias("x"),
        max_weight_point.lat.alias("y"),
        lit(math.inf).alias("km_to_beat"),
    )

    def refine_group(cells: pd.DataFrame) -> pd.DataFrame:
        return _refine_median(cells).assign(**{key: cells[key].iloc[0]})

    schema = (
        f"{key} {points.schema[key].dataType.simpleString()}, n bigint, lon double, lat double, "
        "mean_km double, x double, y double, is_final boolean"
    )
    all_results = []
    while True:
        estimates = materialize(estimates)
        cells = _aggregate_polar_cells(points.join(estimates, key), key)
        results, metrics = materialize_measured(
            cells.groupBy(key).applyInPandas(refine_group, schema),
            n_open=count_if(~col("is_final")),
        )
        release(estimates)
        all_results.append(results)
        if not metrics["n_open"]:
            break
        estimates = results.where(~col("is_final"))
        estimates = estimates.select(key, "x", "y", col("mean_km").alias("km_to_beat"))

    release(points)
    best = (
        union_by_name(all_results)
        .groupBy(key, "n")
        .agg(F.min(struct("mean_km", "lon", "lat")).alias("best"))
    )
    return best.select(key, "n", "best.lon", "best.lat", "best.mean_km")


def _aggregate_polar_cells(points: DataFrame, key: str) -> DataFrame:
    """Sum weights, distances and unit vectors by ring and sector around the estimate `x, y`."""
    lon, lat, x, y = (radians(name) for name in ("lon", "lat", "x", "y"))
    bearing = atan2(
        sin(lon - x) * cos(lat), cos(y) * sin(lat) - sin(y) * cos(lat) * cos(lon - x)
    )
    sector_width = 2 * math.pi / N_SECTORS
    with_distance = project_once(
        points, *points.columns, metres=distance_m("lon", "lat", "x", "y")
    )
    ring = floor(log(greatest("metres", lit(SMALLEST_RING_M))) / sector_width)
    sum_cols = {"metres": col("metres"), **unit_vector("lon", "lat")}
    cell_keys = [ring.alias("ring"), floor(bearing / sector_width).alias("sector")]
    return with_distance.groupBy(key, "x", "y", "km_to_beat", *cell_keys).agg(
        F.sum("n").alias("n"),
        *(F.sum(value * col("n")).alias(name) for name, value in sum_cols.items()),
    )


def _refine_median(cells: pd.DataFrame) -> pd.DataFrame:
    """Return one row with the current estimate, its exact mean distance and the next estimate."""
    cells = cells.sort_values(["ring", "sector"])
    lon, lat, km_to_beat = cells[["x", "y", "km_to_beat"]].iloc[0]
    n = cells["n"].sum()
    weights = cells["n"].to_numpy() / n
    centroids = _normalize_vectors(cells[["u", "v", "w"]].to_numpy())
    mean_km = cells["metres"].sum() / n / 1000

    def mean_angle(point: np.ndarray) -> float:
        chords = np.linalg.norm(centroids - point, axis=1)
        return weights @ (2 * np.arcsin(np.minimum(chords / 2, 1)))

    # Start from several cells, sampled in proportion to weight, to also find an optimum that
    # coincides with a heavily weighted location or lies on the far side of the globe.
    sample_indices = np.searchsorted(
        weights.cumsum(), (np.arange(N_CANDIDATE_CELLS) + 0.5) / N_CANDIDATE_CELLS
    )
    starts = sorted(centroids[np.unique(sample_indices)], key=mean_angle)[:N_STARTS]
    best = min(
        [*starts, *(_run_weiszfeld(start, centroids, weights) for start in starts)],
        key=mean_angle,
    )

    predicted_km = mean_angle(best) * EARTH_RADIUS_M / 1000
    is_final = predicted_km >= mean_km * (1 - MIN_GAIN) or mean_km >= km_to_beat * (
        1 - MIN_GAIN
    )
    x, y = np.degrees(
        [np.arctan2(best[1], best[0]), np.arctan2(best[2], np.hypot(*best[:2]))]
    )
    return pd.DataFrame(
        [
            {
                "n": n,
                "lon": lon,
                "lat": lat,
                "mean_km": mean_km,
                "x": x,
                "y": y,
                "is_final": is_final,
            }
        ]
    )


def _run_weiszfeld(
    point: np.ndarray, centroids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere, ignoring centroids that coincide with the point."""
    for _ in range(N_DESCENT_STEPS):
        chords = np.linalg.norm(centroids - point, axis=1)
        sines = chords * np.sqrt(np.maximum(1 - chords**2 / 4, 0))
        scaled_weights = np.divide(
            weights, sines, out=np.zeros_like(weights), where=sines > 1e-14
        )
        if not scaled_weights.any():
            break
        previous = point
        point = _normalize_vectors(
            scaled_weights @ centroids + (scaled_weights @ chords**2 / 2) * point
        )
        if np.linalg.norm(point - previous) * scaled_weights.sum() < MIN_GAIN / 4:
            break
    return point


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
