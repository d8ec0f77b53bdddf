"""K-means on sparse vectors, with Lloyd's algorithm implemented as joins.

Vectors are stored in long format, with one row per feature present, and the centroid table has one
row per feature. There is no limit on the number of vectors or features.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.operators.totals import with_group_totals
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
)

# Reassign a vector only if its squared distance drops by more than floating-point error. Every
# iteration then lowers the total cost, which guarantees convergence.
MIN_GAIN = 1e-13


class Clustering(NamedTuple):
    """`members` has `id, cluster, distance`, and `centres` has `feature` and an array `means`."""

    members: DataFrame
    centres: DataFrame


def cluster_vectors(entries: DataFrame, k: int) -> Clustering:
    """Cluster the vectors (`id, feature, value`) so that each is nearest to its own centroid.

    Returns `k` non-empty clusters numbered from 0, or one per distinct vector if there are fewer
    than `k`. `entries` is read twice.
    """
    checksums = [bit_xor(xxhash64(lit(seed), "feature", "value")) for seed in (0, 1)]
    fingerprints = entries.groupBy("id").agg(array(*checksums).alias("kind"))
    fingerprints = materialize(
        with_group_totals(fingerprints, ["kind"], first=F.min("id"), weight=count("*"))
    )
    distinct, n_distinct = materialize_with_count(
        fingerprints.filter(col("id") == col("first"))
    )
    entries = materialize(entries.join(distinct, "id", "left_semi"))
    k = max(1, min(k, n_distinct))

    initial = distinct.select(
        "id", "weight", pmod(col("kind")[0], lit(k)).alias("cluster")
    )
    assignments, sizes, _ = _materialize_assignments(
        initial.withColumns({"cost": lit(0.0), "moved": lit(True)}), k
    )
    n_moved, centroids = 1, initial
    while n_moved:
        previous = assignments
        if n_distinct and 0 in sizes:
            assignments, sizes, n_moved = _materialize_assignments(
                _reseed_empty_cluster(assignments, sizes.index(0)), k
            )
        else:
            release(centroids)
            centroids, squared_norms, nonzero_counts = _compute_centroids(
                entries, assignments, sizes
            )
            reassigned = _assign_to_nearest_centroid(
                entries, assignments, centroids, squared_norms, nonzero_counts
            )
            assignments, sizes, n_moved = _materialize_assignments(reassigned, k)
        release(previous)

    labels = assignments.select(
        col("id").alias("first"), "cluster", sqrt("cost").alias("distance")
    )
    return Clustering(
        fingerprints.join(labels, "first").select("id", "cluster", "distance"),
        centroids,
    )


def _sum_per_cluster(value: Column, k: int) -> list[Column]:
    return [
        zeroifnull(F.sum(when(col("cluster") == cluster_id, value)))
        for cluster_id in range(k)
    ]


def _materialize_assignments(
    assignments: DataFrame, k: int
) -> tuple[DataFrame, list[int], int]:
    """Return the materialized assignments, the cluster sizes and the number of reassignments."""
    assignments, metrics = materialize_measured(
        assignments,
        sizes=array(*_sum_per_cluster(col("weight"), k)),
        n_moved=count_if("moved"),
    )
    return assignments, metrics["sizes"], metrics["n_moved"]


def _reseed_empty_cluster(assignments: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reseed an empty cluster with the highest-cost vector from any non-singleton cluster."""
    with_counts = with_group_totals(assignments, ["cluster"], n_vectors=count("*"))
    farthest_id = (
        with_counts.filter(col("n_vectors") > 1)
        .orderBy(desc("cost"), "id")
        .first()["id"]
    )
    should_move = col("id") == farthest_id
    cluster = when(should_move, empty_cluster_id).otherwise(col("cluster"))
    return assignments.withColumns({"cluster": cluster, "moved": should_move})


def _compute_centroids(
    entries: DataFrame, assignments: DataFrame, sizes: list[int]
) -> tuple[DataFrame, list[float], list[int]]:
    """Return the centroids, their squared norms and their non-zero feature counts."""
    sums = _sum_per_cluster(col("value") * col("weight"), len(sizes))
    means = array(*(total / max(size, 1) for total, size in zip(sums, sizes)))
    mean_cols = [col("means")[cluster_id] for cluster_id in range(len(sizes))]
    centroids, metrics = materialize_measured(
        entries.join(assignments, "id").groupBy("feature").agg(means.alias("means")),
        norms=array(*(zeroifnull(F.sum(mean * mean)) for mean in mean_cols)),
        supports=array(*(count_if(mean != 0) for mean in mean_cols)),
    )
    return centroids, metrics["norms"], metrics["supports"]


def _assign_to_nearest_centroid(
    entries: DataFrame,
    assignments: DataFrame,
    centroids: DataFrame,
    squared_norms: list,
    nonzero_counts: list,
) -> DataFrame:
    """Assign each vector to its nearest centroid and set `cost` to the squared distance."""

    def squared_distance(cluster_id: int) -> Column:
        mean = col("means")[cluster_id]
        has_missing_features = count_if(mean != 0) < nonzero_counts[cluster_id]
        missing_cost = when(
            has_missing_features, squared_norms[cluster_id] - F.sum(mean * mean)
        )
        return F.sum(F.pow(col("value") - mean, 2)) + greatest(missing_cost, lit(0.0))

    costs = array(*map(squared_distance, range(len(squared_norms)))).alias("costs")
    with_costs = assignments.join(
        entries.join(centroids, "feature").groupBy("id").agg(costs), "id"
    )
    current_cost = col("costs")[col("cluster")]
    min_cost = array_min("costs")
    should_move = current_cost - min_cost > MIN_GAIN
    updates = {
        "cluster": when(should_move, array_position("costs", min_cost) - 1).otherwise(
            col("cluster")
        ),
        "cost": when(should_move, min_cost).otherwise(current_cost),
        "moved": should_move,
    }
    return with_costs.withColumns(updates).drop("costs")
