"""Connected components of a graph of any size and diameter.

The method is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Every node merges into the node with the smallest hash among itself and its
neighbours. A pass removes at least a quarter of the nodes on average, regardless of the graph's
topology, so the number of passes is logarithmic and each is cheaper than the last.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from blotter.workspace import materialize, materialize_with_count, release

# Stop contracting at this many links: one task labels them faster than another pass could start.
MAX_TASK_LINKS = 250_000


def connected_components(
    links: DataFrame, max_task_links: int | None = None
) -> DataFrame:
    """Return `node, component` for every node connected to another by a link `a, b`.

    The component id is one of its nodes, chosen arbitrarily but deterministically.
    """
    merge_maps = []
    links, n_links = materialize_with_count(_deduplicate_links(links))
    while n_links > (MAX_TASK_LINKS if max_task_links is None else max_task_links):
        merge_maps.append(
            materialize(_choose_merge_targets(links, seed=len(merge_maps)))
        )
        previous_links = contracted = links
        for endpoint in ("a", "b"):
            with_targets = contracted.join(
                merge_maps[-1].withColumnRenamed("node", endpoint), endpoint
            )
            contracted = with_targets.withColumn(endpoint, col("target")).select(
                "a", "b"
            )
        links, n_links = materialize_with_count(_deduplicate_links(contracted))
        release(previous_links)

    schema = links.toDF("node", "component").schema
    labels = materialize(links.groupBy().applyInPandas(_label_small_graph, schema))
    release(links)
    for merge_map in reversed(merge_maps):
        contracted_labels = labels
        labels = materialize(
            with_component(merge_map, contracted_labels, "target").select(
                "node", "component"
            )
        )
        release(merge_map, contracted_labels)
    return labels


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    labelled = rows.join(components.withColumnRenamed("node", node), node, "left")
    return labelled.withColumn("component", coalesce("component", node))


def _deduplicate_links(links: DataFrame) -> DataFrame:
    without_self_loops = links.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """Return `node, target`. Uses an aggregation so that high-degree nodes are reduced map-side."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = links.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("target", "priority").alias("target"))


def _label_small_graph(links: pd.DataFrame) -> pd.DataFrame:
    """Label components in memory with a vectorised union-find.

    Attaches each tree to its smallest neighbour and compresses paths until no link spans two trees.
    """
    endpoint_codes, nodes = pd.factorize(pd.concat([links["a"], links["b"]]), sort=True)
    a, b = np.split(endpoint_codes, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})
