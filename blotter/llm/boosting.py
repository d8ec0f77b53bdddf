"""Gradient-boosted trees, trained with Spark aggregations and scored as one Spark expression.

Training uses histogram-based boosting with logistic loss (Chen and Guestrin, KDD 2016). Each tree
level takes one aggregation over all examples. Only the resulting histogram is collected to the
driver, with at most one row per node, feature and bin.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from blotter.workspace import materialize, release

N_BINS = 64
# Gradients are summed as fixed-point integers at this scale, so row order cannot affect a tree.
_FIXED_POINT_SCALE = 100_000
_L2_REGULARIZATION = 1.0 * _FIXED_POINT_SCALE


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node `n` sends bins <= its threshold left, to `2n`."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, bins_col: str, numbered: bool = False, node: int = 1) -> str:
        """Build a SQL expression that maps a bin array to its leaf value, or ID if `numbered`."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values.get(node, 0.0)!r}D"
        feature, threshold = self.splits[node]
        left, right = (self.sql(bins_col, numbered, 2 * node + side) for side in (0, 1))
        return f"if({bins_col}[{feature}] <= {threshold}, {left}, {right})"


def bin_features(features: Sequence[Column]) -> Column:
    """Convert features to an array of bin indices. Inputs should be scaled from 0 to `N_BINS`."""
    clipped = (least(greatest(value, lit(0)), lit(N_BINS - 1)) for value in features)
    return array(*(value.cast("int") for value in clipped))


def probability(trees: Sequence[Tree], bins_col: str) -> Column:
    """Predict the positive-class probability from `bins_col`; 0.5 for an empty ensemble."""
    margin = expr(" + ".join(["0D", *(tree.sql(bins_col) for tree in trees)]))
    return 1 / (1 + exp(-margin))


def fit_trees(
    train_df: DataFrame, n_trees: int, max_depth: int, learning_rate: float
) -> list[Tree]:
    """Fit trees to predict a boolean `label` from `bins`, using all rows pre-aggregated by bins."""
    label_counts_df = materialize(
        train_df.groupBy("bins").agg(
            count("label").alias("n"), count_if("label").alias("n_true")
        )
    )
    trees: list[Tree] = []
    for _ in range(n_trees):
        p, n = col("p"), col("n")
        gradients_df = label_counts_df.withColumn(
            "p", probability(trees, "bins")
        ).select(
            "bins",
            (_FIXED_POINT_SCALE * (n * p - col("n_true")))
            .cast("bigint")
            .alias("gradient"),
            (_FIXED_POINT_SCALE * n * p * (1 - p)).cast("bigint").alias("hessian"),
        )
        trees.append(_grow_tree(gradients_df, max_depth, learning_rate))
    release(label_counts_df)
    return trees


def _grow_tree(gradients_df: DataFrame, max_depth: int, learning_rate: float) -> Tree:
    tree = Tree()
    for level in range(max_depth):
        histograms = _build_histograms(gradients_df, tree, first_node=2**level)
        for node, feature_histograms in histograms.items():
            if split := _find_best_split(feature_histograms):
                tree.splits[node], *child_sums = split
                for side, (gradient, hessian) in enumerate(child_sums):
                    tree.values[2 * node + side] = (
                        -learning_rate * gradient / (hessian + _L2_REGULARIZATION)
                    )
        if tree.splits.keys().isdisjoint(histograms):
            break
    if not tree.splits and histograms:
        gradient, hessian = _sum_gradients_and_hessians(histograms[1][0])
        tree.values[1] = -learning_rate * gradient / (hessian + _L2_REGULARIZATION)
    return tree


def _build_histograms(
    gradients_df: DataFrame, tree: Tree, first_node: int
) -> dict[int, dict[int, list]]:
    """Sum gradients and hessians by node, feature and bin for the current level, in bin order."""
    assigned_df = gradients_df.withColumn("node", expr(tree.sql("bins", numbered=True)))
    bin_sums_df = (
        assigned_df.filter(col("node") >= first_node)
        .select(
            "node", "gradient", "hessian", posexplode("bins").alias("feature", "bin")
        )
        .groupBy("node", "feature", "bin")
        .agg(F.sum("gradient").alias("gradient"), F.sum("hessian").alias("hessian"))
    )
    histograms: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for row in sorted(bin_sums_df.collect()):
        histograms[row.node][row.feature].append(row)
    return histograms


def _sum_gradients_and_hessians(bins: Sequence[Row]) -> tuple[int, int]:
    return sum(row.gradient for row in bins), sum(row.hessian for row in bins)


def _find_best_split(feature_histograms: dict[int, list[Row]]) -> tuple | None:
    """Return the highest-gain split with its left and right sums, keeping the first on ties."""

    def score(gradient: int, hessian: int) -> float:
        return gradient**2 / (hessian + _L2_REGULARIZATION)

    best_split, best_gain = None, 0.0
    for feature, bins in feature_histograms.items():
        for split_idx in range(1, len(bins)):
            left = _sum_gradients_and_hessians(bins[:split_idx])
            right = _sum_gradients_and_hessians(bins[split_idx:])
            gain = (
                score(*left) + score(*right) - score(*_sum_gradients_and_hessians(bins))
            )
            if gain > best_gain:
                threshold = (bins[split_idx - 1].bin + bins[split_idx].bin) // 2
                best_split = ((feature, threshold), left, right)
                best_gain = gain
    return best_split
