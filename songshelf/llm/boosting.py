"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as one SQL expression.

Features are integers from 0 to ``MAX_BIN``. For each tree level, one aggregation sums the logistic loss gradients by
node, feature and bin. Only these histograms, whose size is bounded regardless of row count, are collected.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.sources.scratch import materialize

MAX_BIN = 255

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1.0


class Tree(NamedTuple):
    """A decision tree rooted at node 1. Node n has children 2n (value <= threshold) and 2n + 1."""

    splits: dict[int, tuple[str, int]]
    leaves: dict[int, float]

    def sql(self, outputs: dict[int, str], node: int = 1) -> str:
        """Build a SQL expression that evaluates to the output of the leaf a row falls into."""
        if node not in self.splits:
            return outputs[node]
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self.sql(outputs, 2 * node)}, {self.sql(outputs, 2 * node + 1)})"


class Ensemble(NamedTuple):
    """A boosted model whose positive-class log-odds are ``base`` plus one leaf value from each tree."""

    base: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability, computed from columns named after the features."""
        terms = [
            tree.sql({node: f"{value!r}D" for node, value in tree.leaves.items()})
            for tree in self.trees
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.base!r}D", *terms]))))


class _GradientStats(NamedTuple):
    """The gradient (``slope``) and Hessian (``curvature``) of the loss, summed over a set of rows."""

    slope: float
    curvature: float

    def step(self) -> float:
        return -self.slope / (self.curvature + _L2_REGULARIZATION)

    def gain(self) -> float:
        return -self.slope * self.step()


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    trees: int = 12,
    depth: int = 3,
    rate: float = 0.5,
) -> Ensemble:
    """Train on all rows, pre-aggregated by feature values. Stop early when no split reaches the minimum gain.

    With empty or single-class input, the model has no trees and predicts the smoothed positive rate for every row.
    """
    count_exprs = F.count("*").alias("_rows"), F.count_if(label).alias("_yes")
    counts_df = materialize(train_df.groupBy(*features).agg(*count_exprs))
    num_rows, num_positives = (
        total or 0 for total in counts_df.agg(F.sum("_rows"), F.sum("_yes")).first()
    )
    model = Ensemble(
        math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)), []
    )
    while len(model.trees) < trees and 0 < num_positives < num_rows:
        tree = _grow_tree(counts_df, features, model, depth, rate)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    counts_df: DataFrame,
    features: Sequence[str],
    model: Ensemble,
    depth: int,
    rate: float,
) -> Tree:
    tree, frontier = Tree({}, {1: 0.0}), [1]
    scored_df = counts_df.withColumn("_chance", model.probability())
    for _ in range(depth):
        assigned_df = scored_df.withColumn(
            "_node", F.expr(tree.sql({node: str(node) for node in tree.leaves}))
        )
        histograms = _build_histograms(
            assigned_df.filter(F.col("_node").isin(frontier)), features
        )
        frontier = []
        for node, by_feature in histograms.items():
            gain, feature, threshold, *sides = max(
                _candidate_splits(by_feature), key=lambda split: round(split[0], 6)
            )
            if gain >= _MIN_GAIN:
                tree.splits[node] = features[feature], threshold
                del tree.leaves[node]
                tree.leaves.update(
                    {
                        2 * node + side: round(rate * stats.step(), 6)
                        for side, stats in enumerate(sides)
                    }
                )
                frontier += [2 * node, 2 * node + 1]
        if not frontier:
            break
    return tree


def _build_histograms(
    assigned_df: DataFrame, features: Sequence[str]
) -> dict[int, dict[int, list[tuple[int, _GradientStats]]]]:
    """Return the gradient histogram for each node and feature index, with bins in ascending order."""
    expected_positives = F.col("_rows") * F.col("_chance")
    stats_df = (
        assigned_df.select(
            "*", F.posexplode(F.array(*features)).alias("_feature", "_value")
        )
        .groupBy(
            "_node", "_feature", F.least(F.greatest("_value", F.lit(0)), F.lit(MAX_BIN))
        )
        .agg(
            F.sum(expected_positives - F.col("_yes")),
            F.sum(expected_positives * (1 - F.col("_chance"))),
        )
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, value, gradient, hessian in sorted(stats_df.collect()):
        histograms[node][feature].append((value, _GradientStats(gradient, hessian)))
    return histograms


def _candidate_splits(
    by_feature: dict[int, list[tuple[int, _GradientStats]]],
) -> Iterator[tuple[float, int, int, _GradientStats, _GradientStats]]:
    """Yield (gain, feature index, threshold, left stats, right stats) for every candidate split of a node."""
    for feature, bins in by_feature.items():
        total = _GradientStats(*map(sum, zip(*(stats for _, stats in bins))))
        left = _GradientStats(0.0, 0.0)
        for value, stats in bins:
            left = _GradientStats(
                left.slope + stats.slope, left.curvature + stats.curvature
            )
            right = _GradientStats(
                total.slope - left.slope, total.curvature - left.curvature
            )
            yield left.gain() + right.gain() - total.gain(), feature, value, left, right
