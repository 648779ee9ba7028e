"""Gradient-boosted trees for a yes-or-no label, grown by DataFrame aggregations and applied as an expression."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.bounded import collect_bounded
from reviewmill.sources.workspace import temporary_table

BINS = 64

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3

# For one node and feature: each occupied bin with its sums of gradients and of curvatures.
_Histogram = list[tuple[int, float, float]]


@dataclass
class Tree:
    """Node ``n`` has the children ``2n`` and ``2n + 1``. A split sends bins up to its cut to the first."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, bins: str, numbered: bool = False, node: int = 1) -> str:
        """An expression for the value, or the number, of the leaf that an array of bins falls into."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, cut = self.splits[node]
        low, high = (
            self.sql(bins, numbered, child) for child in (2 * node, 2 * node + 1)
        )
        return f"if({bins}[{feature}] <= {cut}, {low}, {high})"


@dataclass(frozen=True)
class BoostedTrees:
    prior_log_odds: float
    trees: Sequence[Tree]

    def probability(self, bins: str) -> Column:
        """The chance of label 1, given the name of a column that holds each feature's bin."""
        log_odds = " + ".join(
            [f"{self.prior_log_odds!r}D", *(tree.sql(bins) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def to_bin(value: Column) -> Column:
    """The bin of a feature that is scaled to lie between 0 and 1. Values outside fall into the outer bins."""
    return F.greatest(F.least(F.floor(value * BINS), F.lit(BINS - 1)), F.lit(0)).cast(
        "int"
    )


def fit_trees(
    examples: DataFrame, trees: int, depth: int, learning_rate: float
) -> BoostedTrees:
    """Minimize the logistic loss on all rows of ``bins`` (an array of ``to_bin`` values) and ``label`` (0 or 1).

    Rows with equal bins are folded first. Each level of a tree then costs one aggregation, whose result has at most
    nodes x features x bins rows. Boosting ends early when no split helps; without examples every chance is 0.5.
    """
    folded = examples.groupBy("bins").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )
    with temporary_table(folded) as cells:
        rows, positives, features = cells.agg(
            F.sum("rows"), F.sum("positives"), F.max(F.size("bins"))
        ).first()
        if not rows:
            return BoostedTrees(0.0, ())
        model = BoostedTrees(math.log((positives + 0.5) / (rows - positives + 0.5)), ())
        for _ in range(trees):
            chance = F.col("chance")
            gradients = cells.withColumn("chance", model.probability("bins")).select(
                "bins",
                (F.col("rows") * chance - F.col("positives")).alias("gradient"),
                (F.col("rows") * chance * (1 - chance)).alias("curvature"),
            )
            tree = _grow(gradients, features, depth, learning_rate)
            if not tree.splits:
                break
            model = BoostedTrees(model.prior_log_odds, (*model.trees, tree))
        return model


def _grow(
    gradients: DataFrame, features: int, depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    for level in range(depth):
        placed = gradients.withColumn("node", F.expr(tree.sql("bins", numbered=True)))
        sums = (
            placed.select("*", F.posexplode("bins").alias("feature", "bin"))
            .groupBy("node", "feature", "bin")
            .agg(F.sum("gradient"), F.sum("curvature"))
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *cell in sorted(
            collect_bounded(sums, "histogram cells", 2**level * features * BINS)
        ):
            histograms[node][feature].append(cell)
        splits = {
            node: split
            for node, by_feature in histograms.items()
            if (split := _find_best_split(by_feature))
        }
        if not splits:
            break
        for node, (feature, cut, low, high) in splits.items():
            tree.splits[node] = feature, cut
            tree.values |= {
                2 * node: round(learning_rate * low, 9),
                2 * node + 1: round(learning_rate * high, 9),
            }
    return tree


def _find_best_split(
    histograms: dict[int, _Histogram],
) -> tuple[int, int, float, float] | None:
    """The feature and cut that lower the loss most, with the Newton step of each side. Near ties go to the first."""
    best, best_gain = None, _MIN_SPLIT_GAIN
    for feature, cells in histograms.items():
        gradient = sum(cell[1] for cell in cells)
        curvature = sum(cell[2] for cell in cells)
        low_gradient = low_curvature = 0.0
        for cut, cell_gradient, cell_curvature in cells[:-1]:
            low_gradient += cell_gradient
            low_curvature += cell_curvature
            low = -low_gradient / (low_curvature + _L2_PENALTY)
            high = (low_gradient - gradient) / (curvature - low_curvature + _L2_PENALTY)
            gain = (
                -low * low_gradient
                - high * (gradient - low_gradient)
                - gradient**2 / (curvature + _L2_PENALTY)
            )
            if gain > best_gain * (1 + 1e-7):
                best, best_gain = (feature, cut, low, high), gain
    return best
