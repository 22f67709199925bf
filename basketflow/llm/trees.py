"""Small boosted-tree classifiers that can be evaluated outside Spark's ML pipelines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Trees:
    """Weighted regression trees: a leaf is its value, an inner node is
    ``(feature, threshold, left, right)``. The classes' log-odds are twice the sum."""

    trees: list[tuple[float, object]]

    @classmethod
    def fit(cls, rows: DataFrame, iterations: int = 10, depth: int = 3, seed: int = 1) -> Trees:
        """From rows of ``features`` (array of doubles) and ``label`` (0.0 or 1.0)."""
        if rows.select("label").distinct().count() < 2:
            return cls([])
        model = GBTClassifier(maxIter=iterations, maxDepth=depth, stepSize=0.3, seed=seed, cacheNodeIds=False).fit(
            rows.select(array_to_vector("features").alias("features"), "label")
        )

        def read(node):
            if node.subtreeDepth() == 0:
                return node.prediction()
            split = node.split()
            return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

        roots = (tree._java_obj.rootNode() for tree in model.trees)
        return cls([(weight, read(root)) for weight, root in zip(model.treeWeights, roots)])

    def column(self, features: Column) -> Column:
        """The probability of class 1 as a column expression."""
        def value(node):
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        total = sum((value(t) * float(w) for w, t in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 of each row of a matrix."""
        def value(node):
            if not isinstance(node, tuple):
                return node
            feature, threshold, left, right = node
            return np.where(features[:, feature] <= threshold, value(left), value(right))

        return 1 / (1 + np.exp(-2 * sum((w * value(t) for w, t in self.trees), np.zeros(len(features)))))
