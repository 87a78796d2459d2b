"""Tree ensembles trained with MLlib and evaluated as native Spark expressions.

An expression can score array elements in place, which avoids exploding a document's candidates
into rows and shuffling to regroup them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import array_literal, let

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODE_TYPE = "struct<feature:int, threshold:double, left:int, right:int, value:double>"


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees flattened into one node table. A leaf holds its weighted value and points to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, estimator: GBTClassifier | RandomForestClassifier, examples: DataFrame
    ) -> "TreeEnsemble":
        """Train on rows with an array of ``features`` and a boolean ``label``."""
        if examples.select("label").distinct().count() < 2:
            raise ValueError("training needs both positive and negative examples")
        training_data = examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        model = estimator.fit(training_data)
        nodes: list[dict] = []
        roots = [
            _add_subtree(nodes, _NODE.finditer(tree.toDebugString), weight)
            for tree, weight in zip(model.trees, model.treeWeights)
        ]
        return cls(nodes, roots, estimator.getMaxDepth())

    def total(self, features: Column) -> Column:
        """Sum the tree predictions, giving a random forest's vote count or a GBT's margin."""

        def sum_predictions(nodes: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = values[node["feature"]] <= node["threshold"]
                return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

            def add_leaf_value(acc: Column, root: Column) -> Column:
                levels = F.sequence(F.lit(1), F.lit(self.depth))
                return acc + F.aggregate(levels, nodes[root], descend)["value"]

            return F.aggregate(
                array_literal(self.roots, "int"), F.lit(0.0), add_leaf_value
            )

        table = array_literal(self.nodes, _NODE_TYPE)
        return let(
            table,
            lambda nodes: let(features, lambda values: sum_predictions(nodes, values)),
        )


def feature_array(*features: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles."""
    return F.array(*(feature.cast("double") for feature in features))


def _add_subtree(nodes: list[dict], matches: Iterator[re.Match], weight: float) -> int:
    """Parse the next subtree in pre-order, append it to ``nodes`` and return its root index."""
    feature, threshold, prediction = next(matches).groups()
    index = len(nodes)
    node = {"feature": 0, "threshold": 0.0, "left": index, "right": index, "value": 0.0}
    nodes.append(node)
    if prediction is not None:
        node["value"] = weight * float(prediction)
    else:
        node.update(feature=int(feature), threshold=float(threshold))
        node["left"] = _add_subtree(nodes, matches, weight)
        node["right"] = _add_subtree(nodes, matches, weight)
    return index
