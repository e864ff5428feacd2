"""Regression trees on binned features, and their conversion to an MLlib GBT model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.ml.binning import Bins
from roadrisk.workspace import create_managed_scratch_folder

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,
    rawCount long, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Split(NamedTuple):
    """A split sending a feature's bins ``low`` to ``high`` to one child (left if ``side`` is 0), the rest to the other.

    ``rule`` is the equivalent split on a feature vector: (feature index, threshold or left category, category count).
    """

    gain: float
    feature: int
    low: int
    high: int
    side: int
    rule: tuple[int, list[float], int]


@dataclass
class Node:
    """A tree node. ``sums`` holds the total weight, weighted target, weighted squared target and row count."""

    sums: np.ndarray | None = None
    split: Split | None = None
    children: tuple["Node", ...] = ()

    @property
    def prediction(self) -> float:
        """The weighted mean of the targets."""
        return self.sums[1] / self.sums[0]

    def numbered(self) -> list[tuple["Node", int]]:
        """Return (node, left child index) pairs in breadth-first order. The right child follows the left."""
        nodes, left_ids = [self], []
        for node in nodes:
            left_ids.append(len(nodes))
            nodes.extend(node.children)
        return list(zip(nodes, left_ids))

    def prune(self) -> None:
        """Remove splits that do not affect any prediction."""
        for child in self.children:
            child.prune()
        if (
            not any(child.children for child in self.children)
            and len({c.prediction for c in self.children}) == 1
        ):
            self.split, self.children = None, ()


class TreeArrays:
    """Array representation of a tree for vectorized traversal."""

    def __init__(self, root: Node):
        nodes = root.numbered()
        self.predictions = np.array(
            [0.0 if node.sums is None else node.prediction for node, _ in nodes]
        )
        self._tests = np.zeros((3, len(nodes)), np.intp)
        self._next = np.arange(len(nodes)).repeat(2)
        depths = np.zeros(len(nodes), int)
        for node_id, (node, left_id) in enumerate(nodes):
            if split := node.split:
                self._tests[:, node_id] = split.feature, split.low, split.high
                self._next[2 * node_id : 2 * node_id + 2] = (
                    left_id + 1 - split.side,
                    left_id + split.side,
                )
                depths[left_id : left_id + 2] = depths[node_id] + 1
        self._depth = depths[-1]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given ``bins`` of shape (features, rows)."""
        (feature, low, high), num_rows = self._tests, bins.shape[1]
        row_indices = np.arange(num_rows)
        node_ids = np.zeros(num_rows, np.intp)
        for _ in range(self._depth):
            bin_ids = bins.take((feature * num_rows).take(node_ids) + row_indices)
            node_ids = self._next.take(
                2 * node_ids
                + ((low.take(node_ids) <= bin_ids) & (bin_ids <= high.take(node_ids)))
            )
        return node_ids


def weighted_variance(sums: np.ndarray) -> np.ndarray:
    """Compute the weighted variance of the targets."""
    weight_sum, target_sum, squared_target_sum, _ = sums.T
    return (squared_target_sum - target_sum * target_sum / weight_sum) / weight_sum


@np.errstate(divide="ignore", invalid="ignore")
def best_split(
    histogram: np.ndarray,
    sums: np.ndarray | None,
    bins: Bins,
    model: int,
    min_leaf_rows: int,
) -> Node:
    """Return a node with the first split that maximizes variance reduction. ``sums`` is ``None`` only for a root."""
    best_node = Node(sums)
    for feature, bin_stats in enumerate(np.split(histogram, bins.bounds[1:-1])):
        is_numeric = feature < len(bins.cuts)
        cumulative = bin_stats.cumsum(axis=0)
        if is_numeric:
            left = cumulative[: len(bins.thresholds[model][feature])]
            total = cumulative[-1]
        else:
            # One-vs-rest categorical split, with the lower mean on the left. The last category has no one-hot slot.
            category_stats = bin_stats[:-1]
            rest_stats = bin_stats[:0:-1].cumsum(axis=0)[::-1]
            rest_stats[1:] += cumulative[:-2]
            is_left = (
                category_stats[:, 1] / category_stats[:, 0]
                < rest_stats[:, 1] / rest_stats[:, 0]
            )
            left = np.where(is_left[:, None], category_stats, rest_stats)
            total = category_stats + rest_stats
        if not len(left):
            continue
        right = total - left
        if sums is None:
            sums = best_node.sums = left[0] + right[0]
        weight = left[:, 0] + right[:, 0]
        gains = (
            weighted_variance(sums)
            - left[:, 0] / weight * weighted_variance(left)
            - right[:, 0] / weight * weighted_variance(right)
        )
        gains[np.minimum(left[:, 3], right[:, 3]) < min_leaf_rows] = 0
        best_idx = int(gains.argmax())
        if gains[best_idx] > (best_node.split.gain if best_node.split else 0):
            if is_numeric:
                threshold = float(bins.thresholds[model][feature][best_idx])
                split_args = (
                    0,
                    bins.cuts[feature].searchsorted(threshold),
                    0,
                    (feature, [threshold], -1),
                )
            else:
                split_args = (
                    best_idx,
                    best_idx,
                    int(not is_left[best_idx]),
                    (bins.slots[feature] + best_idx, [float(is_left[best_idx])], 2),
                )
            best_node = Node(
                sums,
                Split(gains[best_idx], feature, *split_args),
                (Node(left[best_idx]), Node(right[best_idx])),
            )
    return Node(histogram[: bins.bounds[1]].sum(axis=0)) if sums is None else best_node


def to_mllib_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    trees: Sequence[Node],
    weights: Sequence[float],
    num_features: int,
) -> GBTClassificationModel:
    """Convert the trees to a model for ``classifier``. MLlib only accepts fitted trees in its persistence format."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": classifier.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    def serialize_node(node_id: int, node: Node, left_id: int) -> tuple:
        split_fields = (
            (node.split.gain, left_id, left_id + 1, node.split.rule)
            if node.split
            else (-1.0, -1, -1, (-1, [], -1))
        )
        return (
            node_id,
            node.prediction,
            weighted_variance(node.sums),
            node.sums[:3].tolist(),
            int(node.sums[3]),
            *split_fields,
        )

    def create_writer(rows: list[tuple], schema_ddl: str):
        schema = StructType.fromDDL(schema_ddl)
        table = pa.Table.from_struct_array(
            pa.array(rows, pa.struct(to_arrow_schema(schema)))
        )
        return spark.createDataFrame(table, schema).coalesce(1).write

    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    nodes = [
        (tree_id, serialize_node(node_id, *entry))
        for tree_id, tree in enumerate(trees)
        for node_id, entry in enumerate(tree.numbered())
    ]
    folder = create_managed_scratch_folder(spark, "trees")
    create_writer([(model_metadata,)], "value string").text(f"{folder.path}/metadata")
    create_writer(
        [(tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)],
        _TREES_SCHEMA,
    ).parquet(f"{folder.path}/treesMetadata")
    create_writer(nodes, _NODES_SCHEMA).parquet(f"{folder.path}/data")
    model = GBTClassificationModel.load(folder.path)
    folder.remove()
    return model
