"""Histogram-based gradient boosting that trains several binary models in shared passes over one binned dataset.

MLlib would cache about 450 bytes of objects per row and model, and scan every one-hot slot. Here a scratch table
stores about one byte per feature and one score per model for each row. At each tree level, tasks compute partial
histograms, which Spark groups by node to find the best split. The algorithm and the resulting models match
MLlib's, except where floating-point rounding breaks ties between splits of equal gain.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from roadrisk.ml.binning import Bins, find_thresholds
from roadrisk.ml.trees import (
    Node,
    TreeArrays,
    to_mllib_model,
    best_split,
    weighted_variance,
)
from roadrisk.operators.balancing import ClassBalance
from roadrisk.schemas import SEVERITY_LEVELS
from roadrisk.sources.filesystem import ManagedFolder
from roadrisk.workspace import (
    create_managed_scratch_folder,
    run_concurrently,
    add_package_to_worker_path,
)

_BLOCK_SCHEMA = "part long, severity binary, bins binary, scores binary"

# Maximum histogram cells (32 bytes each) that a task aggregates at once. Larger tree levels take several passes.
_CELLS_PER_PASS = 1 << 21


class _Block(NamedTuple):
    """Consecutive rows from one partition of the training set, with one array per feature and per model."""

    part: int
    severity: np.ndarray
    bins: np.ndarray
    scores: np.ndarray

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[self.part], *([array.tobytes()] for array in self[1:])],
            names=self._fields,
        )


@dataclass(frozen=True)
class _OneVsRestProblems:
    """Shared feature bins, plus labels (1 or -1) and sample weights indexed by model and severity."""

    bins: Bins
    labels: np.ndarray
    weights: np.ndarray
    min_leaf_rows: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, *features = (column.to_numpy() for column in batch.columns)
            scores = np.zeros((len(self.labels), len(batch)))
            yield _Block(
                TaskContext.get().partitionId(),
                np.uint8(severity),
                self.bins.of(features),
                scores,
            ).packed()

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        for batch in batches:
            for partition_id, severity, bins, scores in zip(*batch.columns):
                yield _Block(
                    partition_id.as_py(),
                    np.frombuffer(severity.as_py(), np.uint8),
                    np.frombuffer(bins.as_py(), self.bins.dtype).reshape(
                        self.bins.features, -1
                    ),
                    np.frombuffer(scores.as_py()).reshape(len(self.labels), -1),
                )

    def add_trees(self, trees: list[TreeArrays], weight: float, batches):
        for block in self.blocks(batches):
            predictions = np.array(
                [tree.predictions.take(tree.leaves(block.bins)) for tree in trees]
            )
            yield block._replace(scores=block.scores + predictions * weight).packed()

    def histograms(
        self,
        trees: list[TreeArrays],
        node_keys: Sequence[tuple[int, int]],
        first: bool,
        batches,
    ):
        """Yield per-partition histograms for each (model, position) in ``node_keys``.

        Rows that reach any other node accumulate in an extra histogram, which is discarded.
        """
        num_cells = self.bins.bounds[-1]
        offsets_by_model = {
            model: np.full(len(trees[model].predictions), len(node_keys) * num_cells)
            for model in dict(node_keys)
        }
        for index, (model, position) in enumerate(node_keys):
            offsets_by_model[model][position] = index * num_cells
        for partition_id, blocks in groupby(
            self.blocks(batches), lambda block: block.part
        ):
            # Pack two sums into the real and imaginary parts of a complex number to update both at once.
            sums = np.zeros((2, (len(node_keys) + 1) * num_cells), complex)
            for block in blocks:
                for model, node_offsets in offsets_by_model.items():
                    label = self.labels[model].take(block.severity)
                    weight = self.weights[model].take(block.severity)
                    # The first tree fits the labels; later trees fit the negative gradient of the logistic loss.
                    target = (
                        label
                        if first
                        else 4 * label / (1 + np.exp(2 * label * block.scores[model]))
                    )
                    terms = (
                        weight + 1j * (weight * target),
                        weight * target * target + 1j,
                    )
                    row_offsets = node_offsets.take(trees[model].leaves(block.bins))
                    for bin_to_cell, bins in zip(self.bins.cells[model], block.bins):
                        cell_indices = bin_to_cell.take(bins)
                        cell_indices += row_offsets
                        for total, term in zip(sums, terms):
                            np.add.at(total, cell_indices, term)
            node_histograms = sums.T.reshape(-1, num_cells, 2)[:-1]
            nonempty_nodes = np.flatnonzero(node_histograms.any(axis=(1, 2)))
            packed = pa.array(
                (node_histograms[index].tobytes() for index in nonempty_nodes),
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "node": nonempty_nodes,
                    "part": np.full(len(nonempty_nodes), partition_id),
                    "sums": packed,
                }
            )

    def choose(
        self, node_stats: list[tuple[int, np.ndarray | None]], parts: pa.Table
    ) -> pa.Table:
        """Merge one node's partial histograms and find its best split.

        Histograms are summed in partition order so that floating-point rounding is the same on any cluster.
        """
        model, sums = node_stats[parts["node"][0].as_py()]
        histogram = sum(
            np.frombuffer(packed.as_py()) for packed in parts.sort_by("part")["sums"]
        ).reshape(-1, 4)
        split_node = best_split(histogram, sums, self.bins, model, self.min_leaf_rows)
        return pa.table(
            {"node": parts["node"][:1], "grown": [pickle.dumps(split_node)]}
        )


def fit_boosted(
    train_df: DataFrame,
    category_counts: Sequence[int],
    balance: ClassBalance,
    classifiers: Sequence[GBTClassifier],
) -> list[GBTClassificationModel]:
    """Fit a one-vs-rest classifier per severity level, all using the first classifier's tree hyperparameters.

    ``train_df`` must contain, in order: ``severity``, the numeric features, and one code per categorical feature.
    Each code must be less than its entry in ``category_counts``.
    """
    spark = train_df.sparkSession
    settings = classifiers[0]
    # copy() transfers the params to the JVM, where MLlib rejects out-of-range values.
    settings.copy()
    add_package_to_worker_path(spark)
    folder = create_managed_scratch_folder(spark, "binned")
    train_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        problems = _build_one_vs_rest_problems(
            train_df, category_counts, balance, settings
        )
        blocks = _checkpoint_blocks(
            train_df.mapInArrow(problems.encode, _BLOCK_SCHEMA), folder
        )
    finally:
        train_df.unpersist()
    tree_weights = [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)
    trees_by_round = [_grow_trees(blocks, problems, settings.getMaxDepth(), first=True)]
    for weight in tree_weights[:-1]:
        previous_folder = folder
        folder = create_managed_scratch_folder(spark, "binned")
        update_scores = partial(
            problems.add_trees,
            [TreeArrays(tree) for tree in trees_by_round[-1]],
            weight,
        )
        blocks = _checkpoint_blocks(
            blocks.mapInArrow(update_scores, _BLOCK_SCHEMA), folder
        )
        previous_folder.remove()
        trees_by_round.append(
            _grow_trees(blocks, problems, settings.getMaxDepth(), first=False)
        )
    folder.remove()
    ensembles = zip(classifiers, zip(*trees_by_round), strict=True)
    return run_concurrently(
        spark,
        lambda ensemble: to_mllib_model(
            spark, *ensemble, tree_weights, problems.bins.slots[-1]
        ),
        ensembles,
    )


def _build_one_vs_rest_problems(
    train_df: DataFrame,
    category_counts: Sequence[int],
    balance: ClassBalance,
    settings: GBTClassifier,
) -> _OneVsRestProblems:
    severities = range(max(SEVERITY_LEVELS) + 1)
    labels = np.where(np.equal.outer(SEVERITY_LEVELS, severities), 1.0, -1.0)
    weight_cols = {
        f"weight_{level}": balance.against_the_rest(level)["binary_weight"]
        for level in SEVERITY_LEVELS
    }
    weights_df = (
        train_df.sparkSession.range(len(severities))
        .toDF("severity")
        .select(*weight_cols.values())
    )
    weights = np.nan_to_num(np.array(weights_df.collect(), float).T)
    weight_totals = weights @ [balance.rows.get(severity, 0) for severity in severities]
    numeric_cols = train_df.columns[1 : len(train_df.columns) - len(category_counts)]
    thresholds = find_thresholds(
        train_df.withColumns(weight_cols),
        numeric_cols,
        [*weight_cols],
        weight_totals,
        balance.total,
        settings.getMaxBins(),
        settings.getSeed(),
    )
    return _OneVsRestProblems(
        Bins(thresholds, category_counts),
        labels,
        weights,
        settings.getMinInstancesPerNode(),
    )


def _checkpoint_blocks(blocks: DataFrame, folder: ManagedFolder) -> DataFrame:
    blocks.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        folder.path
    )
    return blocks.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(folder.path)


def _grow_trees(
    blocks: DataFrame, problems: _OneVsRestProblems, depth: int, first: bool
) -> list[Node]:
    """Grow the next tree for each model, level by level, and return the pruned trees' roots."""
    roots = [Node() for _ in problems.labels]
    visited_counts = [0] * len(roots)
    for _ in range(depth):
        trees, tree_arrays = [root.numbered() for root in roots], [
            TreeArrays(root) for root in roots
        ]
        frontier = {
            (model, position): node
            for model, tree in enumerate(trees)
            for position, (node, _) in enumerate(tree)
            if position >= visited_counts[model]
            and (
                node.sums is None
                or abs(weighted_variance(node.sums)) >= np.finfo(float).eps
            )
        }
        visited_counts = [len(tree) for tree in trees]
        for node_keys in batched(
            frontier, max(_CELLS_PER_PASS // problems.bins.bounds[-1], 1)
        ):
            _split(
                blocks,
                problems,
                tree_arrays,
                {key: frontier[key] for key in node_keys},
                first,
            )
    for root in roots:
        root.prune()
    return roots


def _split(
    blocks: DataFrame,
    problems: _OneVsRestProblems,
    routes: list[TreeArrays],
    waiting: dict[tuple[int, int], Node],
    first: bool,
) -> None:
    """Find the best split for each node in ``waiting`` in one pass over the data, and apply it in place."""
    nodes = list(waiting.values())
    node_stats = [(model, node.sums) for (model, _), node in waiting.items()]
    build_histograms = partial(problems.histograms, routes, list(waiting), first)
    histograms = blocks.mapInArrow(
        build_histograms, "node long, part long, sums binary"
    ).groupBy("node")
    splits_df = histograms.applyInArrow(
        lambda parts: problems.choose(node_stats, parts), "node long, grown binary"
    )
    for row in splits_df.collect():
        node, split_node = nodes[row.node], pickle.loads(row.grown)
        node.sums, node.split, node.children = (
            split_node.sums,
            split_node.split,
            split_node.children,
        )
