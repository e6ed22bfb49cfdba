"""Multiclass decision trees using Gini impurity on binned features. Multiple trees share each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step
from scoreloom.functions.vectors import map_vectors
from scoreloom.models.ensembles.binning import BinnedBlock, Thresholds, binned
from scoreloom.models.ensembles.draws import Draws
from scoreloom.models.ensembles.growth import (
    Counts,
    GrowingTree,
    Histograms,
    TreeLimits,
    bin_sums,
    grow_together,
)
from scoreloom.models.ensembles.model import Tree
from scoreloom.operators.splits import DEFAULT_SEED, class_labels, class_index

# Trees are batched so that one pass's histograms stay within this many cells at the widest tree level.
CELLS_PER_PASS = 2**24


@dataclass(eq=False)
class BinnedTreeClassifier(Learner):
    """Fit a Gini decision tree to ``features``. ``key`` must be unique; rows with a null ``label`` are dropped.

    Candidate splits are the boundaries of each feature's ``max_bins`` bins, which suits wide vectors and shallow trees.
    """

    key: str
    label: str
    max_depth: int = 5
    min_leaf: int = 1
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def fit_members(
        self, dataset: DataFrame, sampler: Draws
    ) -> list[ClassificationTreeModel]:
        """Fit one tree per sample. Rows are binned, shuffled and cached once, and each tree level takes one pass."""
        if self.max_depth < 1:
            raise ValueError("max_depth must be positive.")
        classes = class_labels(dataset, self.label)
        labelled_df = dataset.filter(F.isnotnull(self.label))
        if not classes:
            raise ValueError("There are no rows to fit.")
        indexed_df = labelled_df.withColumn(
            self.label, class_index(self.label, classes)
        )
        limits, trees = TreeLimits(self.max_depth, min_leaf=self.min_leaf), []
        with (
            binned(
                indexed_df, self.key, self.label, self.max_bins, self.seed, len(classes)
            ) as binned_data,
            sampler.weights(
                binned_data.blocks, binned_data.count, BinnedBlock.row_counts
            ) as weights,
        ):
            cells_per_tree = (
                len(classes)
                * (1 + sum(map(len, binned_data.thresholds)))
                * min(2 ** (self.max_depth - 1), binned_data.count)
            )
            while len(trees) < sampler.members:
                tree_ids = range(len(trees), sampler.members)[
                    : max(1, CELLS_PER_PASS // cells_per_tree)
                ]
                builders = {
                    tree_id: _ClassificationTreeBuilder(binned_data.thresholds, limits)
                    for tree_id in tree_ids
                }
                trees += grow_together(
                    builders, weights, partial(_build_class_histograms, len(classes))
                )
        return [
            ClassificationTreeModel.of(tree, binned_data.thresholds, classes)
            for tree in trees
        ]

    def _fit(self, dataset: DataFrame) -> ClassificationTreeModel:
        return self.fit_members(dataset, Draws(1, replace=False))[0]


@dataclass(eq=False)
class ClassificationTreeModel(Step):
    """Adds the leaf's class distribution as ``probability`` and the most probable class as ``prediction``.

    Ties resolve to the first class. An internal node's children are at ``left`` and ``left + 1``; a leaf has
    ``left == 0``. Missing values are routed right.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    shares: np.ndarray
    classes: Sequence

    @classmethod
    def of(
        cls, tree: Tree, thresholds: Thresholds, classes: Sequence
    ) -> ClassificationTreeModel:
        """Resolve a tree's split indices to features and thresholds, so that inference needs no binning."""
        features = np.append(
            np.repeat(np.arange(len(thresholds)), list(map(len, thresholds))), 0
        )
        return cls(
            features[tree.split],
            np.concatenate([*thresholds, [0]])[tree.split],
            tree.left,
            tree.value,
            classes,
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return class probabilities for a batch of vectors inside a task."""
        node_ids = np.zeros(len(vectors), np.intp)
        while len(active_rows := np.flatnonzero(self.left[node_ids])):
            current_nodes = node_ids[active_rows]
            node_ids[active_rows] = self.left[current_nodes] + ~(
                vectors[active_rows, self.feature[current_nodes]]
                <= self.threshold[current_nodes]
            )
        return self.shares[node_ids]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = map_vectors(
            dataset.sparkSession, "features", self.probabilities, "array<double>"
        )
        return with_predicted_class(
            dataset.withColumn("probability", probabilities), self.classes
        )


def with_predicted_class(scored_df: DataFrame, classes: Sequence) -> DataFrame:
    """Add the class with the highest ``probability`` as ``prediction``. Ties resolve to the first class."""
    argmax_position = F.array_position("probability", F.array_max("probability")).cast(
        "int"
    )
    return scored_df.withColumn(
        "prediction", F.element_at(F.lit(list(classes)), argmax_position)
    )


class _ClassificationTreeBuilder(GrowingTree):
    """Builds a tree from histograms with one channel per class.

    The weight channel is their sum, so it is computed here and inserted at index 1 instead of being transferred.
    """

    def absorb(self, histograms: Histograms) -> None:
        super().absorb(
            Histograms(
                np.insert(histograms.sums, 1, histograms.sums.sum(axis=0), axis=0)
            )
        )

    def _values(self, sums: np.ndarray, step_size: float) -> np.ndarray:
        return step_size * (np.delete(sums, 1, axis=0) / sums[1]).T

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sum(count * (count / sums[1]) for count in (sums[0], *sums[2:]))


def _build_class_histograms(
    n_classes: int,
    block: BinnedBlock,
    rows: np.ndarray,
    places: np.ndarray,
    n_nodes: int,
    weights: np.ndarray,
) -> Histograms:
    """Build per-class histograms. A row has only one class, so each (class, node) pair is summed as a separate node."""
    places = places + n_nodes * block.labels.take(rows).astype(np.intp)
    codes, row_indices = block.codes.narrowed(rows)
    (counts,) = bin_sums(
        codes, places, n_classes * n_nodes, [weights], rows=row_indices
    )
    return Counts(counts.reshape(n_classes, n_nodes, -1))
