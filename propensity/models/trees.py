"""Array-based classification trees and forests, and their serialization to a node table.

The root is node 1 and node ``n`` has the children ``2n`` (left) and ``2n + 1``. A row goes left if its
value is strictly below the node's threshold (``cut``) or its level is one of the left levels, and right otherwise.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from propensity.layout import Layout, Levels
from propensity.runtime import collect_bounded, local_table

LEAF = -1
MAX_STORED_NODES = 500_000

# A leaf predicts the positive class if its score is strictly above this threshold.
MAJORITY_THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class Tree:
    """Parallel arrays with one entry per node, sorted by ``node_no`` so that parents precede their children.

    Attributes:
        node_no: The node's number.
        feature: The index of the split predictor, or ``LEAF``.
        cut: The threshold of a numeric split, otherwise NaN.
        listed: One row per level that goes left, rather than per node: the node index and the 1-based level code.
        counts: The numbers of negative and positive rows that reach the node.
        mass: The total case weights of those rows, equal to ``counts`` for unit weights.
        score: The node's predicted probability of the positive class.
    """

    node_no: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    listed: np.ndarray
    counts: np.ndarray
    mass: np.ndarray
    score: np.ndarray

    @classmethod
    def of_leaves(
        cls, node_no: np.ndarray, counts: np.ndarray, mass: np.ndarray
    ) -> "Tree":
        """Create leaf nodes, each scored by the positive fraction of its total case weight (``mass``)."""
        n_nodes = len(node_no)
        total_weight = mass.sum(axis=1)
        score = np.divide(
            mass[:, 1], total_weight, out=np.zeros(n_nodes), where=total_weight > 0
        )
        empty_levels = np.empty((0, 2), dtype=np.int64)
        return cls(
            node_no,
            np.full(n_nodes, LEAF),
            np.full(n_nodes, np.nan),
            empty_levels,
            counts.astype(np.int64),
            mass,
            score,
        )

    def __len__(self) -> int:
        return len(self.node_no)

    @property
    def is_inner(self) -> np.ndarray:
        """A boolean mask of the internal (split) nodes."""
        return self.feature != LEAF

    @property
    def depth(self) -> int:
        """The number of levels below the root."""
        return int(self.node_no[-1]).bit_length() - 1

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return int(self.is_inner.sum()) + 1

    @property
    def n_misclassified(self) -> int:
        """The number of rows in ``counts`` that are misclassified by their leaf."""
        return int(
            np.where(
                self.score > MAJORITY_THRESHOLD, self.counts[:, 0], self.counts[:, 1]
            )[~self.is_inner].sum()
        )

    @cached_property
    def left(self) -> np.ndarray:
        """The index of each internal node's left child; the right child is next. A leaf points to itself."""
        return np.where(
            self.is_inner,
            np.searchsorted(self.node_no, 2 * self.node_no),
            np.arange(len(self)),
        )

    def tiers(self) -> Iterator[np.ndarray]:
        """Yield the indices of the reachable internal nodes breadth-first, one array per depth."""
        nodes = np.zeros(1, dtype=np.intp)
        while (nodes := nodes[self.feature[nodes] != LEAF]).size:
            yield nodes
            nodes = (self.left[nodes, None] + (0, 1)).ravel()

    def rolled_up(self, leaf_totals: np.ndarray) -> np.ndarray:
        """Aggregate per-leaf totals bottom-up into the internal nodes."""
        totals = leaf_totals.copy()
        for nodes in reversed(list(self.tiers())):
            totals[nodes] = totals[self.left[nodes]] + totals[self.left[nodes] + 1]
        return totals

    def ends(self, split_mask: np.ndarray) -> np.ndarray:
        """Map each node to the ancestor it collapses into, or to itself, when only ``split_mask`` splits are kept."""
        targets = np.arange(len(self))
        for nodes in self.tiers():
            pruned = nodes[~split_mask[nodes] | (targets[nodes] != nodes)]
            targets[self.left[pruned]] = targets[self.left[pruned] + 1] = targets[
                pruned
            ]
        return targets

    def keeping(self, split_mask: np.ndarray) -> "Tree":
        """Return the tree pruned to the splits selected by ``split_mask``."""
        node_mask = self.ends(split_mask) == np.arange(len(self))
        node, code = self.listed[(split_mask & node_mask)[self.listed[:, 0]]].T
        feature = np.where(split_mask, self.feature, LEAF)[node_mask]
        cut = np.where(split_mask, self.cut, np.nan)[node_mask]
        left_codes = np.column_stack([node_mask.cumsum()[node] - 1, code])
        return Tree(
            self.node_no[node_mask],
            feature,
            cut,
            left_codes,
            self.counts[node_mask],
            self.mass[node_mask],
            self.score[node_mask],
        )


@dataclass(frozen=True, eq=False)
class Forest:
    """One or more trees, with the predictors and level codes that they refer to."""

    layout: Layout
    levels: Levels
    trees: Sequence[Tree]

    @property
    def tree(self) -> Tree:
        """The only tree of a single-tree model."""
        if len(self.trees) != 1:
            raise ValueError(f"expected a single tree, found {len(self.trees)}")
        return self.trees[0]

    def with_trees(self, *trees: Tree) -> "Forest":
        """Return a forest of the given trees with the same predictors and levels."""
        return Forest(self.layout, self.levels, trees)

    def test_at(
        self, tree: Tree, index: int
    ) -> tuple[str | None, float | None, list[str] | None]:
        """Return a node's split predictor, threshold and left levels, with None for any that do not apply."""
        if tree.feature[index] == LEAF:
            return None, None, None
        name = self.layout.predictors[tree.feature[index]]
        if name in self.levels:
            codes = np.sort(tree.listed[tree.listed[:, 0] == index, 1])
            return name, None, [self.levels[name][code - 1] for code in codes.tolist()]
        return name, None if np.isnan(tree.cut[index]) else float(tree.cut[index]), None

    def to_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Serialize to the node table read by ``from_table``, adding the row counts ``n`` and ``n_positive``."""
        rows = [
            (
                model_name,
                tree_no,
                node_no,
                *self.test_at(tree, index),
                score,
                sum(counts),
                counts[1],
            )
            for tree_no, tree in enumerate(self.trees, 1)
            for index, (node_no, score, counts) in enumerate(
                zip(tree.node_no.tolist(), tree.score.tolist(), tree.counts.tolist())
            )
        ]
        schema = (
            "model_name string, tree_no int, node_no long, feature string, cut double, left_levels array<string>, "
            "node_score double, n long, n_positive long"
        )
        return local_table(spark, rows, schema)

    @classmethod
    def from_table(cls, nodes: DataFrame, layout: Layout, model_name: str) -> "Forest":
        """Load one model from a node table. A node without a feature is a leaf, even if it has stored descendants."""
        columns = ("tree_no", "node_no", "feature", "cut", "left_levels", "node_score")
        model_nodes = nodes.filter(col("model_name") == model_name).select(*columns)
        rows = {
            row[:2]: row
            for row in collect_bounded(
                model_nodes, MAX_STORED_NODES, f"nodes in {model_name!r}"
            )
        }
        if not rows:
            raise ValueError(f"there is no stored model named {model_name!r}")
        seen_levels: dict[str, set[str]] = {name: set() for name in layout.categorical}
        for _, _, feature, _, left_levels, _ in rows.values():
            if feature is not None and feature not in layout.predictors:
                raise ValueError(
                    f"{model_name!r} tests {feature!r}, which is not a predictor"
                )
            if feature in seen_levels:
                seen_levels[feature].update(left_levels or ())
        levels = {
            name: tuple(sorted(values - {None})) for name, values in seen_levels.items()
        }
        rows_by_tree = [
            [rows[key] for key in keys]
            for _, keys in groupby(sorted(rows), key=lambda key: key[0])
        ]
        level_codes = {
            (name, level): code
            for name in levels
            for code, level in enumerate(levels[name], 1)
        }
        return cls(
            layout,
            levels,
            [
                _tree_from_rows(tree_rows, layout, level_codes)
                for tree_rows in rows_by_tree
            ],
        )


def _tree_from_rows(
    rows: Sequence[Row], layout: Layout, level_codes: Mapping[tuple[str, str], int]
) -> Tree:
    tree_nos, node_nos, names, cuts, left_levels, scores = zip(*rows)
    required = {
        1,
        *[
            2 * node_no + side
            for node_no, name in zip(node_nos, names)
            if name is not None
            for side in (0, 1)
        ],
    }
    if missing := required.difference(node_nos):
        raise ValueError(f"tree {tree_nos[0]} lacks the nodes {sorted(missing)}")

    split_levels = (
        (index, (names[index], level))
        for index, levels in enumerate(left_levels)
        for level in levels or ()
    )
    left_codes = np.array(
        sorted(
            {
                (index, level_codes[key])
                for index, key in split_levels
                if key in level_codes
            }
        ),
        np.int64,
    ).reshape(-1, 2)
    feature = [
        LEAF if name is None else layout.predictors.index(name) for name in names
    ]
    cut = np.array(
        [value if name in layout.numeric else None for name, value in zip(names, cuts)],
        dtype=float,
    )
    zero_counts = np.zeros((len(rows), 2), dtype=np.int64)
    return Tree(
        np.array(node_nos),
        np.array(feature),
        cut,
        left_codes,
        zero_counts,
        zero_counts,
        np.array(scores),
    )
