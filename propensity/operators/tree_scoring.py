"""Scoring, node counts and feature importance for decision trees and forests."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, try_divide, when

from propensity.functions.values import (
    double_array,
    sql_double,
    sql_name,
    sql_text,
    sql_without_codegen,
)
from propensity.kernels.trees import leaves
from propensity.kernels.votes import VoteCounter
from propensity.models.trees import MAJORITY_THRESHOLD, Forest, Tree
from propensity.operators.encoding import encode_predictors
from propensity.operators.passes import RowPasses, Sums, to_matrix
from propensity.operators.sampling import DEFAULT_SEED, with_successor
from propensity.runtime import local_table, ensure_parallelism

_BLOCK_ROWS = 16_384

# Gini importances below this value are floating-point noise and are reported as 0.
_MIN_IMPORTANCE = 1e-6


def leaf_index(model: Forest) -> Column:
    """Build a nested conditional for each row's leaf index in a single tree; null for unscorable rows."""
    tree, layout = model.tree, model.layout

    def build_subtree_sql(index: int) -> str:
        name, threshold, levels = model.test_at(tree, index)
        if name is None:
            return str(index)
        if levels:
            condition = (
                f"{layout.sql_level(name)} IN ({', '.join(map(sql_text, levels))})"
            )
        else:
            condition = (
                "false"
                if threshold is None
                else f"{sql_name(name)} < {sql_double(threshold)}"
            )
        return f"if({condition}, {build_subtree_sql(tree.left[index])}, {build_subtree_sql(tree.left[index] + 1)})"

    return when(layout.scorable(), expr(sql_without_codegen(build_subtree_sql(0))))


def score_tree(df: DataFrame, model: Forest) -> DataFrame:
    """Score rows with a single tree, adding ``leaf_no``, the leaf's ``score`` and the majority ``prediction``."""
    node_numbers = expr(
        f"array({', '.join(f'{number}L' for number in model.tree.node_no)})"
    )
    leaf_cols = {
        "leaf_no": get(node_numbers, "_leaf"),
        "score": get(double_array(model.tree.score), "_leaf"),
    }
    return _with_prediction(
        df.withColumn("_leaf", leaf_index(model)).withColumns(leaf_cols).drop("_leaf")
    )


def score_forest(df: DataFrame, model: Forest) -> DataFrame:
    """Score rows with a forest, adding ``n_votes`` (positive votes), ``score`` and the majority ``prediction``.

    The score is the fraction of trees that vote positive (hard voting), not the mean of the leaf scores.
    Unscorable rows get nulls.
    """
    counter = _build_vote_counter(model)

    @arrow_udf("int")
    def count_votes(*columns: pa.Array) -> pa.Array:
        return pa.array(
            counter.votes(to_matrix(column.fill_null(0) for column in columns))
        )

    votes = when(
        model.layout.scorable(),
        count_votes(*encode_predictors(model.layout, model.levels)),
    )
    return _with_prediction(
        df.withColumn("n_votes", votes).withColumn(
            "score", col("n_votes") / len(model.trees)
        )
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "prediction", (col("score") > MAJORITY_THRESHOLD).cast("int")
    )


def _build_vote_counter(model: Forest) -> VoteCounter:
    cardinalities = [1 + len(model.levels[name]) for name in model.layout.categorical]
    return VoteCounter(model.trees, len(model.layout.numeric), cardinalities)


def recompute_node_counts(df: DataFrame, model: Forest) -> Forest:
    """Return the model with each node's class counts recomputed from ``df``, which must hold complete rows."""
    layout, trees = model.layout, model.trees
    leaf_counts = [np.zeros((len(tree), 2), dtype=np.int64) for tree in trees]
    if len(trees) == 1:
        for leaf, label, n in (
            df.groupBy(leaf_index(model).alias("leaf"), layout.outcome())
            .count()
            .collect()
        ):
            leaf_counts[0][leaf, label] = n
    else:

        def count_leaf_labels(block: np.ndarray) -> Iterator[tuple[int, Sums]]:
            label = block[:, -1].astype(np.intp)
            for tree_idx, leaf_idx in enumerate(
                leaves(trees, block[:, :-1], len(layout.numeric))
            ):
                yield tree_idx, (
                    np.bincount(
                        2 * leaf_idx + label, minlength=2 * len(trees[tree_idx])
                    ).reshape(-1, 2),
                )

        encoded_df = ensure_parallelism(df, layout.id).select(
            *encode_predictors(layout, model.levels), layout.outcome()
        )
        results = RowPasses(encoded_df).run(
            count_leaf_labels,
            _BLOCK_ROWS,
            keys=len(trees),
            cells=2 * sum(map(len, trees)),
        )
        for tree_idx, (counts,) in results.items():
            leaf_counts[tree_idx] = counts
    node_counts = [tree.rolled_up(counts) for tree, counts in zip(trees, leaf_counts)]
    return model.with_trees(
        *[
            replace(tree, counts=counts, mass=counts)
            for tree, counts in zip(trees, node_counts)
        ]
    )


def node_report(spark: SparkSession, model: Forest) -> DataFrame:
    """Report the decision rule, row count and positive rate of each node in a tree with populated node counts."""
    tree = model.tree
    conditions: dict[int, list[str]] = {0: []}
    for index in (index for depth_nodes in tree.tiers() for index in depth_nodes):
        name, threshold, levels = model.test_at(tree, index)
        if levels is None:
            split_value = -np.inf if threshold is None else threshold
            branch_conditions = f"{name} < {split_value}", f"{name} >= {split_value}"
        else:
            branch_conditions = f"{name} in {levels}", f"{name} not in {levels}"
        for side, condition in enumerate(branch_conditions):
            conditions[tree.left[index] + side] = [*conditions[index], condition]

    def format_rule(index: int) -> str:
        if index not in conditions:
            return "unreachable: below a leaf"
        return " and ".join(conditions[index]) or "all rows"

    depths = [int(number).bit_length() - 1 for number in tree.node_no]
    rules = map(format_rule, range(len(tree)))
    rows = zip(
        tree.node_no,
        depths,
        ~tree.is_inner,
        rules,
        tree.counts.sum(axis=1),
        tree.counts[:, 1],
    )
    schema = "node_no long, depth int, is_leaf boolean, rule_text string, n long, n_positive long"
    nodes_df = local_table(spark, rows, schema)
    total = lit(int(tree.counts[0].sum()))
    return nodes_df.withColumns(
        {
            "positive_rate": try_divide("n_positive", "n"),
            "row_share": try_divide("n", total),
        }
    )


def _impurity_decreases(tree: Tree) -> np.ndarray:
    """Return the decrease in weighted Gini impurity (2 * positives * negatives / rows) at each internal node."""
    left, right = (
        tree.mass[tree.left[tree.is_inner] + side].astype(float) for side in (0, 1)
    )
    denominator = left.sum(axis=1) * right.sum(axis=1) * (left + right).sum(axis=1)
    return (
        2
        * (left[:, 1] * right[:, 0] - right[:, 1] * left[:, 0]) ** 2
        / np.where(denominator > 0, denominator, 1)
    )


def gini_importance(spark: SparkSession, model: Forest) -> DataFrame:
    """Compute each predictor's mean decrease in impurity across trees with populated node counts.

    Returns ``feature``, ``n_splits``, ``n_trees`` (trees that split on it), ``importance`` and ``importance_share``.
    """
    n_features = len(model.layout.predictors)
    split_counts = np.array(
        [
            np.bincount(tree.feature[tree.is_inner], minlength=n_features)
            for tree in model.trees
        ]
    )
    gain = np.mean(
        [
            np.bincount(
                tree.feature[tree.is_inner], _impurity_decreases(tree), n_features
            )
            for tree in model.trees
        ],
        axis=0,
    )
    gain[gain < _MIN_IMPORTANCE] = 0
    shares = gain / gain.sum() if gain.any() else [None] * n_features
    rows = zip(
        model.layout.predictors,
        split_counts.sum(axis=0),
        (split_counts > 0).sum(axis=0),
        gain,
        shares,
    )
    schema = "feature string, n_splits int, n_trees int, importance double, importance_share double"
    return local_table(spark, rows, schema)


def permutation_importance(
    df: DataFrame, model: Forest, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in majority-vote accuracy on complete rows when each predictor is permuted.

    Each row takes the value of the next row in a random ordering, so all predictors share a single
    shuffle and a single scoring pass.
    """
    layout = model.layout
    counter = _build_vote_counter(model)
    n_features = len(model.layout.predictors)
    vote_threshold = MAJORITY_THRESHOLD * len(model.trees)

    def count_correct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (to_matrix(batch.columns) for batch in batches):
            features, next_features, label = np.hsplit(
                block, [n_features, 2 * n_features]
            )
            n_correct = (
                (counter.votes(features)[:, None] > vote_threshold) == label
            ).sum()
            n_correct_permuted = (
                (counter.votes_with_swaps(features, next_features) > vote_threshold)
                == label
            ).sum(axis=0)
            columns = [
                pa.array(layout.predictors),
                np.full(n_features, len(block)),
                np.full(n_features, n_correct),
                n_correct_permuted,
            ]
            yield pa.record_batch(
                columns, ["feature", "n", "n_correct", "n_correct_permuted"]
            )

    schema = "feature string, n long, n_correct long, n_correct_permuted long"
    encoded_df = df.select(
        layout.id,
        *encode_predictors(layout, model.levels),
        layout.outcome().alias("_label"),
    )
    pairs_df = with_successor(encoded_df, layout.id, layout.predictors, seed).select(
        *layout.predictors,
        *[col("successor")[name].alias(f"_next_{name}") for name in layout.predictors],
        "_label",
    )
    zeros_df = local_table(
        df.sparkSession, [(name, 0, 0, 0) for name in layout.predictors], schema
    )
    totals_df = (
        pairs_df.mapInArrow(count_correct, schema)
        .union(zeros_df)
        .groupBy("feature")
        .sum()
        .toDF(*zeros_df.columns)
    )
    return totals_df.withColumn(
        "accuracy_drop", expr("try_divide(n_correct - n_correct_permuted, n)")
    )
