"""Training, pruning, inspection and scoring of decision trees and random forests that predict purchases."""

from pyspark.sql import DataFrame, SparkSession

from propensity.models.trees import Forest
from propensity.operators import forest, pruning, tree_scoring
from propensity.operators.encoding import fit_levels
from propensity.operators.holdout import holdout
from propensity.operators.sampling import VALIDATION
from propensity.operators.splits import find_best_splits
from propensity.runtime import local_table
from propensity.schema import SESSIONS
from propensity.sources.folders import resolve_output_folder
from propensity.sources.progress import Progress
from propensity.sources.tables import (
    read_complete_sessions,
    read_sessions,
    read_stored_trees,
)

STORED_TREE = "single_tree"
STORED_FOREST = "voting_forest"

_SPLIT_COLUMNS = ("node_no", "feature", "cut", "left_levels")


def _load_trees_with_counts(
    spark: SparkSession, source: str, model_name: str
) -> Forest:
    return tree_scoring.recompute_node_counts(
        read_complete_sessions(spark, source),
        read_stored_trees(spark, source, model_name),
    )


def _fit_cross_validated_tree(
    spark: SparkSession, source: str
) -> pruning.CrossValidatedTree:
    complete_sessions = read_complete_sessions(spark, source)
    return pruning.cross_validate_tree(
        complete_sessions, SESSIONS, fit_levels(complete_sessions, SESSIONS)
    )


def best_gini_splits(spark: SparkSession, source: str) -> DataFrame:
    """Find the exact best binary split for each predictor; the best of these is a tree's root split."""
    return find_best_splits(
        read_complete_sessions(spark, source), SESSIONS, pruning.TREE_PLAN.min_leaf
    )


def tree_fit(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Fit a Gini decision tree with native categorical splits, save it as ``model`` and return its nodes."""
    complete_sessions = read_complete_sessions(spark, source)
    model = pruning.fit_tree(
        complete_sessions, SESSIONS, fit_levels(complete_sessions, SESSIONS)
    )
    nodes = resolve_output_folder(spark, output, "tree_fit").write(
        "model", model.to_table(spark, "tree")
    )
    return nodes.selectExpr(*_SPLIT_COLUMNS, "n", "n_positive AS n_purchases")


def tree_cp_table(spark: SparkSession, source: str) -> DataFrame:
    """Fit a tree and return the training and 10-fold cross-validation error of each nested subtree."""
    return _fit_cross_validated_tree(spark, source).table(spark)


def tree_prune_cv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a tree, prune it to the size with the lowest cross-validation error and save it as ``model``.

    Writes the selected size, its complexity parameter and its errors to ``chosen.json``.
    """
    cv_tree = _fit_cross_validated_tree(spark, source)
    folder = resolve_output_folder(spark, output, "tree_prune_cv")
    folder.report("chosen", **cv_tree.figures(cv_tree.best))
    nodes = folder.write("model", cv_tree.model(cv_tree.best).to_table(spark, "tree"))
    return nodes.selectExpr(
        *_SPLIT_COLUMNS, "n", "n_positive AS n_purchases", "node_score"
    )


def tree_prune_sequence(
    spark: SparkSession, source: str, model_name: str = STORED_TREE
) -> DataFrame:
    """Compute the cost-complexity pruning sequence of a saved tree on the current sessions."""
    steps = pruning.pruning_sequence(
        _load_trees_with_counts(spark, source, model_name).tree
    )
    root_errors = steps[0].errors
    rows = [
        (
            step.n_splits,
            step.errors,
            step.errors / root_errors if root_errors else None,
            step.cp,
        )
        for step in steps
    ]
    return local_table(
        spark, rows, "n_splits int, n_errors long, rel_error double, cp double"
    )


def tree_node_report(
    spark: SparkSession, source: str, model_name: str = STORED_TREE
) -> DataFrame:
    """Summarise each node of a saved tree as a segment, with its rule, session count and purchase rate."""
    column_mapping = {
        "n_positive": "n_purchases",
        "positive_rate": "purchase_rate",
        "row_share": "session_share",
    }
    return tree_scoring.node_report(
        spark, _load_trees_with_counts(spark, source, model_name)
    ).withColumnsRenamed(column_mapping)


def tree_score(
    spark: SparkSession,
    source: str,
    model_name: str = STORED_TREE,
    models: str | None = None,
) -> DataFrame:
    """Score every session with a saved tree.

    The tree is loaded from the ``model`` table at the path ``models`` if given, else from the source's node table.
    """
    model = read_stored_trees(spark, source, model_name, models)
    scored = tree_scoring.score_tree(read_sessions(spark, source), model)
    return scored.select(SESSIONS.id, "leaf_no", "score", "prediction")


def tree_importance(
    spark: SparkSession, source: str, model_name: str = STORED_TREE
) -> DataFrame:
    """Compute each predictor's Gini importance (impurity decrease) in a saved tree on the current sessions."""
    return tree_scoring.gini_importance(
        spark, _load_trees_with_counts(spark, source, model_name)
    ).drop("n_trees")


def forest_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest of 100 size-limited Gini trees, save it as ``model`` and return its nodes."""
    complete_sessions = read_complete_sessions(spark, source)
    model = forest.fit_forest(
        complete_sessions, SESSIONS, fit_levels(complete_sessions, SESSIONS)
    )
    nodes = resolve_output_folder(spark, output, "forest_fit").write(
        "model", model.to_table(spark, "forest")
    )
    return nodes.selectExpr(
        "tree_no", *_SPLIT_COLUMNS, "n AS n_drawn", "n_positive AS n_purchases"
    )


def forest_grid_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare 30 forest configurations by validation AUC; reruns with the same ``output`` resume after the last pass."""
    progress = Progress(
        resolve_output_folder(spark, output, "forest_grid_search").child("progress")
    )
    with holdout(read_sessions(spark, source), SESSIONS) as holdout_data:
        return forest.trial_table(
            spark,
            forest.search_forests(holdout_data, progress),
            holdout_data.sizes[VALIDATION],
        )


def forest_score(
    spark: SparkSession,
    source: str,
    model_name: str = STORED_FOREST,
    models: str | None = None,
) -> DataFrame:
    """Score every session with a saved forest, as the fraction of trees that vote for a purchase.

    The forest is loaded from the ``model`` table at the path ``models`` if given, else from the source's node table.
    """
    model = read_stored_trees(spark, source, model_name, models)
    scored = tree_scoring.score_forest(read_sessions(spark, source), model)
    return scored.select(SESSIONS.id, "n_votes", "score", "prediction")


def forest_gini_importance(
    spark: SparkSession, source: str, model_name: str = STORED_FOREST
) -> DataFrame:
    """Rank predictors by mean decrease in impurity across a saved forest."""
    importance = tree_scoring.gini_importance(
        spark, _load_trees_with_counts(spark, source, model_name)
    )
    return importance.selectExpr(
        "feature", "n_splits", "n_trees", "importance AS mean_decrease"
    )


def forest_permutation_importance(
    spark: SparkSession, source: str, model_name: str = STORED_FOREST
) -> DataFrame:
    """Measure the drop in a saved forest's accuracy when each predictor is permuted across sessions."""
    model = read_stored_trees(spark, source, model_name)
    return tree_scoring.permutation_importance(
        read_complete_sessions(spark, source), model
    )
