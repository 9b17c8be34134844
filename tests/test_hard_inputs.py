"""Tests model accuracy on difficult inputs: threshold labels, extreme outliers and high-cardinality categoricals."""

import json

import numpy as np
import pytest
from propensity.plans import linear, preparation, splitting, trees
from tests import brute_force
from tests.awkward_tables import make_modified_source
from tests.brute_force import load_sessions


def collect_trees(nodes_df) -> list[dict[int, dict]]:
    return brute_force.group_nodes_by_tree(nodes_df.toArrow().to_pylist())


def above_quantile(column: str, quantile: float):
    return lambda rows: rows[column] > rows[column][np.isfinite(rows[column])].quantile(
        quantile
    )


@pytest.mark.parametrize(
    ("column", "share"),
    [
        *[("product_related_duration", share) for share in (0.98, 0.988, 0.997)],
        ("page_values", 0.5),
    ],
)
def test_trees_recover_threshold_rule_at_any_quantile(
    spark, medium, tmp_path, column, share
):
    source = make_modified_source(
        medium, tmp_path, "revenue", above_quantile(column, share)
    )
    rows = load_sessions(source).complete
    root, best = trees.tree_cp_table(spark, source).orderBy("n_splits").collect()
    assert (root.rel_error, best.n_splits, best.rel_error) == (1, 1, 0)
    assert best.xerror * rows.revenue.sum() <= 2
    trees.forest_fit(spark, source, str(tmp_path / "out"))
    share = brute_force.vote_share(
        collect_trees(spark.read.parquet(str(tmp_path / "out" / "model"))), rows
    )
    assert ((share > 0.5) == rows.revenue).all()


def test_root_split_is_near_optimal_with_random_labels(spark, medium, tmp_path):
    source = make_modified_source(
        medium,
        tmp_path,
        "revenue",
        lambda rows: np.random.default_rng(3).random(len(rows)) < 0.5,
    )
    (tree,) = collect_trees(trees.tree_fit(spark, source))
    root, left, right = (
        brute_force.gini_impurity(tree[node_id]["n"], tree[node_id]["n_purchases"])
        for node_id in (1, 2, 3)
    )
    assert (
        root - left - right
        >= 0.97 * brute_force.find_best_split(load_sessions(source).complete, 33)[0]
    )


@pytest.mark.parametrize("far", [1e12, 1e15])
@pytest.mark.parametrize("label", [0, 1])
def test_single_outlier_does_not_cause_premature_convergence(
    spark, small, tmp_path, label, far
):
    sessions = load_sessions(small)
    rows = sessions.complete[
        np.isfinite(sessions.complete.weights) & (sessions.complete.weights > 0)
    ]
    outlier_id = rows.index[rows.revenue == label][0]
    source = make_modified_source(
        small,
        tmp_path,
        "page_values",
        lambda rows: rows.page_values.mask(rows.session_id == outlier_id, far),
    )
    fitted = linear.logistic_fit(spark, source, str(tmp_path / "out")).toPandas()
    loss = (
        -np.log(np.where(fitted.label, fitted.probability, 1 - fitted.probability))
        @ fitted.weights
    )

    # The outlier can be fitted perfectly. If its label is negative, that rules out a positive page_values coefficient.
    inliers = rows.drop(outlier_id)
    x = sessions.features(inliers if label else inliers.assign(page_values=0.0))
    beta = brute_force.fit_logistic(x, inliers.revenue, weights=inliers.weights)
    min_loss = brute_force.objective(x, inliers.revenue, beta, weights=inliers.weights)
    assert loss / inliers.weights.sum() == pytest.approx(min_loss, abs=1e-5)
    assert json.loads((tmp_path / "out" / "fit.json").read_text())["converged"]


@pytest.fixture(scope="module")
def strays(medium, tmp_path_factory) -> str:
    """Return a source where a third of the sessions have a unique visitor type, one of which sorts as the first level."""

    def add_unique_levels(rows):
        return rows.visitor_type.mask(
            rows.index % 3 == 0, "\tstray " + rows.session_id.astype(str)
        )

    return make_modified_source(
        medium, tmp_path_factory.mktemp("strays"), "visitor_type", add_unique_levels
    )


def test_encodes_all_high_cardinality_levels_as_features(spark, strays):
    sessions = load_sessions(strays)
    assert {
        row.n_features for row in splitting.split_shape_prior(spark, strays).collect()
    } == {len(sessions.names)}
    sampled_features = dict(
        preparation.design_matrix(spark, strays)
        .where("session_id % 300 = 0")
        .drop("label")
        .collect()
    )
    assert len(sessions.names) > 5_000
    assert np.array_equal(
        list(sampled_features.values()),
        sessions.features(sessions.complete.loc[list(sampled_features)]),
    )


def test_linear_models_handle_high_cardinality_column(spark, strays, medium, tmp_path):
    fitted = (
        linear.logistic_fit(spark, strays, str(tmp_path))
        .toPandas()
        .set_index("session_id")
    )
    loss = (
        -np.log(np.where(fitted.label, fitted.probability, 1 - fitted.probability))
        @ fitted.weights
    )
    # A session with a unique level can be fitted perfectly, regardless of the other coefficients.
    rows = (
        load_sessions(strays)
        .complete.loc[fitted.index]
        .query("~visitor_type.str.contains('stray')")
    )
    x = load_sessions(medium).features(rows)
    beta = brute_force.fit_logistic(x, rows.revenue, weights=rows.weights)
    min_loss = brute_force.objective(x, rows.revenue, beta, weights=rows.weights)
    assert loss / rows.weights.sum() == pytest.approx(min_loss, abs=1e-5)
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]

    terms = linear.elastic_net_fit(spark, strays, str(tmp_path)).toPandas()
    assert list(terms.query("alpha_tenths == 0").term) == [
        "intercept",
        *load_sessions(strays).names,
    ]
    assert all(
        json.loads((tmp_path / "fit.json").read_text())[
            "converged_by_alpha_tenths"
        ].values()
    )


def test_trees_handle_high_cardinality_column(spark, strays):
    rows, (tree,) = load_sessions(strays).complete, collect_trees(
        trees.tree_fit(spark, strays)
    )
    assert tree == brute_force.compute_node_counts(tree, rows)
    exact_errors = brute_force.tree_errors(brute_force.fit_exact_tree(rows))
    assert brute_force.tree_errors(tree) == pytest.approx(
        exact_errors, abs=0.005 * len(rows)
    )
    (split,) = (
        trees.best_gini_splits(spark, strays)
        .where("feature = 'visitor_type'")
        .collect()
    )
    assert split.gain == pytest.approx(
        brute_force.find_best_split(rows, 33, ["visitor_type"])[0]
    )
