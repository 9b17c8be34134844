"""Tests logistic, robust and elastic-net fits against single-machine reference solvers."""

import json
import math

import numpy as np
import pytest

from propensity import Layout
from propensity.models.linear import LinearModel, linear_models_from_table
from propensity.plans import linear
from propensity.schema import ROBUST_PREDICTORS
from tests import brute_force
from tests.brute_force import load_sessions

SINGLE_FEATURE_LAYOUT = Layout("id", "y", numeric=("x",))


def assert_minimises_objective(
    terms: dict[str, float],
    sessions: brute_force.Sessions,
    alpha: float,
    lambda_value: float,
) -> None:
    assert list(terms) == ["intercept", *sessions.names]
    x = sessions.features(sessions.complete)
    y = sessions.complete.revenue
    beta = np.array(list(terms.values()))
    exact_beta = brute_force.fit_logistic(x, y, alpha, lambda_value)
    assert (
        brute_force.objective(x, y, beta, alpha, lambda_value)
        < brute_force.objective(x, y, exact_beta, alpha, lambda_value) + 1e-8
    )
    assert ((beta == 0) == (exact_beta == 0)).all()


def exact_fold_aucs(
    sessions: brute_force.Sessions, rows, alpha: float, lambda_value: float
) -> tuple[float, float]:
    x = sessions.features(rows)
    y = rows.revenue.to_numpy()
    folds = brute_force.assign_folds(rows.index, 5)
    aucs, fold_sizes = [], np.bincount(folds)[1:]
    for held_out in (folds == fold for fold in range(1, 6)):
        beta = brute_force.fit_logistic(x[~held_out], y[~held_out], alpha, lambda_value)
        aucs.append(
            brute_force.auc(
                brute_force.predict_probabilities(x[held_out], beta), y[held_out]
            )
        )
    mean = np.average(aucs, weights=fold_sizes)
    return mean, math.sqrt(np.average((aucs - mean) ** 2, weights=fold_sizes) / 4)


def test_weighted_fit_minimises_log_loss_and_saved_model_reproduces_scores(
    spark, source, tmp_path
):
    fitted = (
        linear.logistic_fit(spark, source, str(tmp_path))
        .toPandas()
        .set_index("session_id")
    )
    sessions = load_sessions(source)
    rows = sessions.complete[
        np.isfinite(sessions.complete.weights) & (sessions.complete.weights > 0)
    ]
    assert sorted(fitted.index) == sorted(rows.index)

    x = sessions.features(rows)
    p = fitted.probability[rows.index]
    exact_beta = brute_force.fit_logistic(x, rows.revenue, weights=rows.weights)
    loss = -np.average(np.log(np.where(rows.revenue, p, 1 - p)), weights=rows.weights)
    assert loss == pytest.approx(
        brute_force.objective(x, rows.revenue, exact_beta, weights=rows.weights),
        abs=1e-7,
    )
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]

    rescored = linear.linear_score(
        spark, source, models=str(tmp_path / "model")
    ).toPandas()
    assert (rescored.set_index("session_id").score[rows.index] == p).all()


def test_elastic_net_fits_minimise_objective(spark, source):
    coefficients = linear.elastic_net_fit(spark, source).toPandas()
    assert set(coefficients.alpha_tenths) == {0, 4, 10}
    for alpha_tenths, model in coefficients.groupby("alpha_tenths"):
        assert_minimises_objective(
            dict(zip(model.term, model.coefficient)),
            load_sessions(source),
            alpha_tenths / 10,
            math.exp(-5),
        )


def test_regularisation_path_minimises_objective_at_every_lambda(spark, source):
    coefficients = linear.coefficient_path(spark, source).toPandas()
    sessions = load_sessions(source)
    assert sorted(set(coefficients.lambda_value)) == pytest.approx(
        np.exp(np.linspace(-6, 2, 25))
    )
    for lambda_value, model in coefficients.groupby("lambda_value"):
        assert_minimises_objective(
            dict(zip(model.term, model.coefficient)), sessions, 0.4, lambda_value
        )
    positive_rate = sessions.complete.revenue.mean()
    assert coefficients.query(
        "lambda_no == 25 and coefficient != 0"
    ).coefficient.item() == pytest.approx(math.log(positive_rate / (1 - positive_rate)))


def test_alpha_search_matches_exact_fits_and_saves_best_model(spark, source, tmp_path):
    results = linear.alpha_search(spark, source, str(tmp_path)).toPandas()
    sessions = load_sessions(source)
    assert list(results.alpha_tenths) == list(range(11))
    assert results[results.is_best].index.item() == results.validation_auc.idxmax()
    saved_model = linear_models_from_table(spark.read.parquet(str(tmp_path / "model")))[
        "elastic_net"
    ]
    for row in results.itertuples():
        penalty = row.alpha_tenths / 10, row.lambda_value
        beta = brute_force.fit_logistic(
            sessions.features(sessions.train), sessions.train.revenue, *penalty
        )
        scores = brute_force.predict_probabilities(
            sessions.features(sessions.validation), beta
        )
        assert row.validation_auc == pytest.approx(
            brute_force.auc(scores, sessions.validation.revenue), abs=1e-3
        )
        assert row.cv_auc == pytest.approx(
            exact_fold_aucs(sessions, sessions.train, *penalty)[0], abs=1e-3
        )
        if row.is_best:
            assert [
                saved_model.terms[name] for name in ("intercept", *sessions.names)
            ] == pytest.approx(beta, abs=1e-4)


def test_alpha_stability_selects_one_best_alpha_per_draw(spark, small):
    results = (
        linear.alpha_stability(spark, small, draws=3)
        .toPandas()
        .set_index("alpha_tenths")
        .sort_index()
    )
    first_draw = linear.alpha_search(spark, small).toPandas().set_index("alpha_tenths")
    assert results.n_wins.sum() == 3 and set(results.n_draws) == {3}
    assert results.n_wins[first_draw.is_best].item() >= 1
    assert first_draw.lambda_no.between(
        results.min_lambda_no, results.max_lambda_no
    ).all()
    assert (results.min_lambda_no < results.max_lambda_no).any()


def test_empty_input_yields_no_fitted_values_and_elastic_net_raises(spark, empty):
    assert (
        linear.logistic_fit(spark, empty).isEmpty()
        and linear.robust_logit_weights(spark, empty).isEmpty()
    )
    with pytest.raises(ValueError, match="no rows"):
        linear.elastic_net_fit(spark, empty)


def test_scoring_returns_valid_probabilities_when_terms_overflow(spark):
    layout = Layout("id", "y", numeric=("a", "b"))
    model = LinearModel({"a": 10.0, "b": -10.0})
    df = spark.createDataFrame(
        [(1, 1e308, 1e308), (2, 1e308, 0.0), (3, 0.0, 1e308)],
        "id long, a double, b double",
    )
    assert [row.score for row in model.score(df, layout).orderBy("id").collect()] == [
        0.5,
        1.0,
        0.0,
    ]


def test_robust_fit_solves_estimating_equations(spark, source, tmp_path):
    rows = load_sessions(source).complete
    fitted = (
        linear.robust_logit_weights(spark, source, str(tmp_path))
        .toPandas()
        .set_index("session_id")
    )
    assert sorted(fitted.index) == sorted(rows.index)
    x = rows[list(ROBUST_PREDICTORS)].to_numpy(float)
    p = fitted.probability[rows.index].to_numpy()
    expected_weights, score = brute_force.robust_weights(x, rows.revenue.to_numpy(), p)
    assert fitted.weight[rows.index].to_numpy() == pytest.approx(
        expected_weights, rel=1e-6
    )
    assert np.abs(score).max() < 1e-7

    fit_summary = json.loads((tmp_path / "robust_fit.json").read_text())
    assert fit_summary["converged"]
    assert brute_force.predict_probabilities(
        x, np.array(list(fit_summary["coefficients"].values()))
    ) == pytest.approx(p)
