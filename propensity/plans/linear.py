"""Training, tuning and scoring jobs for logistic regression models of purchase propensity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from propensity.functions.values import is_finite
from propensity.models.linear import (
    LinearModel,
    linear_models_to_table,
    score_linear_models,
)
from propensity.operators import elastic_net
from propensity.operators.encoding import Design
from propensity.operators.holdout import holdout
from propensity.operators.logistic import Penalty, fit_logistic
from propensity.operators.robust import fit_robust
from propensity.operators.sampling import DEFAULT_SEED
from propensity.runtime import local_table
from propensity.schema import ROBUST_PREDICTORS, SESSIONS, SESSIONS_WITH_SHOP
from propensity.sources.folders import resolve_output_folder
from propensity.sources.progress import Progress
from propensity.sources.tables import (
    read_complete_sessions,
    read_linear_models,
    read_sessions,
)

# Mixing parameter (alpha, in tenths) and regularisation strength for an untuned elastic net.
DEFAULT_ALPHA_TENTHS = 4
DEFAULT_STRENGTH = math.exp(-5)


def _load_sessions_and_design(
    spark: SparkSession, source: str
) -> tuple[DataFrame, Design]:
    sessions_df = read_sessions(spark, source)
    return sessions_df.filter(SESSIONS.complete()), Design.fit(sessions_df, SESSIONS)


def robust_logit_weights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a robust logistic regression and return a weight per complete session, downweighting influential ones.

    The ``robust_fit`` report records the coefficients and whether the fit converged.
    """
    complete_df = read_complete_sessions(spark, source)
    fit = fit_robust(complete_df, SESSIONS, ROBUST_PREDICTORS)
    resolve_output_folder(spark, output, "robust_logit_weights").report(
        "robust_fit", **fit.summary()
    )
    return fit.weigh(complete_df, SESSIONS).select(SESSIONS.id, "probability", "weight")


def logistic_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit an unpenalised logistic regression with the stored case weights, save it, and return its fitted values."""
    sessions_df = read_sessions(spark, source)
    weight = col(SESSIONS.weight)
    train_df = sessions_df.filter(
        SESSIONS.complete() & is_finite(SESSIONS.weight) & (weight > 0)
    )
    if train_df.isEmpty():
        return local_table(
            spark, [], "session_id long, label int, weights double, probability double"
        )
    fits = fit_logistic(train_df, Design.fit(train_df, SESSIONS), weight=weight)
    folder = resolve_output_folder(spark, output, "logistic_fit")
    folder.report("fit", **fits.summary())
    folder.write("model", linear_models_to_table(spark, {"logistic": fits.model()}))
    scored_df = fits.model().score(train_df, SESSIONS)
    return scored_df.select(
        SESSIONS.id,
        SESSIONS.outcome().alias("label"),
        weight,
        col("score").alias("probability"),
    )


def elastic_net_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strength: float = DEFAULT_STRENGTH,
) -> DataFrame:
    """Fit ridge, elastic-net and lasso logistic regressions at one penalty strength and return their coefficients."""
    complete_df, design = _load_sessions_and_design(spark, source)
    alpha_tenths_grid = (0, DEFAULT_ALPHA_TENTHS, 10)
    fits = fit_logistic(
        complete_df,
        design,
        [Penalty(tenths / 10, strength) for tenths in alpha_tenths_grid],
    )
    folder = resolve_output_folder(spark, output, "elastic_net_fit")
    folder.report(
        "fit",
        converged_by_alpha_tenths=dict(zip(alpha_tenths_grid, fits.converged)),
        passes=fits.passes,
    )
    rows = [
        (tenths, *term)
        for index, tenths in enumerate(alpha_tenths_grid)
        for term in fits.terms(index).items()
    ]
    return local_table(spark, rows, "alpha_tenths int, term string, coefficient double")


def coefficient_path(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    alpha_tenths: int = DEFAULT_ALPHA_TENTHS,
) -> DataFrame:
    """Compute the elastic-net regularisation path, which shows when each feature enters the model.

    The ``fit`` report records whether all fits converged.
    """
    path_df, fits = elastic_net.coefficient_path(
        *_load_sessions_and_design(spark, source), alpha_tenths / 10
    )
    resolve_output_folder(spark, output, "coefficient_path").report(
        "fit", **fits.summary()
    )
    return path_df


def linear_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score every session with each stored logistic model and write ``scores`` partitioned by model.

    Models are loaded from the source's term table, or from a saved ``model`` at the path ``models``.
    """
    scored_df = score_linear_models(
        read_sessions(spark, source),
        SESSIONS,
        read_linear_models(spark, source, models),
    )
    output_df = scored_df.select("model_name", SESSIONS.id, "status", "score")
    return resolve_output_folder(spark, output, "linear_score").write(
        "scores", output_df, ["model_name"]
    )


def elastic_net_cv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    alpha_tenths: int = DEFAULT_ALPHA_TENTHS,
) -> DataFrame:
    """Select the elastic-net penalty by five-fold cross-validated AUC and the one-standard-error rule.

    The ``fit`` report records whether all fits converged.
    """
    complete_df, design = _load_sessions_and_design(spark, source)
    with elastic_net.folded_rows(complete_df, design) as cv_data:
        cv_results_df, fits = elastic_net.cross_validate(cv_data, [alpha_tenths])
    resolve_output_folder(spark, output, "elastic_net_cv").report(
        "fit", **fits.summary()
    )
    return cv_results_df.select(
        "lambda_no", "lambda_value", "mean_auc", "se_auc", "is_best", "is_chosen"
    )


def alpha_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune the elastic-net mixing parameter (alpha) on the validation set and save the best ``model``.

    The ``fit`` report records whether all fits converged. A rerun with the same ``output`` resumes after the last pass.
    """
    folder = resolve_output_folder(spark, output, "alpha_search")
    with holdout(read_sessions(spark, source), SESSIONS) as dataset:
        candidates = elastic_net.search_alphas(
            dataset, Progress(folder.child("progress"))
        )
    folder.report("fit", converged=all(candidate.converged for candidate in candidates))
    best_model = LinearModel(elastic_net.best_candidate(candidates).terms)
    folder.write("model", linear_models_to_table(spark, {"elastic_net": best_model}))
    return elastic_net.candidate_table(spark, candidates).drop("seed")


def shop_effect_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate shop effects, controlling for visitor behaviour, using an alpha search with one indicator per shop.

    Returns the regularisation path for the best alpha. Writes ``alphas`` (the selected candidate per alpha), the best
    ``model``, and ``shops`` (shops with a nonzero coefficient and their odds ratios against the other shops). The
    ``fit`` report records the passes and levels of each wave. A rerun with the same ``output`` resumes after the
    last pass.
    """
    folder = resolve_output_folder(spark, output, "shop_effect_search")
    with holdout(read_sessions(spark, source), SESSIONS_WITH_SHOP) as dataset:
        candidates, path_df, fits = elastic_net.trace_alpha_search(
            dataset, Progress(folder.child("progress"))
        )
    folder.report("fit", **fits.summary())
    model_df = linear_models_to_table(
        spark,
        {"shop_effects": LinearModel(elastic_net.best_candidate(candidates).terms)},
    )
    effect_exprs = (
        "bigint(substring_index(term, '=', -1)) AS shop_id",
        "coefficient",
        "exp(coefficient) AS odds_ratio",
    )
    table_builders = {
        "alphas": lambda: elastic_net.candidate_table(spark, candidates).drop("seed"),
        "model": lambda: model_df,
        "shops": lambda: model_df.filter(
            "startswith(term, 'shop_id=') AND coefficient != 0"
        ).selectExpr(*effect_exprs),
    }
    folder.write_all(table_builders)
    leading_cols = ["lambda_no", "term", "lambda_value", "coefficient"]
    return path_df.select(*leading_cols, *path_df.drop(*leading_cols).columns)


def alpha_stability(
    spark: SparkSession, source: str, output: str | None = None, draws: int = 10
) -> DataFrame:
    """Repeat the alpha search with different random fold assignments to check whether the best alpha is stable.

    Returns one row per alpha with its win count and the variation in its validation AUC and selected penalty.
    The first repetition uses the same folds as ``alpha_search``, and all repetitions share the holdout split.
    """
    progress = Progress(
        resolve_output_folder(spark, output, "alpha_stability").child("progress")
    )
    with holdout(read_sessions(spark, source), SESSIONS) as dataset:
        candidates = elastic_net.search_alphas(
            dataset, progress, seeds=range(DEFAULT_SEED, DEFAULT_SEED + draws)
        )
    agg_exprs = (
        "int(count(*)) AS n_draws",
        "int(count_if(is_best)) AS n_wins",
        "count_if(is_best) / count(*) AS win_share",
        "avg(validation_auc) AS mean_validation_auc",
        "stddev_samp(validation_auc) AS sd_validation_auc",
        "min(lambda_no) AS min_lambda_no",
        "max(lambda_no) AS max_lambda_no",
    )
    return (
        elastic_net.candidate_table(spark, candidates)
        .groupBy("alpha_tenths")
        .agg(*map(expr, agg_exprs))
    )
