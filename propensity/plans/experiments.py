"""Ablation studies of threshold flags and robust weights, and backtests of stored models."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from propensity.functions import metrics
from propensity.functions.values import flag_above
from propensity.models.linear import score_linear_models
from propensity.models.trees import MAJORITY_THRESHOLD
from propensity.operators import roc
from propensity.operators.encoding import Design
from propensity.operators.holdout import Holdout, holdout
from propensity.operators.robust import fit_robust
from propensity.operators.sampling import TEST, TRAIN
from propensity.operators.thresholds import predict_positive
from propensity.operators.training import VERDICT_COLUMNS, train_logistic
from propensity.operators.tree_scoring import score_forest, score_tree
from propensity.plans.trees import STORED_FOREST, STORED_TREE
from propensity.runtime import run_concurrently, local_table
from propensity.schema import ROBUST_PREDICTORS, SESSIONS, THRESHOLD_FLAGS
from propensity.sources.folders import Folder, resolve_output_folder
from propensity.sources.tables import (
    read_complete_sessions,
    read_linear_models,
    read_sessions,
    read_stored_trees,
)


def _evaluate_baselines(
    folder: Folder, variants: Mapping[str, Holdout]
) -> dict[str, dict]:
    """Train a logistic model per variant and return its metrics; the ``converged`` report records convergence."""

    def evaluate(dataset: Holdout) -> dict:
        trained, _ = train_logistic(dataset)
        return {"n_test": dataset.sizes[TEST], **trained.tuning, **trained.verdict()}

    results = dict(
        zip(
            variants,
            run_concurrently(
                folder.spark,
                *[partial(evaluate, dataset) for dataset in variants.values()],
            ),
        )
    )
    folder.report(
        "converged", **{name: result["converged"] for name, result in results.items()}
    )
    return results


def feature_flag_ablation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test whether each hand-crafted threshold flag, added individually, improves the baseline logistic model."""
    with holdout(read_sessions(spark, source), SESSIONS) as dataset:
        variants = {"baseline": dataset}
        for name, rule in THRESHOLD_FLAGS.items():
            design = Design(
                replace(SESSIONS, numeric=(*SESSIONS.numeric, name)),
                dataset.design.levels,
            )
            variants[name] = replace(
                dataset,
                rows=dataset.rows.withColumn(name, flag_above(*rule)),
                design=design,
            )
        results = _evaluate_baselines(
            resolve_output_folder(spark, output, "feature_flag_ablation"), variants
        )
    rows = [{"variant": name, **result} for name, result in results.items()]
    delta_cols = {"auc_change": "test_auc", "error_change": "error_rate"}
    return local_table(
        spark, rows, f"variant string, n_test long, {VERDICT_COLUMNS}"
    ).withColumns(
        {
            delta_col: col(metric) - lit(results["baseline"][metric])
            for delta_col, metric in delta_cols.items()
        }
    )


def robust_weight_ablation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test whether training with robustness weights improves the baseline logistic model.

    The weights are fitted on all complete sessions before splitting, as in the prepared file.
    """
    with holdout(read_sessions(spark, source), SESSIONS) as dataset:
        weighted_df = fit_robust(dataset.rows, SESSIONS, ROBUST_PREDICTORS).weigh(
            dataset.rows, SESSIONS
        )
        robust_dataset = replace(dataset, rows=weighted_df, weight=col("weight"))
        min_weights = {
            "unit": 1.0,
            "robust": robust_dataset.part(TRAIN).agg(F.min("weight")).first()[0],
        }
        folder = resolve_output_folder(spark, output, "robust_weight_ablation")
        results = _evaluate_baselines(
            folder, {"unit": dataset, "robust": robust_dataset}
        )
    rows = [
        {"weighting": name, "min_weight": min_weights[name], **result}
        for name, result in results.items()
    ]
    return local_table(
        spark,
        rows,
        f"weighting string, min_weight double, n_test long, {VERDICT_COLUMNS}",
    )


def stored_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Score the complete sessions with all stored models and compute metrics per model and month."""
    complete_df = read_complete_sessions(spark, source)
    by = ["model_name", "month_name"]
    linear_models, tree, forest = run_concurrently(
        spark,
        partial(read_linear_models, spark, source),
        *[
            partial(read_stored_trees, spark, source, name)
            for name in (STORED_TREE, STORED_FOREST)
        ],
    )
    # Round to nine decimals so that scores differing only by floating-point noise count as ties.
    columns = *by, F.round("score", 9).alias("score"), SESSIONS.outcome().alias("label")
    scored_dfs = (
        score_linear_models(complete_df, SESSIONS, linear_models).dropna(
            subset="score"
        ),
        score_tree(complete_df, tree).withColumn("model_name", lit(STORED_TREE)),
        score_forest(complete_df, forest).withColumn("model_name", lit(STORED_FOREST)),
    )
    scored_df = reduce(DataFrame.union, [df.select(*columns) for df in scored_dfs])
    predicted = predict_positive(MAJORITY_THRESHOLD, strict=True).cast("int")
    sum_cols = {
        "tp": predicted * col("n_positive"),
        "fp": predicted * col("n_negative"),
        "total_score": expr("score * (n_positive + n_negative)"),
    }
    totals_df = roc.auc_from_counts(
        roc.count_by_score(scored_df, by).withColumns(sum_cols), by, list(sum_cols)
    )
    counts_df = totals_df.selectExpr(
        "*",
        "n_positive - tp AS fn",
        "n_negative - fp AS tn",
        "n_positive + n_negative AS n",
    )
    return counts_df.select(
        *by,
        "n",
        col("n_positive").alias("n_purchases"),
        expr("total_score / n AS mean_score"),
        "auc",
        metrics.error_rate().alias("error_rate"),
        metrics.f_beta().alias("f2"),
    )
