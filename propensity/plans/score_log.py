"""Model evaluation from logged scores, without loading the models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, posexplode, when

from propensity.functions import metrics
from propensity.functions.values import is_finite
from propensity.operators import roc, thresholds
from propensity.operators.elastic_net import LAMBDAS
from propensity.operators.holdout import SPLIT_COLUMN, build_holdout_report
from propensity.operators.ranking import add_row_numbers
from propensity.operators.rows import join_group_stats, get_top_rows
from propensity.operators.sampling import TEST, TRAIN, VALIDATION
from propensity.operators.selection import one_standard_error_rule
from propensity.operators.thresholds import (
    DEFAULT_THRESHOLD,
    HAS_VALID_SCORE,
    HAS_VALID_SCORE_AND_LABEL,
)
from propensity.runtime import checkpoint_dataframe
from propensity.sources.folders import resolve_output_folder
from propensity.sources.tables import read_table

_MODEL = ["model_name"]
_MODEL_AND_SPLIT = ["model_name", SPLIT_COLUMN]
_TREE_MODELS = ("tree", "forest")


def _read_valid_scores(spark: SparkSession, source: str, *extra: str) -> DataFrame:
    """Read logged scores that are valid probabilities with a 0/1 label, deduplicating redelivered records."""
    score_log = read_table(spark, source, "model_scores")
    return (
        score_log.filter(HAS_VALID_SCORE_AND_LABEL)
        .select("score_id", *_MODEL_AND_SPLIT, "score", "label", *extra)
        .distinct()
    )


def _filter_by_split(scores: DataFrame, split: str) -> DataFrame:
    return scores.filter(col(SPLIT_COLUMN) == split)


def _threshold_grid_for_model() -> Column:
    is_tree = col("model_name").isin(*_TREE_MODELS)
    return when(is_tree, thresholds.TREE_GRID.column()).otherwise(
        thresholds.LINEAR_GRID.column()
    )


def _compute_priors(scores: DataFrame) -> DataFrame:
    return (
        _filter_by_split(scores, TRAIN)
        .groupBy(_MODEL)
        .agg(avg("label").alias("prior"), F.count("*").alias("n_train"))
    )


def _validation_sweep(scores: DataFrame) -> DataFrame:
    return thresholds.threshold_sweep(
        _filter_by_split(scores, VALIDATION), _threshold_grid_for_model(), _MODEL
    )


def apply_threshold(
    spark: SparkSession, source: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert each logged score to a prediction, using both inclusive and strict threshold comparisons."""
    score_log = read_table(spark, source, "model_scores").select(
        "score_id", "model_name", "session_id", "score", "label"
    )
    predicted = thresholds.predict_positive(threshold)
    scores = score_log.distinct().withColumn(
        "score", expr(f"if({HAS_VALID_SCORE}, score, NULL)")
    )
    return scores.select(
        "score_id",
        "model_name",
        "session_id",
        predicted.cast("int").alias("prediction"),
        thresholds.predict_positive(threshold, strict=True)
        .cast("int")
        .alias("strict_prediction"),
        metrics.confusion_cell(predicted, col("label")).alias("outcome"),
    )


def confusion_matrix(
    spark: SparkSession, source: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix per model and split; scores strictly above the threshold are positive."""
    predicted = thresholds.predict_positive(threshold, strict=True)
    return thresholds.confusion_matrix_long(
        _read_valid_scores(spark, source), predicted, _MODEL_AND_SPLIT
    )


def metrics_at_prior(spark: SparkSession, source: str) -> DataFrame:
    """Compute error rate, precision, recall and F2, using each model's training class prior as the threshold."""
    scores = checkpoint_dataframe(_read_valid_scores(spark, source))
    with_prior = join_group_stats(scores, _compute_priors(scores), _MODEL, "n_train")
    predicted = thresholds.predict_positive(col("prior"), strict=True)
    counts = thresholds.confusion_counts(
        with_prior, predicted, [*_MODEL_AND_SPLIT, "prior"]
    )
    return counts.select(
        *_MODEL_AND_SPLIT,
        "prior",
        expr("tp + fp + fn + tn AS n"),
        metrics.error_rate().alias("error_rate"),
        metrics.precision().alias("precision"),
        metrics.recall().alias("recall"),
        metrics.f_beta().alias("f2"),
    )


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full ROC curve per model and split."""
    return roc.roc_curve(_read_valid_scores(spark, source), _MODEL_AND_SPLIT)


def roc_curve_thinned(spark: SparkSession, source: str) -> DataFrame:
    """Downsample each ROC curve to about 500 exact points, staying within 0.004 of the full curve."""
    return roc.downsampled_roc_curve(
        _read_valid_scores(spark, source), _MODEL_AND_SPLIT
    )


def auc_by_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact AUC per model and split, to help detect overfitting."""
    return roc.auc(_read_valid_scores(spark, source), _MODEL_AND_SPLIT)


def auc_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact test AUC per model and shop, regardless of shop size."""
    return roc.auc(
        _filter_by_split(_read_valid_scores(spark, source, "shop_id"), TEST),
        [*_MODEL, "shop_id"],
    )


def auc_approx(spark: SparkSession, source: str) -> DataFrame:
    """Bound the AUC per model and split to within 0.002, without ranking the scores."""
    return roc.approx_auc_with_bounds(
        _read_valid_scores(spark, source), _MODEL_AND_SPLIT
    )


def threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every candidate threshold on each model's validation scores."""
    sweep = _validation_sweep(_read_valid_scores(spark, source))
    metric_columns = {
        "precision": metrics.precision(),
        "recall": metrics.recall(),
        "f2": col("f_beta"),
    }
    return sweep.withColumns(metric_columns).drop("f_beta")


def best_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Select each model's threshold by validation F2 and return it with the training prior."""
    scores = checkpoint_dataframe(_read_valid_scores(spark, source))
    best = thresholds.select_best_threshold(_validation_sweep(scores), _MODEL).join(
        _compute_priors(scores), _MODEL, "left"
    )
    return best.selectExpr(
        "model_name", "point_no", "threshold", "f_beta AS f2", "n_tied", "prior"
    )


def sorted_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank each model's test scores and flag them against the tuned threshold and the prior."""
    scores = checkpoint_dataframe(_read_valid_scores(spark, source))
    best = thresholds.select_best_threshold(_validation_sweep(scores), _MODEL)
    tuned_thresholds = best.selectExpr(
        "model_name", "threshold", "tp + fp + fn + tn AS n"
    )
    cutoffs = tuned_thresholds.join(_compute_priors(scores), _MODEL, "full").withColumn(
        "n", greatest("n", "n_train")
    )
    ranked = add_row_numbers(
        _filter_by_split(scores, TEST), _MODEL, ["score", "score_id"]
    )
    flags = thresholds.threshold_flags(col("threshold"), col("prior"))
    return join_group_stats(ranked, cutoffs, _MODEL, "n", "left").select(
        "score_id", *_MODEL, "row_no", "score", *flags
    )


def scored_holdout_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune each model's threshold on its validation scores and evaluate it on its test scores.

    Writes the counts of dropped duplicates and invalid scores to ``left_out.json``.
    """
    score_log = read_table(spark, source, "model_scores")
    scores = checkpoint_dataframe(
        score_log.groupBy("score_id", *_MODEL_AND_SPLIT, "score", "label").agg(
            F.count("*").alias("n")
        )
    )
    count_exprs = (
        "zeroifnull(sum(n - 1)) AS copies",
        f"count(*) - count_if({HAS_VALID_SCORE_AND_LABEL}) AS unusable",
    )
    dropped_counts = scores.selectExpr(*count_exprs).first()
    resolve_output_folder(spark, output, "scored_holdout_report").report(
        "left_out", **dropped_counts.asDict()
    )
    return build_holdout_report(
        scores.filter(HAS_VALID_SCORE_AND_LABEL), _threshold_grid_for_model(), _MODEL
    )


def _read_fold_scores(spark: SparkSession, source: str, *extra: str) -> DataFrame:
    """Read deduplicated out-of-fold scores, exploded to one row per session, alpha and ``lambda_no``."""
    score_log = read_table(spark, source, "fold_scores").select(
        "session_id", "alpha_tenths", "label", "scores", *extra
    )
    exploded = score_log.distinct().select(
        "*", posexplode(F.slice("scores", 1, len(LAMBDAS))).alias("index", "score")
    )
    return exploded.filter(HAS_VALID_SCORE_AND_LABEL).withColumn(
        "lambda_no", col("index") + 1
    )


def lambda_one_se(spark: SparkSession, source: str) -> DataFrame:
    """Select a lambda per alpha from logged out-of-fold scores, by weighted AUC and the one-standard-error rule."""
    weighted_scores = _read_fold_scores(spark, source, "fold", "weights").filter(
        is_finite("weights") & (col("weights") > 0)
    )
    aucs = roc.auc(weighted_scores, ["alpha_tenths", "lambda_no", "fold"], "weights")
    fold_metrics = aucs.withColumn("size", expr("n_positive + n_negative"))
    return one_standard_error_rule(
        fold_metrics, ["alpha_tenths"], "lambda_no", tolerance=1e-9
    ).filter("n_folds >= 2")


def top_candidates(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Return the top candidates of a logged cross-validation by pooled AUC; ties favour the stronger penalty."""
    aucs = roc.auc(
        _read_fold_scores(spark, source), ["alpha_tenths", "lambda_no"]
    ).dropna(subset="auc")
    candidates = aucs.selectExpr(
        "alpha_tenths", "lambda_no", "n_positive + n_negative AS n", "auc"
    )
    return get_top_rows(
        candidates, [-col("auc"), -col("lambda_no"), col("alpha_tenths")], count
    )
