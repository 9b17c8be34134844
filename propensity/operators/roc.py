"""ROC curves and AUC for any DataFrame with a ``score`` and a 0/1 ``label`` column.

Rows are aggregated by score before sorting, so a model with few distinct scores is cheap to
evaluate, and the work for a model with billions is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from propensity.operators.ranking import (
    SLICE_COLUMN,
    assign_range_slices,
    add_running_totals,
    sum_before,
    slice_window,
)
from propensity.operators.rows import join_group_stats
from propensity.runtime import checkpoint_dataframe

_BINS_PER_LOG_ODDS = 512


def _class_count_aggs() -> list[Column]:
    return [
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
    ]


def _concordant_pairs(ascending_window: WindowSpec) -> Column:
    """Count pairs of a positive in this row and a negative in a preceding row, as a double to avoid overflow."""
    return col("n_positive").cast("double") * sum_before("n_negative", ascending_window)


def _total_pairs() -> Column:
    return col("n_positive").cast("double") * col("n_negative")


def count_by_score(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return the row count, or total weight, of each class per group and distinct score."""
    weight = col(weight_col) if weight_col else lit(1)
    return scored_df.groupBy(*group_cols, "score").agg(
        F.sum(weight * col("label")).alias("n_positive"),
        F.sum(weight * (1 - col("label"))).alias("n_negative"),
    )


def auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc`` from the output of ``count_by_score``, also summing ``sum_cols`` per group."""
    sum_aggs = [
        *_class_count_aggs(),
        *[F.sum(name).alias(name) for name in ("wins", *sum_cols)],
    ]
    slice_totals_df = (
        assign_range_slices(counts_df, group_cols, ["score"])
        .withColumn(
            "wins",
            _concordant_pairs(slice_window(group_cols).orderBy("score"))
            + _total_pairs() / 2,
        )
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(*sum_aggs)
    )
    concordant = col("wins") + _concordant_pairs(
        Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    )
    totals_df = (
        slice_totals_df.withColumn("wins", concordant)
        .groupBy(*group_cols)
        .agg(*sum_aggs)
    )
    return totals_df.select(
        *group_cols,
        "n_positive",
        "n_negative",
        try_divide("wins", _total_pairs()).alias("auc"),
        *sum_cols,
    )


def auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute the class counts and exact ``auc`` per group. AUC is null if either class is absent.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half. With ``weight_col``, counts are total weights and each pair is weighted by the product of its weights.
    """
    return auc_from_counts(
        count_by_score(scored_df, group_cols, weight_col), group_cols
    )


def approx_auc_with_bounds(
    scored_df: DataFrame, group_cols: Sequence[str] = (), max_width: float = 0.002
) -> DataFrame:
    """Estimate ``auc`` per group, with guaranteed bounds ``auc_low`` and ``auc_high`` at most ``max_width`` apart.

    Scores in [0, 1] are counted in equal-width log-odds bins, which determines the order of all pairs except
    those within a bin. If the remaining uncertainty is too large, the few densest bins are ranked exactly.
    """
    log_odds = expr("ln(greatest(score, 1e-18) / greatest(1 - score, 1e-18))")
    binned_df = scored_df.withColumn("_bin", floor(log_odds * _BINS_PER_LOG_ODDS))
    bins_df = binned_df.groupBy(*group_cols, "_bin").agg(
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
        expr("min(score) < max(score) AS is_mixed"),
    )
    group_window = Window.partitionBy(*group_cols)
    pos_fraction, neg_fraction = (
        try_divide(name, F.sum(name).over(group_window))
        for name in ("n_positive", "n_negative")
    )
    # The mean class fractions sum to 1 over all bins, so bins within their error budget contribute at most
    # ``max_width`` of uncertainty in total, and at most ``1 / max_width`` bins per group can exceed their budget.
    uncertainty = when(col("is_mixed"), pos_fraction * neg_fraction).otherwise(0.0)
    bins_df = bins_df.withColumns(
        {"doubt": uncertainty, "allowed": max_width * (pos_fraction + neg_fraction) / 2}
    )
    is_dense = (F.sum("doubt").over(group_window) > max_width) & (
        col("doubt") > col("allowed")
    )
    bins_df = checkpoint_dataframe(
        bins_df.withColumns(
            {"is_crowded": is_dense, "_key": struct(*group_cols, "_bin")}
        )
    )

    dense_bins_df = bins_df.filter("is_crowded").select(
        "_key", expr("n_positive + n_negative AS _size")
    )
    if dense_bins_df.isEmpty():
        bins_df = bins_df.withColumn("auc", lit(None).cast("double"))
    else:
        dense_rows_df = join_group_stats(
            binned_df.withColumn("_key", struct(*group_cols, "_bin")),
            dense_bins_df,
            ["_key"],
            "_size",
        )
        bins_df = bins_df.join(
            auc(dense_rows_df, ["_key"]).select("_key", "auc"), "_key", "left"
        )

    def estimate_auc(unresolved_bin_auc: float) -> Column:
        bin_auc = coalesce(
            "auc", when(col("is_mixed"), unresolved_bin_auc).otherwise(0.5)
        )
        concordant = F.sum(col("wins") + bin_auc * _total_pairs())
        return try_divide(
            concordant, F.sum("n_positive").cast("double") * F.sum("n_negative")
        )

    return (
        bins_df.withColumn("wins", _concordant_pairs(group_window.orderBy("_bin")))
        .groupBy(*group_cols)
        .agg(
            *_class_count_aggs(),
            estimate_auc(0.5).alias("auc"),
            estimate_auc(0.0).alias("auc_low"),
            estimate_auc(1.0).alias("auc_high"),
        )
    )


def _cumulative_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts_df = count_by_score(scored_df, group_cols).withColumn("point", lit(1))
    return add_running_totals(
        counts_df, group_cols, [desc("score")], ["point", "n_positive", "n_negative"]
    )


def _to_curve_points(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert cumulative counts to ROC points, prepending the origin to each group's curve."""
    point_sql = "struct(point_through AS point_no, score AS cutoff, n_positive_through AS tp, n_negative_through AS fp)"
    origin_sql = "struct(0L AS point_no, double(NULL) AS cutoff, 0L AS tp, 0L AS fp)"
    points_df = cumulative_df.select(
        *group_cols,
        expr(
            f"inline(if(point_through = 1, array({origin_sql}, {point_sql}), array({point_sql})))"
        ),
        "n_positive_total",
        "n_negative_total",
    )
    predicted_negatives = {
        "fn": expr("n_positive_total - tp"),
        "tn": expr("n_negative_total - fp"),
    }
    rates = {
        "tpr": try_divide("tp", "n_positive_total"),
        "fpr": try_divide("fp", "n_negative_total"),
    }
    return points_df.withColumns(predicted_negatives | rates).drop(
        "n_positive_total", "n_negative_total"
    )


def roc_curve_with_confusion(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``roc_curve`` with additional ``fn`` and ``tn`` columns."""
    return _to_curve_points(_cumulative_counts(scored_df, group_cols), group_cols)


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's full ROC curve: the origin as point 0, then one point per distinct score, descending.

    ``tp`` and ``fp`` count the rows scoring at least ``cutoff``. A rate is null if its class is absent.
    """
    return roc_curve_with_confusion(scored_df, group_cols).drop("fn", "tn")


def downsampled_roc_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), tolerance: float = 0.004
) -> DataFrame:
    """Downsample each ROC curve to about ``2 / tolerance`` exact points.

    Every dropped point is within ``tolerance`` of a retained point in both TPR and FPR. TPR + FPR increases
    from 0 to 2 and is bucketed in steps of ``tolerance``; the first point in each bucket is retained, as are
    both endpoints. Groups missing either class are omitted.
    """

    def rate_bucket(tp: str, fp: str) -> Column:
        return floor(
            expr(
                f"try_divide({tp}, n_positive_total) + try_divide({fp}, n_negative_total)"
            )
            / tolerance
        )

    is_first_in_bucket = rate_bucket(
        "n_positive_through", "n_negative_through"
    ) > rate_bucket(
        "n_positive_through - n_positive", "n_negative_through - n_negative"
    )
    downsampled_df = (
        _cumulative_counts(scored_df, group_cols)
        .filter("n_positive_total > 0 AND n_negative_total > 0")
        .filter(is_first_in_bucket | expr("point_through IN (1, point_total)"))
        .withColumn(
            "point_through",
            row_number()
            .over(Window.partitionBy(*group_cols).orderBy("point_through"))
            .cast("long"),
        )
    )
    return _to_curve_points(downsampled_df, group_cols).select(
        *group_cols, col("point_no").cast("int"), "cutoff", "tpr", "fpr"
    )
