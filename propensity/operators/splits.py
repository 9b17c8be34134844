"""Exact search for each predictor's best binary split by Gini gain, without binning."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from propensity.functions.metrics import gini_gain
from propensity.functions.values import index_in
from propensity.layout import Layout
from propensity.operators.encoding import LEVEL_ORDER, count_levels
from propensity.operators.quantiles import unpivot_values
from propensity.operators.ranking import add_running_totals, slice_window
from propensity.operators.selection import mark_best
from propensity.runtime import checkpoint_dataframe

# Gains within this relative tolerance of each other are treated as tied.
_TIE_TOLERANCE = 1e-9


def find_best_splits(df: DataFrame, layout: Layout, min_leaf: int = 33) -> DataFrame:
    """Return the best split of each predictor that can leave at least ``min_leaf`` rows on both sides.

    ``df`` must contain only complete rows. For a numeric predictor, ``cut`` is the midpoint of two adjacent
    values. For a categorical predictor, levels are sorted by positive rate and the prefix ``left_levels``
    goes left. Ties in gain are broken by smallest ``n_left``. ``is_best`` marks the best predictor, or the
    first one if several tie.
    """
    split_finders = [
        (layout.numeric, _best_numeric_splits),
        (layout.categorical, _best_categorical_splits),
    ]
    best_splits_df = reduce(
        DataFrame.union,
        [
            find_splits(df, layout, min_leaf)
            for columns, find_splits in split_finders
            if columns
        ],
    )
    feature_index = index_in(layout.predictors, col("feature"))
    return mark_best(
        best_splits_df, -col("gain"), feature_index, relative_tolerance=_TIE_TOLERANCE
    )


def _with_gain(cumulative_df: DataFrame, min_leaf: int) -> DataFrame:
    n_left, n = col("n_through"), col("n_total")
    gain = gini_gain(n_left, col("n_positive_through"), n, col("n_positive_total"))
    return cumulative_df.withColumn(
        "gain", when((n_left >= min_leaf) & (n - n_left >= max(min_leaf, 1)), gain)
    )


def _with_best_left_size(candidates_df: DataFrame) -> DataFrame:
    predictor_window = Window.partitionBy("column_name")
    is_tied = col("gain") >= F.max("gain").over(predictor_window) * (1 - _TIE_TOLERANCE)
    return candidates_df.withColumn("is_tied", is_tied).withColumn(
        "n_left", F.min(when(col("is_tied"), col("n_through"))).over(predictor_window)
    )


def _best_numeric_splits(df: DataFrame, layout: Layout, min_leaf: int) -> DataFrame:
    counts_df = (
        unpivot_values(df, layout.numeric, [layout.outcome().alias("label")])
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"), F.sum("label").alias("n_positive"))
    )
    gains_df = _with_gain(
        add_running_totals(counts_df, ["column_name"], ["value"], ["n", "n_positive"]),
        min_leaf,
    )

    # Prune each slice to the splits that could still be optimal. Also keep its first value, which is needed
    # to compute the cut at the end of the previous slice.
    window = slice_window(["column_name"]).orderBy("value")
    max_preceding_gain = F.max("gain").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_slice_gain = F.max("gain").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_candidate = (col("gain") >= max_slice_gain * (1 - _TIE_TOLERANCE)) & (
        col("gain") > coalesce(max_preceding_gain, lit(-1.0))
    )
    candidates_df = gains_df.withColumns(
        {
            "following": lead("value").over(window),
            "is_kept": is_candidate | (row_number().over(window) == 1),
        }
    ).filter("is_kept")

    next_value = coalesce(
        "following",
        lead("value").over(Window.partitionBy("column_name").orderBy("value")),
    )
    return (
        _with_best_left_size(
            candidates_df.withColumn("cut", (col("value") + next_value) / 2)
        )
        .filter("n_through = n_left")
        .selectExpr(
            "column_name AS feature",
            "cut",
            "CAST(NULL AS array<string>) AS left_levels",
            "n_left",
            "gain",
        )
    )


def _best_categorical_splits(df: DataFrame, layout: Layout, min_leaf: int) -> DataFrame:
    counts_df = count_levels(df, layout).withColumn("share", expr("n_positive / n"))
    cumulative_df = add_running_totals(
        counts_df, ["column_name"], ["share", *LEVEL_ORDER], ["n", "n_positive"]
    )
    gains_df = checkpoint_dataframe(_with_gain(cumulative_df, min_leaf))

    # Both broadcast tables have one row per predictor.
    max_gain_df = gains_df.groupBy("column_name").agg(F.max("gain").alias("highest"))
    tied_df = gains_df.join(broadcast(max_gain_df), "column_name").filter(
        col("gain") >= col("highest") * (1 - _TIE_TOLERANCE)
    )
    left_sizes_df = tied_df.groupBy("column_name").agg(
        F.min("n_through").alias("n_left")
    )
    return (
        gains_df.join(broadcast(left_sizes_df), "column_name")
        .filter("n_through <= n_left")
        .groupBy(col("column_name").alias("feature"), "n_left")
        .agg(
            expr(
                "sort_array(collect_list(struct(n_through, level))).level AS left_levels"
            ),
            expr("max_by(gain, n_through) AS gain"),
        )
        .selectExpr("feature", "double(NULL) AS cut", "left_levels", "n_left", "gain")
    )
