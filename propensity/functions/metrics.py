"""Classification metrics as column expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, expr, try_divide, when

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def _cell_conditions(predicted: Column, label: Column) -> dict[str, Column]:
    positive, negative = label == 1, label == 0
    conditions = (
        predicted & positive,
        predicted & negative,
        ~predicted & positive,
        ~predicted & negative,
    )
    return dict(zip(CONFUSION_CELLS, conditions))


def confusion_counts(predicted: Column, label: Column) -> list[Column]:
    """Return the four confusion matrix count aggregates for a boolean prediction and a 0/1 label."""
    return [
        count_if(condition).alias(name)
        for name, condition in _cell_conditions(predicted, label).items()
    ]


def confusion_cell(predicted: Column, label: Column) -> Column:
    """Return the name of a row's confusion matrix cell, or null if it lacks a prediction or a 0/1 label."""
    return coalesce(
        *[
            when(condition, name)
            for name, condition in _cell_conditions(predicted, label).items()
        ]
    )


def error_rate() -> Column:
    """Return the fraction of incorrect predictions, or null if there are no predictions."""
    return expr("try_divide(fp + fn, tp + fp + fn + tn)")


def precision() -> Column:
    """Return the fraction of predicted positives that are correct, or null if there are no predicted positives."""
    return expr("try_divide(tp, tp + fp)")


def recall() -> Column:
    """Return the fraction of actual positives predicted as positive, or null if there are no actual positives."""
    return expr("try_divide(tp, tp + fn)")


def positive_rate() -> Column:
    """Return the fraction of positive labels regardless of prediction, or null if there are no predictions."""
    return expr("try_divide(tp + fn, tp + fp + fn + tn)")


def f_beta(beta: float = 2.0) -> Column:
    """Return the F-beta score, weighting recall ``beta`` times as much as precision, or 0 without true positives.

    Using a single division of whole numbers ensures that equal scores compare equal, which tie-breaking relies on.
    """
    scaled_tp = col("tp") * (1 + beta**2)
    return when(
        col("tp") > 0, scaled_tp / (scaled_tp + col("fn") * beta**2 + col("fp"))
    ).otherwise(0.0)


def gini_gain(
    n_left: Column, n_positive_left: Column, n: Column, n_positive: Column
) -> Column:
    """Return a binary split's decrease in Gini impurity (2 * positives * negatives / rows), avoiding cancellation."""
    n_right = n - n_left
    rate_diff = try_divide(n_positive_left, n_left) - try_divide(
        n_positive - n_positive_left, n_right
    )
    return 2.0 * n_left * n_right / n * rate_diff * rate_diff
