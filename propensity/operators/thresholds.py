"""Classification threshold utilities and tuning for DataFrames with a ``score`` and a binary ``label``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, struct

from propensity.functions import metrics
from propensity.functions.values import explode_rows

DEFAULT_THRESHOLD = 0.5

# SQL predicates for rows with a valid probability score and, for evaluation, a binary label.
HAS_VALID_SCORE = "score >= 0 AND score <= 1"
HAS_VALID_SCORE_AND_LABEL = f"{HAS_VALID_SCORE} AND label IN (0, 1)"


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced candidate thresholds, including both endpoints."""

    low: float
    high: float
    points: int

    def __post_init__(self) -> None:
        if self.points < 2 or self.low >= self.high:
            raise ValueError("a threshold grid needs two or more points and low < high")

    def column(self) -> Column:
        """Return the grid as a struct column, so that groups in one DataFrame can use different grids."""
        step = (self.high - self.low) / (self.points - 1)
        fields = {
            "low": float(self.low),
            "high": float(self.high),
            "step": step,
            "points": self.points,
        }
        return struct(*[lit(value).alias(name) for name, value in fields.items()])


# Candidate thresholds for the smooth scores of linear models and the coarser scores of tree models.
LINEAR_GRID = ThresholdGrid(0.05, 0.5, 200)
TREE_GRID = ThresholdGrid(0.01, 0.8, 100)


def predict_positive(threshold: Column | float, strict: bool = False) -> Column:
    """Return a boolean column for ``score >= threshold``, or ``score > threshold`` if ``strict``."""
    return col("score") > threshold if strict else col("score") >= threshold


def threshold_flags(threshold: Column, prior: Column) -> list[Column]:
    """Return the flags ``reaches_threshold`` (score >= threshold) and ``above_prior`` (score > prior)."""
    return [
        predict_positive(threshold).alias("reaches_threshold"),
        predict_positive(prior, strict=True).alias("above_prior"),
    ]


def confusion_counts(
    scored_df: DataFrame, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group for a boolean prediction."""
    return scored_df.groupBy(*by).agg(
        *metrics.confusion_counts(predicted, col("label"))
    )


def confusion_matrix_long(
    scored_df: DataFrame, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix in long format, with four rows per group even if a class is absent."""
    cells = zip(metrics.CONFUSION_CELLS, (1, 1, 0, 0), (1, 0, 1, 0))
    rows = explode_rows(
        {"prediction": prediction, "label": label, "n": col(name)}
        for name, prediction, label in cells
    )
    return confusion_counts(scored_df, predicted, by).select(*by, rows)


def _threshold_at(point_col: str) -> Column:
    return expr(
        f"if({point_col} = _grid.points, _grid.high, _grid.low + ({point_col} - 1) * _grid.step)"
    )


def threshold_sweep(
    scored_df: DataFrame,
    grid: ThresholdGrid | Column,
    by: Sequence[str] = (),
    beta: float = 2.0,
) -> DataFrame:
    """Compute ``point_no``, ``threshold``, the confusion counts and ``f_beta`` per group and grid point.

    A single scan buckets the rows by the highest threshold they meet. All later steps process at most
    one row per group and grid point.
    """
    # Division only locates the nearest threshold; a direct comparison then assigns the exact bucket.
    nearest_point = expr(
        "int(greatest(1, least(_grid.points, 1 + rint((score - _grid.low) / _grid.step))))"
    )
    bucket = col("_nearest") - (~predict_positive(_threshold_at("_nearest"))).cast(
        "int"
    )
    bucket_counts_df = (
        scored_df.withColumn(
            "_grid", grid.column() if isinstance(grid, ThresholdGrid) else grid
        )
        .withColumn("_nearest", nearest_point)
        .groupBy(
            *by,
            bucket.alias("_reached"),
            *[col(f"_grid.{name}") for name in ("low", "high", "step", "points")],
        )
        .agg(
            expr(
                "struct(count_if(label = 1) AS positive, count_if(label = 0) AS negative) AS _classes"
            )
        )
    )
    points_df = (
        bucket_counts_df.groupBy(*by, expr("struct(low, high, step, points) AS _grid"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(_reached, _classes))) AS _counts"
            )
        )
        .withColumn("point_no", expr("explode(sequence(0, _grid.points))"))
        .selectExpr(
            "*",
            *[
                f"zeroifnull(_counts[point_no].{name}) AS _{name}"
                for name in ("positive", "negative")
            ],
        )
    )
    cumulative_window = Window.partitionBy(*by, "_grid").orderBy(desc("point_no"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("_positive").over(cumulative_window)
    fp = F.sum("_negative").over(cumulative_window)
    sweep_df = points_df.select(
        *by,
        "point_no",
        _threshold_at("point_no").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("_positive").over(full_window) - tp).alias("fn"),
        (F.sum("_negative").over(full_window) - fp).alias("tn"),
    )
    return sweep_df.filter("point_no > 0").withColumn("f_beta", metrics.f_beta(beta))


def select_best_threshold(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest ``f_beta`` per group; the largest threshold wins among the ``n_tied`` ties."""
    rank_window = Window.partitionBy(*by).orderBy(desc("f_beta"))
    ranked_df = sweep_df.withColumns(
        {
            "n_tied": count("*").over(rank_window).cast("int"),
            "_place": row_number().over(
                rank_window.orderBy(desc("f_beta"), desc("point_no"))
            ),
        }
    )
    return ranked_df.filter("_place = 1").drop("_place")
