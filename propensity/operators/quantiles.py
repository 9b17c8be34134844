"""Exact and approximate quantiles, and the box plot statistics derived from them.

Exact statistics are computed from *value counts*: one row per group and distinct ``value``, with its frequency
``n``. Pre-aggregating collapses heavily repeated values before any shuffle, and no task ever holds a whole column.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct, when

from propensity.functions.values import (
    double_array,
    finite_or_null,
    is_finite,
    sql_name,
    sql_text,
    explode_rows,
)
from propensity.operators.ranking import running_totals_from_offsets, add_slice_offsets
from propensity.operators.rows import join_group_stats

# Maximum whisker length, as a multiple of the IQR (the distance between the hinges).
WHISKER_IQR_FACTOR = 1.5

BOX_STATS = (
    "n",
    "lower_whisker",
    "lower_hinge",
    "median",
    "upper_hinge",
    "upper_whisker",
    "n_outliers",
)

# Maps a SQL expression for the group size to named SQL expressions for 1-based ranks within the group.
RankExpressions = Callable[[str], Mapping[str, str]]


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite value, with ``id_cols``, ``column_name`` and ``value`` as a double."""
    stack_args = ", ".join(
        f"{sql_text(name)}, double({sql_name(name)})" for name in columns
    )
    return df.select(
        *id_cols, expr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
    ).filter(is_finite("value"))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for multiple columns in a single scan, grouped by ``column_name`` and ``by``."""
    return (
        unpivot_values(df, columns, by)
        .groupBy("column_name", *by, "value")
        .agg(count("*").alias("n"))
    )


class SortedValues:
    """Value counts that are sorted once across the cluster and reused to compute order statistics."""

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        self.by = list(by)
        self._offsets = add_slice_offsets(counts, by, ["value"], ["n"])
        self.counts = self._offsets.select(counts.columns)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``n`` and one column per named probability for each group, interpolated at rank ``1 + (n - 1) * p``."""
        exact_probs = {
            name: Fraction(prob).limit_denominator(10**6)
            for name, prob in probabilities.items()
        }

        def build_rank_exprs(n: str) -> dict[str, str]:
            return {
                f"{name}_{side}": f"1 + (({n} - 1) * {prob.numerator} + {rounding_offset}) DIV {prob.denominator}"
                for name, prob in exact_probs.items()
                for side, rounding_offset in (
                    ("low", 0),
                    ("high", prob.denominator - 1),
                )
            }

        def interpolate(name: str, prob: Fraction) -> Column:
            low = col(f"{name}_low")
            high = col(f"{name}_high")
            fraction = expr(
                f"(n - 1) * {prob.numerator} % {prob.denominator} / {prob.denominator}"
            )
            return (low + fraction * (high - low)).alias(name)

        return self._values_at(build_rank_exprs).select(
            *self.by, "n", *[interpolate(*item) for item in exact_probs.items()]
        )

    def hinges(self) -> DataFrame:
        """Return ``n``, the median, Tukey's hinges and the outlier fences for each group."""

        def build_rank_exprs(n: str) -> dict[str, str]:
            depth = f"({n} + 3) DIV 2"
            doubled_ranks = {
                "lower_hinge": depth,
                "median": f"{n} + 1",
                "upper_hinge": f"2 * {n} + 2 - {depth}",
            }
            return {
                f"{name}_{round_up}": f"({rank} + {round_up}) DIV 2"
                for name, rank in doubled_ranks.items()
                for round_up in (0, 1)
            }

        midpoints = [
            expr(f"({name}_0 + {name}_1) / 2 AS {name}")
            for name in ("lower_hinge", "median", "upper_hinge")
        ]
        lower = col("lower_hinge")
        upper = col("upper_hinge")
        max_whisker_length = WHISKER_IQR_FACTOR * (upper - lower)
        stats_df = self._values_at(build_rank_exprs).select(*self.by, "n", *midpoints)
        return stats_df.withColumns(
            {
                "lower_fence": lower - max_whisker_length,
                "upper_fence": upper + max_whisker_length,
            }
        )

    def boxes(self) -> DataFrame:
        """Return the box plot statistics listed in ``BOX_STATS`` for each group."""
        group_key = struct(*self.by)
        counts = self.counts.select(
            group_key.alias("_group"), "value", col("n").alias("_copies")
        )
        hinges_df = self.hinges().withColumn("_group", group_key)
        within_fences = col("value").between(col("lower_fence"), col("upper_fence"))
        return (
            join_group_stats(counts, hinges_df, ["_group"], "n")
            .groupBy(*self.by, "n", "lower_hinge", "median", "upper_hinge")
            .agg(
                F.min(when(within_fences, col("value"))).alias("lower_whisker"),
                F.max(when(within_fences, col("value"))).alias("upper_whisker"),
                F.sum(when(within_fences, 0).otherwise(col("_copies"))).alias(
                    "n_outliers"
                ),
            )
            .select(*self.by, *BOX_STATS)
        )

    def _values_at(self, build_rank_exprs: RankExpressions) -> DataFrame:
        """Return ``n`` and the value at each requested rank per group. Slices with no requested rank are not sorted."""
        in_slice = [
            expr(f"{rank} BETWEEN n_before + 1 AND n_before + n_slice")
            for rank in build_rank_exprs("(n_before + n_slice + n_after)").values()
        ]
        pruned_df = self._offsets.filter(reduce(or_, in_slice, col("n_slice").isNull()))
        agg_exprs = [
            expr(
                f"max(if({rank} BETWEEN n_through - n + 1 AND n_through, value, NULL))"
            ).alias(name)
            for name, rank in build_rank_exprs("n_total").items()
        ]
        return (
            running_totals_from_offsets(pruned_df, self.by, ["value"], ["n"])
            .groupBy(*self.by)
            .agg(F.max("n_total").alias("n"), *agg_exprs)
        )


def sort_column_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> SortedValues:
    """Sort the finite values of ``columns`` within each ``column_name`` and ``by`` group."""
    return SortedValues(value_counts(df, columns, by), ["column_name", *by])


def find_box_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's whiskers, with the group's hinges and a ``side`` of low or high."""
    finite_df = df.filter(is_finite(column))
    hinges_df = SortedValues(
        value_counts(finite_df, [column], by).drop("column_name"), by
    ).hinges()
    side = when(col(column) < col("lower_fence"), "low").when(
        col(column) > col("upper_fence"), "high"
    )
    flagged_df = join_group_stats(
        finite_df, hinges_df.withColumnRenamed("n", "_n"), by, "_n"
    ).withColumn("side", side)
    return flagged_df.dropna(subset="side").select(
        *df.columns, "lower_hinge", "upper_hinge", "side"
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``n`` and an array of ``quantiles`` per column, with a rank error of at most ``rank_error * n``.

    A single scan builds a mergeable sketch per column, and only the sketches are shuffled. They use
    four times the requested accuracy to allow for the error introduced by merging.
    """
    prob_array = double_array(probabilities)
    accuracy = int(4 / rank_error)
    summary_df = df.agg(
        *[
            count(finite_or_null(name)).alias(f"n_{index}")
            for index, name in enumerate(columns)
        ],
        *[
            percentile_approx(
                finite_or_null(name).cast("double"), prob_array, accuracy
            ).alias(f"quantiles_{index}")
            for index, name in enumerate(columns)
        ],
    )
    return summary_df.select(
        explode_rows(
            {
                "column_name": name,
                "n": col(f"n_{index}"),
                "quantiles": col(f"quantiles_{index}"),
            }
            for index, name in enumerate(columns)
        )
    )
