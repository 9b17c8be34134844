"""Correlations among hundreds or thousands of columns, computed from blocked cross-product matrices.

One aggregate per column pair would produce a query plan with a hundred thousand expressions. Instead, each task
multiplies blocks of its rows and emits one row of partial sums per pair, regardless of its input size. Spark
aggregates those by pair, so the full matrix is never collected on one node. The columns are split into stripes, and
each pair of stripes is scanned separately, which bounds task memory for any number of columns.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from propensity.functions.values import sql_is_finite
from propensity.kernels.logistic import NOISE_TOLERANCE
from propensity.operators.feature_rows import Scaling
from propensity.operators.passes import RowPasses, Sums

STRIPE_COLUMNS = 1_024

_BLOCK_ROWS = 2_048

# Sufficient statistics over the rows where both columns are present: count, sums, sums of squares and sum of products.
_SUMS = ("n", "a", "b", "aa", "bb", "ab")


def blocked_correlations(
    df: DataFrame,
    columns: Sequence[str],
    pairwise: bool = False,
    stripe_width: int = STRIPE_COLUMNS,
) -> DataFrame:
    """Compute the Pearson ``correlation`` and row count ``n`` for every ordered pair ``column_a``, ``column_b``.

    Null, NaN and infinite values are treated as missing. Missing values are handled by listwise deletion, or by
    pairwise deletion if ``pairwise`` is set. The coefficient is null if either column is constant over the rows used.
    """
    aliases = [f"x{index}" for index in range(len(columns))]
    # Select columns by position, because names that differ only in case are ambiguous to Spark.
    positional = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    positional_names = dict(zip(df.columns, positional.columns))
    values = positional.selectExpr(
        *[
            f"double({positional_names[column]}) AS {alias}"
            for column, alias in zip(columns, aliases)
        ]
    )
    if not pairwise:
        values = values.filter(
            f"forall(array({', '.join(aliases)}), x -> {sql_is_finite('x')})"
        )
    scaling = _fit_scaling(values)
    if scaling is None:
        # Empty input may run no tasks, but at least one is needed to emit the column pairs.
        values = df.sparkSession.range(1, numPartitions=1).selectExpr(
            *[f"double(NULL) AS {alias}" for alias in aliases]
        )
        scaling = Scaling(np.zeros(len(aliases)), np.ones(len(aliases)))

    stripe_pairs = combinations_with_replacement(
        map(np.array, batched(range(len(columns)), stripe_width)), 2
    )
    partial_sums = reduce(
        DataFrame.union,
        [
            _compute_partial_sums(values, scaling, left, right)
            for left, right in stripe_pairs
        ],
    )
    totals = partial_sums.groupBy("left", "right").agg(
        *[F.sum(name).alias(name) for name in _SUMS]
    )
    sum_sq_a, sum_sq_b, co_moment = (
        f"({x}{y} - try_divide({x} * {y}, n))" for x, y in ("aa", "bb", "ab")
    )
    coefficient = (
        f"greatest(-1D, least(1D, {co_moment} / sqrt({sum_sq_a}) / sqrt({sum_sq_b})))"
    )
    correlation = f"if({sum_sq_a} > {NOISE_TOLERANCE} * aa AND {sum_sq_b} > {NOISE_TOLERANCE} * bb, {coefficient}, NULL) AS correlation"
    symmetric_pairs = (
        "explode(array_distinct(array(array(left, right), array(right, left)))) AS pair"
    )
    column_names = from_json(lit(json.dumps(list(columns))), "array<string>")
    return totals.selectExpr(symmetric_pairs, "bigint(n) AS n", correlation).select(
        column_names[col("pair")[0]].alias("column_a"),
        column_names[col("pair")[1]].alias("column_b"),
        "n",
        "correlation",
    )


def _fit_scaling(values: DataFrame) -> Scaling | None:
    """Fit a scaling like ``Scaling.fit``, but ignoring missing values. Return None for empty input."""

    def summarise_block(block: np.ndarray) -> Iterator[tuple[int, Sums]]:
        is_present = np.isfinite(block.T)
        sorted_values = np.sort(np.where(is_present, block.T, np.nan))
        n = is_present.sum(axis=1)
        low, median, high = np.take_along_axis(
            sorted_values, np.column_stack([0 * n, n // 2, n - 1]), axis=1
        ).T
        yield 0, (np.stack([high, median, -low, -median]),)

    if not (
        maxima := RowPasses(values).run(
            summarise_block, _BLOCK_ROWS, combiners=[np.fmax]
        )
    ):
        return None
    high, max_median, low, min_median = np.nan_to_num(maxima[0][0]) * [
        [1],
        [1],
        [-1],
        [-1],
    ]
    centre = np.clip(0, min_median, max_median)
    return Scaling(
        centre, np.where(low < high, np.maximum(high - centre, centre - low), 1)
    )


def _compute_partial_sums(
    values: DataFrame, scaling: Scaling, left: np.ndarray, right: np.ndarray
) -> DataFrame:
    """Compute each task's ``_SUMS`` for the upper-triangle pairs of a column in ``left`` and a column in ``right``."""
    column_indices = np.union1d(left, right)
    stripe_scaling = Scaling(
        scaling.centre[column_indices], scaling.scale[column_indices]
    )
    left_slice = np.s_[:, : len(left)]
    right_slice = np.s_[:, -len(right) :]

    def accumulate_sums(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        n, a, b, aa, bb, ab = sums = np.zeros((len(_SUMS), len(left), len(right)))
        for block in blocks:
            is_present = np.isfinite(block)
            x = np.where(is_present, stripe_scaling.apply(block), 0)
            mask = is_present.astype(float)
            ab += x[left_slice].T @ x[right_slice]
            for total, terms in ((n, mask), (a, x), (aa, x * x)):
                total += _masked_sums(terms[left_slice], mask[right_slice])
            for total, terms in ((b, x), (bb, x * x)):
                total += _masked_sums(terms[right_slice], mask[left_slice]).T
        i, j = np.nonzero(left[:, None] <= right)
        yield from pa.table(
            [left[i], right[j], *sums[:, i, j]], ["left", "right", *_SUMS]
        ).to_batches(1 << 16)

    schema = ", ".join(
        ["left long", "right long", *[f"{name} double" for name in _SUMS]]
    )
    return RowPasses(
        values.selectExpr(*[f"x{index}" for index in column_indices])
    ).map_blocks(accumulate_sums, _BLOCK_ROWS, schema)


def _masked_sums(terms: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Sum each ``terms`` column over the rows selected by each ``mask`` column; an all-ones mask skips the matmul."""
    return terms.sum(axis=0)[:, None] if mask.all() else terms.T @ mask
