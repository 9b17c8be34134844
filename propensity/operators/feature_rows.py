"""Training data for logistic models, cached in compact form and expanded block by block within tasks."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import astuple, dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from propensity.kernels.logistic import NOISE_TOLERANCE, Features
from propensity.operators.encoding import Design, encode_rows
from propensity.operators.passes import (
    NoRowsError,
    RowPasses,
    SparseSum,
    Sums,
    cached_passes,
)
from propensity.runtime import ensure_parallelism
from propensity.sources.progress import Progress

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_ROWS = 1_024

# Categoricals with more indicators ("wide") stay sparse, so their cost is linear in cardinality, not quadratic.
_MAX_DENSE_LEVELS = 128


@dataclass(frozen=True)
class Scaling:
    """Centres numeric columns and scales them to [-1, 1] to keep sums of squares numerically stable."""

    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, passes: RowPasses, n_columns: int) -> "Scaling":
        """Compute the centre and scale of the first ``n_columns`` columns in one pass.

        The centre is the point closest to 0 within the range of the per-block medians. It is robust
        to outliers and maps a constant column to exact zeros.
        """

        def summarise(block: np.ndarray) -> Iterator[tuple[int, Sums]]:
            values = block[:, :n_columns]
            median = np.median(values, axis=0)
            yield 0, (
                np.stack([values.max(axis=0), median]),
                -np.stack([values.min(axis=0), median]),
            )

        maxima = passes.run(
            summarise, 16 * BLOCK_ROWS, combiners=(np.maximum, np.maximum)
        )
        if not maxima:
            raise NoRowsError("there are no rows to fit a model on")
        (col_max, max_median), (col_min, min_median) = maxima[0][0], -maxima[0][1]
        centre = np.clip(0, min_median, max_median)
        return cls(
            centre,
            np.where(
                col_min < col_max, np.maximum(col_max - centre, centre - col_min), 1
            ),
        )

    def apply(self, block: np.ndarray) -> np.ndarray:
        """Scale the leading columns of a block."""
        return (block[:, : len(self.centre)] - self.centre) / self.scale

    def original_units(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert coefficients (the intercept, the scaled columns, then any others) back to the original units."""
        intercept, slopes, remaining = np.split(coefficients, [1, 1 + len(self.centre)])
        slopes = slopes / self.scale
        return np.concatenate([intercept - slopes @ self.centre, slopes, remaining])


class FeatureBlock(NamedTuple):
    """A block's features (including the intercept), labels, weights and one row mask per held-out fold."""

    x: Features
    y: np.ndarray
    weight: np.ndarray
    held_out: np.ndarray

    def subset_weights(self) -> np.ndarray:
        """Return the row weights for each subset: the full data first, then each fold's training set."""
        return np.vstack([self.weight, self.weight * ~self.held_out])


def select_levels(x: Features, levels: np.ndarray) -> Features:
    """Restrict the wide categoricals to ``levels``, mapping all other levels to the baseline.

    ``levels`` holds ascending 0-based indices across all wide categoricals. A categorical with none selected is dropped.
    """
    offsets = list(accumulate(x.widths, initial=0))
    codes = []
    widths = []
    for column_codes, offset, selected in zip(
        x.codes, offsets, np.split(levels, np.searchsorted(levels, offsets[1:]))
    ):
        if selected.size:
            position = np.searchsorted(
                selected, level := column_codes + offset - 1, side="right"
            )
            codes.append(np.where(selected[position - 1] == level, position, 0))
            widths.append(len(selected))
    return Features(
        x.dense,
        np.array(codes, dtype=np.intp).reshape(len(widths), len(x.dense)),
        tuple(widths),
    )


@dataclass(frozen=True)
class BlockFormat:
    """Column order of cached rows: numerics, narrow categoricals, wide categoricals, label, weight, fold assignments.

    There is one fold column per cross-validation repeat. If ``levels`` is set, wide categoricals are restricted to it.
    """

    scaling: Scaling
    narrow: tuple[int, ...]
    wide: tuple[int, ...]
    folds: int
    levels: np.ndarray | None = None

    @property
    def has_levels(self) -> bool:
        """Whether any level of a wide categorical is expanded to an indicator."""
        return len(self.wide if self.levels is None else self.levels) > 0

    @property
    def numeric(self) -> int:
        """The number of numeric features."""
        return len(self.scaling.centre)

    def expand(self, matrix: np.ndarray) -> FeatureBlock:
        """Scale the numeric columns and one-hot encode the narrow categoricals."""
        split_indices = np.cumsum([self.numeric, len(self.narrow), len(self.wide)])
        _, codes, wide_codes, (y, weight, *fold_draws) = np.split(
            matrix.T, split_indices
        )
        offsets = self.numeric + np.cumsum((0, *self.narrow))
        x = np.zeros((len(matrix), offsets[-1] + 1))
        x[:, 0] = 1
        x[:, 1 : 1 + self.numeric] = self.scaling.apply(matrix)
        np.put_along_axis(
            x,
            np.where(codes.T > 0, codes.T + offsets[:-1], 0).astype(np.intp),
            1,
            axis=1,
        )
        held_out = np.array(
            [
                fold_ids == fold
                for fold_ids in fold_draws
                for fold in range(1, self.folds + 1)
            ],
            dtype=bool,
        )
        features = Features(x, wide_codes.astype(np.intp), self.wide)
        if self.levels is not None:
            features = select_levels(features, self.levels)
        return FeatureBlock(features, y, weight, held_out.reshape(-1, len(matrix)))


class FeatureRows:
    """Cached training rows and the weighted moments of each subset. Create with ``feature_rows``.

    Attributes:
        names: The feature names in storage order, excluding the intercept.
        n_rows: The number of rows.
        weight: The total weight of each subset.
        prior: The positive rate of each subset.
        mean: The mean per (subset, feature), after scaling.
        sd: The population standard deviation per (subset, feature); exactly 0 for a constant feature.
        covariance: The covariance matrix of the dense features over all rows.
        typical: The geometric mean of each scaled numeric feature's non-zero magnitudes, which is robust to outliers.
    """

    def __init__(
        self, passes: RowPasses, design: Design, names: list[str], form: BlockFormat
    ):
        self.passes = passes
        self.design = design
        self.names = names
        self.format = form
        width = 1 + len(names)

        def summarise(matrix: np.ndarray) -> Iterator[tuple[int, Sums]]:
            (x, *_), y, weight, _ = block = form.expand(matrix)
            weights = block.subset_weights()
            magnitudes = np.abs(x[:, 1 : 1 + form.numeric])
            compact_x, columns = block.x.compact()
            wide_sums = list(compact_x.wide_sums(weights))
            moments = [
                SparseSum.of(np.hstack([weights @ values, *wide_sums]), columns, width)
                for values in (x, x**2)
            ]
            magnitude_stats = (magnitudes > 0).sum(axis=0), np.log(
                np.where(magnitudes > 0, magnitudes, 1)
            ).sum(axis=0)
            yield 0, (
                np.array([len(x)]),
                weights @ y,
                *moments,
                (x.T * weight) @ x,
                *magnitude_stats,
            )

        cells = (form.numeric + sum(form.narrow)) ** 2 + 2 * (1 + form.folds) * len(
            names
        )
        totals = passes.run(summarise, BLOCK_ROWS, cells=cells)
        (
            counts,
            positives,
            sums,
            sum_squares,
            cross_products,
            nonzero_counts,
            log_sums,
        ) = totals[0]
        self.n_rows = counts.item()
        self.typical = np.exp(log_sums / np.maximum(nonzero_counts, 1))
        self.weight = np.maximum(sums[:, 0], np.finfo(float).tiny)
        self.prior = positives / self.weight
        self.mean = sums / self.weight[:, None]
        mean_square = sum_squares / self.weight[:, None]
        variance = mean_square - self.mean**2
        dense_mean = self.mean[0, : len(cross_products)]
        self.sd = np.sqrt(
            np.where(variance > NOISE_TOLERANCE * mean_square, variance, 0)
        )
        self.covariance = cross_products / self.weight[0] - np.outer(
            dense_mean, dense_mean
        )

    @property
    def n_dense(self) -> int:
        """The number of dense features, including the intercept. They precede the wide categoricals' levels."""
        return len(self.covariance)

    def with_levels(self, levels: np.ndarray) -> "FeatureRows":
        """Return a view of the cached rows with the dense features and only ``levels``, which must be ascending."""
        view = copy(self)
        columns = np.append(np.arange(self.n_dense), self.n_dense + levels)
        view.format, view.names = replace(self.format, levels=levels), [
            self.names[index - 1] for index in columns[1:]
        ]
        view.mean, view.sd = self.mean[:, columns], self.sd[:, columns]
        return view

    def thinned(self, step: int) -> "FeatureRows":
        """Return a view of every ``step``-th row that keeps the full-data moments, so penalties stay comparable."""
        view = copy(self)
        view.passes, view.weight, view.n_rows = (
            self.passes.thinned(step),
            self.weight / step,
            self.n_rows // step,
        )
        return view

    @property
    def fold_weights(self) -> np.ndarray:
        """The total weight of each held-out fold, ordered by repeat and then by fold."""
        return self.weight[0] - self.weight[1:]


def _partition_by_level(df: DataFrame, category_col: str, id_col: str) -> DataFrame:
    """Range-partition and sort rows so each task and block sees few levels. A frequent level spans several tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * max(
        math.ceil(df.rdd.getNumPartitions() / parallelism), 1
    )
    return df.repartitionByRange(
        n_partitions, category_col, id_col
    ).sortWithinPartitions(category_col, id_col)


@contextmanager
def feature_rows(
    df: DataFrame,
    design: Design,
    weight: Column | None = None,
    fold_draws: Sequence[Column] = (),
    folds: int = 0,
    progress: Progress = Progress(),
) -> Iterator[FeatureRows]:
    """Encode and cache complete rows for the duration of the ``with`` block.

    Each column in ``fold_draws`` assigns the rows to folds 1 to ``folds``; multiple columns run repeated
    cross-validation in the same passes. ``progress`` checkpoints the scaling that saved coefficients depend on.
    """
    indicators = design.indicators
    narrow = {
        name: len(levels)
        for name, levels in indicators.items()
        if len(levels) <= _MAX_DENSE_LEVELS
    }
    wide = {
        name: len(levels) for name, levels in indicators.items() if name not in narrow
    }
    layout = replace(design.layout, categorical=(*narrow, *wide))
    names = [
        *layout.numeric,
        *[
            f"{name}={level}"
            for name in layout.categorical
            for level in indicators[name]
        ],
    ]
    partitioned_df = (
        _partition_by_level(df, max(wide, key=wide.get), layout.id)
        if wide
        else ensure_parallelism(df, layout.id)
    )
    with cached_passes(
        encode_rows(partitioned_df, layout, indicators, weight, fold_draws)
    ) as passes:
        scaling_params = progress.once(
            "scaling",
            lambda: np.array(
                astuple(Scaling.fit(passes, len(layout.numeric)))
            ).tolist(),
        )
        form = BlockFormat(
            Scaling(*np.array(scaling_params)),
            tuple(narrow.values()),
            tuple(wide.values()),
            folds,
        )
        yield FeatureRows(passes, design, names, form)
