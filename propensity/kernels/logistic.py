"""Loss aggregation and Newton steps for fitting many penalised logistic regression models at once.

Coefficient arrays have the axes (penalty, subset, feature). A *subset* is a weighting of the rows,
such as all rows or all but one fold; subset 0 is always the full dataset. Feature 0 is the intercept.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# A variance below this fraction of the mean square is treated as rounding error.
NOISE_TOLERANCE = 1e-13

_TINY = np.finfo(float).tiny
_MAX_EXPONENT = 700.0
_MAX_INNER_STEPS = 2_000

# Keeps the Newton system solvable when features are collinear.
_DAMPING = 1e-11

# Maximum change to a level coefficient or the intercept in one step of a wide categorical's quadratic model.
_MAX_SHIFT, _MAX_SHIFT_STEPS = 8.0, 40


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 1 / (1 + np.exp(np.minimum(-margin, _MAX_EXPONENT)))


class Features(NamedTuple):
    """A ``dense`` feature matrix, followed by *wide* (high-cardinality) one-hot features stored as level ``codes``."""

    dense: np.ndarray
    codes: np.ndarray
    widths: tuple[int, ...]

    def rows(self, selection: np.ndarray) -> "Features":
        """Return the selected rows."""
        return Features(self.dense[selection], self.codes[:, selection], self.widths)

    def compact(self) -> tuple["Features", np.ndarray]:
        """Drop unused levels and return the re-encoded features with the sorted indices of the remaining columns."""
        columns = [np.arange(self.dense.shape[1])]
        codes = np.empty_like(self.codes)
        for recoded, original, span in zip(
            codes, self.codes, _wide_feature_slices(self.dense.shape[1], self.widths)
        ):
            used_levels = np.union1d(original, 0)
            recoded[:] = np.searchsorted(used_levels, original)
            columns.append(span.start - 1 + used_levels[1:])
        return Features(
            self.dense, codes, tuple(map(len, columns[1:]))
        ), np.concatenate(columns)

    def wide_margins(self, models: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each wide categorical's contribution to the margins, with axes (model, row)."""
        for codes, span in zip(
            self.codes, _wide_feature_slices(self.dense.shape[1], self.widths)
        ):
            if span.start < span.stop:
                yield np.hstack([np.zeros((len(models), 1)), models[:, span]]).take(
                    codes, axis=1, mode="clip"
                )

    def wide_sums(
        self, values: np.ndarray, factors: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """For each wide categorical, yield the per-level sums of (model, row) ``values`` times per-row ``factors``.

        This is fastest when rows with the same level are contiguous.
        """
        for codes, width in zip(self.codes, self.widths):
            if not width:
                yield np.empty((len(values), 0))
                continue
            run_starts = np.flatnonzero(np.diff(codes, prepend=-1))
            sums = np.add.reduceat(
                values if factors is None else values * factors, run_starts, axis=1
            )
            bins = codes[run_starts] + (width + 1) * np.arange(len(values))[:, None]
            yield np.bincount(
                bins.ravel(), sums.ravel(), len(values) * (width + 1)
            ).reshape(len(values), -1)[:, 1:]


def _wide_feature_slices(n_dense: int, widths: Sequence[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(widths, initial=n_dense))]


class LossBlock:
    """Aggregates the log-loss and its derivatives over a block of rows.

    The dense features are the intercept, ``numeric`` columns and 0/1 indicators. ``weights`` has one row per subset.
    Rows are sampled for the dense Hessians with probabilities ``probs`` and reweighted by the inverse probability.
    """

    def __init__(
        self,
        x: Features,
        y: np.ndarray,
        weights: np.ndarray,
        numeric: int,
        probs: np.ndarray | float = 1,
    ):
        self._x = x
        self._weights = weights
        self._first_indicator = 1 + numeric
        # Flip the sign of positive rows so that each margin is the log-odds against the row's true label.
        self._signs = 1 - 2 * y
        self._signed = np.ascontiguousarray(x.dense.T * self._signs)
        self._with_squares = np.hstack(
            [x.dense, x.dense[:, : self._first_indicator] ** 2]
        )
        probs = np.broadcast_to(probs, len(y))
        self._chosen = np.flatnonzero(
            np.diff(np.floor(probs.cumsum() + 0.5), prepend=0)
        )
        self._for_hessians = self._signed.take(self._chosen, axis=1) / np.sqrt(
            probs[self._chosen]
        )

    def sums(self, coefficients: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each model's loss, gradient, and Hessian first row and diagonal, plus a dense Hessian per penalty."""
        shape = coefficients.shape
        n_dense = len(self._signed)
        models = coefficients.reshape(-1, shape[-1])
        is_active = coefficients[..., :n_dense].any(axis=1)
        active_features = np.flatnonzero(is_active.any(axis=0))
        margins = models[:, active_features] @ self._signed[active_features]
        for contribution in self._x.wide_margins(models):
            margins += contribution * self._signs
        loss, *derivatives = self._row_terms(margins.reshape(*shape[:2], -1))
        residual, curvature = (
            per_row.reshape(margins.shape) for per_row in derivatives
        )

        gradient = np.hstack(
            [residual @ self._signed.T, *self._x.wide_sums(residual, self._signs)]
        )
        first_row, squares = np.hsplit(curvature @ self._with_squares, [n_dense])
        first_row = np.hstack([first_row, *self._x.wide_sums(curvature)])
        diagonal = np.hstack([squares, first_row[:, self._first_indicator :]])
        hessians = np.stack(list(map(self._hessian, curvature[:: shape[1]], is_active)))
        return (
            loss,
            gradient.reshape(shape),
            first_row.reshape(shape),
            diagonal.reshape(shape),
            hessians,
        )

    def fold_sums(
        self, models: np.ndarray, holdout_masks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute ``sums`` for dense ``models`` shared by all subsets, given masks with axes (repeat, fold, row).

        Each row is aggregated once per repeat, in its own fold, and each subset then sums its training folds.
        """
        margins = self._signed.T @ models.T
        weight = self._weights[0, :, None]
        odds = np.exp(np.minimum(margins, _MAX_EXPONENT))
        likelihood = np.reciprocal(1 + odds)
        losses = np.maximum(margins - _MAX_EXPONENT, 0) - np.log(likelihood)
        residual = odds * (likelihood * weight)
        curvature = residual * likelihood
        signed = np.ascontiguousarray(self._signed.T)

        def sum_rows(rows: np.ndarray) -> np.ndarray:
            pairs = (
                (losses, weight),
                (residual, signed),
                (curvature, self._with_squares),
            )
            return np.hstack(
                [terms[rows].T @ factors[rows] for terms, factors in pairs]
            ).ravel()

        by_fold = np.array(
            [
                [sum_rows(np.flatnonzero(fold)) for fold in repeat]
                for repeat in holdout_masks
            ]
        )
        by_subset = np.vstack(
            [by_fold[0].sum(axis=0), *(1 - np.eye(holdout_masks.shape[1])) @ by_fold]
        )
        by_subset = by_subset.reshape(len(by_subset), len(models), -1).swapaxes(0, 1)
        n_dense = len(self._signed)
        loss, gradient, first_row, squares = np.split(
            by_subset, [1, 1 + n_dense, 1 + 2 * n_dense], axis=-1
        )
        diagonal = np.concatenate(
            [squares, first_row[..., self._first_indicator :]], axis=-1
        )
        hessians = np.stack(
            list(map(self._hessian, np.ascontiguousarray(curvature.T), models != 0))
        )
        return loss[..., 0], gradient, first_row, diagonal, hessians

    def _row_terms(
        self, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the total loss and its per-row first and second derivatives. Overwrites ``margins``."""
        loss = np.zeros(margins.shape[:2])
        if margins.max() > _MAX_EXPONENT:
            loss += np.vecdot(np.maximum(margins - _MAX_EXPONENT, 0), self._weights)
            np.minimum(margins, _MAX_EXPONENT, out=margins)
        odds = np.exp(margins, out=margins)
        likelihood = np.reciprocal(1 + odds)
        loss -= np.vecdot(np.log(likelihood), self._weights)
        residual = np.multiply(odds, likelihood * self._weights, out=odds)
        return loss, residual, np.multiply(residual, likelihood, out=likelihood)

    def _hessian(self, curvature: np.ndarray, is_active: np.ndarray) -> np.ndarray:
        """Compute the dense Hessian. This dominates the cost, so features zeroed by the penalty are skipped.

        If the penalty has zeroed every feature, none are skipped.
        """
        features = (
            np.flatnonzero([True, *is_active[1:]])
            if is_active[1:].any()
            else np.arange(len(is_active))
        )
        scaled = self._for_hessians[features]
        scaled *= np.sqrt(curvature[self._chosen])
        if len(features) == len(is_active):
            return scaled @ scaled.T
        hessian = np.zeros((len(is_active), len(is_active)))
        hessian.ravel()[np.ravel(len(is_active) * features[:, None] + features)] = (
            np.ravel(scaled @ scaled.T)
        )
        return hessian


def elastic_net_penalty(
    coefficients: np.ndarray, lasso: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Compute the elastic-net penalty from per-coefficient L1 (``lasso``) and L2 (``ridge``) weights."""
    return (lasso * np.abs(coefficients) + ridge * coefficients**2 / 2).sum(axis=-1)


def newton_step(
    coefficients: np.ndarray,
    derivatives: tuple[np.ndarray, ...],
    lasso: np.ndarray,
    ridge: np.ndarray,
    has_variance: np.ndarray,
    wide_widths: Sequence[int] = (),
) -> np.ndarray:
    """Return the coefficients that minimise the penalty plus a quadratic approximation of the loss.

    The intercept is eliminated and features are scaled to unit curvature. This reduces the Hessian to
    a correlation matrix, which is nearly identical across subsets and is shared by them. Each wide
    categorical is solved separately from the other features. Both approximations affect only the rate
    of convergence: the gradients, and therefore the solutions, are exact.
    """
    gradient, first_row, diagonal, hessians = derivatives
    mean, std = _weighted_mean_and_std(first_row, diagonal)
    total_curvature = np.maximum(first_row[..., 0], _TINY)
    dense = np.s_[..., : hessians.shape[-1]]
    is_free = (has_variance & (std > 0))[dense]
    scale = np.where(is_free, std[dense], 1)
    correlation = _hessians_to_correlations(hessians)

    initial = coefficients[dense] * scale
    grad = is_free * (gradient - gradient[..., :1] * mean)[dense] / scale
    if lasso.any() or ridge.any():
        solution = _minimise_penalised(
            initial,
            grad,
            correlation,
            lasso[dense] / scale,
            ridge[dense] / scale**2,
            is_free,
        )
    else:
        solution = initial - np.linalg.solve(correlation, grad.mT).mT

    updated = coefficients.copy()
    updated[dense] = np.where(is_free, solution / scale, coefficients[dense])
    for span in _wide_feature_slices(hessians.shape[-1], wide_widths):
        terms = [
            array[..., span]
            for array in (
                coefficients,
                gradient,
                first_row * has_variance,
                lasso,
                ridge,
            )
        ]
        updated[..., span] = _minimise_level_coefficients(
            terms, gradient[..., 0], total_curvature
        )
    updated[..., 0] -= gradient[..., 0] / total_curvature + np.vecdot(
        mean, updated - coefficients
    )
    return updated


def _minimise_level_coefficients(
    terms: Sequence[np.ndarray],
    intercept_gradient: np.ndarray,
    total_curvature: np.ndarray,
) -> np.ndarray:
    """Solve for the level coefficients of one wide categorical.

    Levels cover disjoint rows, so each has a closed-form solution given the intercept shift, which is found with
    bracketed Newton iterations. A level may have only one row, whose loss is closer to exponential than quadratic,
    so steps larger than 1 grow only logarithmically with the step that the quadratic model proposes.
    """
    initial, gradient, curvature, lasso, ridge = terms
    is_free = curvature > np.sqrt(_TINY)
    base_numerator = curvature * initial - gradient
    denominator = np.where(is_free, curvature + ridge, 1)

    def solve_levels(shift: np.ndarray) -> np.ndarray:
        numerator = base_numerator - curvature * shift[..., None]
        return (numerator - np.clip(numerator, -lasso, lasso)) / denominator

    shift, low, high = (
        np.full(total_curvature.shape, value)
        for value in (0.0, -_MAX_SHIFT, _MAX_SHIFT)
    )
    max_step = is_free * np.minimum(
        1 + np.log(np.maximum(np.abs(solve_levels(shift) - initial), 1)), _MAX_SHIFT
    )
    schur_terms = curvature**2 / denominator
    for _ in range(_MAX_SHIFT_STEPS):
        solution = np.clip(
            target := solve_levels(shift), initial - max_step, initial + max_step
        )
        grad = (
            intercept_gradient
            + total_curvature * (1 + _DAMPING) * shift
            + np.vecdot(curvature, solution - initial)
        )
        if (converged := np.abs(grad) <= 1e-9 * total_curvature).all():
            break
        low = np.where(grad < 0, shift, low)
        high = np.where(grad > 0, shift, high)
        hess = np.maximum(
            total_curvature
            - np.vecdot(schur_terms, (solution == target) & (solution != 0)),
            _DAMPING * total_curvature,
        )
        next_shift = np.where(
            converged,
            shift,
            shift - grad / np.maximum(hess, np.abs(grad) / (4 * _MAX_SHIFT)),
        )
        shift = np.where(
            converged | (low < next_shift) & (next_shift < high),
            next_shift,
            (low + high) / 2,
        )
    return solution


def _weighted_mean_and_std(
    first_row: np.ndarray, diagonal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's curvature-weighted mean and unnormalised standard deviation (0 if only rounding error)."""
    mean = first_row / np.maximum(first_row[..., :1], _TINY)
    variance = diagonal - first_row * mean
    return mean, np.sqrt(
        np.where(variance > NOISE_TOLERANCE * diagonal + np.sqrt(_TINY), variance, 0)
    )


def _hessians_to_correlations(hessians: np.ndarray) -> np.ndarray:
    features = np.arange(hessians.shape[-1])
    mean, std = _weighted_mean_and_std(hessians[:, 0], hessians[:, features, features])
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    correlations = (
        (hessians - hessians[:, 0, :, None] * mean[:, None])
        * inv_std[:, :, None]
        * inv_std[:, None]
    )
    correlations[:, features, features] = 1 + _DAMPING
    return correlations


def _minimise_penalised(
    initial: np.ndarray,
    gradient: np.ndarray,
    correlation: np.ndarray,
    lasso: np.ndarray,
    ridge: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts. Soft thresholding produces exact zeros."""
    step_size = 1 / np.linalg.eigvalsh(correlation)[:, -1, None, None]
    threshold = step_size * lasso
    shrinkage = 1 + step_size * ridge
    current = lookahead = initial
    momentum_steps = np.zeros((*initial.shape[:2], 1))
    for _ in range(_MAX_INNER_STEPS):
        target = lookahead - step_size * (
            gradient + (lookahead - initial) @ correlation
        )
        updated = np.where(
            is_free,
            (target - np.clip(target, -threshold, threshold)) / shrinkage,
            initial,
        )
        correction = updated - lookahead
        delta = updated - current
        if np.all(
            np.abs(correction).max(axis=-1)
            <= 1e-4 * np.abs(updated - initial).max(axis=-1) + 1e-10
        ):
            return updated
        momentum_steps = np.where(
            np.vecdot(correction, delta)[..., None] < 0, 0, momentum_steps + 1
        )
        current = updated
        lookahead = updated + momentum_steps / (momentum_steps + 3) * delta
    return current
