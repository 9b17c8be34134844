"""Brute-force, single-machine reference implementations of the model jobs, written from their definitions."""

import hashlib
import math
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from propensity.schema import MONTHS, SESSIONS


def format_level(value) -> str:
    return str(int(value)) if isinstance(value, bool) else str(value)


def shuffle_ids(ids, salt: str) -> list[int]:
    return sorted(
        ids,
        key=lambda key: (hashlib.md5(f"123:{salt}:{key}".encode()).hexdigest(), key),
    )


def assign_folds(ids, num_folds: int) -> np.ndarray:
    rank_by_id = {key: index for index, key in enumerate(shuffle_ids(ids, "shuffle"))}
    return np.array(
        [
            max(
                1, math.ceil(Fraction(rank_by_id[key] * num_folds, len(rank_by_id) - 1))
            )
            for key in ids
        ]
    )


class Sessions:
    """The scorable sessions of a source, indexed by session id, with categorical values formatted as strings."""

    def __init__(self, source: str):
        rows = pq.read_table(f"{source}/web_sessions.parquet").to_pylist()
        self.indicators = [("month_name", month) for month in MONTHS]
        for name in SESSIONS.categorical[1:]:
            self.indicators += [
                (name, format_level(value))
                for value in sorted({row[name] for row in rows} - {None})[1:]
            ]
        self.names = [
            *SESSIONS.numeric,
            *[f"{name}={level}" for name, level in self.indicators],
        ]
        scorable_rows = [
            {**row, **{name: format_level(row[name]) for name in SESSIONS.categorical}}
            for row in rows
            if all(row[name] is not None for name in SESSIONS.predictors)
            and all(math.isfinite(row[name]) for name in SESSIONS.numeric)
            and row["month_name"] in MONTHS
        ]
        df = pd.DataFrame(scorable_rows).set_index("session_id")
        self.unlabelled = df[df.revenue.isna()]
        self.complete = df[df.revenue.notna()].astype({"revenue": int})

        shuffled_ids = shuffle_ids(self.complete.index, "test")
        train_val_ids = shuffle_ids(shuffled_ids[: len(shuffled_ids) * 8 // 10], "val")
        self.test = self.complete.drop(train_val_ids)
        self.validation = self.complete.loc[
            train_val_ids[: len(train_val_ids) * 3 // 10]
        ]
        self.train = self.complete.loc[train_val_ids[len(train_val_ids) * 3 // 10 :]]

    def features(self, df: pd.DataFrame) -> np.ndarray:
        indicators = [df[name] == level for name, level in self.indicators]
        return np.column_stack([df[list(SESSIONS.numeric)], *indicators]).astype(float)


load_sessions = cache(Sessions)


def auc(scores, labels, weights=None) -> float:
    """Compute ROC AUC as the weighted fraction of concordant (positive, negative) pairs, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    weights = np.ones(len(scores)) if weights is None else np.asarray(weights)
    concordance = (np.sign(scores[is_positive, None] - scores[~is_positive]) + 1) / 2
    return (
        weights[is_positive]
        @ concordance
        @ weights[~is_positive]
        / (weights[is_positive].sum() * weights[~is_positive].sum())
    )


def verdict(
    validation_scores,
    validation_labels,
    test_scores,
    test_labels,
    threshold_grid: np.ndarray,
) -> dict:
    def compute_metrics(scores, labels, threshold: float) -> dict:
        predicted = np.asarray(scores) >= threshold
        actual = np.asarray(labels) == 1
        tp, fp, fn, tn = (
            int((a & b).sum())
            for a in (predicted, ~predicted)
            for b in (actual, ~actual)
        )
        f2 = 5 * tp / (5 * tp + 4 * fn + fp) if tp else 0.0
        return {
            "tp": tp,
            "fp": fp,
            "fn": fn,
            "tn": tn,
            "f2": f2,
            "error_rate": (fp + fn) / len(actual),
        }

    threshold = max(
        threshold_grid,
        key=lambda value: (
            compute_metrics(validation_scores, validation_labels, value)["f2"],
            value,
        ),
    )
    return {
        "test_auc": auc(test_scores, test_labels),
        "threshold": threshold,
        **compute_metrics(test_scores, test_labels, threshold),
    }


def predict_probabilities(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-beta[0] - (x * beta[1:]).sum(axis=1), -700, 700)))


def objective(
    x: np.ndarray,
    y,
    beta: np.ndarray,
    alpha: float = 0,
    reg_param: float = 0,
    weights=None,
) -> float:
    margin = beta[0] + x @ beta[1:]
    scaled_beta = (
        np.sqrt(np.average((x - np.average(x, 0, weights)) ** 2, 0, weights)) * beta[1:]
    )
    loss = np.average(np.logaddexp(0, margin) - np.asarray(y) * margin, weights=weights)
    return (
        loss
        + reg_param
        * (alpha * np.abs(scaled_beta) + (1 - alpha) * scaled_beta**2 / 2).sum()
    )


def fit_logistic(
    x: np.ndarray, y, alpha: float = 0, reg_param: float = 0, weights=None
) -> np.ndarray:
    """Fit a logistic regression by IRLS, with cyclic coordinate descent if penalised. The intercept is returned first."""
    y = np.asarray(y, dtype=float)
    norm_weights = (
        np.full(len(y), 1 / len(y))
        if weights is None
        else np.asarray(weights) / np.sum(weights)
    )
    has_variance = np.ptp(x[norm_weights > 0], axis=0) > 0
    mean = norm_weights @ x
    sd = np.sqrt(norm_weights @ (x - mean) ** 2)[has_variance]
    z = np.column_stack([np.ones(len(y)), (x - mean)[:, has_variance] / sd])

    def unscale(beta: np.ndarray) -> np.ndarray:
        slopes = np.zeros(x.shape[1])
        slopes[has_variance] = beta[1:] / sd
        return np.concatenate([[beta[0] - slopes @ mean], slopes])

    def compute_loss(beta: np.ndarray) -> float:
        return objective(x, y, unscale(beta), alpha, reg_param, norm_weights)

    beta = np.zeros(z.shape[1])
    for _ in range(100):
        p = predict_probabilities(z[:, 1:], beta)
        gradient = z.T @ (norm_weights * (p - y))
        hessian = (z.T * (norm_weights * p * (1 - p))) @ z
        candidate = beta.copy()
        if reg_param == 0:
            candidate -= np.linalg.lstsq(hessian, gradient, rcond=1e-15)[0]
        for _ in range(200 if reg_param else 0):
            previous = candidate.copy()
            for j in range(len(beta)):
                rho = (
                    hessian[j, j] * candidate[j]
                    - gradient[j]
                    - hessian[j] @ (candidate - beta)
                )
                l1_penalty, l2_penalty = (
                    (reg_param * alpha, reg_param * (1 - alpha)) if j else (0, 0)
                )
                candidate[j] = math.copysign(max(abs(rho) - l1_penalty, 0), rho) / (
                    hessian[j, j] + l2_penalty
                )
            if np.abs(candidate - previous).max() < 1e-7:
                break
        while compute_loss(candidate) > compute_loss(beta) + 1e-15:
            candidate = (candidate + beta) / 2
        beta, improvement = candidate, compute_loss(beta) - compute_loss(candidate)
        if improvement < 1e-11:
            break
    return unscale(beta)


def robust_weights(
    x: np.ndarray, y: np.ndarray, p: np.ndarray, bound: float = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounded-influence weights for probabilities ``p`` and the standardised mean score, which should be 0."""
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    covariance = (x.T * (p * (1 - p))) @ x / len(x)
    for _ in range(300):
        clip_limit = bound / np.sqrt((x @ np.linalg.inv(covariance) * x).sum(axis=1))
        low, high = -p, 1 - p
        for _ in range(50):
            bias_correction = (low + high) / 2
            residual_if_one = np.clip(1 - p - bias_correction, -clip_limit, clip_limit)
            residual_if_zero = np.clip(-p - bias_correction, -clip_limit, clip_limit)
            is_too_low = p * residual_if_one + (1 - p) * residual_if_zero > 0
            low = np.where(is_too_low, bias_correction, low)
            high = np.where(is_too_low, high, bias_correction)
        covariance = (
            (x.T * (p * residual_if_one**2 + (1 - p) * residual_if_zero**2))
            @ x
            / len(x)
        )
    residual = y - p - bias_correction
    weight = clip_limit / np.maximum(np.abs(residual), clip_limit)
    return weight, np.linalg.solve(
        np.linalg.cholesky(covariance), x.T @ (weight * residual) / len(x)
    )


def knn_vote(
    distances: np.ndarray, labels: np.ndarray, k: int
) -> tuple[float, int, int]:
    kth_distance = np.sort(distances)[min(k, len(distances)) - 1]
    is_neighbour = distances <= kth_distance * (1 + 1e-9)
    return (
        math.sqrt(kth_distance),
        int(is_neighbour.sum()),
        int(labels[is_neighbour].sum()),
    )


def group_nodes_by_tree(nodes: list[dict]) -> list[dict[int, dict]]:
    tree_numbers = sorted({node.get("tree_no", 1) for node in nodes})
    return [
        {node["node_no"]: node for node in nodes if node.get("tree_no", 1) == tree_no}
        for tree_no in tree_numbers
    ]


def load_stored_trees(source: str, model_name: str) -> list[dict[int, dict]]:
    return group_nodes_by_tree(
        [
            row
            for row in pq.read_table(f"{source}/tree_nodes.parquet").to_pylist()
            if row["model_name"] == model_name
        ]
    )


def route_rows_to_nodes(
    tree: dict[int, dict], df: pd.DataFrame
) -> dict[int, np.ndarray]:
    """Map each reachable node to the positional indices of the rows routed to it."""
    indices_by_node = {1: np.arange(len(df))}
    for node_no, node in sorted(tree.items()):
        if node_no in indices_by_node and node["feature"] is not None:
            values = df[node["feature"]].to_numpy()[indices_by_node[node_no]]
            left_mask = (
                values < node["cut"]
                if node["cut"] is not None
                else np.array([v in (node["left_levels"] or ()) for v in values], bool)
            )
            indices_by_node[2 * node_no], indices_by_node[2 * node_no + 1] = (
                indices_by_node[node_no][left_mask],
                indices_by_node[node_no][~left_mask],
            )
    return indices_by_node


def leaf_scores(tree: dict[int, dict], df: pd.DataFrame) -> np.ndarray:
    scores = np.zeros(len(df))
    for node_no, indices in route_rows_to_nodes(tree, df).items():
        scores[indices] = tree[node_no]["node_score"]
    return scores


def vote_share(trees: list[dict[int, dict]], df: pd.DataFrame) -> np.ndarray:
    return sum(leaf_scores(tree, df) > 0.5 for tree in trees) / len(trees)


def compute_node_counts(tree: dict[int, dict], df: pd.DataFrame) -> dict[int, dict]:
    """Return the reachable nodes with their session and purchase counts computed from ``df``."""
    labels = df.revenue.to_numpy()
    return {
        node_no: {
            **tree[node_no],
            "n": len(indices),
            "n_purchases": int(labels[indices].sum()),
        }
        for node_no, indices in route_rows_to_nodes(tree, df).items()
    }


def node_errors(node: dict) -> int:
    return min(node["n_purchases"], node["n"] - node["n_purchases"])


def tree_errors(tree: dict[int, dict]) -> int:
    return sum(node_errors(node) for node in tree.values() if node["feature"] is None)


def prune_tree(tree: dict[int, dict], cp: float) -> dict[int, dict]:
    """Return the smallest minimum-cost subtree for complexity parameter ``cp``, using dynamic programming."""
    leaf_penalty = cp * node_errors(tree[1])

    def find_best_subtree(node_no: int) -> tuple[float, dict]:
        leaf_result = node_errors(tree[node_no]) + leaf_penalty, {
            node_no: {**tree[node_no], "feature": None}
        }
        if tree[node_no]["feature"] is None:
            return leaf_result
        (left_cost, left), (right_cost, right) = find_best_subtree(
            2 * node_no
        ), find_best_subtree(2 * node_no + 1)
        return (
            leaf_result
            if leaf_result[0] <= left_cost + right_cost
            else (left_cost + right_cost, {node_no: tree[node_no], **left, **right})
        )

    return find_best_subtree(1)[1]


def gini_impurity(n, positives):
    return 2 * positives * (n - positives) / np.maximum(n, 1)


def find_best_split(
    df: pd.DataFrame, min_leaf_size: int, features=SESSIONS.predictors
) -> tuple[float, dict]:
    best = 0.0, {"feature": None, "cut": None, "left_levels": None}
    for name in features:
        values, inverse = np.unique(df[name].to_numpy(), return_inverse=True)
        counts = np.bincount(inverse)
        purchases = np.bincount(inverse, df.revenue)
        order = (
            np.arange(len(values))
            if name in SESSIONS.numeric
            else np.argsort(purchases / counts, kind="stable")
        )
        cum_counts = counts[order].cumsum()
        cum_purchases = purchases[order].cumsum()
        gains = (
            gini_impurity(cum_counts[-1], cum_purchases[-1])
            - gini_impurity(cum_counts, cum_purchases)
            - gini_impurity(
                cum_counts[-1] - cum_counts, cum_purchases[-1] - cum_purchases
            )
        ) * (np.minimum(cum_counts, cum_counts[-1] - cum_counts) >= min_leaf_size)
        split_index = gains.argmax()
        if gains[split_index] > best[0] + 1e-9:
            split = (
                ((values[split_index] + values[split_index + 1]) / 2, None)
                if name in SESSIONS.numeric
                else (None, list(values[order[: split_index + 1]]))
            )
            best = gains[split_index], {
                "feature": name,
                "cut": split[0],
                "left_levels": split[1],
            }
    return best


def fit_exact_tree(df: pd.DataFrame, node_no: int = 1) -> dict[int, dict]:
    """Fit a greedy decision tree using exact split search and the default size limits."""
    split = find_best_split(
        df, 33, SESSIONS.predictors if len(df) >= 100 and node_no < 2**10 else ()
    )[1]
    tree = {
        node_no: {
            **split,
            "n": len(df),
            "n_purchases": int(df.revenue.sum()),
            "node_score": df.revenue.mean(),
        }
    }
    if split["feature"] is not None:
        indices_by_node = route_rows_to_nodes({1: split}, df)
        tree |= fit_exact_tree(
            df.iloc[indices_by_node[2]], 2 * node_no
        ) | fit_exact_tree(df.iloc[indices_by_node[3]], 2 * node_no + 1)
    return tree


def fit_exact_bagged_tree(
    df: pd.DataFrame,
    rng: np.random.Generator,
    sample_fraction: float,
    mtry: int,
    max_leaves: int,
) -> dict[int, dict]:
    """Fit one random forest tree on a bootstrap sample, breadth-first and using exact split search."""
    tree = {}
    queue = [(1, df.sample(frac=sample_fraction, replace=True, random_state=rng))]
    for node_no, node_df in queue:
        can_split = len(node_df) > 50 and len(queue) < 2 * max_leaves - 1
        split = find_best_split(
            node_df,
            1,
            rng.choice(SESSIONS.predictors, mtry, replace=False) if can_split else (),
        )[1]
        tree[node_no] = {**split, "node_score": node_df.revenue.mean()}
        if split["feature"] is not None:
            indices_by_node = route_rows_to_nodes({1: split}, node_df)
            queue += [
                (2 * node_no + side, node_df.iloc[indices_by_node[2 + side]])
                for side in (0, 1)
            ]
    return tree
