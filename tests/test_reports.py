"""Tests that end-to-end experiments report metrics matching the saved models and do not recompute completed steps."""

import json
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from propensity import SESSIONS
from propensity.plans import experiments, linear, trees
from propensity.schema import THRESHOLD_FLAGS
from propensity.sources.folders import Folder
from propensity.sources.progress import Progress
from propensity.sources.tables import read_sessions
from tests import brute_force
from tests.brute_force import load_sessions

LINEAR_GRID = np.linspace(0.05, 0.5, 200)
TREE_GRID = np.linspace(0.01, 0.8, 100)


def read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def raise_runtime_error(*args, **kwargs):
    raise RuntimeError("stopped")


def evaluate_saved_model(path: Path, sessions: brute_force.Sessions) -> dict:
    model = read_parquet_rows(path)

    def score(rows):
        if "term" not in model[0]:
            forest = brute_force.group_nodes_by_tree(model)
            return (
                brute_force.leaf_scores(forest[0], rows)
                if len(forest) == 1
                else brute_force.vote_share(forest, rows)
            )
        terms = {row["term"]: row["coefficient"] for row in model}
        beta = np.array([terms[name] for name in ("intercept", *sessions.names)])
        return brute_force.predict_probabilities(sessions.features(rows), beta)

    validation = sessions.validation
    test = sessions.test
    thresholds = LINEAR_GRID if "term" in model[0] else TREE_GRID
    return brute_force.verdict(
        score(validation), validation.revenue, score(test), test.revenue, thresholds
    )


def evaluate_exact_logistic(
    sessions: brute_force.Sessions, flag: tuple[str, int] | None = None, weights=None
) -> dict:
    def build_features(rows):
        return np.column_stack(
            [sessions.features(rows), *([rows[flag[0]] > flag[1]] if flag else [])]
        )

    beta = brute_force.fit_logistic(
        build_features(sessions.train), sessions.train.revenue, weights=weights
    )
    validation_scores, test_scores = (
        brute_force.predict_probabilities(build_features(rows), beta)
        for rows in (sessions.validation, sessions.test)
    )
    return brute_force.verdict(
        validation_scores,
        sessions.validation.revenue,
        test_scores,
        sessions.test.revenue,
        LINEAR_GRID,
    )


def assert_row_matches(row, expected: dict, tolerance: float = 1e-9) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(
        expected, abs=tolerance
    )


def assert_report_matches_saved_model(
    report, output_dir: Path, sessions: brute_force.Sessions
) -> None:
    assert report[:3] == (
        len(sessions.train),
        len(sessions.validation),
        len(sessions.test),
    )
    assert_row_matches(report, evaluate_saved_model(output_dir / "model", sessions))
    assert json.loads((output_dir / "sessions.json").read_text())["left_out"] > 0


def test_schema_check_rejects_missing_or_mistyped_columns(spark, small):
    sessions_df = read_sessions(spark, small)
    with pytest.raises(ValueError, match="lacks.*browser"):
        SESSIONS.check(sessions_df.drop("browser"))
    with pytest.raises(ValueError, match="exit_rates.*wrong type"):
        SESSIONS.check(sessions_df.withColumn("exit_rates", lit("high")))


def test_truncated_checkpoint_falls_back_to_previous_state(spark, tmp_path):
    progress = Progress(Folder(spark, str(tmp_path)), "inputs")
    state = progress.solver_state()
    for size in (1, 2, 3):
        state.save([[np.arange(size)], [np.arange(0)]])
    latest_checkpoint = tmp_path / "state-1.npz.zst"
    latest_checkpoint.write_bytes(latest_checkpoint.read_bytes()[:-20])
    assert [array.tolist() for (array,) in progress.solver_state().load()] == [
        [0, 1],
        [],
    ]


def test_flag_ablation(spark, medium):
    results_by_variant = {
        row.variant: row
        for row in experiments.feature_flag_ablation(spark, medium).collect()
    }
    assert list(results_by_variant) == ["baseline", *THRESHOLD_FLAGS]
    baseline = results_by_variant["baseline"]
    for name, row in results_by_variant.items():
        assert_row_matches(
            row,
            evaluate_exact_logistic(load_sessions(medium), THRESHOLD_FLAGS.get(name)),
            1e-4,
        )
        assert (row.auc_change, row.error_change) == (
            row.test_auc - baseline.test_auc,
            row.error_rate - baseline.error_rate,
        )


def test_robust_weight_ablation(spark, medium):
    sessions = load_sessions(medium)
    fitted = linear.robust_logit_weights(spark, medium).toPandas()
    weights = fitted.set_index("session_id").weight[sessions.train.index]
    unweighted, robust = experiments.robust_weight_ablation(spark, medium).collect()
    assert_row_matches(
        unweighted, {**evaluate_exact_logistic(sessions), "min_weight": 1}, 1e-4
    )
    assert_row_matches(
        robust,
        {
            **evaluate_exact_logistic(sessions, weights=weights),
            "min_weight": weights.min(),
        },
        1e-4,
    )
