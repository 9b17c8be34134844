"""Tests for the CLI, side outputs, shared storage and query plans."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from propensity import cli
from propensity.plans import linear, preparation, score_log, splitting, trees
from propensity.runtime import cached, make_scratch_path, get_shared_folder
from propensity.statements import get_sql_statements
from tests.brute_force import load_sessions
from tests.comparing import assert_same_rows, run_sql


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_cli_passes_options_and_writes_result(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "kfold_assign",
            "--input",
            f"{small}/web_sessions.parquet",
            "--output",
            str(tmp_path),
            "--folds",
            "3",
        ]
    )
    assert set(pq.read_table(tmp_path / "result")["fold"].to_pylist()) == {1, 2, 3}
    cli.main(["design_matrix", "--input", small, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "result").column_names == [
        "session_id",
        "features",
        "label",
    ]
    assert (
        json.loads((tmp_path / "feature_names.json").read_text())
        == load_sessions(small).names
    )


def test_every_job_has_help(capsys):
    for args in ([], *zip(cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--use-weights" in capsys.readouterr().out


def test_outputs_are_partitioned_by_split_and_model_name(spark, small, tmp_path):
    splitting.holdout_split(spark, small, str(tmp_path))
    test_split = pq.read_table(tmp_path / "splits" / "split_name=test")
    assert (
        sorted(test_split["session_id"].to_pylist())
        == sorted(load_sessions(small).test.index)
        and "page_values" in test_split.column_names
    )
    n_scores = linear.linear_score(spark, small, str(tmp_path)).count()
    assert (
        2 * pq.read_table(tmp_path / "scores" / "model_name=sparse_net").num_rows
        == n_scores
    )


def test_scored_holdout_report_counts_duplicate_and_invalid_rows(
    spark, awkward, tmp_path
):
    score_log.scored_holdout_report(spark, awkward, str(tmp_path))
    raw_scores = pq.read_table(f"{awkward}/model_scores.parquet").to_pandas()
    unique_scores = raw_scores.drop_duplicates("score_id")
    is_invalid = ~(unique_scores.score.between(0, 1) & unique_scores.label.isin([0, 1]))
    expected = {
        "copies": len(raw_scores) - len(unique_scores),
        "unusable": is_invalid.sum(),
    }
    assert json.loads((tmp_path / "left_out.json").read_text()) == expected and all(
        expected.values()
    )


def test_capping_reports_cap_and_changed_row_count(spark, small, tmp_path):
    preparation.cap_and_flag_sessions(spark, small, str(tmp_path))
    page_counts = (
        pq.read_table(f"{small}/web_sessions.parquet").to_pandas().product_related
    )
    expected = {
        "cap": page_counts.quantile(0.99),
        "n_changed": (page_counts > page_counts.quantile(0.99)).sum(),
    }
    assert json.loads((tmp_path / "caps.json").read_text())[
        "product_related"
    ] == pytest.approx(expected)


@pytest.mark.parametrize("chart", ["histogram_bins", "scatter_grid"])
def test_uncapped_charts_count_raw_values(spark, awkward, chart):
    statement = get_sql_statements()[chart].replace("is_long_tailed AND", "false AND")
    assert_same_rows(
        cli.discover_jobs()[f"uncapped_{chart}"](spark, awkward).toArrow(),
        run_sql(statement, awkward),
    )


def test_scratch_path_uses_checkpoint_dir_which_is_required_on_cluster(spark):
    assert make_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(5)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, capsys):
    plan = get_query_plan(score_log.threshold_sweep(spark, small), capsys)
    assert "EqualTo(split_name,validation)" in plan and "scored_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        splitting.kfold_assign,
        preparation.design_matrix,
        preparation.cap_and_flag_sessions,
        trees.tree_score,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small, capsys, job):
    plan = get_query_plan(job(spark, small), capsys)
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
