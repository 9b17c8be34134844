"""Test that corpus jobs match their SQL statements and run from the command line."""

import re
import runpy

import pytest

from propensity.llm import jobs
from propensity.statements import get_sql_statements
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = get_sql_statements(["propensity.llm"])


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_statement(spark, small, name):
    assert_same_rows(
        getattr(jobs, name)(spark, small).toArrow(), run_sql(STATEMENTS[name], small)
    )


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.license_findings, jobs.exact_copies]
)
def test_native_sql_jobs_use_no_python_udfs_or_cross_joins(
    spark, small, capsys, monkeypatch, job
):
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    job(spark, small).explain()
    plans = capsys.readouterr().out
    assert "FileScan parquet" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_job_runs_from_command_line(spark, small, tmp_path, monkeypatch):
    arguments = [
        "shard_places",
        "--input",
        small,
        "--output",
        str(tmp_path),
        "--shards",
        "3",
    ]
    monkeypatch.setattr("sys.argv", ["propensity.llm", *arguments])
    monkeypatch.setattr("propensity.cli.build_session", lambda master: spark)
    runpy.run_module("propensity.llm", run_name="__main__")
    assert {
        row.shard for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {0, 1, 2}
