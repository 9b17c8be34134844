"""Tests that the approximate jobs stay within their error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from propensity import SESSIONS
from propensity.plans import exploration, preparation, score_log
from propensity.schema import LONG_TAILED_COLUMNS
from propensity.statements import get_sql_statements
from tests.comparing import run_sql

GROUP_COLUMNS = ["model_name", "split_name"]


def load_finite_values(source: str):
    table = (
        pq.read_table(f"{source}/web_sessions.parquet")
        .to_pandas()
        .set_index("session_id")[list(SESSIONS.numeric)]
    )
    return table.where(np.isfinite(table)).sort_index()


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, medium):
    finite_values = load_finite_values(medium)
    quantiles = (
        exploration.quantiles_approx(spark, medium).toPandas().sort_values("pct")
    )
    assert len(quantiles) == 99 * len(SESSIONS.numeric)
    for name, rows in quantiles.groupby("column_name"):
        values = np.sort(finite_values[name].dropna())
        rank = len(values) * rows.pct / 100
        tolerance = 0.001 * len(values) + 1
        assert set(rows.n) == {len(values)} and rows.quantile_value.isin(values).all()
        assert rows.quantile_value.is_monotonic_increasing
        assert (
            np.searchsorted(values, rows.quantile_value, "left") <= rank + tolerance
        ).all()
        assert (
            np.searchsorted(values, rows.quantile_value, "right") >= rank - tolerance
        ).all()


def test_empty_input_yields_null_percentiles_and_no_winsorized_rows(spark, empty):
    assert (
        exploration.quantiles_approx(spark, empty)
        .select("n", "quantile_value")
        .collect()
        == [(0, None)] * 990
    )
    assert preparation.winsorize_approx(spark, empty).isEmpty()


def test_approx_winsorization_caps_only_top_one_percent(spark, source):
    finite_values = load_finite_values(source)
    capped = preparation.winsorize_approx(spark, source).toPandas()
    for name in LONG_TAILED_COLUMNS:
        values = finite_values[name]
        cap = capped[name].max()
        assert (
            capped.set_index("session_id")
            .sort_index()[name]
            .equals(values.clip(upper=cap).astype(float))
        )
        assert (values < cap).sum() <= 0.991 * values.count() + 1 and (
            values <= cap
        ).sum() >= 0.989 * values.count() - 1


def test_auc_interval_is_narrow_and_contains_exact_value(spark, source):
    exact = (
        run_sql(get_sql_statements()["auc_by_split"], source)
        .to_pandas()
        .set_index(GROUP_COLUMNS)
        .sort_index()
    )
    approx = (
        score_log.auc_approx(spark, source)
        .toPandas()
        .set_index(GROUP_COLUMNS)
        .sort_index()
    )
    assert approx[["n_positive", "n_negative"]].equals(
        exact[["n_positive", "n_negative"]]
    )
    assert all(
        approx[name].isna().equals(exact.auc.isna())
        for name in ("auc", "auc_low", "auc_high")
    )
    approx = approx.assign(exact=exact.auc).dropna()
    assert (approx.auc_high - approx.auc_low <= 0.002).all()
    assert all(
        approx[name].between(approx.auc_low - 1e-12, approx.auc_high + 1e-12).all()
        for name in ("auc", "exact")
    )
