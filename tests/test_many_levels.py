"""Tests that per-row cost does not grow with the cardinality of a categorical column. All effects are synthetic."""

import pickle
from functools import reduce
from operator import add

import numpy as np
import pytest

from propensity import Layout
from propensity.models.linear import LinearModel, score_linear_models
from propensity.operators import passes
from propensity.operators.encoding import Design
from propensity.operators.feature_rows import feature_rows

SHOP_LAYOUT = Layout("id", "y", numeric=("x", "z"), categorical=("shop",))
N_SHOPS = 4_000


@pytest.fixture(scope="module")
def rows(spark):
    uniform_expr = "pmod(xxhash64(id, {}), 10000) / 10000".format
    df = spark.range(24_000).selectExpr(
        "id",
        f"if(id % 7 = 0, 5, id % {N_SHOPS}) AS shop",
        f"8 * {uniform_expr(1)} - 4 AS x",
    )
    df = df.selectExpr(
        "*",
        f"x + 4 * {uniform_expr(2)} AS z",
        f"{uniform_expr(3)} < 1 / (1 + exp(-2 * x - int(shop = 5))) AS y",
    )
    with feature_rows(df, Design.fit(df, SHOP_LAYOUT)) as cached:
        yield cached


def test_sparse_sum_matches_dense_addition():
    rng = np.random.default_rng(0)
    expected = np.zeros((2, 3, 500))
    partial_sums = []
    for size in (0, 0, 7, 1, 300, 0, *[20] * 40):
        columns = rng.choice(500, size, replace=False)
        values = rng.normal(size=(2, 3, size))
        expected[..., columns] += values
        partial_sums.append(passes.SparseSum.of(values, columns, 500))
    total = reduce(add, partial_sums)
    assert total.n_held < 1_000 and total.to_array() == pytest.approx(expected)


def test_high_cardinality_coefficients_are_not_inlined_in_query_plan(spark):
    effects = {f"shop={shop}": np.sin(shop) for shop in range(30_000)}
    models = {
        "all": LinearModel({"intercept": 0.5, "x": 2.0, **effects}),
        "one": LinearModel({"shop=3": -1.0}),
    }
    sessions = [
        (1, 0.25, 0.0, 3),
        (2, 0.25, 0.0, 29_999),
        (3, 0.25, 0.0, 30_000),
        (4, 0.25, 0.0, None),
    ]
    scored_df = score_linear_models(
        spark.createDataFrame(sessions, "id int, x double, z double, shop int"),
        SHOP_LAYOUT,
        models,
    )
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < 30_000
    actual = scored_df.orderBy("model_name", "id").toPandas()
    expected_statuses = [
        "scored",
        "scored",
        "unknown_level",
        "missing",
        "scored",
        "unknown_level",
        "unknown_level",
        "missing",
    ]
    assert actual.status.tolist() == expected_statuses
    assert actual.score.dropna().tolist() == pytest.approx(
        1 / (1 + np.exp([-1 - np.sin(3), -1 - np.sin(29_999), 1]))
    )
