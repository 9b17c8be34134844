"""Tests that the penalty grid search optimisations for large tables reduce work without changing results."""

import numpy as np
import pandas as pd
import pytest

from propensity import Layout
from propensity.kernels.logistic import Features, LossBlock
from propensity.operators.encoding import Design
from propensity.operators.feature_rows import feature_rows

LONG_TAILED_LAYOUT = Layout("id", "y", numeric=("p", "q", "rare"))


@pytest.fixture(scope="module")
def rows(spark):
    """Yield feature rows where a few outliers dominate the variance, so all other scores fall into a few bins."""
    rng, n_rows = np.random.default_rng(0), 24_000
    x = rng.normal(size=(n_rows, 3))
    x[:, 2] = 1e3 * rng.lognormal(0, 3, n_rows) * (rng.random(n_rows) < 0.02)
    x[:, 0] *= np.where(rng.random(n_rows) < 0.002, 3_000, 1)
    y = x[:, 0] + 2 * x[:, 1] + x[:, 2] + rng.logistic(size=n_rows) > 1
    pdf = pd.DataFrame(x, columns=LONG_TAILED_LAYOUT.numeric).assign(
        id=range(n_rows), y=y, w=rng.uniform(0.5, 1, n_rows)
    )
    df = spark.createDataFrame(pdf)
    with feature_rows(
        df, Design.fit(df, LONG_TAILED_LAYOUT), df.w, [df.id % 5 + 1], 5
    ) as cached:
        yield cached


def test_fold_sums_match_per_subset_sums_for_shared_models():
    rng = np.random.default_rng(0)
    dense = np.hstack(
        [np.ones((300, 1)), rng.normal(size=(300, 2)), rng.integers(0, 2, (300, 2))]
    )
    dense[0, 1] = 1e9
    held_out = rng.integers(0, 4, (3, 1, 300)) == np.arange(5)[:, None]
    weights = rng.random(300) * np.vstack([np.ones(300), ~held_out.reshape(-1, 300)])
    block = LossBlock(
        Features(dense, np.empty((0, 300)), ()), rng.integers(0, 2, 300), weights, 2
    )
    models = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.7)
    for actual, expected in zip(
        block.fold_sums(models, held_out),
        block.sums(models[:, None].repeat(16, axis=1)),
    ):
        assert actual == pytest.approx(expected, rel=1e-9)
