"""Logistic regression models stored as named coefficients and scored inside the JVM."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit, when

from propensity.functions.values import index_in, sql_double, sql_name
from propensity.layout import Layout
from propensity.runtime import collect_bounded, local_table

INTERCEPT = "intercept"
SCORED = "scored"
MISSING = "missing"
UNKNOWN_LEVEL = "unknown_level"

MAX_STORED_TERMS = 2_000_000

# A categorical predictor with more coefficients than this across all models uses a broadcast join.
# If they were inlined, every task would have to deserialize them from the query plan.
_MAX_INLINE_TERMS = 20_000

# Terms are scaled by this exact factor before summing, so that two huge terms cannot overflow and cancel to NaN.
_OVERFLOW_GUARD_SCALE = 2.0**-64


@dataclass(frozen=True)
class LinearModel:
    """Coefficients keyed by term: ``intercept``, a numeric predictor's name, or ``predictor=level``.

    Every known level is listed, including baseline levels with coefficient 0. Missing numeric terms default to 0.
    """

    terms: Mapping[str, float]

    @property
    def n_nonzero(self) -> int:
        """The number of nonzero coefficients, excluding the intercept."""
        return sum(
            value != 0 for term, value in self.terms.items() if term != INTERCEPT
        )

    def levels(self, predictor: str) -> list[str]:
        """Return the model's known levels for a categorical predictor."""
        prefix = f"{predictor}="
        return [
            term.removeprefix(prefix) for term in self.terms if term.startswith(prefix)
        ]

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add ``status`` and ``score`` columns; see ``score_linear_models``."""
        return score_linear_models(df, layout, {"": self}).drop("model_name")


def score_linear_models(
    df: DataFrame, layout: Layout, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per input row and model, adding ``model_name``, ``status`` and the probability ``score``.

    The status is ``missing`` if any predictor is missing, ``unknown_level`` if the row has a level unknown to the
    model, and ``scored`` otherwise; only scored rows have a score. This is a single projection, after a broadcast join
    for each high-cardinality predictor, so it also works on streaming DataFrames. Levels are looked up once per row,
    regardless of the number of models.
    """
    terms, level_indices, joined = [INTERCEPT, *layout.numeric], {}, df
    products = [
        "_b[0]",
        *[
            f"_b[{index}] * {sql_name(name)}"
            for index, name in enumerate(layout.numeric, 1)
        ],
    ]
    for index, name in enumerate(layout.categorical):
        levels = list(
            dict.fromkeys(
                level for model in models.values() for level in model.levels(name)
            )
        )
        if len(levels) * len(models) > _MAX_INLINE_TERMS:
            effects = _build_coefficient_table(
                df.sparkSession, name, levels, models
            ).toDF(f"_level_{index}", f"_effects_{index}")
            joined = joined.join(
                broadcast(effects), layout.level(name) == col(f"_level_{index}"), "left"
            )
            products.append(f"_effects_{index}[_model_no]")
            continue
        level_indices[f"_level_{index}"] = index_in(levels, layout.level(name))
        products.append(f"_b[{len(terms)} + _level_{index}]")
        terms += [None, *[f"{name}={level}" for level in levels]]

    def scale_coefficients(model: LinearModel) -> list[float | None]:
        coefficients = {
            **dict.fromkeys([INTERCEPT, *layout.numeric], 0.0),
            **model.terms,
        }
        return [
            coefficients[term] * _OVERFLOW_GUARD_SCALE if term in coefficients else None
            for term in terms
        ]

    indexed_models = enumerate(models.items())
    models_json = json.dumps(
        [
            {"model_name": name, "_model_no": i, "_b": scale_coefficients(model)}
            for i, (name, model) in indexed_models
        ]
    )
    schema = "array<struct<model_name: string, _model_no: int, _b: array<double>>>"
    margins = (
        joined.withColumns(
            {**level_indices, "_scorable": layout.scorable().eqNullSafe(True)}
        )
        .select("*", inline(from_json(lit(models_json), schema)))
        .withColumn(
            "_margin",
            expr(
                f"if(_scorable, ({' + '.join(products)}) * {sql_double(1 / _OVERFLOW_GUARD_SCALE)}, NULL)"
            ),
        )
    )
    status = (
        when(~col("_scorable"), MISSING)
        .when(col("_margin").isNull(), UNKNOWN_LEVEL)
        .otherwise(SCORED)
    )
    return margins.select(
        *df.columns,
        "model_name",
        status.alias("status"),
        expr("1 / (1 + exp(-_margin)) AS score"),
    )


def _build_coefficient_table(
    spark: SparkSession,
    predictor: str,
    levels: list[str],
    models: Mapping[str, LinearModel],
) -> DataFrame:
    """Build a lookup table from each level to its scaled coefficient in every model, null where it is unknown."""
    terms = [f"{predictor}={level}" for level in levels]
    by_model = pa.concat_arrays(
        [
            pa.array(map(model.terms.get, terms), pa.float64())
            for model in models.values()
        ]
    )
    by_level = pc.multiply(by_model, _OVERFLOW_GUARD_SCALE).take(
        np.arange(len(by_model)).reshape(len(models), -1).T.ravel()
    )
    effects = pa.ListArray.from_arrays(
        len(models) * np.arange(len(levels) + 1), by_level
    )
    return spark.createDataFrame(pa.table({"level": levels, "effects": effects}))


def linear_models_from_table(terms: DataFrame) -> dict[str, LinearModel]:
    """Load models from a table with the columns ``model_name``, ``term`` and ``coefficient``."""
    rows = collect_bounded(
        terms.select("model_name", "term", "coefficient"),
        MAX_STORED_TERMS,
        "stored model terms",
    )
    models: dict[str, dict[str, float]] = defaultdict(dict)
    for name, term, coefficient in rows:
        if models[name].setdefault(term, coefficient) != coefficient:
            raise ValueError(
                f"model {name!r} has two different coefficients for {term!r}"
            )
    return {
        name: LinearModel(coefficients) for name, coefficients in sorted(models.items())
    }


def linear_models_to_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Serialize models to the table format read by ``linear_models_from_table``."""
    rows = [
        (name, term, value)
        for name, model in models.items()
        for term, value in model.terms.items()
    ]
    return local_table(
        spark, rows, "model_name string, term string, coefficient double"
    )
